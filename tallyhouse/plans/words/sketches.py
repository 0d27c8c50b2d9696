"""Approximate statistics for vocabularies that are too expensive to count exactly. Only sketches are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.words import explode_words, frequent_words
from tallyhouse.sources.tables import BOOK_LINES


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per book, plus a grand total row with a null `book_id`."""
    words_df = explode_words(
        BOOK_LINES.read(spark, data_dir, spread=True), "line_text", ["book_id"]
    )
    sketches_df = words_df.groupBy("book_id").agg(
        F.count("*").alias("n"), distinct_sketch("word").alias("sketch")
    )
    return sketches_df.rollup("book_id").agg(
        F.sum("n").alias("n_words"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vocabulary"),
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word that makes up at least 0.1% of the text, with its estimated count."""
    return frequent_words(BOOK_LINES.read(spark, data_dir, spread=True), "line_text")
