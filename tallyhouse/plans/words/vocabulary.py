"""Exact vocabulary statistics by book and language.

Reused counts are checkpointed so that the text is read and tokenized only once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_only, tokenize
from tallyhouse.operators.skew import GroupOps, join_summary, apply_per_group
from tallyhouse.operators.words import count_words, count_words_and_documents
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import BOOK_LINES, DOCUMENTS

TOP_WORDS = 100


def word_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's count, document frequency and relative frequency per language."""
    documents_df = DOCUMENTS.read(spark, data_dir, spread=True)
    counts_df = checkpoint(count_words_and_documents(documents_df, "text", ["lang"]))
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("n_language"))
    share = F.col("n") / F.col("n_language")
    return join_summary(counts_df, totals_df, ["lang"]).select(
        "lang", "word", "n", "n_docs", share.alias("share")
    )


def book_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per book, with their lift over the corpus-wide frequency."""
    counts_df = checkpoint(
        count_words(
            BOOK_LINES.read(spark, data_dir, spread=True), "line_text", ["book_id"]
        )
    )

    def select_top_words(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.top_k(
            group_ops.with_totals(df, n_book=F.sum("n")),
            [F.desc("n"), "word"],
            TOP_WORDS,
        )

    overall_df = counts_df.groupBy("word").agg(F.sum("n").alias("n_overall"))
    overall_share = F.col("n_overall") / counts_df.agg(F.sum("n")).scalar()
    lift = F.col("n") / F.col("n_book") / overall_share
    top_words_df = join_summary(
        apply_per_group(counts_df, ["book_id"], select_top_words), overall_df, ["word"]
    )
    return top_words_df.select("book_id", "word", "position", "n", lift.alias("lift"))


def book_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's line and word counts, vocabulary size and number of words found in no other book."""
    # A line without words yields one null word, so every line has exactly one row where `place` is 0 or null.
    words_df = BOOK_LINES.read(spark, data_dir, spread=True).select(
        "book_id", F.posexplode_outer(tokenize("line_text")).alias("place", "word")
    )
    counts_df = checkpoint(
        words_df.groupBy("book_id", "word").agg(
            F.count("*").alias("n"),
            (F.count("*") - F.count_if(F.col("place") > 0)).alias("lines_opened"),
        )
    )
    is_word, n = F.col("word").isNotNull(), F.col("n")
    book_stats_df = counts_df.groupBy("book_id").agg(
        F.sum("lines_opened").alias("n_lines"),
        F.sum(F.when(is_word, 0).otherwise(n)).alias("n_blank"),
        F.sum(F.when(is_word, n).otherwise(0)).alias("n_words"),
        F.count("word").alias("n_distinct"),
        F.count_if(is_word & (n == 1)).alias("n_once"),
    )
    exclusive_counts_df = (
        counts_df.filter(is_word)
        .groupBy("word")
        .agg(F.count("*").alias("n_books"), F.min("book_id").alias("book_id"))
        .filter("n_books = 1")
        .groupBy("book_id")
        .agg(F.count("*").alias("n_exclusive"))
    )
    return book_stats_df.join(exclusive_counts_df, "book_id", "left").fillna(
        {"n_exclusive": 0}
    )


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words at each frequency, with cumulative shares of the vocabulary and text by ascending frequency."""
    counts_df = count_words(BOOK_LINES.read(spark, data_dir, spread=True), "line_text")
    spectrum_df = counts_df.groupBy("n").agg(
        F.count("*").alias("n_words"), F.min("word").alias("first_word")
    )
    # An unpartitioned window is safe: k distinct frequencies require at least k^2 / 2 tokens, so even
    # 10^13 tokens produce fewer than five million rows here.
    running_window = Window.orderBy("n")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    coverage_aggs = {
        "vocabulary_share": F.sum("n_words"),
        "text_share": F.sum(F.col("n") * F.col("n_words")),
    }
    return spectrum_df.withColumns(
        {
            name: total.over(running_window) / total.over(full_window)
            for name, total in coverage_aggs.items()
        }
    )


def ascii_word_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings that collide or become empty when non-ASCII characters are removed."""
    counts_df = count_words(BOOK_LINES.read(spark, data_dir, spread=True), "line_text")
    return (
        counts_df.groupBy(ascii_only("word").alias("ascii_word"))
        .agg(
            F.count("*").alias("n_variants"),
            F.sum("n").alias("n"),
            F.min(F.struct(-F.col("n"), "word"))["word"].alias("top_word"),
            F.max("n").alias("top_n"),
        )
        .filter("n_variants > 1 OR ascii_word = ''")
    )
