"""Exact word counts, and approximate counts in bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_only, format_count_line, tokenize
from tallyhouse.operators.ranking import with_position

# A frequent-items sketch with m counters has a count error of at most 3.5 / m of the total item count.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_TASKS = 256


def explode_words(df: DataFrame, text: str, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per occurrence of a `word`, along with the columns in `keep_cols`."""
    return df.select(*keep_cols, F.explode(tokenize(text)).alias("word"))


def count_words(df: DataFrame, text: str, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences (`n`) per group and word. Map-side aggregation limits skew from common words."""
    return explode_words(df, text, by).groupBy(*by, "word").agg(F.count("*").alias("n"))


def count_words_and_documents(
    df: DataFrame, text: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each word's count (`n`) and document frequency (`n_docs`) without shuffling document ids.

    Each row's distinct words are prepended to its tokens, so one aggregation yields both counts.
    """
    tokenized_df = df.select(*by, tokenize(text).alias("words")).withColumn(
        "vocabulary", F.array_distinct("words")
    )
    exploded_df = tokenized_df.withColumn("n_distinct", F.size("vocabulary")).select(
        *by,
        "n_distinct",
        F.posexplode(F.concat("vocabulary", "words")).alias("place", "word"),
    )
    is_occurrence = F.col("place") >= F.col("n_distinct")
    return exploded_df.groupBy(*by, "word").agg(
        F.count_if(is_occurrence).alias("n"), F.count_if(~is_occurrence).alias("n_docs")
    )


def word_frequencies(df: DataFrame, text: str) -> DataFrame:
    """Return words by ascending frequency: `word`, `ascii_word`, `n`, `position` and the formatted `line`.

    Non-ASCII characters are stripped after counting, so `café` and `caf` stay distinct. Words left empty are dropped.
    """
    # Using an aggregate expression makes the ASCII filter run once per distinct word rather than once per occurrence.
    counts = (
        explode_words(df, text)
        .groupBy("word")
        .agg(
            F.count("*").alias("n"),
            F.when(F.count("*") > 0, ascii_only("word")).alias("ascii_word"),
        )
    )
    ranked_df = with_position(
        counts.filter(F.col("ascii_word") != ""), [], ["n", "word"]
    )
    return ranked_df.select(
        "word",
        "ascii_word",
        "n",
        "position",
        format_count_line("ascii_word", "n").alias("line"),
    )


def frequent_words(
    df: DataFrame, text: str, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find all words with a relative frequency of at least `share`, in one pass using fixed-size sketches.

    `n_estimate` is within `error * n_total` of the true count. No word below `share - 2 * error` is reported.
    """
    if not 0 < 2 * error < share:
        raise ValueError("The error must be positive and under half the share.")
    n_counters = math.ceil(_SKETCH_ERROR_FACTOR / error)
    n_candidates = min(n_counters, math.ceil(1 / (share - 2 * error)))
    sketches_df = (
        explode_words(df, text)
        .groupBy((F.spark_partition_id() % _SKETCH_MERGE_TASKS).alias("part"))
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that input with no words, and so no sketches to combine, returns no rows.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {n_candidates})"
        ).alias("top"),
        F.sum("n").alias("n_total"),
    )
    return merged_df.select(
        F.inline("top").alias("word", "n_estimate"), "n_total"
    ).filter(F.col("n_estimate") >= F.col("n_total") * (share - error))
