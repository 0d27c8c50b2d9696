"""Word frequency export and incremental monthly loads into a word-count table."""

import math
from datetime import date, datetime, time
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, timestamp_literal
from tallyhouse.operators.words import count_words, word_frequencies
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import BOOK_LINES
from tallyhouse.sources.text_files import write_sorted_lines


def write_word_list(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write word counts for `line_text` as text files in the new directory `output_dir`, least frequent first."""
    frequencies_df = word_frequencies(lines_df, "line_text")
    write_sorted_lines(frequencies_df, "line", output_dir)
    return frequencies_df


def word_frequency_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return word counts across all books, least frequent first, with each word's formatted output line."""
    return write_word_list(
        BOOK_LINES.read(spark, data_dir, spread=True),
        new_scratch_path(spark, "word-list"),
    )


def _count_words_by_month(lines_df: DataFrame) -> DataFrame:
    """Count words per `loaded_at` month, using the schema of the `word_counts` table."""
    counts_df = count_words(
        lines_df.withColumn("month", month_start("loaded_at")), "line_text", ["month"]
    )
    month = F.col("month")
    return counts_df.select(
        "word",
        "n",
        F.lit(1).alias("n_months"),
        month.alias("first_month"),
        month.alias("last_month"),
    )


def _filter_by_months(lines_df: DataFrame, months: tuple[date, ...]) -> DataFrame:
    """Filter to lines loaded in `months`. The range predicate on `loaded_at` enables file skipping in the scan."""
    min_month, max_month = (
        timestamp_literal(datetime.combine(month, time()))
        for month in (min(months), max(months))
    )
    loaded_at = F.col("loaded_at")
    in_range = (loaded_at >= min_month) & (
        loaded_at < max_month + F.expr("INTERVAL 1 MONTH")
    )
    return lines_df.filter(
        in_range & month_start(loaded_at).cast("string").isin(*map(str, months))
    )


def merge_monthly_loads(
    lines_df: DataFrame,
    root: str,
    max_increments: int | None = None,
    complete_before: date | None = None,
) -> DataFrame:
    """Merge monthly word counts into the `word_counts` table under `root` and return the table.

    Each calendar month of `loaded_at` is one load and is merged only once. If data is still arriving, set
    `complete_before` to the cutoff date; its month and all later months are deferred. Months already merged are
    skipped, so the job is idempotent and safe to restart. Each month is committed separately unless
    `max_increments` is set, which batches the backlog into at most that many commits.
    """
    journal = Journal(lines_df.sparkSession, root)
    input_months = {
        row[0] for row in lines_df.select(month_start("loaded_at")).distinct().collect()
    }
    closed_months = {
        m
        for m in input_months
        if complete_before is None or m < complete_before.replace(day=1)
    }
    pending_months = sorted(
        closed_months - set(map(date.fromisoformat, journal.done()))
    )
    batch_size = (
        math.ceil(len(pending_months) / max_increments)
        if pending_months and max_increments
        else 1
    )
    for months in batched(pending_months, batch_size):
        counts_df = _count_words_by_month(_filter_by_months(lines_df, months))
        if journal.has("word_counts"):
            counts_df = counts_df.unionByName(journal.read("word_counts"))
        merged_df = counts_df.groupBy("word").agg(
            F.sum("n").alias("n"),
            F.sum("n_months").cast("int").alias("n_months"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )
        with journal.increment(map(str, months)) as increment:
            increment.replace("word_counts", merged_df)
    return (
        journal.read("word_counts")
        if journal.has("word_counts")
        else _count_words_by_month(lines_df.limit(0))
    )


def word_counts_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's total count and month range by incrementally merging loads into a persisted table."""
    lines_df = BOOK_LINES.read(spark, data_dir, spread=True)
    return merge_monthly_loads(
        lines_df, new_scratch_path(spark, "word-counts"), max_increments=3
    )
