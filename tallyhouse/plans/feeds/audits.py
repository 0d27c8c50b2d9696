"""Profiling, data quality checks and record reconciliation for feed files."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import feed_entries
from tallyhouse.functions.csv_text import as_number, cell_kind
from tallyhouse.functions.cut_rule import DEFAULT_RULE, TopRowsRule
from tallyhouse.functions.dates import month_start_from_end_date
from tallyhouse.functions.feed_names import FORMATS, parse_name_fields, name_verdict
from tallyhouse.operators.ranking import last_per_group
from tallyhouse.operators.skew import GroupOps, apply_per_group
from tallyhouse.plans.feeds.entries import rank_key_value_entries, with_status
from tallyhouse.plans.feeds.manifest import (
    PRECEDENCE,
    SLOT_KEY,
    SUBJECT_KEY,
    filter_eligible_files,
)
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.csv_files import (
    explode_cells,
    get_first_chunks,
    is_chunked,
    with_records,
    truncate_to_first_record,
)
from tallyhouse.sources.journal import publish
from tallyhouse.sources.tables import FEED_FILES


def _load_eligible_files(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return filter_eligible_files(FEED_FILES.read(spark, data_dir, spread))


def filter_rejected(status_df: DataFrame) -> DataFrame:
    """Return the uploads rejected for their file name or content `status`, with the rejection `reason`."""
    content_error = F.when(
        F.col("status").isin(*feed_entries.REJECTED_STATUSES), F.col("status")
    )
    reason = F.coalesce(
        F.nullif(name_verdict("file_name"), F.lit("eligible")), content_error
    )
    return status_df.select("file_id", "file_name", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Validate uploads and return those that contribute no data to a report, with the rejection `reason`."""
    return filter_rejected(
        with_status(
            truncate_to_first_record(get_first_chunks(files)).withColumns(
                parse_name_fields("file_name")
            )
        )
    )


def feed_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected upload with its reason: invalid name, no data, wrong column count or unknown format."""
    return find_rejected_files(FEED_FILES.read(spark, data_dir))


def feed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all feed files into one row per cell, regardless of their headers and column counts."""
    return explode_cells(
        _load_eligible_files(spark, data_dir, spread=True),
        "file_id",
        *SUBJECT_KEY,
        "end_date",
    )


def write_status_audit(files: DataFrame, root: str) -> DataFrame:
    """Write each feed file's column count, record count and status to the `audit` table under `root`."""
    file_columns = ("file_id", "advertiser", "file_format", "n_columns")
    status_df = with_status(filter_eligible_files(files))
    if is_chunked(files):
        agg_exprs = F.sum("n_records").alias("n_records"), F.min_by(
            "status", "earlier_records"
        ).alias("status")
        status_df = status_df.groupBy(*file_columns).agg(*agg_exprs)
    return publish(
        status_df.select(*file_columns, "n_records", "status"), root, "audit"
    )


def feed_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed file's status: usable, empty, header-only, wrong column count or unknown format."""
    return write_status_audit(
        FEED_FILES.read(spark, data_dir, spread=True),
        new_scratch_path(spark, "feed-audit"),
    )


def feed_superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files superseded by another file in the same slot, flagging identical content and data loss."""
    # Compare digests to avoid shuffling file contents.
    digest = F.unhex(F.sha2(F.coalesce("csv_text", F.lit("")), 256))
    file_metadata = F.struct(
        *PRECEDENCE,
        "file_format",
        "digest",
        F.col("status").isin(*FORMATS).alias("readable"),
    )

    def add_slot_winner(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        status_df = with_status(
            truncate_to_first_record(df.withColumn("digest", digest))
        )
        return group_ops.with_totals(
            status_df.select(*SLOT_KEY, file_metadata.alias("file")),
            winner=F.max("file"),
        )

    file, winner = F.col("file"), F.col("winner")
    reason = (
        F.when(file["file_name"] == winner["file_name"], "same_name")
        .when(file["file_format"] != winner["file_format"], "other_format")
        .otherwise("other_start")
    )
    return (
        apply_per_group(
            _load_eligible_files(spark, data_dir), SLOT_KEY, add_slot_winner
        )
        .filter(file["file_id"] != winner["file_id"])
        .select(
            "file.file_id",
            *SLOT_KEY,
            winner["file_id"].alias("winner_id"),
            reason.alias("reason"),
            (file["digest"] == winner["digest"]).alias("same_content"),
            (file["readable"] & ~winner["readable"]).alias("data_lost"),
        )
    )


def _merge_chunk_counts(
    counts_df: DataFrame, chunks_df: DataFrame, rule: TopRowsRule
) -> DataFrame:
    """Sum chunk counts per file, recomputing the post-cutoff and distinct key counts, which are not additive."""
    totals_df = counts_df.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in counts_df.drop("file_id").columns)
    )
    key_counts_df = (
        rank_key_value_entries(chunks_df, rule)
        .groupBy("file_id")
        .agg(F.count("*").alias("ranked"))
    )
    capped_count = F.least("positive", F.lit(rule.top_rows))
    retained_count = F.when(
        rule.is_heavy_feed("n_heavy"), F.col("at_minimum")
    ).otherwise(capped_count)
    return totals_df.join(key_counts_df, "file_id", "left").withColumns(
        {"uncut": retained_count, "unique": F.coalesce("ranked", "unique")}
    )


def reconcile_records(files: DataFrame, rule: TopRowsRule = DEFAULT_RULE) -> DataFrame:
    """Count kept and dropped records per key/value file, attributing each drop to the first check it fails."""
    key_value_df = with_status(filter_eligible_files(files)).filter(
        "status = 'key_value'"
    )
    stages_df = (
        key_value_df.select(
            "file_id",
            "n_records",
            feed_entries.key_value_pairs("records").alias("pairs"),
        )
        .withColumn("keyed", F.filter("pairs", lambda pair: pair["key"].isNotNull()))
        .withColumn("usable", feed_entries.filter_valid_pairs("keyed"))
        .withColumn("kept", feed_entries.select_top_pairs("usable", rule))
    )
    counts_df = stages_df.select(
        "file_id",
        "n_records",
        feed_entries.count_heavy("usable", rule).cast("long").alias("n_heavy"),
        F.size(
            F.filter("usable", lambda pair: rule.reaches_minimum(pair["number"]))
        ).alias("at_minimum"),
        F.size("keyed").alias("with_key"),
        F.size(F.array_compact("keyed.cell")).alias("with_value"),
        F.size(F.array_compact("keyed.number")).alias("with_number"),
        F.size("usable").alias("positive"),
        F.size("kept").alias("uncut"),
        F.size(F.array_distinct("kept.key")).alias("unique"),
    )
    if is_chunked(files):
        counts_df = _merge_chunk_counts(counts_df, key_value_df.filter("is_long"), rule)
    # Records remaining after each filter, in the order the filters are applied.
    remaining_counts = {
        "n_no_key": F.col("with_key"),
        "n_no_value": F.col("with_value"),
        "n_not_number": F.col("with_number"),
        "n_not_positive": F.col("positive"),
        "n_cut": F.col("uncut"),
        "n_repeated": F.least("unique", "uncut"),
        "n_kept": F.lit(0),
    }
    steps = pairwise([F.col("n_records"), *remaining_counts.values()])
    outcome_counts = (
        (before - after).cast("long").alias(name)
        for name, (before, after) in zip(remaining_counts, steps)
    )
    return counts_df.select(
        "file_id",
        rule.label("n_heavy").alias("cut_rule"),
        "n_records",
        "n_heavy",
        *outcome_counts,
    )


def feed_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records of each key/value file are published and how many are dropped for each reason."""
    return reconcile_records(FEED_FILES.read(spark, data_dir, spread=True))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each report and file format from all its files, with cell type counts per column."""
    cells_df = explode_cells(
        _load_eligible_files(spark, data_dir, spread=True),
        "report",
        "file_format",
        "columns",
    )
    # Count each file only at its first row and the first occurrence of a column name, to avoid a distinct count.
    is_first_occurrence = (F.col("record_no") <= 1) & (
        F.col("column_no") == F.array_position("columns", F.col("column_name"))
    )
    cell_types = ("missing", "integer", "decimal", "text")
    widest_type = F.coalesce(
        *(
            F.when(F.col(f"n_{cell_type}") > 0, cell_type)
            for cell_type in reversed(cell_types[1:])
        ),
        F.lit("unknown"),
    )
    return (
        cells_df.filter("column_no > 0")
        .withColumn("kind", F.when(F.col("record_no") > 0, cell_kind("cell")))
        .groupBy("report", "file_format", "column_name")
        .agg(
            F.count_if(is_first_occurrence).alias("n_files"),
            *(
                F.count_if(F.col("kind") == cell_type).alias(f"n_{cell_type}")
                for cell_type in cell_types
            ),
        )
        .withColumn("inferred_type", widest_type)
    )


def _load_latest_file_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the header and first record of each slot's highest-precedence file, without shuffling the other records."""
    return with_records(
        last_per_group(
            truncate_to_first_record(_load_eligible_files(spark, data_dir)),
            SLOT_KEY,
            PRECEDENCE,
        )
    )


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: feeds with columns added, removed or reordered since the previous delivered period."""
    subject_window = Window.partitionBy(*SUBJECT_KEY).orderBy("end_date")
    return (
        _load_latest_file_heads(spark, data_dir)
        .filter("n_columns > 0")
        .withColumns(
            {
                "previous": F.lag("columns").over(subject_window),
                "previous_end_date": F.lag("end_date").over(subject_window),
            }
        )
        .filter(F.col("columns") != F.col("previous"))
        .select(
            *SUBJECT_KEY,
            "end_date",
            "previous_end_date",
            F.sort_array(F.array_except("columns", "previous")).alias("added"),
            F.sort_array(F.array_except("previous", "columns")).alias("removed"),
        )
    )


def metric_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly series per metric from `counts` feeds, comparing each value with the previous calendar month."""
    entries = feed_entries.deduplicate_entries(
        feed_entries.first_record_entries("columns", "records")
    )
    amounts_df = (
        _load_latest_file_heads(spark, data_dir)
        .filter("file_format = 'counts' AND n_records > 0")
        .withColumn("month_start", month_start_from_end_date("end_date"))
        .select(*SUBJECT_KEY, "month_start", F.inline(entries))
        .select(
            *SUBJECT_KEY,
            F.col("key").alias("metric"),
            "month_start",
            as_number("cell").alias("amount"),
        )
        .dropna(subset=["month_start", "amount"])
    )
    metric_window = Window.partitionBy(*SUBJECT_KEY, "metric").orderBy("month_start")
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(metric_window), 1
    ) == F.col("month_start")
    comparison_df = amounts_df.withColumn(
        "previous_amount",
        F.when(is_consecutive_month, F.lag("amount").over(metric_window)),
    )
    return comparison_df.withColumn("ratio", F.try_divide("amount", "previous_amount"))
