"""Archive consumed files and record the outcome of every upload in a ledger."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_timestamp
from tallyhouse.functions.feed_names import archive_key, is_eligible
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.plans.feeds.entries import outranked
from tallyhouse.plans.feeds.manifest import SLOT_KEY
from tallyhouse.plans.feeds.schedule import CONSUMED, RUN_SLOT_KEY, Schedule
from tallyhouse.session import new_scratch_path, materialize
from tallyhouse.sources.csv_files import (
    get_first_chunks,
    is_chunked,
    get_large_file_threshold,
)
from tallyhouse.sources.folders import copy_files
from tallyhouse.sources.journal import Increment, Journal
from tallyhouse.sources.tables import FEED_FILES, FEED_RUNS

_PARTITION_BYTES = 128 * 1024 * 1024


class ArchivedFiles(NamedTuple):
    """Archived files, with a `wins` column marking the file that takes precedence for each run and slot."""

    files: DataFrame
    any_is_long: bool


def size_bytes(files: DataFrame) -> Column:
    if "size_bytes" in files.columns:
        return F.col("size_bytes")
    return (
        F.coalesce(F.octet_length("csv_text"), F.lit(0))
        .cast("long")
        .alias("size_bytes")
    )


def run_partition() -> Column:
    """Return a run's partition directory name. Colons are removed because Hadoop paths cannot contain them."""
    return F.translate(format_timestamp("run_ts"), " :", "T")


def ledger(batch_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Build a ledger row for each consumed upload.

    The `outcome` is `overwritten` if the same run has a later upload with the same name, and `archived` otherwise.
    """
    overwritten_df = outranked(
        batch_df, ["run_ts", "file_name"], ["arrived_at", "file_id"]
    )
    uploads_df = get_first_chunks(batch_df).select(
        "file_id", "file_name", "run_ts", size_bytes(batch_df)
    )
    outcomes_df = uploads_df.join(
        overwritten_df.withColumn("outcome", F.lit("overwritten")), "file_id", "left"
    )
    key = F.when(
        F.col("outcome") == "archived",
        archive_key("archive_root", "run_ts", "file_name"),
    )
    return schedule.with_settings(
        outcomes_df.fillna({"outcome": "archived"}), "archive_root"
    ).select(
        "file_id",
        "file_name",
        "outcome",
        "run_ts",
        key.alias("archive_key"),
        "size_bytes",
    )


def write_archive(
    increment: Increment,
    batch_df: DataFrame,
    ledger_df: DataFrame,
    drop_folder: str | None = None,
) -> ArchivedFiles:
    """Append the files marked `archived` in the stored `ledger_df` to the `archive` table, partitioned by run.

    Whole files are stored unchanged. Chunks do not preserve the original bytes, so their source files are also
    copied byte for byte from `drop_folder` to `originals/<archive_key>` under the journal root.
    """
    if is_chunked(batch_df):
        if drop_folder is None:
            raise ValueError(
                "An archive keeps files unchanged, so it needs them whole, or else their folder."
            )
        archive_keys_df = ledger_df.filter("outcome = 'archived'").select(
            "file_id", F.col("archive_key").alias("key")
        )
        copy_manifest_df = (
            get_first_chunks(batch_df)
            .select("file_id", "path")
            .join(broadcast_if_small(archive_keys_df), "file_id")
        )
        copy_files(copy_manifest_df, drop_folder, f"{increment.journal.root}/originals")
    overwritten_df = broadcast_if_small(
        ledger_df.filter("outcome = 'overwritten'").select("file_id")
    )
    total_bytes, max_file_bytes = ledger_df.agg(
        F.zeroifnull(F.sum("size_bytes")), F.zeroifnull(F.max("size_bytes"))
    ).first()
    # One shuffle into hash buckets both resolves slot precedence and stops each task writing a small file per run.
    bucket = F.pmod(F.xxhash64(*SLOT_KEY), F.lit(total_bytes // _PARTITION_BYTES + 1))
    max_file_name = F.max("file_name").over(Window.partitionBy("lane", *RUN_SLOT_KEY))
    bucketed_df = (
        batch_df.join(overwritten_df, "file_id", "left_anti")
        .withColumn("lane", bucket)
        .repartition("run_ts", "lane")
    )
    archive_df = bucketed_df.withColumn(
        "wins", F.col("file_name") == max_file_name
    ).drop("lane")
    return ArchivedFiles(
        increment.append("archive", archive_df, run_partition()),
        max_file_bytes > get_large_file_threshold(batch_df.sparkSession),
    )


def archive_uploads(files: DataFrame, runs_df: DataFrame, root: str) -> DataFrame:
    """Archive the files of all pending runs under `root`, and rebuild the `ledger` table there.

    An unconsumed upload is marked `waiting` if it is an eligible feed file, and `left` (in the drop folder) otherwise.
    """
    schedule = Schedule(runs_df)
    journal = Journal(files.sparkSession, root)
    for work_units, batch_df in schedule.backlog(
        files, journal, schedule.pending(journal)
    ):
        with journal.increment(work_units) as increment:
            write_archive(
                increment,
                batch_df,
                increment.append(CONSUMED, ledger(batch_df, schedule)),
            )
    consumed_df = (
        journal.read(CONSUMED)
        if journal.has(CONSUMED)
        else ledger(schedule.files_of(files), schedule)
    )
    outcome = (
        F.when(is_eligible("file_name"), "waiting").otherwise("left").alias("outcome")
    )
    # Materialize the sizes first, or the optimizer would push the join below the projection and shuffle file contents.
    uploads_df = materialize(
        files.select("file_id", "file_name", outcome, size_bytes(files)), "upload-sizes"
    )
    unconsumed_df = uploads_df.join(consumed_df, "file_id", "left_anti")
    with journal.increment() as increment:
        return increment.replace(
            "ledger", consumed_df.unionByName(unconsumed_df, allowMissingColumns=True)
        )


def feed_archive_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the files consumed by each run and return the outcome of every upload."""
    files = FEED_FILES.read(spark, data_dir)
    runs_df = FEED_RUNS.read(spark, data_dir)
    return archive_uploads(files, runs_df, new_scratch_path(spark, "archive"))
