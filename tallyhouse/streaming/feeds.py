"""Streaming feed ingestion: an intake ledger and an end-to-end archiving, reporting and notification pipeline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.feed_names import NAME_FIELDS
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.plans.feeds.archive import ledger, run_partition, size_bytes
from tallyhouse.plans.feeds.documents import render_entries_json
from tallyhouse.plans.feeds.manifest import PERIOD_KEY, filter_eligible_files
from tallyhouse.plans.feeds.notifications import (
    DEFAULT_SETTINGS,
    MESSAGE_KEY,
    MessageSettings,
    completion_messages,
    destination_partition,
)
from tallyhouse.plans.feeds.runs import (
    build_run_feeds,
    summarise_reports,
    write_run_documents,
)
from tallyhouse.plans.feeds.schedule import RUN_REPORT_KEY, RUN_SLOT_KEY, Schedule
from tallyhouse.session import new_scratch_path, materialize
from tallyhouse.sources.csv_files import as_chunks, spool_csv_folder, with_records
from tallyhouse.sources.journal import Increment, Journal
from tallyhouse.sources.tables import FEED_FILES, FEED_RUNS, empty_table
from tallyhouse.streaming.runner import (
    commit_batches,
    run_until_caught_up,
    read_stream,
    replay_table,
)

_EDITIONS_SCHEMA = (
    "run_ts timestamp_ntz, advertiser string, end_date string, audience string, report string, "
    "edition int, file_id bigint, n_entries bigint"
)
_TRACE_SCHEMA = (
    "file_id bigint, run_ts timestamp_ntz, archive_key string, checksum string, report_key string, "
    "n_entries bigint, n_messages int"
)


def stream_drop_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Stream the uploads in a drop folder via `<root>/spool`, including zero-byte, old and re-uploaded files."""
    spool_csv_folder(spark, folder, f"{root}/spool")
    return read_stream(spark, FEED_FILES, f"{root}/spool")


def keep_intake_ledger(files: DataFrame, root: str) -> DataFrame:
    """Append each incoming feed file exactly once to the Parquet table at `<root>/ledger`."""
    spark = files.sparkSession
    ledger_path = f"{root}/ledger"
    feeds = with_records(filter_eligible_files(files))
    intake = feeds.select(
        "file_id", *NAME_FIELDS, "arrived_at", size_bytes(files), "n_records"
    )
    run_until_caught_up(
        spark, intake.writeStream.format("parquet").option("path", ledger_path), root
    )
    return spark.read.schema(intake.schema).parquet(ledger_path)


def stream_feed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploads and return the intake ledger: each feed file's name fields, size and record count."""
    stream = replay_table(spark, FEED_FILES, data_dir, "arrived_at")
    return keep_intake_ledger(stream, new_scratch_path(spark, "intake"))


def _get_files_for_pending_reports(journal: Journal) -> DataFrame:
    """Return all files for the reports that have received a new file since reports were last written."""
    new_files = journal.read("archive", after=journal.last_change("reports"))
    if not journal.has("reports"):
        return new_files
    pending_reports = materialize(
        new_files.select(*RUN_REPORT_KEY).distinct(), "touched-reports"
    )
    recent_files = journal.read("archive").filter(
        F.col("run_ts") >= pending_reports.agg(F.min("run_ts")).scalar()
    )
    return recent_files.join(
        broadcast_if_small(pending_reports), list(RUN_REPORT_KEY), "left_semi"
    )


def _publish_reports(
    increment: Increment, schedule: Schedule, stores: str, settings: MessageSettings
) -> None:
    """Write the ledger entries and documents for reports with new files before adding their messages to the outbox."""
    journal = increment.journal
    files = _get_files_for_pending_reports(increment.journal)
    increment.upsert("ledger", ledger(files, schedule), ["file_id"])
    feeds = materialize(render_entries_json(build_run_feeds(files, schedule)), "feeds")
    entry_counts = feeds.groupBy(*RUN_SLOT_KEY, "file_id").agg(
        F.sum("n_entries").alias("n_entries")
    )
    increment.upsert("deliveries", entry_counts, RUN_SLOT_KEY)
    reports = increment.upsert(
        "reports", summarise_reports(files, feeds, schedule), RUN_REPORT_KEY
    )
    if journal.has("reports"):
        previous_reports = journal.read("reports").join(
            reports, list(RUN_REPORT_KEY), "left_semi"
        )
        increment.append(
            "withdrawn",
            previous_reports.join(
                reports, [*RUN_REPORT_KEY, "report_key"], "left_anti"
            ),
        )
    reports = reports.join(schedule.runs, "run_ts")
    write_run_documents(reports, feeds, stores)
    increment.upsert(
        "outbox",
        completion_messages(reports, settings),
        MESSAGE_KEY,
        part=destination_partition(),
    )


def deliver_feeds(
    files: DataFrame,
    runs: DataFrame,
    root: str,
    settings: MessageSettings = DEFAULT_SETTINGS,
) -> Journal:
    """Archive a stream of uploads and publish reports, with the same keys and notifications as the scheduled job.

    Each micro-batch only appends its raw files to the `archive` table. Once the stream has caught up, each report
    with new files is written once under `<root>/stores`, and the `ledger`, `deliveries`, `reports` and `outbox`
    tables are committed atomically. If the job is interrupted, the next call completes the remaining work.

    A report is rewritten when a later call finds a new file for it. If this changes its start date, and thus its key,
    messages reference the new key. Jobs never delete files, so the old key is recorded in the `withdrawn` table.
    """
    schedule = Schedule(runs)
    checksum = F.md5(F.coalesce("csv_text", F.lit(""))).alias("checksum")
    chunks = as_chunks(schedule.files_of(files)).select(
        "*", size_bytes(files), checksum
    )
    journal = commit_batches(
        chunks,
        root,
        lambda batch, increment: increment.append("archive", batch, run_partition()),
    )
    if journal.last_change("archive") > journal.last_change("reports"):
        with journal.increment() as increment:
            _publish_reports(increment, schedule, f"{root}/stores", settings)
    return journal


def maintain_reports(files: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Run the delivery pipeline on a stream of uploads and return the feeds of all reports published so far.

    Files that arrive after their period was reported create a new `edition`. Earlier editions are retained.
    """
    journal = deliver_feeds(files, runs, root)
    if not journal.has("reports"):
        return empty_table(files.sparkSession, _EDITIONS_SCHEMA)
    edition = F.row_number().over(Window.partitionBy(*PERIOD_KEY).orderBy("run_ts"))
    editions = journal.read("reports").select(*RUN_REPORT_KEY, edition.alias("edition"))
    deliveries = journal.read("deliveries").join(editions, list(RUN_REPORT_KEY))
    return deliveries.select(*RUN_SLOT_KEY, "edition", "file_id", "n_entries")


def stream_feed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploads and return one row per feed for every edition of every report."""
    files = replay_table(spark, FEED_FILES, data_dir, "arrived_at")
    return maintain_reports(
        files, FEED_RUNS.read(spark, data_dir), new_scratch_path(spark, "report-stream")
    )


def get_upload_lineage(journal: Journal) -> DataFrame:
    """Return the archive location, target report and entry count of each upload archived by `deliver_feeds`."""
    if not journal.has("reports"):
        return empty_table(journal.spark, _TRACE_SCHEMA)
    archived_files = (
        journal.read("ledger")
        .filter("outcome = 'archived'")
        .select("file_id", "archive_key")
    )
    report_cols = [*RUN_REPORT_KEY, "report_key"]
    report_refs = (
        journal.read("reports")
        .select(*report_cols)
        .unionByName(journal.read("outbox").select(*report_cols))
    )
    message_counts = report_refs.groupBy(*report_cols).agg(
        (F.count("*") - 1).cast("int").alias("n_messages")
    )
    return (
        archived_files.join(
            journal.read("archive").select("file_id", *RUN_REPORT_KEY, "checksum"),
            "file_id",
        )
        .join(
            journal.read("deliveries").select("file_id", "n_entries"), "file_id", "left"
        )
        .join(message_counts, list(RUN_REPORT_KEY))
        .fillna({"n_entries": 0})
        .select(
            "file_id",
            "run_ts",
            "archive_key",
            "checksum",
            "report_key",
            "n_entries",
            "n_messages",
        )
    )


def stream_feed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploads through the pipeline and return each archived file's checksum, report and message count."""
    files = replay_table(spark, FEED_FILES, data_dir, "arrived_at")
    return get_upload_lineage(
        deliver_feeds(
            files, FEED_RUNS.read(spark, data_dir), new_scratch_path(spark, "delivery")
        )
    )
