"""The scheduled feed job, and an incremental job that maintains a table of current entries on the same schedule.

Neither job reads the clock; the caller specifies which runs are due. A backlog of runs is processed as a
batch, with the run as an additional grouping key.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.cut_rule import TopRowsRule
from tallyhouse.functions.feed_entries import ENTRIES_TYPE
from tallyhouse.plans.feeds.archive import ArchivedFiles, ledger, write_archive
from tallyhouse.plans.feeds.documents import render_entries_json, write_documents
from tallyhouse.plans.feeds.entries import (
    explode_entries,
    build_feeds_from_winners,
    build_latest_feeds,
)
from tallyhouse.plans.feeds.manifest import PRECEDENCE, SLOT_KEY
from tallyhouse.plans.feeds.notifications import (
    DEFAULT_SETTINGS,
    MessageSettings,
    store_outbox,
)
from tallyhouse.plans.feeds.schedule import (
    CONSUMED,
    RUN_REPORT_KEY,
    RUN_SLOT_KEY,
    Schedule,
    plan_reports,
)
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.journal import Increment, Journal
from tallyhouse.sources.tables import FEED_FILES, FEED_RUNS

RUN_RULE = TopRowsRule(min_value="min_value")
REPORTS_SCHEMA = (
    "run_ts timestamp_ntz, advertiser string, start_date string, end_date string, report_key string, "
    "n_files bigint, n_entries bigint, n_messages int"
)
CURRENT_SCHEMA = (
    "advertiser string, end_date string, audience string, report string, run_ts timestamp_ntz, file_id bigint, "
    f"earlier_entries bigint, entries {ENTRIES_TYPE}"
)
_CURRENT_KEY = (*SLOT_KEY, "earlier_entries")


def build_run_feeds(
    batch_files: DataFrame, schedule: Schedule, slot_key: Sequence[str] = RUN_SLOT_KEY
) -> DataFrame:
    """Build each slot's feed using the `min_value` cutoff of its file's run. Files from later runs take precedence."""
    files = schedule.with_settings(batch_files, "min_value")
    return build_latest_feeds(files, slot_key, ("run_ts", *PRECEDENCE), RUN_RULE)


def summarise_reports(
    files: DataFrame, feeds: DataFrame, schedule: Schedule
) -> DataFrame:
    """Build the `reports` table rows for a batch of runs from their files and the resulting feeds."""
    file_names = files.select(*RUN_REPORT_KEY, "start_date", "file_name")
    files_and_feeds = file_names.unionByName(
        feeds.select(*file_names.columns, "n_entries"), allowMissingColumns=True
    )
    count_aggs = F.count_distinct("file_name").alias("n_files"), F.sum(
        "n_entries"
    ).alias("n_entries")
    n_messages = F.coalesce(F.array_size(F.split("destinations", ",")), F.lit(0)).alias(
        "n_messages"
    )
    return plan_reports(files_and_feeds, schedule, *count_aggs).select(
        "run_ts",
        "advertiser",
        "start_date",
        "end_date",
        "report_key",
        "n_files",
        "n_entries",
        n_messages,
    )


def write_run_documents(
    reports: DataFrame, rendered_feeds: DataFrame, stores: str
) -> None:
    """Write each report to `<stores>/<target_bucket>/<report_key>`. `reports` must include the run settings."""
    keyed_reports = reports.withColumn(
        "key", F.concat_ws("/", "target_bucket", "report_key")
    )
    write_documents(keyed_reports, rendered_feeds, stores, edition=["run_ts"])


def _write_reports_and_notifications(
    increment: Increment,
    archived: ArchivedFiles,
    schedule: Schedule,
    stores: str,
    settings: MessageSettings,
) -> None:
    """Write the reports for a batch of runs from their archived files, and only then write their outbox messages."""
    winners = schedule.with_settings(archived.files.filter("wins"), "min_value")
    feeds = increment.append(
        "feeds",
        render_entries_json(
            build_feeds_from_winners(winners, RUN_RULE, archived.any_is_long)
        ),
    )
    reports = increment.append(
        "reports", summarise_reports(archived.files, feeds, schedule)
    )
    reports = reports.join(schedule.runs, "run_ts")
    write_run_documents(reports, feeds, stores)
    store_outbox(increment, reports, settings)


def run_feed_job(
    files: DataFrame,
    runs: DataFrame,
    root: str,
    first: datetime | None = None,
    last: datetime | None = None,
    runs_per_increment: int | None = None,
    settings: MessageSettings = DEFAULT_SETTINGS,
    drop_folder: str | None = None,
) -> DataFrame:
    """Execute the pending runs from `first` to `last`, and return the full `reports` table.

    Documents go to `<root>/stores/<target_bucket>/<report_key>`. The tables `archive`, `ledger`, `feeds`,
    `reports` and `outbox` under `<root>/tables` are committed together once the documents exist. After an
    interruption, uncommitted runs are retried and write the same documents under the same names. Files that were
    read in chunks require `drop_folder`, since they are archived from there.
    """
    schedule = Schedule(runs)
    journal = Journal(files.sparkSession, f"{root}/tables")
    pending = schedule.pending(journal, first, last, runs_per_increment)
    for run_ids, batch_files in schedule.backlog(
        files, journal, pending, consumed="ledger"
    ):
        with journal.increment(run_ids) as increment:
            if not batch_files.isEmpty():
                outcomes = increment.append("ledger", ledger(batch_files, schedule))
                archived = write_archive(increment, batch_files, outcomes, drop_folder)
                _write_reports_and_notifications(
                    increment, archived, schedule, f"{root}/stores", settings
                )
    return journal.read_or_empty("reports", REPORTS_SCHEMA)


def feed_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole schedule (discover, report, archive, notify) and list the resulting reports."""
    files = FEED_FILES.read(spark, data_dir)
    runs = FEED_RUNS.read(spark, data_dir)
    return run_feed_job(files, runs, new_scratch_path(spark, "feed-job"))


def _upsert_feeds(
    increment: Increment, batch_files: DataFrame, schedule: Schedule
) -> None:
    """Upsert each feed, replacing its first stored row and deleting the rest, since the new feed may have fewer rows."""
    feeds = build_run_feeds(batch_files, schedule, SLOT_KEY).select(
        *_CURRENT_KEY, "run_ts", "file_id", "entries"
    )
    continuation_rows = increment.journal.read_or_empty(
        "current_feeds", CURRENT_SCHEMA
    ).filter("earlier_entries > 0")
    outdated = continuation_rows.select(*_CURRENT_KEY).join(
        batch_files.select(*SLOT_KEY).distinct(), list(SLOT_KEY), "left_semi"
    )
    changes = feeds.unionByName(outdated, allowMissingColumns=True).withColumn(
        "outdated", F.isnull("file_id")
    )
    increment.upsert("current_feeds", changes, _CURRENT_KEY, delete="outdated")


def update_current_entries(
    files: DataFrame,
    runs: DataFrame,
    root: str,
    last: datetime | None = None,
    runs_per_increment: int | None = None,
) -> DataFrame:
    """Apply the runs up to `last` to the `current_feeds` table in chronological order, and return its entries.

    Each increment writes only the changed feeds and replaces a feed's entries atomically. Runs that were
    already applied are skipped.
    """
    schedule = Schedule(runs)
    journal = Journal(files.sparkSession, root)
    for run_ids, batch_files in schedule.backlog(
        files, journal, schedule.pending(journal, None, last, runs_per_increment)
    ):
        with journal.increment(run_ids) as increment:
            _upsert_feeds(increment, batch_files, schedule)
            increment.append(CONSUMED, batch_files.select("file_id"))
    current_feeds = journal.read_or_empty("current_feeds", CURRENT_SCHEMA)
    return explode_entries(current_feeds, SLOT_KEY, ["run_ts", "file_id"]).filter(
        "position > 0"
    )


def feed_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery, replacing only its own feed, and return the current entries of all feeds."""
    files = FEED_FILES.read(spark, data_dir)
    runs = FEED_RUNS.read(spark, data_dir)
    return update_current_entries(
        files, runs, new_scratch_path(spark, "current-feeds"), runs_per_increment=20
    )
