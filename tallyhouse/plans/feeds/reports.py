"""Publish feed files as one nested JSON report per advertiser and period, assembled only at write time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import feed_names
from tallyhouse.functions.cut_rule import DEFAULT_RULE, TopRowsRule
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.plans.feeds.audits import filter_rejected
from tallyhouse.plans.feeds.documents import (
    render_entries_json,
    build_documents,
    write_documents,
)
from tallyhouse.plans.feeds.entries import (
    explode_entries,
    build_latest_feeds,
    build_feeds_from_parsed,
    parse_files,
    with_winner_flag,
)
from tallyhouse.plans.feeds.manifest import (
    PERIOD_KEY,
    PRECEDENCE,
    SLOT_KEY,
    filter_eligible_files,
    period_start,
)
from tallyhouse.session import checkpoint, new_scratch_path
from tallyhouse.sources.csv_files import get_first_chunks
from tallyhouse.sources.folders import write_files
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import FEED_FILES

# The built-in queries process the whole table as a single run at this timestamp.
QUERY_RUN_TIME = datetime(2025, 2, 1, 8)


def build_feeds(files: DataFrame, rule: TopRowsRule = DEFAULT_RULE) -> DataFrame:
    """Build the feed for every slot that has an eligible file."""
    return build_latest_feeds(filter_eligible_files(files), SLOT_KEY, PRECEDENCE, rule)


def report_name(created_ts: Column | str) -> Column:
    return feed_names.report_name(
        "advertiser", "start_date", "end_date", stamp=created_ts
    )


def _dated_folder(run_ts: datetime) -> Column:
    return feed_names.report_folder(F.lit(""), timestamp_literal(run_ts))


def publish_reports(
    files: DataFrame,
    target: str,
    run_ts: datetime,
    created_ts: datetime | None = None,
    min_value: float = DEFAULT_RULE.min_value,
) -> DataFrame:
    """Publish reports for all the given files in one run, and return the reports' entries.

    Documents are written to `<target>/<day before the run>/`, idempotently for reruns with the same timestamps.
    The `reports` and `rejected` tables are written to `<target>/tables`. Nothing is written if no file is eligible.
    File content is read once.
    """
    rule = TopRowsRule(min_value)
    columns = ["advertiser", "start_date", "end_date", "audience", "report"]
    if filter_eligible_files(files).isEmpty():
        return explode_entries(build_feeds(files.limit(0), rule), columns)
    uploads = files.withColumns(feed_names.parse_name_fields("file_name"))
    parsed = parse_files(
        with_winner_flag(
            uploads, SLOT_KEY, PRECEDENCE, feed_names.is_eligible("file_name")
        ),
        rule,
    )
    feeds = build_feeds_from_parsed(parsed, rule)
    report_key = F.concat_ws(
        "/", _dated_folder(run_ts), report_name(timestamp_literal(created_ts or run_ts))
    )
    reports = feeds.groupBy(*PERIOD_KEY).agg(
        period_start(), (F.min("start_date") < F.max("start_date")).alias("is_mixed")
    )
    with Journal(files.sparkSession, f"{target}/tables").increment() as increment:
        increment.replace("rejected", filter_rejected(get_first_chunks(parsed)))
        reports = increment.replace("reports", reports.withColumn("key", report_key))
        write_documents(reports, render_entries_json(feeds), target)
    # Only periods with mixed start dates need to override their feeds' start date, so this lookup is small.
    start_overrides = broadcast_if_small(
        reports.filter("is_mixed").select(
            *PERIOD_KEY, F.col("start_date").alias("period_start")
        )
    )
    normalized_feeds = feeds.join(start_overrides, list(PERIOD_KEY), "left").withColumn(
        "start_date", F.coalesce("period_start", "start_date")
    )
    return explode_entries(normalized_feeds, columns)


def feed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole drop folder as one JSON report per advertiser and period, and return the reports' entries."""
    files = FEED_FILES.read(spark, data_dir, spread=True)
    return publish_reports(files, new_scratch_path(spark, "reports"), QUERY_RUN_TIME)


def publish_documents(
    files: DataFrame, target: str, run_ts: datetime, rule: TopRowsRule = DEFAULT_RULE
) -> DataFrame:
    """Write each report as one file in `<target>/<day before the run>/`, and return it as one row.

    Each document is held in a single row, so it must fit in memory. `publish_reports` has no such limit.
    """
    documents = build_documents(
        render_entries_json(build_feeds(files, rule)),
        report_name(timestamp_literal(run_ts)),
    )
    documents = checkpoint(documents)
    name = F.col("report_name")
    file_cols = {
        "file_key": name,
        "folder": _dated_folder(run_ts),
        "name": name,
        "text": F.col("document"),
    }
    write_files(documents.withColumns(file_cols), target, escaped=False)
    return documents


def feed_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the named, ordered JSON document that the dashboard imports for each advertiser and period."""
    return publish_documents(
        FEED_FILES.read(spark, data_dir),
        new_scratch_path(spark, "reports"),
        QUERY_RUN_TIME,
    )
