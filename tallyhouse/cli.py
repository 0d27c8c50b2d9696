"""Command-line interface: `python -m tallyhouse JOB ...` or `spark-submit tallyhouse/__main__.py JOB ...`."""

import argparse
import inspect
import json
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import all_queries
from tallyhouse.functions.cut_rule import DEFAULT_RULE
from tallyhouse.operators.frames import profile
from tallyhouse.plans.densities.overall import write_density_curve
from tallyhouse.plans.feed_rows.history import update_history
from tallyhouse.plans.feeds.drop_folder import build_folder_inventory, read_drop_folder
from tallyhouse.plans.feeds.importing import import_reports
from tallyhouse.plans.feeds.notifications import dispatch, make_spool_sender
from tallyhouse.plans.feeds.reports import publish_reports
from tallyhouse.plans.feeds.runs import run_feed_job, update_current_entries
from tallyhouse.plans.feeds.schedule import CONSUMED
from tallyhouse.plans.passengers.cohorts import write_cohort_report
from tallyhouse.plans.passengers.inference import load_with_inferred_schema
from tallyhouse.plans.passengers.loading import load_passengers, read_passenger_folder
from tallyhouse.plans.passengers.models import predict_survival
from tallyhouse.plans.words.listing import merge_monthly_loads, write_word_list
from tallyhouse.session import build_session
from tallyhouse.sources import tables
from tallyhouse.sources.csv_files import scan_csv
from tallyhouse.sources.journal import Journal, publish
from tallyhouse.sources.text_files import scan_text
from tallyhouse.streaming import feeds, statistics, top_rows
from tallyhouse.streaming.runner import read_stream

STREAMS = {
    "top-rows": (tables.FEED_ROWS, top_rows.keep_publishable_rows),
    "word-counts": (tables.BOOK_LINES, statistics.keep_word_counts),
    "cohort-means": (tables.PASSENGERS, statistics.keep_cohort_means),
    "bandwidths": (tables.OBSERVATIONS, statistics.keep_monthly_bandwidths),
    "densities": (tables.OBSERVATIONS, statistics.keep_series_densities),
}
_CSV_FOLDER = "a folder of CSV files"
_RAW_READERS = {
    tables.FEED_FILES: partial(read_drop_folder, in_pieces=True),
    tables.PASSENGER_FILES: read_passenger_folder,
    tables.BOOK_LINES: scan_text,
}


def _read_source(
    spark: SparkSession, args: Namespace, table: tables.Table | None = None
) -> DataFrame:
    if table is None and args.raw:
        return scan_csv(spark, args.source, args.schema, args.split_files)
    if table is None:
        return spark.read.parquet(args.source)
    return (
        _RAW_READERS[table](spark, args.source)
        if args.raw
        else table.read_path(spark, args.source, spread=True)
    )


def _build_feed_reports(spark: SparkSession, args: Namespace) -> None:
    """Build one JSON report per advertiser and period from all feed files."""
    publish_reports(
        _read_source(spark, args, tables.FEED_FILES),
        args.target,
        args.run_ts,
        args.created_ts,
        args.min_value,
    )


def _read_scheduled_inputs(
    spark: SparkSession, args: Namespace, journal_path: str, consumed_table: str
) -> tuple[DataFrame, DataFrame]:
    """Read the feed files and runs for a scheduled job. With `--raw`, already consumed files are not opened."""
    runs = tables.FEED_RUNS.read_path(spark, args.runs)
    if not args.raw:
        return tables.FEED_FILES.read_path(spark, args.source), runs
    consumed_files = Journal(spark, journal_path).read_or_empty(
        consumed_table, "file_id bigint"
    )
    return read_drop_folder(spark, args.source, consumed_files, in_pieces=True), runs


def _process_feed_runs(spark: SparkSession, args: Namespace) -> None:
    """Process pending scheduled runs: write reports, archive files and populate the outbox."""
    files, runs = _read_scheduled_inputs(spark, args, f"{args.target}/tables", "ledger")
    run_feed_job(
        files,
        runs,
        args.target,
        args.first,
        args.last,
        args.runs_per_increment,
        drop_folder=args.source,
    )


def _update_current_entries(spark: SparkSession, args: Namespace) -> None:
    """Update the table of current report entries."""
    files, runs = _read_scheduled_inputs(spark, args, args.target, CONSUMED)
    update_current_entries(files, runs, args.target, args.last, args.runs_per_increment)


def _dispatch_outbox(spark: SparkSession, args: Namespace) -> None:
    """Send pending outbox messages and record a receipt for each."""
    send = (
        pkgutil.resolve_name(args.sender)
        if args.sender
        else make_spool_sender(spark, f"{args.target}/queues")
    )
    dispatch(Journal(spark, args.source).read("outbox"), send, f"{args.target}/tables")


def _import_reports(spark: SparkSession, args: Namespace) -> None:
    """Load the reports referenced by the outbox messages for one destination."""
    import_reports(spark, args.source, args.stores, args.destination, args.target)


def _update_row_history(spark: SparkSession, args: Namespace) -> None:
    """Update the history of published feed rows."""
    rows = tables.FEED_ROWS.read_path(spark, args.source)
    runs = tables.FEED_RUNS.read_path(spark, args.runs)
    update_history(rows, runs, args.target, args.last)


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files with arbitrary headers, inferring a schema for each file."""
    load_with_inferred_schema(
        _read_source(spark, args, tables.PASSENGER_FILES), args.target, args.types
    )


def _build_inventory(spark: SparkSession, args: Namespace) -> None:
    """List every file under a folder with its size and checksum."""
    publish(build_folder_inventory(spark, args.source), args.target, "inventory")


def _write_word_list(spark: SparkSession, args: Namespace) -> None:
    """Write a text's word counts to a new folder in ascending order of frequency."""
    write_word_list(_read_source(spark, args, tables.BOOK_LINES), args.target)


def _merge_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Merge the counts for completed months into a stored word-count table."""
    lines = tables.BOOK_LINES.read_path(spark, args.source, spread=True)
    merge_monthly_loads(lines, args.target, complete_before=args.complete_before)


def _load_passengers(spark: SparkSession, args: Namespace) -> None:
    """Load raw passenger lists into a typed table and quarantine invalid cells."""
    load_passengers(_read_source(spark, args, tables.PASSENGER_FILES), args.target)


def _build_cohort_report(spark: SparkSession, args: Namespace) -> None:
    """Profile raw passenger lists and break down survival and age by cohort."""
    write_cohort_report(
        _read_source(spark, args, tables.PASSENGER_FILES), args.target, args.error_bars
    )


def _predict_survival(spark: SparkSession, args: Namespace) -> None:
    """Train and save a survival model, evaluate it on a holdout set and score all passengers."""
    predict_survival(tables.PASSENGERS.read_path(spark, args.source), args.target)


def _profile_table(spark: SparkSession, args: Namespace) -> None:
    """Profile each column of any table."""
    publish(profile(_read_source(spark, args)), args.target, "profile")


def _estimate_density(spark: SparkSession, args: Namespace) -> None:
    """Estimate the kernel density of a numeric column of any table."""
    write_density_curve(
        _read_source(spark, args), args.column, args.target, args.points, args.pad
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored table from the new Parquet files in a folder."""
    table, stream_job = STREAMS[args.keep]
    stream_job(read_stream(spark, table, args.source), args.target)


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.raw:
        return feeds.stream_drop_folder(spark, args.source, args.target)
    return read_stream(spark, tables.FEED_FILES, args.source)


def _stream_intake(spark: SparkSession, args: Namespace) -> None:
    """Add newly arrived feed files to the intake ledger."""
    feeds.keep_intake_ledger(_read_feed_stream(spark, args), args.target)


def _stream_reports(spark: SparkSession, args: Namespace) -> None:
    """Archive newly arrived feed files, write their reports and populate the outbox."""
    feeds.deliver_feeds(
        _read_feed_stream(spark, args),
        tables.FEED_RUNS.read_path(spark, args.runs),
        args.target,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a folder of tables and write the result to a new Parquet folder."""
    all_queries()[args.name](spark, args.source).write.parquet(args.target)


def _parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, matching the timestamps in the tables."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    now = datetime.now(UTC).replace(tzinfo=None)

    def add_job(
        name: str, handler: Callable, raw_format: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("source", help="where to read")
        subparser.add_argument("target", help="the folder to write under")
        if raw_format:
            subparser.add_argument(
                "--raw",
                action="store_true",
                help=f"the source is {raw_format}, not a Parquet table",
            )
        subparser.set_defaults(run=handler)
        return subparser

    reports_parser = add_job(
        "feed-reports", _build_feed_reports, raw_format=_CSV_FOLDER
    )
    reports_parser.add_argument(
        "--min-value",
        type=float,
        default=DEFAULT_RULE.min_value,
        help="kept in heavy feeds",
    )
    reports_parser.add_argument(
        "--run-ts",
        type=_parse_utc,
        default=now,
        help="dates the folder of the reports (default: now)",
    )
    reports_parser.add_argument(
        "--created-ts",
        type=_parse_utc,
        help="stamps their names (default: the run time)",
    )

    runs_parser = add_job("feed-runs", _process_feed_runs, raw_format=_CSV_FOLDER)
    runs_parser.add_argument(
        "--first",
        type=_parse_utc,
        help="the first run to carry out (default: the earliest)",
    )
    current_parser = add_job(
        "feed-current", _update_current_entries, raw_format=_CSV_FOLDER
    )
    history_parser = add_job("row-history", _update_row_history)
    for subparser in (runs_parser, current_parser, history_parser):
        subparser.add_argument(
            "--last",
            type=_parse_utc,
            default=now,
            help="the last run to carry out (default: now)",
        )
    for subparser in (runs_parser, current_parser):
        subparser.add_argument(
            "--runs-per-increment",
            type=int,
            help="runs committed together (default: all)",
        )
    for subparser in (
        runs_parser,
        current_parser,
        history_parser,
        add_job("stream-reports", _stream_reports, raw_format=_CSV_FOLDER),
    ):
        subparser.add_argument(
            "--runs", required=True, help="the Parquet table of runs and their settings"
        )

    dispatch_parser = add_job("feed-dispatch", _dispatch_outbox)
    dispatch_parser.add_argument(
        "--sender",
        help="module:function that sends one message (default: spool folders)",
    )

    import_parser = add_job("import-reports", _import_reports)
    import_parser.add_argument(
        "--stores", required=True, help="the folder that holds the buckets of reports"
    )
    import_parser.add_argument(
        "--destination", required=True, help="the queue whose messages to follow"
    )

    load_parser = add_job("load-csv", _load_csv, raw_format=_CSV_FOLDER)
    load_parser.add_argument(
        "--types",
        type=json.loads,
        help='column types such as {"Age": "float"} (default: inferred)',
    )

    add_job("stream-intake", _stream_intake, raw_format=_CSV_FOLDER)
    add_job("inventory", _build_inventory)
    add_job("word-list", _write_word_list, raw_format="UTF-8 text")
    add_job("load-passengers", _load_passengers, raw_format=_CSV_FOLDER)
    add_job("predict-survival", _predict_survival)

    merge_parser = add_job("merge-words", _merge_word_counts)
    merge_parser.add_argument(
        "--complete-before",
        type=date.fromisoformat,
        default=now.date(),
        help="no earlier line is still to come",
    )

    cohort_parser = add_job(
        "cohort-report", _build_cohort_report, raw_format=_CSV_FOLDER
    )
    cohort_parser.add_argument(
        "--error-bars",
        action="store_true",
        help="add a bootstrap interval to each mean",
    )

    density_parser = add_job(
        "density", _estimate_density, raw_format="CSV with a header"
    )
    density_parser.add_argument("--column", required=True)
    density_parser.add_argument(
        "--points", type=int, default=100, help="the size of the grid"
    )
    density_parser.add_argument(
        "--pad", type=float, default=2.0, help="how far the grid overhangs the values"
    )
    for subparser in (
        density_parser,
        add_job("profile", _profile_table, raw_format="CSV with a header"),
    ):
        subparser.add_argument(
            "--schema",
            help="columns and types of the CSV, such as 'age double' (default: inferred)",
        )
        subparser.add_argument(
            "--split-files", action="store_true", help="no CSV field holds a line break"
        )

    add_job("stream", _run_stream).add_argument(
        "--keep", required=True, choices=STREAMS
    )
    add_job("query", _run_query).add_argument(
        "--name", required=True, choices=all_queries(), metavar="NAME"
    )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(build_session(f"tallyhouse {args.command}"), args)
