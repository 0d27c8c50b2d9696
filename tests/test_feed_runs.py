"""Test the outputs of the scheduled jobs and verify that interruptions and reruns do not change them."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.feeds import runs as runs_module
from tallyhouse.plans.feeds import sql
from tallyhouse.plans.feeds.archive import archive_uploads, feed_archive_ledger
from tallyhouse.plans.feeds.importing import import_reports
from tallyhouse.plans.feeds.notifications import (
    dispatch,
    feed_notification_dispatch,
    feed_notification_outbox,
    read_outbox,
    make_spool_sender,
    write_outbox,
)
from tallyhouse.plans.feeds.runs import run_feed_job, update_current_entries
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import FEED_FILES, FEED_RUNS
from tests.awkward import FIRST_RUN, HOUR, RUNS, build_feed_file_name
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_files_recursively,
    collect_rows,
    run_sql,
    session_settings,
    write_tables,
)


@pytest.fixture
def files(spark, awkward_dir):
    return FEED_FILES.read(spark, awkward_dir)


@pytest.fixture
def runs(spark, awkward_dir):
    return FEED_RUNS.read(spark, awkward_dir)


def test_resumed_job_matches_uninterrupted_job(
    spark, files, runs, awkward_dir, tmp_path
):
    baseline_dir = tmp_path / "whole"
    resumed_dir = tmp_path / "broken"
    run_feed_job(files, runs, str(baseline_dir))

    def simulate_interruption(*_):
        raise InterruptedError

    second_run = FIRST_RUN + HOUR
    run_feed_job(files, runs, str(resumed_dir), first=second_run, last=second_run)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(runs_module, "store_outbox", simulate_interruption)
        run_feed_job(files, runs, str(resumed_dir))
    assert {
        row.run_ts
        for row in Journal(spark, resumed_dir / "tables").read("outbox").collect()
    } == {second_run}

    reports = run_feed_job(files, runs, str(resumed_dir), runs_per_increment=3)
    assert_matches_sql(reports, sql.FEED_SCHEDULED_RUNS, awkward_dir)
    assert read_files_recursively(resumed_dir / "stores") == read_files_recursively(
        baseline_dir / "stores"
    )
    for root in (baseline_dir, resumed_dir):
        journal = Journal(spark, root / "tables")
        assert_matches_sql(
            journal.read("outbox"), sql.FEED_NOTIFICATION_OUTBOX, awkward_dir
        )
        consumed_sql = f"FROM ({sql.FEED_ARCHIVE_LEDGER}) WHERE run_ts IS NOT NULL"
        assert_matches_sql(journal.read("ledger"), consumed_sql, awkward_dir)

    before = read_files_recursively(resumed_dir)
    run_feed_job(files, runs, str(resumed_dir))
    assert read_files_recursively(resumed_dir) == before


def test_late_file_produces_partial_report_referenced_by_notification(
    spark, runs, tmp_path
):
    uploads = [
        (1, build_feed_file_name("early"), FIRST_RUN, "k,v\na,1"),
        (2, build_feed_file_name("late"), FIRST_RUN + HOUR, "k,v\nb,2"),
    ]
    run_feed_job(spark.createDataFrame(uploads, FEED_FILES.schema), runs, str(tmp_path))
    feeds_by_run = {}
    for message in read_outbox(spark, str(tmp_path / "tables"), "board").collect():
        location = json.loads(message.payload)["result"]["report_data_location"]
        document_path = tmp_path / "stores" / location["bucket"] / location["key"]
        feeds_by_run[message.run_ts] = json.loads(document_path.read_text())["data"][
            "all"
        ]
    assert feeds_by_run == {
        FIRST_RUN: {"early": {"a": 1}},
        FIRST_RUN + HOUR: {"late": {"b": 2}},
    }


def test_late_discovered_file_is_processed_exactly_once_by_next_run(
    spark, runs, tmp_path
):
    uploads = [
        (1, build_feed_file_name("seen"), FIRST_RUN, "k,v\na,1"),
        (2, build_feed_file_name("hidden"), FIRST_RUN - HOUR, "k,v\nb,2"),
    ]
    initial_files, all_files = (
        spark.createDataFrame(rows, FEED_FILES.schema)
        for rows in (uploads[:1], uploads)
    )
    for files, last_run_ts in [
        (initial_files, FIRST_RUN),
        (all_files, FIRST_RUN + HOUR),
        (all_files, None),
    ]:
        reports = run_feed_job(files, runs, str(tmp_path), last=last_run_ts)
        current_entries = update_current_entries(
            files, runs, str(tmp_path / "current"), last_run_ts
        )
    run_ts_by_file_id = {1: FIRST_RUN, 2: FIRST_RUN + HOUR}
    journal = Journal(spark, tmp_path / "tables")
    assert_same_rows(
        reports.select("run_ts", "n_entries").collect(),
        [(run_ts, 1) for run_ts in run_ts_by_file_id.values()],
    )
    assert_same_rows(
        journal.read("outbox").groupBy("run_ts").count().collect(),
        zip(run_ts_by_file_id.values(), (2, 4)),
    )
    for df in (
        current_entries,
        journal.read("archive"),
        journal.read("ledger").filter("outcome = 'archived'"),
    ):
        assert_same_rows(
            df.select("file_id", "run_ts").collect(), run_ts_by_file_id.items()
        )

    first_run = runs.orderBy("run_ts").limit(1)
    steps = [(initial_files, first_run), (all_files, first_run), (all_files, runs)]
    ledgers = [
        archive_uploads(*step, str(tmp_path / "archive")).select("file_id", "outcome")
        for step in steps
    ]
    assert [dict(ledger.collect()).get(2) for ledger in ledgers] == [
        None,
        "waiting",
        "archived",
    ]


def test_job_handles_schedule_of_twenty_thousand_runs(spark, tmp_path):
    run_times = [FIRST_RUN + i * HOUR for i in range(20_000)]
    uploads = [
        (i, build_feed_file_name("pages"), run_times[i] - HOUR / 2, "k,v\na,1")
        for i in (0, 16_384, 19_999)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            FEED_FILES: uploads,
            FEED_RUNS: [(run_ts, run_ts, *RUNS[0][2:]) for run_ts in run_times],
        },
    )
    files = FEED_FILES.read(spark, data_dir)
    runs = FEED_RUNS.read(spark, data_dir)
    run_feed_job(files, runs, str(tmp_path / "job"), last=run_times[-2])
    reports = run_feed_job(files, runs, str(tmp_path / "job"))
    assert sorted(report.run_ts for report in reports.collect()) == [
        run_times[i] for i, *_ in uploads
    ]


def test_import_is_idempotent_and_retries_failed_reports(spark, runs, tmp_path):
    advertisers = ("100%cotton", "cut", "gone")
    text = "k,v\na,1\nb,2.5"
    uploads = [
        (n, build_feed_file_name("pages", advertiser=a), FIRST_RUN + HOUR, text)
        for n, a in enumerate(advertisers)
    ]
    run_feed_job(spark.createDataFrame(uploads, FEED_FILES.schema), runs, str(tmp_path))
    _, truncated_path, missing_path = sorted((tmp_path / "stores").rglob("*.json"))
    originals = {path: path.read_bytes() for path in (truncated_path, missing_path)}

    def run_import():
        entries = import_reports(
            spark,
            f"{tmp_path}/tables",
            f"{tmp_path}/stores",
            "board",
            f"{tmp_path}/board",
        )
        failed_advertisers = {
            row.advertiser
            for row in Journal(spark, tmp_path / "board").read("failed").collect()
        }
        return (
            sorted(
                entries.select(
                    "advertiser", "position", "entry_key", "value_integer"
                ).collect()
            ),
            failed_advertisers,
        )

    expected = [
        (advertiser, *entry)
        for advertiser in advertisers
        for entry in [(1, "b", None), (2, "a", 1)]
    ]
    # Simulate one truncated report and one missing report.
    truncated_path.write_bytes(originals[truncated_path][:-2])
    missing_path.unlink()
    assert run_import() == (expected[:2], {"cut", "gone"})
    for path, content in originals.items():
        path.write_bytes(content)
    assert run_import() == run_import() == (expected, set())


def test_later_run_overwrites_document_with_same_key(spark, tmp_path):
    runs = spark.createDataFrame(
        [RUNS[0], (FIRST_RUN + HOUR, *RUNS[0][1:])], FEED_RUNS.schema
    )
    uploads = [
        (n, build_feed_file_name("pages"), FIRST_RUN + n * HOUR, f"k,v\nrun {n},1")
        for n in (1, 0)
    ]
    run_feed_job(spark.createDataFrame(uploads, FEED_FILES.schema), runs, str(tmp_path))
    (document,) = read_files_recursively(tmp_path / "stores").values()
    assert json.loads(document)["data"] == {"all": {"pages": {"run 1": 1}}}


def test_runs_without_eligible_files_write_no_report_or_message(spark, runs, tmp_path):
    files = spark.createDataFrame([(1, "notes.txt", FIRST_RUN, "")], FEED_FILES.schema)
    assert run_feed_job(files, runs, str(tmp_path)).isEmpty()
    assert not (tmp_path / "stores").exists()
    assert not Journal(spark, tmp_path / "tables").has("outbox")


def test_archive_stores_each_consumed_file_once_and_unchanged(
    spark, files, runs, awkward_dir, tmp_path
):
    archive_uploads(files, runs.filter(F.month("run_ts") == 2), str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            archive_uploads(files, runs, str(tmp_path)),
            sql.FEED_ARCHIVE_LEDGER,
            awkward_dir,
        )
    journal = Journal(spark, tmp_path)
    archived_sql = f"""
        SELECT file_id, run_ts, csv_text FROM ({sql.FEED_ARCHIVE_LEDGER}) JOIN feed_files USING (file_id)
        WHERE outcome = 'archived'
    """
    assert_matches_sql(
        journal.read("archive").select("file_id", "run_ts", "csv_text"),
        archived_sql,
        awkward_dir,
    )
    assert {
        row.run_ts
        for row in journal.read("archive", part="2024-02-01T080000").collect()
    } == {FIRST_RUN}


def test_current_entries_are_independent_of_run_batching(
    files, runs, awkward_dir, tmp_path
):
    update_current_entries(files, runs, str(tmp_path), last=FIRST_RUN + HOUR)
    current_entries = update_current_entries(
        files, runs, str(tmp_path), runs_per_increment=1
    )
    assert_matches_sql(current_entries, sql.FEED_CURRENT_UPSERT, awkward_dir)
    before = read_files_recursively(tmp_path)
    update_current_entries(files, runs, str(tmp_path))
    assert read_files_recursively(tmp_path) == before


def test_read_outbox_filters_by_destination_without_duplicates(
    spark, files, runs, awkward_dir, tmp_path
):
    for _ in range(2):
        write_outbox(files, runs, str(tmp_path))
    for destination in ("board", " audit", ""):
        expected_sql = (
            f"FROM ({sql.FEED_NOTIFICATION_OUTBOX}) WHERE destination = '{destination}'"
        )
        assert_matches_sql(
            read_outbox(spark, str(tmp_path), destination), expected_sql, awkward_dir
        )


def test_dispatch_records_failures_and_retries_only_failed_messages(
    spark, awkward_dir, tmp_path
):
    outbox = feed_notification_outbox(spark, awkward_dir).filter(
        "destination IN ('board', 'audit')"
    )
    payloads = dict(
        outbox.groupBy("destination")
        .agg(F.sort_array(F.collect_list("payload")))
        .collect()
    )
    send_to_spool = make_spool_sender(spark, str(tmp_path / "first"))

    def send_with_audit_outage(destination, delivery_id, payload):
        if destination == "audit":
            raise ConnectionError("no answer")
        send_to_spool(destination, delivery_id, payload)

    def read_spooled_payloads(spool_name):
        return sorted(
            content.decode()
            for content in read_files_recursively(tmp_path / spool_name).values()
        )

    receipts = dispatch(
        outbox, send_with_audit_outage, str(tmp_path / "tables")
    ).collect()
    outcomes = {
        (receipt.destination, receipt.sent, receipt.error) for receipt in receipts
    }
    assert outcomes == {
        ("board", True, None),
        ("audit", False, "ConnectionError: no answer"),
    }
    assert read_spooled_payloads("first") == payloads["board"]

    retry_receipts = dispatch(
        outbox,
        make_spool_sender(spark, str(tmp_path / "second")),
        str(tmp_path / "tables"),
    ).collect()
    assert len(retry_receipts) == len(receipts) and all(
        receipt.sent for receipt in retry_receipts
    )
    assert read_spooled_payloads("second") == payloads["audit"]


def test_dispatch_returns_one_receipt_per_message(spark, data_dir):
    columns = [
        "run_ts",
        "advertiser",
        "end_date",
        "destination_no",
        "destination",
        "report_key",
    ]
    is_valid = r"regexp_full_match(destination, '\S+')"
    _, expected = run_sql(
        f"SELECT {', '.join(columns)}, {is_valid} FROM ({sql.FEED_NOTIFICATION_OUTBOX})",
        data_dir,
    )
    assert_same_rows(
        collect_rows(
            feed_notification_dispatch(spark, data_dir).select(*columns, "sent")
        ),
        expected,
    )


def test_names_and_keys_ignore_session_time_zone(spark, tmp_path):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    data_dir = write_tables(
        tmp_path,
        {
            FEED_FILES: [(1, build_feed_file_name("pages"), dst_gap_ts, None)],
            FEED_RUNS: [(dst_gap_ts, dst_gap_ts, *RUNS[0][2:])],
        },
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_sql(
            feed_notification_outbox(spark, data_dir),
            sql.FEED_NOTIFICATION_OUTBOX,
            data_dir,
        )
        assert_matches_sql(
            feed_archive_ledger(spark, data_dir), sql.FEED_ARCHIVE_LEDGER, data_dir
        )
