"""Test that files too large for one task produce the same reports as small files while keeping row size bounded."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HOT_ROWS_SETTING
from tallyhouse.plans.feeds import sql
from tallyhouse.plans.feeds.audits import reconcile_records, write_status_audit
from tallyhouse.plans.feeds.drop_folder import export_uploads, read_drop_folder
from tallyhouse.plans.feeds.entries import ENTRIES_PER_ROW
from tallyhouse.plans.feeds.reports import (
    QUERY_RUN_TIME,
    build_feeds,
    feed_report_documents,
    publish_reports,
)
from tallyhouse.plans.feeds.runs import (
    feed_scheduled_runs,
    run_feed_job,
    update_current_entries,
)
from tallyhouse.sources.csv_files import LARGE_FILE_SETTING, explode_cells
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import FEED_FILES, FEED_RUNS
from tests.awkward import FIRST_RUN, HOUR, RUNS, build_feed_file_name
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_files_recursively,
    collect_rows,
    session_settings,
    write_tables,
)
from tests.test_feed_reports import (
    assert_documents_match_reference,
    reference_documents,
    normalize_json,
)
from tests.test_streaming import FileStreamHarness, keep_reports


def build_heavy_feed(n_records):
    """Build a CSV feed whose records all pass the thresholds and rank in reverse input order."""
    return "k,v\n" + "".join(f"k{i},{300 + i}\n" for i in range(n_records))


def build_expected_heavy_entries(n_records):
    return [(f"k{i}", 300 + i) for i in reversed(range(n_records))]


def test_entries_and_documents_from_table_match_reference(
    spark, awkward_dir, tmp_path, long_files, either_route
):
    entries = publish_reports(
        FEED_FILES.read(spark, awkward_dir), str(tmp_path), QUERY_RUN_TIME
    )
    assert_matches_sql(entries, sql.FEED_REPORTS, awkward_dir)
    assert_documents_match_reference(tmp_path, awkward_dir)


def test_documents_count_chunked_feed_once(spark, awkward_dir, long_files):
    documents = feed_report_documents(spark, awkward_dir).collect()
    assert {
        row.report_name: normalize_json(row.document) for row in documents
    } == reference_documents(awkward_dir)
    assert all(
        row.n_feeds == sum(map(len, json.loads(row.document)["data"].values()))
        for row in documents
    )


def test_chunked_folder_read_matches_reference(
    spark, awkward_dir, tmp_path, long_files
):
    export_uploads(FEED_FILES.read(spark, awkward_dir), str(tmp_path / "in"))
    chunks = read_drop_folder(spark, str(tmp_path / "in"), escaped=True, in_pieces=True)
    publish_reports(chunks, str(tmp_path / "out"), QUERY_RUN_TIME)
    assert_documents_match_reference(tmp_path / "out", awkward_dir)
    rejected = [
        row.file_name
        for row in Journal(spark, tmp_path / "out" / "tables")
        .read("rejected")
        .collect()
    ]
    assert len(rejected) == len(set(rejected)) > 0


def test_chunked_files_update_current_entries_and_are_archived_from_drop_folder(
    spark, tmp_path, long_files
):
    upload_path = tmp_path / "in" / build_feed_file_name("pages")
    upload_path.parent.mkdir()
    upload_path.write_text(build_heavy_feed(1200))
    os.utime(upload_path, (86_400, 86_400))
    chunks = read_drop_folder(spark, str(upload_path.parent), in_pieces=True)
    runs = spark.createDataFrame(RUNS, FEED_RUNS.schema)
    current_entries = update_current_entries(
        chunks, runs, str(tmp_path / "current")
    ).orderBy("position")
    assert [
        (row.entry_key, row.value_number) for row in current_entries.collect()
    ] == build_expected_heavy_entries(1200)
    with pytest.raises(ValueError, match="whole"):
        run_feed_job(chunks, runs, str(tmp_path / "job"))
    (report,) = run_feed_job(
        chunks, runs, str(tmp_path / "job"), drop_folder=str(upload_path.parent)
    ).collect()
    assert (report.n_files, report.n_entries) == (1, 1200)
    (ledger_entry,) = (
        Journal(spark, tmp_path / "job" / "tables").read("ledger").collect()
    )
    assert (
        tmp_path / "job" / "tables" / "originals" / ledger_entry.archive_key
    ).read_bytes() == upload_path.read_bytes()
    assert ledger_entry.size_bytes == upload_path.stat().st_size


def test_cells_and_audits_match_for_whole_and_chunked_files(
    spark, awkward_dir, tmp_path, long_files
):
    export_uploads(FEED_FILES.read(spark, awkward_dir), str(tmp_path / "in"))
    whole_files, chunks = (
        read_drop_folder(spark, str(tmp_path / "in"), None, True, chunked)
        for chunked in (False, True)
    )
    assert chunks.count() > 10 * whole_files.count()
    audits = (
        lambda files: explode_cells(files, "file_id"),
        lambda files: write_status_audit(files, str(tmp_path / "audit")),
        reconcile_records,
    )
    for audit in audits:
        assert_same_rows(collect_rows(audit(chunks)), collect_rows(audit(whole_files)))


def test_applies_per_run_min_value(spark, awkward_dir, long_files):
    assert_matches_sql(
        feed_scheduled_runs(spark, awkward_dir), sql.FEED_SCHEDULED_RUNS, awkward_dir
    )


def test_large_file_is_ranked_across_partitions_into_bounded_rows(spark):
    files = spark.createDataFrame(
        [(1, build_feed_file_name("pages"), FIRST_RUN, build_heavy_feed(40_000))],
        FEED_FILES.schema,
    )
    thresholds = {LARGE_FILE_SETTING: "10000", HOT_ROWS_SETTING: "1000"}
    with session_settings(
        spark, {**thresholds, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = build_feeds(files).withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows}) > 4 and {row.n_entries for row in rows} == {
        ENTRIES_PER_ROW
    }
    sorted_rows = sorted(rows, key=lambda row: row.earlier_entries)
    assert [
        (key, int(cell)) for row in sorted_rows for key, cell in row.entries
    ] == build_expected_heavy_entries(40_000)


@pytest.mark.parametrize(
    "successor", [build_heavy_feed(700), "k,v\na,1"], ids=["shorter", "short"]
)
def test_replacing_large_feed_with_smaller_upload_leaves_no_stale_entries(
    spark, tmp_path, long_files, successor
):
    uploads = [
        (1, build_feed_file_name("pages"), FIRST_RUN, build_heavy_feed(1800)),
        (2, build_feed_file_name("zones"), FIRST_RUN, build_heavy_feed(1200)),
        (3, build_feed_file_name("pages"), FIRST_RUN + HOUR, successor),
    ]
    data_dir = write_tables(tmp_path / "in", {FEED_FILES: uploads, FEED_RUNS: RUNS[:2]})
    files = FEED_FILES.read(spark, data_dir)
    runs = FEED_RUNS.read(spark, data_dir)
    current_entries = update_current_entries(
        files, runs, str(tmp_path / "out"), runs_per_increment=1
    )
    assert_matches_sql(current_entries, sql.FEED_CURRENT_UPSERT, data_dir)


def test_later_micro_batch_replaces_only_updated_large_feed(
    spark, tmp_path, long_files
):
    harness = FileStreamHarness(spark, tmp_path, FEED_FILES, keep_reports)
    first_batch = [
        (1, build_feed_file_name("pages"), FIRST_RUN, build_heavy_feed(1800)),
        (2, build_feed_file_name("zones"), FIRST_RUN, build_heavy_feed(1200)),
    ]
    harness.deliver(first_batch).run()
    result_df = harness.deliver(
        [(3, build_feed_file_name("pages"), FIRST_RUN, "k,v\na,1")]
    ).run()

    assert {row.report: row.n_entries for row in result_df.collect()} == {
        "pages": 1,
        "zones": 1200,
    }
    (document,) = read_files_recursively(harness.root / "stores").values()
    feeds = json.loads(document)["data"]["all"]
    assert feeds["pages"] == {"a": 1} and list(
        feeds["zones"].items()
    ) == build_expected_heavy_entries(1200)


def test_multi_row_feed_is_written_completely_and_in_order(spark, tmp_path, long_files):
    files = spark.createDataFrame(
        [(1, build_feed_file_name("pages"), FIRST_RUN, build_heavy_feed(2600))],
        FEED_FILES.schema,
    )
    publish_reports(files, str(tmp_path), QUERY_RUN_TIME)
    (document,) = read_files_recursively(tmp_path / "20250131").values()
    assert list(
        json.loads(document)["data"]["all"]["pages"].items()
    ) == build_expected_heavy_entries(2600)
