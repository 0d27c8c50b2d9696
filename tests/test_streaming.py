"""Test that streaming output is unaffected by batch boundaries, restarts and replayed batches."""

import json
import os
import random
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.functions.cut_rule import TopRowsRule
from tallyhouse.plans.feeds.notifications import read_outbox
from tallyhouse.plans.feeds.runs import run_feed_job
from tallyhouse.sources import tables
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.storage import Location
from tallyhouse.streaming import feeds, sql, statistics, top_rows
from tallyhouse.streaming.runner import read_stream, replay_table
from tests.awkward import FIRST_RUN, HOUR, RUNS, build_feed_file_name
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_files_recursively,
    collect_rows,
    write_rows,
)


def keep_reports(files, root):
    return feeds.maintain_reports(
        files, files.sparkSession.createDataFrame(RUNS, tables.FEED_RUNS.schema), root
    )


JOURNALED_JOBS = {
    "words": (tables.BOOK_LINES, statistics.keep_word_counts, sql.STREAM_WORD_COUNTS),
    "cohorts": (
        tables.PASSENGERS,
        statistics.keep_cohort_means,
        sql.STREAM_COHORT_MEANS,
    ),
    "bandwidths": (
        tables.OBSERVATIONS,
        statistics.keep_monthly_bandwidths,
        sql.STREAM_MONTHLY_BANDWIDTH,
    ),
    "densities": (
        tables.OBSERVATIONS,
        statistics.keep_series_densities,
        sql.STREAM_SERIES_DENSITY,
    ),
    "top rows": (
        tables.FEED_ROWS,
        top_rows.keep_publishable_rows,
        sql.STREAM_ADAPTIVE_TOP_ROWS,
    ),
    "reports": (tables.FEED_FILES, keep_reports, sql.STREAM_FEED_REPORTS),
}


class FileStreamHarness:
    """Write files to a source directory and run a streaming job on them, one file per micro-batch.

    Each file's modification time is a month earlier than the previous file's, to simulate a backfill.
    """

    def __init__(self, spark, folder, table, keep):
        self.spark = spark
        self.table = table
        self.keep = keep
        self.source = folder / "inbox"
        self.root = folder / "job"
        self.files = 0

    def deliver(self, rows):
        self.files += 1
        path = self.source / f"{self.files}.parquet"
        write_rows(path, self.table, rows)
        os.utime(path, (FIRST_RUN.timestamp() - self.files * 30 * 86_400,) * 2)
        return self

    def run(self):
        return self.keep(
            read_stream(self.spark, self.table, str(self.source), files_per_batch=1),
            str(self.root),
        )

    def run_until_stopped(self, after_commit):
        """Inject a failure just before or after the next batch commit, before the checkpoint records it."""
        original_create_text = Location.create_text

        def inject_failure(marker, text):
            if after_commit:
                original_create_text(marker, text)
            raise InterruptedError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Location, "create_text", inject_failure)
            self.run()


@pytest.mark.parametrize("name", JOURNALED_JOBS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, awkward, awkward_dir, tmp_path, name
):
    table, run_job, reference_sql = JOURNALED_JOBS[name]
    rows = random.Random(5).sample(awkward[table], len(awkward[table]))
    harness = FileStreamHarness(spark, tmp_path, table, run_job)
    harness.deliver(rows[0::3]).run()
    harness.deliver(rows[1::3]).run_until_stopped(after_commit=False)
    harness.run_until_stopped(after_commit=True)
    assert_matches_sql(harness.deliver(rows[2::3]).run(), reference_sql, awkward_dir)

    snapshot = read_files_recursively(harness.root / "tables")
    harness.run()
    assert read_files_recursively(harness.root / "tables") == snapshot


def test_intake_ingests_each_file_exactly_once(spark, awkward, awkward_dir, tmp_path):
    uploads = awkward[tables.FEED_FILES]
    harness = FileStreamHarness(
        spark, tmp_path, tables.FEED_FILES, feeds.keep_intake_ledger
    )
    harness.deliver(uploads[:200]).run()
    # Simulate a failure after the batch is written but before it is committed to the checkpoint.
    for commit_file in (harness.root / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert_matches_sql(
        harness.deliver(uploads[200:]).run(), sql.STREAM_FEED_INTAKE, awkward_dir
    )

    snapshot = read_files_recursively(harness.root / "ledger")
    harness.run()
    assert read_files_recursively(harness.root / "ledger") == snapshot


def test_multi_batch_run_writes_one_report_and_late_file_gets_new_edition(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, tables.FEED_FILES, keep_reports)
    late_file = (1, build_feed_file_name("late"), FIRST_RUN + HOUR, "k,v\nc,3")
    harness.deliver(
        [late_file, (2, build_feed_file_name("pages"), FIRST_RUN, "k,v\na,1")]
    ).run_until_stopped(after_commit=True)
    reports_df = harness.deliver(
        [(3, build_feed_file_name("zones", start="20240115"), FIRST_RUN, "k,v\nb,2")]
    ).run()

    assert {row.report: row.edition for row in reports_df.collect()} == {
        "pages": 1,
        "zones": 1,
        "late": 2,
    }
    documents = [
        json.loads(text)
        for _, text in sorted(read_files_recursively(harness.root / "stores").items())
    ]
    assert [
        (document["start_date"], document["data"]["all"]) for document in documents
    ] == [
        ("20240101", {"late": {"c": 3}}),
        ("20240115", {"pages": {"a": 1}, "zones": {"b": 2}}),
    ]


def test_streaming_documents_and_messages_match_batch_job(
    spark, awkward, awkward_dir, tmp_path
):
    uploads = awkward[tables.FEED_FILES]
    runs_df = tables.FEED_RUNS.read(spark, awkward_dir)
    run_feed_job(
        tables.FEED_FILES.read(spark, awkward_dir), runs_df, str(tmp_path / "batch")
    )
    harness = FileStreamHarness(
        spark,
        tmp_path,
        tables.FEED_FILES,
        lambda files, root: feeds.deliver_feeds(files, runs_df, root),
    )
    harness.deliver(uploads[::2]).run_until_stopped(after_commit=True)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feeds, "completion_messages", Mock(side_effect=InterruptedError))
        harness.deliver(uploads[1::2]).run()
    assert not Journal(spark, harness.root / "tables").has("outbox")

    journal = harness.run()
    assert read_files_recursively(harness.root / "stores") == read_files_recursively(
        tmp_path / "batch" / "stores"
    )
    for table in ("outbox", "ledger", "reports"):
        assert_same_rows(
            collect_rows(journal.read(table)),
            collect_rows(Journal(spark, tmp_path / "batch/tables").read(table)),
        )


def test_report_key_change_after_notification_withdraws_old_key(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, tables.FEED_FILES, keep_reports)
    harness.deliver([(1, build_feed_file_name("pages"), FIRST_RUN, "k,v\na,1")]).run()
    harness.deliver(
        [(2, build_feed_file_name("zones", start="20240115"), FIRST_RUN, "k,v\nb,2")]
    ).run()
    (message,) = read_outbox(spark, str(harness.root / "tables"), "board").collect()
    document = json.loads(
        (harness.root / "stores" / "store_a" / message.report_key).read_text()
    )
    assert document["data"]["all"] == {"pages": {"a": 1}, "zones": {"b": 2}}
    (withdrawn,) = Journal(spark, harness.root / "tables").read("withdrawn").collect()
    assert withdrawn.report_key == message.report_key.replace("20240115", "20240101")


def test_drop_folder_handles_empty_backdated_and_reuploaded_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for report, text, day in [
        ("pages", "k,v\na,1", 40),
        ("blank", "", 1),
        ("pages", "k,v\na,2", 41),
    ]:
        (tmp_path / "in" / build_feed_file_name(report)).write_text(text)
        os.utime(tmp_path / "in" / build_feed_file_name(report), (day * 86_400,) * 2)
        if report == "pages":
            files = feeds.stream_drop_folder(spark, str(tmp_path / "in"), str(tmp_path))
            intake_df = feeds.keep_intake_ledger(files, str(tmp_path / "intake"))
            keep_reports(files, str(tmp_path / "job"))
    assert_same_rows(
        intake_df.select("report", "size_bytes").collect(),
        [("blank", 0), ("pages", 7), ("pages", 7)],
    )
    (document,) = read_files_recursively(tmp_path / "job" / "stores").values()
    assert json.loads(document)["data"]["all"] == {"blank": {}, "pages": {"a": 2}}


def test_top_rows_are_evicted_until_feed_switches_to_minimum_cutoff(spark, tmp_path):
    def make_rows(ids, value):
        return [
            (row_id, "acme", "all", "pages", FIRST_RUN.date(), "key", value, FIRST_RUN)
            for row_id in ids
        ]

    def run_batch(rows):
        return {
            row.row_id: row.cut_rule for row in harness.deliver(rows).run().collect()
        }

    harness = FileStreamHarness(
        spark, tmp_path, tables.FEED_ROWS, top_rows.keep_publishable_rows
    )
    assert run_batch(make_rows(range(1000, 2000), 1.0)) == dict.fromkeys(
        range(1000, 2000), "top"
    )
    assert run_batch(
        make_rows(range(998), 120.0) + make_rows([998], 150.0)
    ) == dict.fromkeys([*range(999), 1000], "top")
    assert run_batch(make_rows([2000, 2001], 101.0)) == {998: "minimum"}
    assert run_batch(make_rows([3000], 149.0) + make_rows([3001], 151.0)) == {
        998: "minimum",
        3001: "minimum",
    }


def test_single_file_table_is_replayed_in_multiple_batches(spark, sample_dir, tmp_path):
    statistics.keep_cohort_means(
        replay_table(spark, tables.PASSENGERS, sample_dir, "received_at"), str(tmp_path)
    )
    assert len(Journal(spark, tmp_path / "tables").done()) == 3


def test_switch_to_low_minimum_cutoff_restores_evicted_rows(
    spark, tmp_path, either_route
):
    rule, values_by_id = TopRowsRule(min_value=100, top_rows=3), {}
    harness = FileStreamHarness(
        spark,
        tmp_path,
        tables.FEED_ROWS,
        partial(top_rows.keep_publishable_rows, rule=rule),
    )
    for batch in ([100.0] * 25 + [99.0, 101.0], [102.0, 103.0, 104.0, 100.0, 5.0]):
        new_values = dict(enumerate(batch, len(values_by_id)))
        values_by_id |= new_values
        rows = [
            (i, "acme", "all", "pages", FIRST_RUN.date(), "key", value, FIRST_RUN)
            for i, value in new_values.items()
        ]
        retained_ids = sorted(
            row.row_id for row in harness.deliver(rows).run().collect()
        )
        assert retained_ids == (
            [0, 1, 26]
            if harness.files == 1
            else [i for i, value in values_by_id.items() if value >= 100]
        )
