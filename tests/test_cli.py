"""Tests that each job runs from the command line and writes its output to the expected location."""

import json
import os
from datetime import UTC

import pytest

from tallyhouse.catalog import all_queries
from tallyhouse.cli import main
from tallyhouse.sources.journal import Journal
from tests.awkward import FIRST_RUN, HOUR, build_feed_file_name
from tests.support import read_files_recursively, session_settings

# (job, input table, extra CLI arguments, expected output table)
TABLE_JOBS = [
    ("feed-current", "feed_files", "--runs {runs}", "current_feeds"),
    ("row-history", "feed_rows", "--runs {runs}", "history"),
    ("load-csv", "passenger_files", "", "values"),
    ("merge-words", "book_lines", "", "word_counts"),
    ("load-passengers", "passenger_files", "", "bad_cells"),
    ("cohort-report", "passenger_files", "--error-bars", "breakdowns"),
    ("predict-survival", "passengers", "", "predictions"),
    ("profile", "feed_rows", "", "profile"),
]


@pytest.mark.parametrize(("job", "source", "options", "table"), TABLE_JOBS)
def test_job_writes_expected_table(
    spark, awkward_dir, tmp_path, job, source, options, table
):
    options = options.format(runs=f"{awkward_dir}/feed_runs.parquet").split()
    main([job, f"{awkward_dir}/{source}.parquet", str(tmp_path), *options])
    assert not Journal(spark, tmp_path).read(table).isEmpty()


def write_upload(landing_dir, report, arrived_at):
    landing_dir.mkdir(exist_ok=True)
    path = landing_dir / build_feed_file_name(report)
    path.write_text("k,v\nhome,3\n")
    os.utime(path, (arrived_at.replace(tzinfo=UTC).timestamp(),) * 2)


@pytest.mark.parametrize("job", ["feed-runs", "stream-reports"])
def test_ingests_files_that_arrive_between_runs(spark, awkward_dir, tmp_path, job):
    command = [
        job,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        "--raw",
        "--runs",
        f"{awkward_dir}/feed_runs.parquet",
    ]
    for report, run_ts in [("early 100%", FIRST_RUN), ("late é", FIRST_RUN + HOUR)]:
        write_upload(tmp_path / "in", report, run_ts)
        with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
            main([*command, "--last", str(run_ts)] if job == "feed-runs" else command)
    documents = [
        json.loads(text)
        for _, text in sorted(
            read_files_recursively(tmp_path / "out" / "stores").items()
        )
    ]
    assert [document["data"]["all"] for document in documents] == [
        {"early 100%": {"home": 3}},
        {"late é": {"home": 3}},
    ]


def test_builds_reports_from_landing_directory(spark, tmp_path):
    write_upload(tmp_path / "in", "pages", FIRST_RUN)
    main(
        [
            "feed-reports",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            "--raw",
            "--run-ts",
            "2024-02-01T09:00+01:00",
        ]
    )
    assert list(read_files_recursively(tmp_path / "out" / "20240131")) == [
        "acme-analytics-mom-20240101-20240131_1706774400.json"
    ]


def test_dispatches_messages_and_imports_reports_after_feed_run(
    spark, awkward_dir, tmp_path
):
    run_options = [
        "--runs",
        f"{awkward_dir}/feed_runs.parquet",
        "--last",
        "2024-02-01 08:00",
    ]
    main(
        [
            "feed-runs",
            f"{awkward_dir}/feed_files.parquet",
            str(tmp_path / "job"),
            *run_options,
        ]
    )
    main(["feed-dispatch", str(tmp_path / "job" / "tables"), str(tmp_path / "sent")])
    n_reports = len(read_files_recursively(tmp_path / "job" / "stores"))
    assert (
        len(read_files_recursively(tmp_path / "sent" / "queues")) == 2 * n_reports > 0
    )
    import_options = [
        "--stores",
        str(tmp_path / "job" / "stores"),
        "--destination",
        "board",
    ]
    main(
        [
            "import-reports",
            str(tmp_path / "job" / "tables"),
            str(tmp_path / "board"),
            *import_options,
        ]
    )
    assert Journal(spark, tmp_path / "board").read("imported").count() == n_reports


def test_estimates_density_of_csv_column(spark, tmp_path):
    (tmp_path / "in.csv").write_text("size\n1\nNA\n3\n")
    options = ["--raw", "--column", "size", "--points", "5", "--pad", "1"]
    main(["density", str(tmp_path / "in.csv"), str(tmp_path / "out"), *options])
    assert sorted(
        row.x for row in Journal(spark, tmp_path / "out").read("curve").collect()
    ) == [0, 1, 2, 3, 4]


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["queries"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    main(["query", awkward_dir, str(tmp_path / "out"), "--name", "survival_by_port"])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
