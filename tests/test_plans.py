"""Tests for physical plan properties that determine whether queries scale to large tables."""

import re
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import all_queries
from tallyhouse.operators.skew import HOT_ROWS_SETTING
from tallyhouse.plans.feed_rows.ranking import select_publishable_keys
from tallyhouse.plans.feeds.reports import QUERY_RUN_TIME, build_feeds, publish_reports
from tallyhouse.plans.feeds.schedule import Schedule
from tallyhouse.session import get_shared_folder
from tallyhouse.sources import tables
from tallyhouse.sources.tables import FEED_FILES, FEED_RUNS
from tests.support import session_settings

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("feed_name_manifest", 0),
        ("feed_rejected_files", 0),
        ("passenger_labels", 0),
        ("passenger_preview", 0),
        ("feed_superseded_files", 1),
        ("ranked_feed_rows", 1),
        ("adaptive_top_keys", 1),
        ("advertiser_top_keys", 1),
        ("series_density_peaks", 1),
        ("monthly_density_drift", 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, sample_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["feed_files_by_period", "feed_delivery_timeliness", "feed_pending_work"]
)
def test_metadata_queries_prune_content_column(spark, sample_dir, plan_of, name):
    assert "csv_text" not in plan_of(QUERIES[name](spark, sample_dir))


def test_build_feeds_uses_partial_group_limit_and_shuffles_and_parses_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        build_feeds(FEED_FILES.read(spark, sample_dir)).filter("status = 'counts'")
    )
    assert plan.count("Exchange") == 1 and re.search(
        r"WindowGroupLimit .* Partial", plan
    )
    assert plan.count("regexp_extract_all(coalesce(csv_text") == 1


def attach_scan_counter(df, column):
    """Return the DataFrame with a read counter on ``column`` and a function giving the number of scans so far."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    n_rows = df.count()

    @F.arrow_udf(df.schema[column].dataType)
    def count_reads(values: pa.Array) -> pa.Array:
        rows_read.add(len(values))
        return values

    return (
        df.withColumn(column, count_reads.asNondeterministic()(column)),
        lambda: rows_read.value / n_rows,
    )


def test_publish_reports_scans_file_content_once(spark, awkward_dir, tmp_path):
    files_df, get_scan_count = attach_scan_counter(
        FEED_FILES.read(spark, awkward_dir), "csv_text"
    )
    publish_reports(files_df, str(tmp_path), QUERY_RUN_TIME).collect()
    assert get_scan_count() == 1


@pytest.mark.parametrize("hot_rows", ["20", "1100"], ids=["mostly hot", "one hot feed"])
def test_hot_feed_cutoff_takes_at_most_three_scans(spark, awkward_dir, hot_rows):
    df, get_scan_count = attach_scan_counter(
        tables.FEED_ROWS.read(spark, awkward_dir), "advertiser"
    )
    with session_settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        select_publishable_keys(df).collect()
    assert 1 < get_scan_count() <= 3


def test_single_run_pushes_down_arrival_time_filters(spark, sample_dir, plan_of):
    schedule = Schedule(FEED_RUNS.read(spark, sample_dir))
    plan = plan_of(
        schedule.files_of(FEED_FILES.read(spark, sample_dir), schedule.times[5:6])
    )
    assert "GreaterThan(arrived_at" in plan and "LessThanOrEqual(arrived_at" in plan


@pytest.mark.parametrize(
    ("rows_per_group", "is_dealt_out"), [(10_000, True), (10, False)]
)
def test_table_is_repartitioned_only_if_row_groups_limit_parallelism(
    spark, tmp_path, plan_of, monkeypatch, rows_per_group, is_dealt_out
):
    monkeypatch.setattr(tables, "_MIN_TASK_BYTES", 1)
    pq.write_table(
        pa.table({"file_id": range(10_000)}),
        FEED_FILES.path(tmp_path),
        row_group_size=rows_per_group,
    )
    assert (
        "Exchange" in plan_of(FEED_FILES.read(spark, str(tmp_path), spread=True))
    ) == is_dealt_out


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = "hdfs:///scratch"
    assert get_shared_folder(cluster_session) == "hdfs:///scratch"
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
