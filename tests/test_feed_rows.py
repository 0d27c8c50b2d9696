"""Tests for feed row estimates and totals against exact results, and for the history of published rows."""

import random
import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    HOT_ROWS_SETTING,
    TASK_ROWS_SETTING,
    split_hot_groups,
)
from tallyhouse.plans.feed_rows.history import update_history
from tallyhouse.plans.feed_rows.sql import FEED_TOTALS_ROLLUP
from tallyhouse.plans.feed_rows.totals import (
    REPORT_KEY,
    approx_distinct_keys,
    approx_feed_value_quantiles,
    feed_totals_rollup,
    update_key_sketches,
)
from tallyhouse.sources.tables import FEED_ROWS, FEED_RUNS
from tests.awkward import FIRST_RUN, HOUR, RUNS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    session_settings,
    write_tables,
)


def assert_distinct_key_estimates(estimates, data_dir):
    rows = pd.read_parquet(FEED_ROWS.path(data_dir)).dropna(subset="entry_key")
    rows["month"] = [end_date.replace(day=1) for end_date in rows.end_date]
    assert len(estimates) == rows.groupby(["report", "month"]).ngroups
    for estimate in estimates:
        cumulative_rows = rows[
            (rows.report == estimate.report) & (rows.month <= estimate.month_start)
        ]
        month_rows = cumulative_rows[cumulative_rows.month == estimate.month_start]
        assert estimate.n_rows == len(month_rows)
        assert estimate.keys_in_month == pytest.approx(
            month_rows.entry_key.nunique(), rel=0.05, abs=3
        )
        assert estimate.keys_to_date == pytest.approx(
            cumulative_rows.entry_key.nunique(), rel=0.05, abs=3
        )


def test_distinct_keys(spark, data_dir):
    assert_distinct_key_estimates(
        approx_distinct_keys(spark, data_dir).collect(), data_dir
    )


def test_incremental_update_merges_with_stored_sketches(spark, sample_dir, tmp_path):
    df = FEED_ROWS.read(spark, sample_dir)
    month = F.month("end_date")
    update_key_sketches(df.where(month <= 6), str(tmp_path))
    assert_distinct_key_estimates(
        update_key_sketches(df.where(month >= 6), str(tmp_path)).collect(), sample_dir
    )


def test_quantiles(spark, data_dir):
    rows = pd.read_parquet(FEED_ROWS.path(data_dir))
    valid_rows = rows[
        rows.entry_key.notna() & np.isfinite(rows.entry_value) & (rows.entry_value > 0)
    ]
    samples = {
        key: np.sort(group.entry_value)
        for key, group in valid_rows.groupby(["advertiser", "report"])
    }
    estimates = approx_feed_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(samples)
    for estimate in estimates:
        values = samples[estimate.advertiser, estimate.report]
        assert (estimate.n, estimate.largest) == (len(values), values[-1])
        for quantile, value in (
            (0.5, estimate.p50),
            (0.9, estimate.p90),
            (0.99, estimate.p99),
        ):
            ranks = np.flatnonzero(values == value) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_estimates_stay_within_tolerance_at_high_cardinality(spark, tmp_path):
    values = np.random.default_rng(2).lognormal(size=300_000).tolist()
    feed_key = ("acme", "all", "pages", FIRST_RUN.date())
    rows = [
        (row_id, *feed_key, f"key{row_id}", value, FIRST_RUN)
        for row_id, value in enumerate(values)
    ]
    data_dir = write_tables(tmp_path, {FEED_ROWS: rows})
    test_quantiles(spark, data_dir)
    test_distinct_keys(spark, data_dir)


@pytest.mark.parametrize(
    "hot_rows",
    ["100000", "20", "0"],
    ids=["no key hot", "some keys hot", "all keys hot"],
)
def test_rollup_is_exact_with_nulls_and_duplicates(spark, tmp_path, hot_rows):
    column_choices = (
        ("acme", "bolt", "", None),
        ("all", "new", None),
        ("pages", "zones", None),
        (date(2024, 1, 31), date(2024, 2, 29), None),
        (*["/"] * 20, "", " ", "A", None, *"abcdefghijklmnopqrstuvwxyz"),
        (1.0, 2.5, 40.0, 7.0, 0.0, float("nan"), float("inf"), None),
    )
    rng = random.Random(4)
    rows = [
        (row_id, *map(rng.choice, column_choices), FIRST_RUN) for row_id in range(600)
    ]
    data_dir = write_tables(tmp_path, {FEED_ROWS: rows + rows[:100]})
    with session_settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        assert_matches_sql(
            feed_totals_rollup(spark, data_dir), FEED_TOTALS_ROLLUP, data_dir
        )


def test_rollup_sorts_once_with_enough_partitions_and_no_key_aggregation(
    spark, tmp_path, capsys
):
    rows = [
        (
            row_id,
            "acme",
            "all",
            "pages",
            FIRST_RUN.date(),
            f"key{row_id}",
            1.0,
            FIRST_RUN,
        )
        for row_id in range(3000)
    ]
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        feed_totals_rollup(spark, write_tables(tmp_path, {FEED_ROWS: rows})).explain()
    plan = capsys.readouterr().out
    assert not re.search("(Expand|Aggregate).*entry_key", plan)
    assert re.findall(r"Exchange .*entry_key#\d+, (\d+)\)", plan) == ["300"]
    assert plan.count("Sort [") == plan.count("Window [") == 1


def test_split_hot_groups_isolates_hot_key_rows(spark, crowded):
    skewed_key = F.when(F.col("id") % 5 == 0, "/").otherwise(F.col("id").cast("string"))
    df = spark.range(500).withColumns(
        {"report": F.lit("pages"), "entry_key": skewed_key}
    )
    regular_df, hot_df = split_hot_groups(df, REPORT_KEY)
    assert regular_df.count() == 400 and collect_rows(
        hot_df.groupBy("entry_key").count()
    ) == [("/", 100)]


def test_history_applies_per_run_minimum_regardless_of_batch_size(spark, tmp_path):
    run_times = [FIRST_RUN + i * HOUR for i in range(5)]
    runs = [
        (run_time, run_time, minimum, *RUNS[0][3:])
        for run_time, minimum in zip(run_times, (150, 150, 10, 100, 150))
    ]
    arrivals = [
        (100.0, run_times[0]),
        *[(200.0, run_times[1])] * 1001,
        (5.0, run_times[3]),
        (5.0, run_times[4]),
    ]
    rows = [
        (row_id, "acme", "all", "pages", FIRST_RUN.date(), "key", *arrival)
        for row_id, arrival in enumerate(arrivals)
    ]
    data_dir = write_tables(tmp_path, {FEED_ROWS: rows, FEED_RUNS: runs})
    tables = FEED_ROWS.read(spark, data_dir), FEED_RUNS.read(spark, data_dir)
    expected = [
        (0, run_times[0], run_times[1]),
        (0, run_times[3], run_times[4]),
        *((row_id, run_times[1], None) for row_id in range(1, 1002)),
    ]

    update_history(*tables, str(tmp_path / "stepwise"), last=run_times[0])
    for output_dir, batch_size in [("together", 5), ("stepwise", 3), ("stepwise", 1)]:
        history_df = update_history(
            *tables, str(tmp_path / output_dir), runs_per_increment=batch_size
        )
        assert_same_rows(
            collect_rows(history_df.select("row_id", "valid_from", "valid_to")),
            expected,
        )
