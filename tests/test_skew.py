"""Tests that per-group operators return the same rows on the regular and hot-group (skew) code paths."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.cut_rule import TopRowsRule
from tallyhouse.operators import skew
from tallyhouse.operators.ranking import (
    apply_cutoff_and_deduplicate,
    exact_median,
    exact_percentiles,
    top_k_per_group,
    with_position,
)
from tallyhouse.operators.skew import find_hot_groups, join_summary, apply_per_group
from tests.support import assert_same_rows, collect_rows, session_settings

_rng = random.Random(3)
_SIZES = {"hot": 700, None: 300, "": 20, "pair": 2, "one": 1}
_KEYS = [key for key, size in _SIZES.items() for _ in range(size)]
ROWS = [
    (key, _rng.choice([1, 1, 1, _rng.randrange(500)]), row_id)
    for row_id, key in enumerate(_KEYS)
]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        _rng.sample(ROWS, len(ROWS)), "key string, value long, id long"
    )


def get_sorted_groups():
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (-row[1], row[2])):
        groups[row[0]].append(row)
    return groups


def order_by_value_desc():
    return [F.desc("value"), "id"]


def test_only_groups_above_threshold_are_hot(table, crowded):
    assert {
        row.key for row in table.filter(find_hot_groups(table, ["key"])).collect()
    } == {"hot", None}
    assert find_hot_groups(table, ["id"]) is None


def test_positions(table, either_route):
    expected = [
        (*row, position)
        for rows in get_sorted_groups().values()
        for position, row in enumerate(rows, 1)
    ]
    assert_same_rows(
        collect_rows(with_position(table, ["key"], order_by_value_desc())), expected
    )


def test_global_positions_are_returned_in_order(spark, table):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_rows(with_position(table, [], ["id"])) == [
            (*row, row[2] + 1) for row in ROWS
        ]


@pytest.mark.parametrize(
    ("hot_rows", "most_groups", "routes"),
    [
        (700, 100, [skew.WindowGroupOps]),
        (300, 100, [skew.WindowGroupOps, skew.DistributedGroupOps]),
        (20, 100, [skew.DistributedGroupOps]),
        (20, 4, [skew.WindowGroupOps, skew.DistributedGroupOps]),
    ],
)
def test_small_groups_use_distributed_ops_only_when_few(
    spark, table, monkeypatch, hot_rows, most_groups, routes
):
    used_ops_types = []

    def add_group_count(df, group_ops):
        used_ops_types.append(type(group_ops))
        return group_ops.with_totals(df, n=F.count("*"))

    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", most_groups)
    with session_settings(spark, {skew.HOT_ROWS_SETTING: str(hot_rows)}):
        assert_same_rows(
            collect_rows(apply_per_group(table, ["key"], add_group_count)),
            [(*row, _SIZES[row[0]]) for row in ROWS],
        )
    assert used_ops_types == routes


def test_positions_when_hot_groups_exceed_tracking_limit(table, crowded, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", 1)
    test_positions(table, None)


def test_top_k(table, either_route):
    expected = [
        (*row, position)
        for rows in get_sorted_groups().values()
        for position, row in enumerate(rows[:100], 1)
    ]
    assert_same_rows(
        collect_rows(top_k_per_group(table, ["key"], order_by_value_desc(), 100)),
        expected,
    )


def test_totals_and_running_totals(table, either_route):
    def add_totals(df, group_ops):
        return group_ops.with_running_total(
            group_ops.with_totals(df, n=F.count("*")), order_by_value_desc(), "value"
        )

    expected = [
        (*row, len(rows), running_total)
        for rows in get_sorted_groups().values()
        for row, running_total in zip(rows, accumulate(row[1] for row in rows))
    ]
    assert_same_rows(
        collect_rows(apply_per_group(table, ["key"], add_totals)), expected
    )


def test_exact_median_and_percentiles(table, either_route):
    samples = {
        key: sorted(row[1] for row in rows) for key, rows in get_sorted_groups().items()
    }
    expected_medians = [
        (key, float(statistics.median(values))) for key, values in samples.items()
    ]
    assert_same_rows(
        collect_rows(exact_median(table, ["key"], "value")), expected_medians
    )
    expected_percentiles = [
        (key, percent, values[max(-(-len(values) * percent // 100), 1) - 1])
        for key, values in samples.items()
        for percent in (0, 85, 100)
    ]
    assert_same_rows(
        collect_rows(exact_percentiles(table, ["key"], "value", (0, 85, 100))),
        expected_percentiles,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_summary_is_null_safe(spark, table, either_route, how):
    labels = {"hot": "a", None: "b", "pair": "c", "absent": "d"}
    summary_df = spark.createDataFrame(list(labels.items()), "key string, label string")
    expected = [
        (*row, labels.get(row[0])) for row in ROWS if how == "left" or row[0] in labels
    ]
    assert_same_rows(
        collect_rows(join_summary(table, summary_df, ["key"], how)), expected
    )


def test_hot_group_with_tied_values_is_ranked_across_partitions(spark):
    df = spark.range(240_000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    settings = {
        skew.HOT_ROWS_SETTING: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        ranked_df = with_position(
            df.withColumn("value", F.lit(1)), ["key"], order_by_value_desc()
        )
        hot_key_counts = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("key") == 0))
            .collect()
        )
    assert max(row[1] for row in hot_key_counts) < 80_000 / 4


@pytest.fixture
def small_tasks(spark):
    with session_settings(
        spark, {"spark.tallyhouse.taskRows": "2000", skew.HOT_ROWS_SETTING: "100"}
    ):
        yield


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("n_groups", [1000, 4000])
def test_cutoff_partition_size_stays_bounded_as_group_count_grows(
    spark, small_tasks, capsys, n_groups
):
    columns = "id", "id div 10 AS feed", "id % 10 % 8 AS key", "9 - id % 10 AS value"
    df = spark.range(10 * n_groups).selectExpr(*columns)
    deduplicated_df = apply_cutoff_and_deduplicate(
        df, ["feed"], "key", "value", "id", TopRowsRule(top_rows=9)
    )
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert get_max_partition_size(deduplicated_df) < 2000
    expected = [
        (feed, key, 9 - key if key else 1, key + 1)
        for feed in range(n_groups)
        for key in range(8)
    ]
    assert_same_rows(
        collect_rows(deduplicated_df.select("feed", "key", "value", "position")),
        expected,
    )


@pytest.mark.parametrize("group_rows", [10, 101], ids=["ordinary", "hot but untracked"])
def test_gather_bounds_partition_size_outside_tracked_hot_group(
    spark, small_tasks, monkeypatch, group_rows
):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", 1)
    df = spark.range(40_000).selectExpr(
        "id", f"if(id < 5000, -1, id div {group_rows}) AS key"
    )
    repartitioned_df = apply_per_group(
        df, ["key"], lambda subset_df, group_ops: group_ops.gather(subset_df)
    )
    assert get_max_partition_size(repartitioned_df.filter("key >= 0")) < 2000
    assert repartitioned_df.count() == 40_000


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(300_000, 200), (400_000, 200), (600_000, 300)]
)
def test_partitions_fill_to_row_limit_before_exceeding_shuffle_bypass_threshold(
    spark, small_tasks, n_rows, n_tasks
):
    assert (
        skew.WindowGroupOps(["id"], n_rows)
        .gather(spark.range(10))
        .rdd.getNumPartitions()
        == n_tasks
    )
