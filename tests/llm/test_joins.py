import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.joins import join_lookup
from tests.llm.corpus import get_physical_plan, table
from tests.support import assert_same_rows, collect_rows, session_settings

KEYS = [
    *["hot"] * 300,
    *["hot and unlisted"] * 100,
    *[None] * 100,
    "rare",
    "rare",
    "unlisted",
]
ROWS = [*((key, row_id) for row_id, key in enumerate(KEYS)), ("hot", 0)]
LABELS = {"hot": "a", "rare": "b", "absent": "c"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_joins_each_matching_row_exactly_once(spark, either_route, how):
    left_df = table(spark, ROWS, "key string, id long")
    lookup_df = table(spark, LABELS.items(), "key string, label string")
    retained_rows = [row for row in ROWS if how == "left" or row[0] in LABELS]
    expected = (
        retained_rows
        if how == "left_semi"
        else [(*row, LABELS.get(row[0])) for row in retained_rows]
    )
    assert_same_rows(
        collect_rows(join_lookup(left_df, lookup_df, ["key"], how)), expected
    )


def test_skewed_join_key_is_spread_across_partitions(spark, crowded):
    left_df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(left_df, lookup_df, ["key"])
        assert "Broadcast" not in get_physical_plan(joined_df)
        hot_key_counts = dict(
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("key") == 0))
            .collect()
        )
    assert (
        sum(hot_key_counts.values()) == 10_000
        and max(hot_key_counts.values()) < 10_000 / 4
    )
