"""Skew-aware per-group operations and joins.

A window sends a whole group to one task. That is the cheapest plan for regular groups but does not scale to hot
groups. `apply_per_group` measures group sizes first and runs one transform with two strategies: window functions
for regular groups, and distributed operations for hot groups. Both return the same rows, so when hot groups
dominate and there are few other groups, all use the distributed strategy. The same statistics set the partition
count for regular groups, so a larger table produces more tasks rather than larger ones.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.session import checkpoint, materialize

HOT_ROWS_SETTING = "spark.tallyhouse.hotGroupRows"
TASK_ROWS_SETTING = "spark.tallyhouse.taskRows"
BROADCAST_BYTES_SETTING = "spark.tallyhouse.broadcastBytes"
DEFAULT_HOT_ROWS = 100_000
DEFAULT_TASK_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Bounds the size of per-hot-group broadcasts. Any group beyond this limit holds under 1/10,000 of the rows.
MAX_HOT_GROUPS = 10_000
_MOSTLY_HOT = 0.75
_PREFERRED_FILL = 0.25
_TOP_K_HEATS = 1024
_GROUP, _SLICE = "_group", "_slice"

Order = Sequence[ColumnOrName]


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is considered too large for a single task."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum average row count per task when repartitioning regular groups."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class _SkewStats(NamedTuple):
    """The hot-group predicate (if any), whether hot groups dominate, and the row count of regular groups."""

    is_hot: Column | None
    is_mostly_hot: bool
    n_ordinary_rows: int


def _compute_skew_stats(df: DataFrame, by: Sequence[str]) -> _SkewStats:
    """Measure skew in one scan of the key columns. Keys are hashed; a collision at worst marks a regular group hot."""
    key, size = F.xxhash64(*by), F.col("count")
    # The first result row has a null key and holds the table totals. Each hot group also gets its own row.
    total_key = F.array(F.lit(None).cast("long"))
    rollup_keys = F.when(
        size > get_hot_group_threshold(df.sparkSession),
        F.concat(total_key, F.array("key")),
    ).otherwise(total_key)
    counts = (
        df.groupBy(key.alias("key"))
        .count()
        .select(F.explode(rollup_keys).alias("key"), size)
        .groupBy("key")
        .agg(F.sum(size).alias("n_rows"), F.count("*").alias("n_groups"))
        .orderBy(F.isnotnull("key"), F.desc("n_rows"), "key")
        .take(1 + MAX_HOT_GROUPS)
    )
    n_rows, n_groups = (counts[0].n_rows, counts[0].n_groups) if counts else (0, 0)
    hot_sizes = {row.key: row.n_rows for row in counts[1:]}
    if not hot_sizes:
        return _SkewStats(None, False, n_rows)
    n_hot = sum(hot_sizes.values())
    return _SkewStats(
        key.isin(list(hot_sizes)),
        n_groups < MAX_HOT_GROUPS and n_hot >= _MOSTLY_HOT * n_rows,
        n_rows - n_hot,
    )


def find_hot_groups(df: DataFrame, by: Sequence[str]) -> Column | None:
    """Return a predicate that matches rows in hot groups, or None if there are none."""
    return _compute_skew_stats(df, by).is_hot


def _estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the shuffle partition count for `n_rows`, or None if the input is small enough to let Spark decide.

    Each sort and aggregate after the shuffle holds all of a partition's rows. Adaptive query execution (AQE) does not
    bound that row count: it never splits such a partition, and it coalesces partitions by their compressed size.
    """
    max_rows = get_rows_per_task(spark)
    cores = spark.sparkContext.defaultParallelism
    target_partitions = n_rows / (_PREFERRED_FILL * max_rows)
    if target_partitions <= 1:
        return None
    # Above this partition count, map tasks buffer their shuffle output, so fill partitions before exceeding it.
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        math.ceil(n_rows / max_rows),
        min(cores * math.ceil(target_partitions / cores), bypass_threshold),
    )


def _materialize_and_broadcast(small_df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of bounded size once on the driver and mark it for broadcast joins."""
    return F.broadcast(
        small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality on the join keys."""
    join_key = F.struct(*by)
    return (
        left.withColumn(_GROUP, join_key)
        .join(right.withColumn(_GROUP, join_key).drop(*by), _GROUP, how)
        .drop(_GROUP)
    )


class GroupOps(Protocol):
    """Per-group operations available to a transform. `order` must have no ties within a group."""

    def gather(self, df: DataFrame, order: Order = ()) -> DataFrame:
        """Repartition and sort by group where safe, so that subsequent steps share one shuffle and sort."""

    def sort_key(self, order: Sequence[str]) -> Column:
        """Return a single sort key equivalent to ordering by the given columns within a group."""

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""

    def with_position(self, df: DataFrame, order: Order) -> DataFrame:
        """Add `position`, the 1-based, 64-bit row number within the group."""

    def with_running_total(self, df: DataFrame, order: Order, amount: str) -> DataFrame:
        """Add `running_total`, the sum of `amount` up to and including the current row."""

    def top_k(
        self, df: DataFrame, order: Order, k: int, exempt: Column | None = None
    ) -> DataFrame:
        """Return each group's first k rows with their `position`. Exempt groups keep all rows, with a null position."""


class WindowGroupOps(GroupOps):
    """Window operations for groups that fit in one task. All share one shuffle, which `gather` sizes for `n_rows`."""

    def __init__(self, by: Sequence[str], n_rows: int = 0):
        self._by = by
        self._n_rows = n_rows
        self._window = Window.partitionBy(*by)

    def gather(self, df: DataFrame, order: Order = ()) -> DataFrame:
        n_partitions = _estimate_num_partitions(df.sparkSession, self._n_rows)
        partitioned_df = (
            df.repartition(n_partitions, *self._by)
            if n_partitions
            else df.repartition(*self._by)
        )
        return (
            partitioned_df.sortWithinPartitions(*self._by, *order)
            if order
            else partitioned_df
        )

    def sort_key(self, order: Sequence[str]) -> Column:
        # A numeric key allows hash aggregation, whereas a struct forces sort-based aggregation.
        return F.row_number().over(self._window.orderBy(*order))

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        return df.withColumns(
            {name: expr.over(self._window) for name, expr in aggregates.items()}
        )

    def with_position(self, df: DataFrame, order: Order) -> DataFrame:
        return df.withColumn(
            "position", F.row_number().over(self._window.orderBy(*order)).cast("long")
        )

    def with_running_total(self, df: DataFrame, order: Order, amount: str) -> DataFrame:
        running_window = self._window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn("running_total", F.sum(amount).over(running_window))

    def top_k(
        self, df: DataFrame, order: Order, k: int, exempt: Column | None = None
    ) -> DataFrame:
        position = F.col("position")
        ranked_df = df.withColumn(
            "position", F.row_number().over(self._window.orderBy(*order))
        )
        if exempt is None:
            return ranked_df.filter(position <= k)
        return ranked_df.filter(exempt | (position <= k)).withColumn(
            "position", F.when(~exempt, position)
        )


class DistributedGroupOps(GroupOps):
    """Operations for up to MAX_HOT_GROUPS groups of any size. Rows stay distributed; only subtotals are collected."""

    def __init__(self, by: Sequence[str]):
        self._by = by

    def gather(self, df: DataFrame, order: Order = ()) -> DataFrame:
        return df

    def sort_key(self, order: Sequence[str]) -> Column:
        return F.struct(*order)

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        summary = df.groupBy(*self._by).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        if self._by:
            return join_null_safe(df, _materialize_and_broadcast(summary), self._by)
        (summary_row,) = summary.collect()
        return df.withColumns(
            {
                f.name: F.lit(summary_row[f.name]).cast(f.dataType)
                for f in summary.schema
            }
        )

    def with_position(self, df: DataFrame, order: Order) -> DataFrame:
        sorted_df = self._slices(df, order).sortWithinPartitions(*self._by, *order)
        numbered_df = checkpoint(
            sorted_df.withColumn("position", F.monotonically_increasing_id())
        )
        return self._shift(
            numbered_df, "position", size=F.count("*"), start=F.min("position") - 1
        )

    def with_running_total(self, df: DataFrame, order: Order, amount: str) -> DataFrame:
        partial_df = WindowGroupOps([*self._by, _SLICE]).with_running_total(
            self._slices(df, order), order, amount
        )
        return self._shift(
            checkpoint(partial_df), "running_total", size=F.sum(amount), start=F.lit(0)
        )

    def top_k(
        self, df: DataFrame, order: Order, k: int, exempt: Column | None = None
    ) -> DataFrame:
        if exempt is not None:
            top_k_df = self.top_k(df.filter(~exempt), order, k)
            return top_k_df.unionByName(df.filter(exempt), allowMissingColumns=True)
        salted_df = df.withColumn(_SLICE, F.spark_partition_id() % _TOP_K_HEATS)
        candidates_df = (
            WindowGroupOps([*self._by, _SLICE])
            .top_k(salted_df, order, k)
            .drop(_SLICE, "position")
        )
        return WindowGroupOps(self._by).top_k(candidates_df, order, k)

    def _slices(self, df: DataFrame, order: Order) -> DataFrame:
        """Range-partition by group and `order`. The boundaries are sampled, so checkpoint before reusing the result."""
        partitioned_df = df.repartitionByRange(*self._by, *order)
        return partitioned_df.withColumns(
            {_GROUP: F.struct(F.lit(0), *self._by), _SLICE: F.spark_partition_id()}
        )

    @staticmethod
    def _shift(
        partitioned_df: DataFrame, counter_col: str, size: Column, start: Column
    ) -> DataFrame:
        """Offset a per-partition counter that begins after `start` so it continues across the group's partitions."""
        preceding_window = (
            Window.partitionBy(_GROUP)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset = F.coalesce(F.sum(size).over(preceding_window), F.lit(0)) - start
        # At most one row per hot group plus one per partition.
        offsets_df = _materialize_and_broadcast(
            partitioned_df.groupBy(_GROUP, _SLICE).agg(offset.alias("_shift"))
        )
        return (
            partitioned_df.join(offsets_df, [_GROUP, _SLICE])
            .withColumn(counter_col, F.col(counter_col) + F.col("_shift"))
            .drop(_GROUP, _SLICE, "_shift")
        )


def apply_per_group(
    df: DataFrame,
    by: Sequence[str],
    transform: Callable[[DataFrame, GroupOps], DataFrame],
    store_hot: bool = False,
) -> DataFrame:
    """Apply `transform(subset_df, ops)` to regular and hot groups. Without keys, the table is one hot group.

    Set `store_hot` if the transform makes several passes over hot groups. Their rows are then materialized once, so
    the input is scanned at most three times.
    """
    if not by:
        return transform(df, DistributedGroupOps(by))
    is_hot, is_mostly_hot, n_regular_rows = _compute_skew_stats(df, by)
    if is_hot is None:
        return transform(df, WindowGroupOps(by, n_regular_rows))
    # When hot groups dominate, process the few regular groups with them to avoid another table scan.
    hot_df = df if is_mostly_hot else df.filter(is_hot)
    regular_result = (
        None
        if is_mostly_hot
        else transform(df.filter(~is_hot), WindowGroupOps(by, n_regular_rows))
    )
    hot_result = transform(
        materialize(hot_df, "hot-groups") if store_hot else hot_df,
        DistributedGroupOps(by),
    )
    return (
        hot_result if regular_result is None else regular_result.unionByName(hot_result)
    )


def split_hot_groups(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups, shuffled into partitions of bounded size, and hot groups (None if absent)."""
    is_hot, _, n_regular_rows = _compute_skew_stats(df, by)
    ops = WindowGroupOps(by, n_regular_rows)
    return (
        (ops.gather(df), None)
        if is_hot is None
        else (ops.gather(df.filter(~is_hot)), df.filter(is_hot))
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the per-row size in bytes of a scalar, a string, an array of fixed-width items or a struct of those."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(8),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 8
    if isinstance(data_type, ArrayType):
        n_fields = (
            len(data_type.elementType)
            if isinstance(data_type.elementType, StructType)
            else 0
        )
        return (
            F.coalesce(F.array_size(value), F.lit(0)).cast("long") * 8 * (1 + n_fields)
            + 8
        )
    return F.lit(8)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    row_bytes = sum(
        (_estimate_size_bytes(df[field.name], field.dataType) for field in df.schema),
        F.lit(0),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if it is within the broadcast threshold.

    Otherwise hint a sort-merge join, where AQE splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one row per group to `df`, using null-safe equality on the join keys.

    The summary is checkpointed, then broadcast if it is small enough. Otherwise regular groups use a sort-merge
    join, while hot groups avoid a shuffle by broadcasting only their few summary rows.
    """
    summary = checkpoint(summary)
    if fits_broadcast(summary):
        return join_null_safe(df, F.broadcast(summary), by, how)
    is_hot = find_hot_groups(df, by)
    if is_hot is None:
        return join_null_safe(df, summary.hint("merge"), by, how)
    regular_result = join_null_safe(df.filter(~is_hot), summary.hint("merge"), by, how)
    return regular_result.unionByName(
        join_null_safe(df.filter(is_hot), F.broadcast(summary.filter(is_hot)), by, how)
    )
