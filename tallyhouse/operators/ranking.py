"""Row numbering, top-k, adaptive cutoffs and exact order statistics, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cut_rule import TopRowsRule
from tallyhouse.operators.skew import GroupOps, Order, WindowGroupOps, apply_per_group


def with_position(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Add `position`, the 1-based row number within each group. Without keys, the output is globally sorted by it."""
    return apply_per_group(
        df, by, lambda subset_df, ops: ops.with_position(ops.gather(subset_df), order)
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first k rows of each group, or all if there are fewer, with their `position`."""
    return apply_per_group(
        df, by, lambda subset_df, ops: ops.top_k(subset_df, order, k)
    )


def last_per_group(df: DataFrame, by: Sequence[str], precedence: Order) -> DataFrame:
    """Return the row of each group that ranks highest by the `precedence` columns.

    Spark keeps one row per group in each task before the shuffle, so hot groups need no special handling.
    """
    return (
        WindowGroupOps(by)
        .top_k(df, [F.desc(column) for column in precedence], 1)
        .drop("position")
    )


def apply_adaptive_cutoff(
    df: DataFrame, ops: GroupOps, value: str, order: Order, rule: TopRowsRule
) -> DataFrame:
    """Filter each group by `rule` and add `n_heavy`, its count of heavy values. For use within `apply_per_group`."""
    counted_df = ops.with_totals(df, n_heavy=F.count_if(rule.is_heavy_value(value)))
    is_heavy = rule.is_heavy_feed("n_heavy")
    return ops.top_k(
        counted_df.filter(~is_heavy | rule.reaches_minimum(value)),
        order,
        rule.top_rows,
        exempt=is_heavy,
    )


def apply_cutoff_and_deduplicate(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    value: str,
    tiebreak: str,
    rule: TopRowsRule,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply the cutoff rule to each group in descending value order, then deduplicate by key and number the rows.

    A key takes the `position` of its first retained row, and the `value` and `carry` columns of its last.
    """
    order = ["_negated", tiebreak]

    def filter_and_deduplicate(subset_df: DataFrame, ops: GroupOps) -> DataFrame:
        filtered_df = apply_adaptive_cutoff(
            ops.gather(subset_df, order), ops, value, order, rule
        )
        deduplicated_df = (
            filtered_df.withColumn("_place", ops.sort_key(order))
            .groupBy(*by, "n_heavy", key)
            .agg(
                F.min("_place").alias("_first_place"),
                F.min(value).alias(value),
                *(F.max_by(name, "_place").alias(name) for name in carry),
            )
        )
        return ops.with_position(deduplicated_df, ["_first_place"]).drop("_first_place")

    return apply_per_group(
        df.withColumn("_negated", -F.col(value)),
        by,
        filter_and_deduplicate,
        store_hot=True,
    )


def _compute_rank_ranges(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute the range of ranks that each distinct value occupies among its group's `n` non-null values."""

    def compute_cumulative_counts(subset_df: DataFrame, ops: GroupOps) -> DataFrame:
        counts = (
            ops.gather(subset_df).groupBy(*by, value).agg(F.count("*").alias("copies"))
        )
        return ops.with_totals(
            ops.with_running_total(counts, [value], "copies"), n=F.sum("copies")
        )

    return apply_per_group(
        df.select(*by, value).filter(F.col(value).isNotNull()),
        by,
        compute_cumulative_counts,
    )


def _contains_rank(rank: Column) -> Column:
    max_rank = F.col("running_total")
    return (rank > max_rank - F.col("copies")) & (rank <= max_rank)


def exact_median(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute the `median` of each group's non-null values, averaging the middle two if the count is even."""
    is_middle = _contains_rank(F.expr("(n + 1) div 2")) | _contains_rank(
        F.expr("n div 2 + 1")
    )
    return (
        _compute_rank_ranges(df, by, value)
        .filter(is_middle)
        .groupBy(*by)
        .agg(F.avg(value).alias("median"))
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles by the nearest-rank method, returning one row per group and `percent`."""
    return (
        _compute_rank_ranges(df, by, value)
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(_contains_rank(F.expr("greatest((n * percent + 99) div 100, 1)")))
        .select(*by, "percent", value)
    )
