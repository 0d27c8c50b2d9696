"""Percentile bootstrap confidence intervals for group means.

A resample is fully described by the number of draws of each distinct value, so groups are resampled from their
histograms and the cost scales with cardinality rather than row count. Each histogram is hash-partitioned into blocks
of bounded size. One seeded multinomial allocates a resample's n draws across the blocks and another allocates them
within each block, so resampling is exact at any scale even though blocks are processed in different tasks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import is_finite
from tallyhouse.operators.skew import GroupOps, apply_per_group
from tallyhouse.session import checkpoint

BLOCK_VALUES = 2048
_DRAWS = pa.struct({"drawn_sum": pa.float64(), "drawn": pa.int64()})


def count_draws_below(bound: int, n: int, seed: int, resamples: int) -> np.ndarray:
    """Count how many of each resample's n draws from indices 0 to n - 1 fall below `bound`.

    The index range is bisected repeatedly, and each split divides its draws with a binomial seeded by that range.
    Tasks that use different bounds therefore see the same underlying draws.
    """
    n_below = np.zeros(resamples, np.int64)
    n_in_range = np.full(resamples, n)
    low = 0
    high = n
    while low < bound < high:
        middle = (low + high) // 2
        n_lower_half = np.random.default_rng([seed, low, high]).binomial(
            n_in_range, (middle - low) / (high - low)
        )
        if bound < middle:
            n_in_range, high = n_lower_half, middle
        else:
            n_below = n_below + n_lower_half
            n_in_range = n_in_range - n_lower_half
            low = middle
    return n_below + n_in_range * (bound >= high)


def resample_block(
    histogram: pa.StructArray, end: int, n: int, seed: int, resamples: int
) -> pa.StructArray:
    """Return the sum and count of the values each resample draws from the block ending at offset `end` of n."""
    values, counts = (field.to_numpy() for field in histogram.flatten())
    block_size, seed = int(counts.sum()), seed % 2**64
    n_draws = count_draws_below(end, n, seed, resamples) - count_draws_below(
        end - block_size, n, seed, resamples
    )
    draws = np.random.default_rng([seed, end, end]).multinomial(
        n_draws, counts / block_size
    )
    return pa.StructArray.from_arrays(
        [draws @ values, draws.sum(axis=1)], fields=list(_DRAWS)
    )


def bootstrap_mean_interval(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    frequency: Column | int = 1,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return the exact `n` and `mean` of each group's finite values, with confidence bounds `ci_low` and `ci_high`.

    Each row represents `frequency` observations. The draws depend only on the seed, the group and its values, so
    the result is deterministic regardless of row order, partitioning and task retries.
    """

    @F.arrow_udf("array<struct<drawn_sum: double, drawn: bigint>>")
    def resample(
        histograms: pa.Array, ends: pa.Array, group_sizes: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        blocks = zip(
            histograms, ends.to_pylist(), group_sizes.to_pylist(), seeds.to_pylist()
        )
        draws = [
            resample_block(histogram.values, *block_args, resamples)
            for histogram, *block_args in blocks
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(draws) + 1) * resamples, pa.concat_arrays(draws)
        )

    def split_into_blocks(rows: DataFrame, group_ops: GroupOps) -> DataFrame:
        n_blocks = F.ceil(F.col("n_values") / BLOCK_VALUES)
        blocks = (
            group_ops.with_totals(
                rows, n_values=F.count("*"), group_size=F.sum("copies")
            )
            .groupBy(
                *by, "group_size", F.pmod(F.xxhash64("value"), n_blocks).alias("block")
            )
            .agg(
                F.sort_array(F.collect_list(F.struct("value", "copies"))).alias(
                    "histogram"
                ),
                F.sum("copies").alias("n"),
                F.sum(F.col("value") * F.col("copies")).alias("total"),
                F.min("value").alias("smallest"),
                F.max("value").alias("largest"),
            )
        )
        return group_ops.with_running_total(blocks, ["block"], "n")

    histograms = (
        df.filter(is_finite(value_col))
        .groupBy(*by, F.col(value_col).cast("double").alias("value"))
        .agg(F.sum(F.lit(frequency)).alias("copies"))
    )
    draws = resample(
        "histogram", "running_total", "group_size", F.xxhash64(F.lit(seed), *by)
    )
    resampled = (
        apply_per_group(checkpoint(histograms), by, split_into_blocks)
        .select(
            *by,
            "n",
            "total",
            "smallest",
            "largest",
            F.posexplode(draws).alias("resample", "draw")
        )
        .groupBy(*by, "resample")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
            F.try_divide(F.sum("draw.drawn_sum"), F.sum("draw.drawn")).alias(
                "resampled_mean"
            ),
        )
    )

    def compute_bound(quantile: float) -> Column:
        """Return a quantile of the resampled means, clamped as rounding error can push it outside the value range."""
        return F.least(
            F.greatest(F.percentile("resampled_mean", quantile), F.min("smallest")),
            F.max("largest"),
        )

    return resampled.groupBy(*by).agg(
        F.max("n").alias("n"),
        (F.max("total") / F.max("n")).alias("mean"),
        compute_bound((1 - level) / 2).alias("ci_low"),
        compute_bound((1 + level) / 2).alias("ci_high"),
    )
