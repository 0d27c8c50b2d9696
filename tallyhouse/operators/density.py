"""Gaussian kernel density estimation on evenly spaced grids. Non-finite values are ignored throughout."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import (
    ZERO_TOLERANCE,
    SQRT_TWO_PI,
    grid_index,
    grid_point,
    is_finite,
    normal_pdf,
    scott_bandwidth,
    silverman_bandwidth,
)
from tallyhouse.operators.kernel_cells import (
    CELL_WIDTH,
    EXACT,
    Accuracy,
    BandwidthRule,
    compute_bandwidth,
    cell_moments,
    finite_sample,
    evaluate_polynomial,
    sample_aggregates,
    with_cell,
)
from tallyhouse.operators.skew import GroupOps, apply_per_group


@dataclass(frozen=True)
class Smoothing:
    """A bandwidth rule and a grid that extends beyond the sample range by `pad` units plus `cut` bandwidths."""

    rule: BandwidthRule = silverman_bandwidth
    points: int = 100
    pad: float = 2.0
    cut: float = 0.0

    def __post_init__(self):
        if self.points < 2:
            raise ValueError("A grid needs at least two points.")

    def extent(self) -> dict[str, Column]:
        """Return the `bandwidth`, `grid_low` and `grid_high` expressions for a row of `sample_aggregates`."""
        bandwidth = compute_bandwidth(self.rule)
        margin = (
            F.coalesce(bandwidth, F.lit(0.0)) * self.cut + self.pad
            if self.cut
            else F.lit(self.pad)
        )
        return {
            "bandwidth": bandwidth,
            "grid_low": F.col("smallest") - margin,
            "grid_high": F.col("largest") + margin,
        }

    def x_at(self, i: Column | str) -> Column:
        return grid_point("grid_low", "grid_high", self.points, i)

    def index_of(self, x: Column | str) -> Column:
        return grid_index("grid_low", "grid_high", self.points, x)

    def indices_around(self, x: Column, radius: Column) -> Column:
        """Return an array that includes the index of every grid point within `radius` of `x`."""
        last_index = F.least(self.index_of(x + radius) + 1, F.lit(self.points - 1))
        return F.sequence(self.index_of(x - radius), last_index)


SILVERMAN = Smoothing()
SCOTT = Smoothing(scott_bandwidth, pad=0.0, cut=3.0)


def _with_extent(
    rows: DataFrame, group_ops: GroupOps, value_col: str, smoothing: Smoothing
) -> DataFrame:
    return group_ops.with_totals(rows, **sample_aggregates(value_col)).withColumns(
        smoothing.extent()
    )


def kernel_density(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    smoothing: Smoothing = SILVERMAN,
    within: Sequence[str] = (),
    accuracy: Accuracy = EXACT,
) -> DataFrame:
    """Estimate a density curve per group: `i`, `x`, `n`, `bandwidth`, `kernel_sum` and `density` (`kernel_sum` / n).

    Each `by` group has its own grid and bandwidth. The `within` columns split a group into several curves that
    share both. A group with fewer than two distinct values keeps its grid, with null bandwidth and sums.

    Rows are pre-aggregated into kernel cells, so the cost per row is independent of the grid size.
    """
    curve_keys = [*by, *within]
    bandwidth = F.col("bandwidth")
    centre = F.col("cell") * CELL_WIDTH

    def compute_weights(rows: DataFrame, group_ops: GroupOps) -> DataFrame:
        cell_rows = with_cell(
            _with_extent(rows, group_ops, value_col, smoothing), value_col
        )
        cells = cell_moments(
            cell_rows,
            curve_keys,
            accuracy,
            carry=["mean", "bandwidth", "grid_low", "grid_high"],
        )

        # A curve has few cells regardless of row count. Bandwidth provides a partition key when there is no other.
        curve_window = Window.partitionBy(*curve_keys, "bandwidth")
        cells = cells.withColumns(
            {
                "n": F.sum("cell_size").over(curve_window),
                "first_cell": F.min("cell").over(curve_window),
            }
        )

        # Explode each cell to its nearby grid points. A curve's first cell covers the full grid to avoid gaps.
        nearby_indices = smoothing.indices_around(
            F.col("mean") + centre * bandwidth, bandwidth * accuracy.reach
        )
        grid_indices = F.when(
            F.col("cell") > F.col("first_cell"), nearby_indices
        ).otherwise(F.sequence(F.lit(0), F.lit(smoothing.points - 1)))
        exploded = (
            cells.withColumn("i", F.explode(grid_indices))
            .withColumn("x", smoothing.x_at("i"))
            .withColumn("t", (F.col("x") - F.col("mean")) / bandwidth - centre)
        )
        weight = F.expr("exp(-0.5d * t * t)") * evaluate_polynomial(
            accuracy.moments, "t"
        )
        return exploded.groupBy(*curve_keys, "i").agg(
            *(F.max(name).alias(name) for name in ("x", "n", "bandwidth")),
            F.sum(F.when(F.abs("t") <= accuracy.reach, weight).otherwise(0.0)).alias(
                "weight"
            ),
        )

    weights = apply_per_group(
        finite_sample(df, value_col, curve_keys), by, compute_weights
    )
    kernel_sum = F.col("weight") / (bandwidth * SQRT_TWO_PI)
    return weights.withColumns(
        {"kernel_sum": kernel_sum, "density": kernel_sum / F.col("n")}
    ).drop("weight")


def grouped_density(
    df: DataFrame, value_col: str, by: Sequence[str], smoothing: Smoothing = SCOTT
) -> DataFrame:
    """Return unit-area density curves for groups with a non-null key and at least two distinct values."""
    keyed_rows = df.dropna(subset=list(by))
    return kernel_density(keyed_rows, value_col, by, smoothing).filter(
        F.col("bandwidth").isNotNull()
    )


def clip_curve(
    curves: DataFrame, df: DataFrame, value_col: str, lower: float = 0.0
) -> DataFrame:
    """Keep the points between `lower` and the column's overall finite maximum, without rescaling."""
    max_value = df.filter(is_finite(value_col)).agg(F.max(value_col)).scalar()
    return curves.filter((F.col("x") >= lower) & (F.col("x") <= max_value))


def rug(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct values and their counts (`n`), for a rug plot."""
    return (
        df.filter(is_finite(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("n"))
    )


def kernel_matrix(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    smoothing: Smoothing = SILVERMAN,
    cutoff: float = ZERO_TOLERANCE,
) -> DataFrame:
    """Return each distinct row with its count (`copies`) and unscaled `kernel` at its group's grid points (`i`, `x`).

    The matrix is sparse: entries below `cutoff` are omitted. Weighting the entries by `copies` and summing per grid
    point reproduces the `kernel_sum` of `kernel_density`, at a much higher cost.
    """
    bandwidth = F.col("bandwidth")
    radius = bandwidth * F.sqrt(
        F.greatest(-2 * F.log(bandwidth * (SQRT_TWO_PI * cutoff)), F.lit(0.0))
    )

    def compute_kernels(rows: DataFrame, group_ops: GroupOps) -> DataFrame:
        sample = _with_extent(rows, group_ops, column, smoothing).filter(
            bandwidth.isNotNull()
        )
        return (
            sample.groupBy(*df.columns, "bandwidth", "grid_low", "grid_high")
            .agg(F.count("*").alias("copies"))
            .withColumn("i", F.explode(smoothing.indices_around(F.col(column), radius)))
            .withColumn("x", smoothing.x_at("i"))
            .select(
                *df.columns,
                "i",
                "x",
                normal_pdf("x", column, "bandwidth").alias("kernel"),
                "copies",
            )
            .filter(F.col("kernel") >= cutoff)
        )

    return apply_per_group(finite_sample(df, column, df.columns), by, compute_kernels)


def scaled_kernels(
    df: DataFrame,
    value_col: str,
    point_col: str,
    smoothing: Smoothing = SILVERMAN,
    peak: float = 0.4,
) -> DataFrame:
    """Return each distinct point's kernel on the shared grid, `scaled` so that its maximum on the grid is `peak`.

    The maximum is at the nearest grid point, so the scale factor has a closed form that needs no window and stays
    valid even when the kernel itself underflows. Grid points with negligible values are omitted.
    """
    value = F.col(value_col)
    bandwidth = F.col("bandwidth")
    nearest = F.col("nearest")
    lower_index = smoothing.index_of(value_col)
    upper_index = F.least(lower_index + 1, F.lit(smoothing.points - 1))
    radius = F.hypot(
        nearest, bandwidth * math.sqrt(2 * math.log(peak / ZERO_TOLERANCE))
    )
    distance = F.col("x") - value
    scaled = (
        F.exp(
            F.try_divide(
                nearest * nearest - distance * distance, bandwidth * bandwidth * 2
            )
        )
        * peak
    )

    def compute_scaled_kernels(rows: DataFrame, group_ops: GroupOps) -> DataFrame:
        sample = _with_extent(rows, group_ops, value_col, smoothing).filter(
            bandwidth.isNotNull()
        )
        return (
            sample.select(point_col, value_col, "bandwidth", "grid_low", "grid_high")
            .distinct()
            .withColumn(
                "nearest",
                F.least(
                    *(
                        F.abs(smoothing.x_at(i) - value)
                        for i in (lower_index, upper_index)
                    )
                ),
            )
            .withColumn("i", F.explode(smoothing.indices_around(value, radius)))
            .withColumn("x", smoothing.x_at("i"))
            .select(point_col, "i", "x", scaled.alias("scaled"))
            .filter(F.col("scaled") >= ZERO_TOLERANCE)
        )

    return apply_per_group(
        finite_sample(df, value_col, [point_col]), [], compute_scaled_kernels
    )


def density_peaks(
    curves: DataFrame, by: Sequence[str], min_ratio: float = 0.05, rel_tol: float = 1e-9
) -> DataFrame:
    """Return the interior grid points where a curve stops rising, along with the curve's `n_peaks`.

    Densities within `rel_tol` are treated as equal. Peaks below `min_ratio` times the curve's maximum are dropped.
    """
    curve_window = Window.partitionBy(*by)
    ordered_window = curve_window.orderBy("i")
    density = F.col("density")

    def exceeds(higher: Column, lower: Column) -> Column:
        return higher - lower > higher * rel_tol

    is_peak = (
        exceeds(density, F.lag(density).over(ordered_window))
        & ~exceeds(F.lead(density).over(ordered_window), density)
        & (density >= ZERO_TOLERANCE)
        & ~exceeds(F.max(density).over(curve_window) * min_ratio, density)
    )
    peaks = curves.withColumn("is_peak", is_peak).filter("is_peak").drop("is_peak")
    return peaks.withColumn("n_peaks", F.count("*").over(curve_window).cast("int"))


def density_drift(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    period_col: str,
    smoothing: Smoothing = SILVERMAN,
) -> DataFrame:
    """Return each period's `n` and the total variation `distance` between its density and its whole group's."""
    curves = kernel_density(df, value_col, by, smoothing, within=[period_col]).filter(
        F.col("bandwidth").isNotNull()
    )
    grid_point_window = Window.partitionBy(*by, "i")
    pooled_density = F.sum("kernel_sum").over(grid_point_window) / F.sum("n").over(
        grid_point_window
    )
    spacing = (F.max("x") - F.min("x")) / (smoothing.points - 1)
    return (
        curves.withColumn("gap", F.abs(F.col("density") - pooled_density))
        .groupBy(*by, period_col)
        .agg(F.max("n").alias("n"), (F.sum("gap") * spacing / 2).alias("distance"))
    )


def smoothed_rate(
    df: DataFrame,
    value_col: str,
    outcome_col: str,
    by: Sequence[str],
    smoothing: Smoothing,
    min_weight: float = 0.5,
) -> DataFrame:
    """Return the kernel-weighted `rate` of a 0/1 outcome per grid point; null where `total_weight` < `min_weight`."""
    curves = kernel_density(df, value_col, by, smoothing, within=[outcome_col]).filter(
        F.col("bandwidth").isNotNull()
    )
    weight = F.col("kernel_sum") * F.col("bandwidth") * SQRT_TWO_PI
    return curves.groupBy(*by, "i").agg(
        F.max("x").alias("x"),
        F.sum(weight).alias("total_weight"),
        F.when(
            F.sum(weight) >= min_weight,
            F.sum(weight * F.col(outcome_col)) / F.sum(weight),
        ).alias("rate"),
    )
