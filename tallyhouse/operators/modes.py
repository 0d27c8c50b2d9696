"""Modes of a kernel density estimate, found by hill climbing rather than on a fixed grid."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.polynomial.polynomial import polyder, polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import SQRT_TWO_PI, silverman_bandwidth
from tallyhouse.operators.kernel_cells import (
    CELL_WIDTH,
    APPROXIMATE,
    cell_moments,
    finite_sample,
    moment_matrix,
    sample_aggregates,
    with_bandwidth,
    with_cell,
)
from tallyhouse.operators.ranking import exact_percentiles
from tallyhouse.operators.skew import GroupOps, apply_per_group

# Evaluate the slope at these offsets, in bandwidths, so that even a shallow first maximum stops the search.
_STEP_OFFSETS = np.linspace(0, 0.5, 65)


class _KernelDensity:
    """Evaluates one group's kernel sum and its derivative at positions measured in bandwidths."""

    def __init__(self, cells: pa.Table):
        self._centres = cells["cell"].to_numpy() * CELL_WIDTH
        self._heights = moment_matrix(cells).T
        # The derivative of exp(-t^2 / 2) * p(t) is exp(-t^2 / 2) * (p'(t) - t * p(t)).
        self._slopes = np.pad(polyder(self._heights), [(0, 2), (0, 0)]) - np.pad(
            self._heights, [(1, 0), (0, 0)]
        )

    def _evaluate(self, coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
        nearby = slice(
            *np.searchsorted(
                self._centres,
                [x.min() - APPROXIMATE.reach, x.max() + APPROXIMATE.reach],
            )
        )
        distance = x[:, None] - self._centres[nearby]
        return (
            np.exp(-(distance**2) / 2)
            * polyval(distance, coefficients[:, nearby], tensor=False)
        ).sum(axis=1)

    def climb(self, position: float) -> dict[str, float]:
        """Hill-climb from `position` to the first local maximum. Avoids mean shift's slow convergence on plateaus."""
        direction = (
            1.0 if self._evaluate(self._slopes, np.array([position]))[0] >= 0 else -1.0
        )
        while True:
            points = position + direction * _STEP_OFFSETS
            slopes = direction * self._evaluate(self._slopes, points)
            if not (slopes[1:] > 0).all():
                break
            position = points[-1]
        last_rising = np.argmin(slopes[1:] > 0)
        bracket = [last_rising + 1, last_rising]
        mode = (
            np.interp(0.0, slopes[bracket], points[bracket])
            if slopes[last_rising] > 0
            else points[last_rising]
        )
        return {
            "top": float(mode),
            "height": float(self._evaluate(self._heights, np.array([mode]))[0]),
        }


def _find_modes_batch(summaries: pa.Array, starts: pa.Array) -> pa.Array:
    """Return the mode reached from each starting position, for each group in the batch."""
    kdes = (
        _KernelDensity(pa.Table.from_struct_array(summary.values))
        for summary in summaries
    )
    modes = [
        list(map(kde.climb, positions))
        for kde, positions in zip(kdes, starts.to_pylist())
    ]
    return pa.array(
        modes, pa.list_(pa.struct({"top": pa.float64(), "height": pa.float64()}))
    )


def find_modes(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    percents: Sequence[int] = (10, 30, 50, 70, 90),
) -> DataFrame:
    """Hill-climb from each group's exact percentiles (`start_x`) to the first local maxima (`mode_x`, `mode_density`).

    The search runs on the group's kernel cells rather than its rows, so iterations need no extra pass over the data.
    Groups with a null key or fewer than two distinct values are skipped.
    """
    sample_df = finite_sample(df, value, by)
    mean = F.col("mean")
    bandwidth = F.col("bandwidth")

    def summarise_cells(subset_df: DataFrame, ops: GroupOps) -> DataFrame:
        bandwidth_df = with_bandwidth(
            ops.with_totals(subset_df, **sample_aggregates(value)), silverman_bandwidth
        )
        cells = cell_moments(
            with_cell(bandwidth_df, value),
            by,
            APPROXIMATE,
            carry=["n", "mean", "bandwidth"],
        )
        return cells.groupBy(*by, "n", "mean", "bandwidth").agg(
            F.sort_array(F.collect_list(F.struct("cell", *APPROXIMATE.moments))).alias(
                "summary"
            )
        )

    start = F.struct(
        F.col("percent").alias("start_percent"), F.col(value).alias("start_x")
    )
    starts = (
        exact_percentiles(sample_df, by, value, percents)
        .groupBy(*by)
        .agg(F.collect_list(start).alias("starts"))
    )
    find_modes_udf = F.arrow_udf(
        _find_modes_batch, "array<struct<top: double, height: double>>"
    )
    positions = F.transform(
        "starts", lambda start: (start["start_x"] - mean) / bandwidth
    )
    return (
        apply_per_group(sample_df, by, summarise_cells)
        .join(starts, list(by))
        .withColumn("summits", find_modes_udf("summary", positions))
        .select(
            *by, "n", "mean", "bandwidth", F.inline(F.arrays_zip("starts", "summits"))
        )
        .select(
            *by,
            "starts.*",
            (mean + F.col("summits.top") * bandwidth).alias("mode_x"),
            (F.col("summits.height") / (F.col("n") * bandwidth * SQRT_TWO_PI)).alias(
                "mode_density"
            ),
        )
    )
