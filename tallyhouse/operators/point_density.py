"""Kernel density estimates at each observation, without pairwise comparisons.

Within one kernel cell, the kernel sum is smooth enough to interpolate from a dozen Chebyshev nodes to within 0.1%.
The node values are computed from the group's cell summary, which stays small regardless of the row count.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import SQRT_TWO_PI, silverman_bandwidth
from tallyhouse.operators.kernel_cells import (
    CELL_WIDTH,
    APPROXIMATE,
    cell_moments,
    finite_sample,
    moment_matrix,
    evaluate_polynomial,
    sample_aggregates,
    summarise_samples,
    with_bandwidth,
    with_cell,
)
from tallyhouse.operators.skew import GroupOps, join_summary, apply_per_group

_CELL_BATCH_SIZE = 4096
_CUTOFF_CELLS = int(APPROXIMATE.reach / CELL_WIDTH)
_CELL_OFFSETS = np.arange(-_CUTOFF_CELLS, _CUTOFF_CELLS + 1)
_POWERS = np.arange(APPROXIMATE.terms)
_NODES = np.polynomial.chebyshev.chebpts1(APPROXIMATE.terms) * CELL_WIDTH / 2
_DISTANCES = (_NODES - _CELL_OFFSETS[:, None] * CELL_WIDTH)[:, None, :]

# Maps the moments of all cells within the cutoff to their kernel sum at a cell's nodes.
_TO_NODES = (np.exp(-(_DISTANCES**2) / 2) * _DISTANCES ** _POWERS[:, None]).reshape(
    -1, len(_NODES)
)
# Maps a function's values at the nodes to the coefficients of the interpolating polynomial.
_TO_POLYNOMIAL = np.linalg.inv(np.vander(_NODES, increasing=True)).T
# Maps a cell's moments to quadrature weights that approximate the sum of a smooth function over the cell's points.
_TO_QUADRATURE = (_TO_POLYNOMIAL * list(map(math.factorial, _POWERS))).T * np.exp(
    _NODES**2 / 2
)


def _leave_one_out_kernel_sums(summary: pa.Table) -> np.ndarray:
    """Compute the leave-one-out sum of exp(-z^2 / 2) at each node of each cell. `summary` must be sorted by cell."""
    cells = summary["cell"].to_numpy()
    has_multiple_points = summary["cell_size"].to_numpy() > 1
    moments = np.vstack([moment_matrix(summary), np.zeros(APPROXIMATE.terms)])
    zero_row_index = len(cells)
    kernel_sums = np.empty((len(cells), len(_NODES)))
    for start in range(0, len(cells), _CELL_BATCH_SIZE):
        batch = slice(start, start + _CELL_BATCH_SIZE)
        neighbours = cells[batch, None] + _CELL_OFFSETS
        indices = np.searchsorted(cells, neighbours).clip(max=zero_row_index - 1)
        indices[cells[indices] != neighbours] = zero_row_index
        # Skip a single-point cell's own contribution; subtracting it could cause catastrophic cancellation.
        indices[~has_multiple_points[batch], _CUTOFF_CELLS] = zero_row_index
        kernel_sums[batch] = moments[indices].reshape(len(neighbours), -1) @ _TO_NODES
    return kernel_sums - has_multiple_points[:, None]


def point_density(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add each finite row's `density` within its group. Groups with fewer than two distinct values are dropped.

    Fits one polynomial in the offset per cell and joins the coefficients back to the cell's rows.
    """
    coefficient_cols = [f"coefficient_{power}" for power in _POWERS]

    def fit_polynomials(summary: pa.Table) -> pa.Table:
        summary = summary.sort_by("cell")
        coefficients = (_leave_one_out_kernel_sums(summary) + 1) @ _TO_POLYNOMIAL
        return pa.table(
            {
                **{name: summary[name] for name in join_keys},
                **dict(zip(coefficient_cols, coefficients.T)),
            }
        )

    join_keys = [*by, "cell"]
    sample_df = finite_sample(df, value, df.columns)
    stats_df = with_bandwidth(
        summarise_samples(sample_df, value, by), silverman_bandwidth
    )
    binned_df = with_cell(
        join_summary(sample_df, stats_df.select(*by, "n", "mean", "bandwidth"), by),
        value,
    )
    schema = ", ".join(
        [
            binned_df.select(*join_keys).schema.toDDL(),
            *(f"{name} double" for name in coefficient_cols),
        ]
    )
    coefficients_df = (
        cell_moments(binned_df, by, APPROXIMATE)
        .groupBy(*by)
        .applyInArrow(fit_polynomials, schema)
    )
    density = evaluate_polynomial(coefficient_cols, "offset") / (
        F.col("n") * F.col("bandwidth") * SQRT_TWO_PI
    )
    return join_summary(binned_df, coefficients_df, join_keys).select(
        *df.columns, density.alias("density")
    )


def cross_validate_bandwidth(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    factors: Sequence[float] = (0.25, 0.5, 1.0, 2.0, 4.0),
    floor: float = 0.001,
) -> DataFrame:
    """Score multiples of Silverman's bandwidth by mean leave-one-out log-likelihood and flag the best as `chosen`.

    `floor` is added to each leave-one-out density so that a single outlier cannot dominate the score. The sum
    over a cell's points is computed from its moments, avoiding a second pass over the rows. Groups with a null key
    or fewer than two distinct values are skipped.
    """
    factors = sorted(set(map(float, factors)))

    def score_factor(summary: pa.Table, factor: float) -> dict:
        summary = summary.filter(pc.equal(summary["factor"], factor)).sort_by("cell")
        trial = (
            summary.select([*by, "factor", "n", "bandwidth"]).slice(0, 1).to_pylist()[0]
        )
        loo_density = _leave_one_out_kernel_sums(summary) / (
            (trial["n"] - 1) * trial["bandwidth"] * SQRT_TWO_PI
        )
        log_likelihood = np.vdot(
            moment_matrix(summary) @ _TO_QUADRATURE, np.log(loo_density + floor)
        )
        return {**trial, "score": float(log_likelihood) / trial["n"]}

    def select_bandwidth(summary: pa.Table) -> pa.Table:
        trials = [score_factor(summary, factor) for factor in factors]
        best = max(trials, key=lambda trial: (trial["score"], trial["factor"]))
        return pa.Table.from_pylist(
            [{**trial, "chosen": trial is best} for trial in trials]
        )

    def cross_validate_groups(subset_df: DataFrame, ops: GroupOps) -> DataFrame:
        trials = (
            with_bandwidth(
                ops.with_totals(subset_df, **sample_aggregates(value)),
                silverman_bandwidth,
            )
            .withColumn("factor", F.explode(F.lit(factors)))
            .withColumn("bandwidth", F.col("bandwidth") * F.col("factor"))
        )
        cells = cell_moments(
            with_cell(trials, value),
            [*by, "factor"],
            APPROXIMATE,
            carry=["n", "bandwidth"],
        )
        score_ddl = (
            "factor double, n bigint, bandwidth double, score double, chosen boolean"
        )
        return cells.groupBy(*by).applyInArrow(
            select_bandwidth, f"{subset_df.select(*by).schema.toDDL()}, {score_ddl}"
        )

    return apply_per_group(
        finite_sample(df, value, by).dropna(), by, cross_validate_groups
    )
