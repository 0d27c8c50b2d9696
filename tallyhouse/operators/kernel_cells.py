"""Compact sample summaries for computing Gaussian kernel sums without the raw data.

This is the fast Gauss transform (Greengard and Strain, 1991) as formulated by Yang et al. (2003). Positions are
measured in bandwidths and divided into cells half a bandwidth wide. For a value at offset u from its cell's centre
and a target at distance t from that centre,

    exp(-(t - u)^2 / 2) = exp(-t^2 / 2) * sum over k of t^k * [exp(-u^2 / 2) * u^k / k!]

The bracketed term is independent of the target, so one aggregation sums it per cell to give the cell's moments.
Unlike binning, this matches the direct sum to floating-point precision, because the series converges rapidly.

The summary is small for any input. The bandwidth is proportional to the standard deviation, which bounds the
spread of the values: n values occupy at most about 4 * n^(7/15) cells. For 10^12 values, that is 1.6 million cells
in the worst case, and a few thousand for a roughly normal distribution.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import is_finite

CELL_WIDTH = 0.5
_WORKING_COLUMNS = frozenset(
    "n mean deviation smallest largest bandwidth cell offset weight factor nearest i x t kernel density".split()
)

BandwidthRule = Callable[[Column, Column], Column]


class Accuracy(NamedTuple):
    """The number of series terms to keep, and the cutoff in bandwidths beyond which a kernel is treated as zero."""

    terms: int
    reach: float

    @property
    def moments(self) -> list[str]:
        return [f"moment_{k}" for k in range(self.terms)]


# Kernel error is below 1e-15 of the peak; relative error is below 1e-10 for values down to 1e-18 of the peak.
EXACT = Accuracy(terms=20, reach=13.0)
# Kernel error is below 1e-11 of the peak; relative error is below 1e-3 within the cutoff.
APPROXIMATE = Accuracy(terms=12, reach=9.0)


def finite_sample(df: DataFrame, value_col: str, keep_cols: Sequence[str]) -> DataFrame:
    """Filter to rows with a finite `value_col`, and select it as a double along with `keep_cols`."""
    columns = dict.fromkeys([*keep_cols, value_col])
    if collisions := _WORKING_COLUMNS.intersection(name.lower() for name in columns):
        raise ValueError(
            f"Rename {sorted(collisions)} first: the density operators use these names themselves."
        )
    return (
        df.filter(is_finite(value_col))
        .select(*columns)
        .withColumn(value_col, F.col(value_col).cast("double"))
    )


def sample_aggregates(value_col: str | Column) -> dict[str, Column]:
    """Return the aggregate expressions needed to derive a sample's grid and bandwidth."""
    return {
        "n": F.count(value_col),
        "mean": F.avg(value_col),
        "deviation": F.stddev_pop(value_col),
        "smallest": F.min(value_col),
        "largest": F.max(value_col),
    }


def summarise_samples(
    df: DataFrame, value_col: str | Column, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row of `sample_aggregates` per group."""
    return df.groupBy(*by).agg(
        *(agg.alias(name) for name, agg in sample_aggregates(value_col).items()),
        *extra_aggs,
    )


def has_spread() -> Column:
    """Check a row of `sample_aggregates` for at least two distinct values and a finite, positive standard deviation."""
    return (
        (F.col("smallest") < F.col("largest"))
        & (F.col("deviation") > 0)
        & is_finite("deviation")
    )


def compute_bandwidth(rule: BandwidthRule) -> Column:
    """Return the bandwidth for a row of `sample_aggregates`, or null with fewer than two distinct values."""
    return F.when(has_spread(), rule(F.col("n"), F.col("deviation")))


def with_bandwidth(aggregates: DataFrame, rule: BandwidthRule) -> DataFrame:
    """Add `bandwidth` to rows with `sample_aggregates` columns, dropping rows where it is undefined."""
    return aggregates.filter(has_spread()).withColumn(
        "bandwidth", rule(F.col("n"), F.col("deviation"))
    )


def with_cell(df: DataFrame, value_col: str) -> DataFrame:
    """Add each row's `cell` and `offset` within it. Requires the group's `bandwidth` and `mean` (the origin)."""
    position = (F.col(value_col) - F.col("mean")) / F.col("bandwidth")
    cell_rows = df.withColumn("cell", F.floor(position / CELL_WIDTH + 0.5))
    return cell_rows.withColumn("offset", position - F.col("cell") * CELL_WIDTH)


def cell_moments(
    cell_rows: DataFrame,
    by: Sequence[str],
    accuracy: Accuracy,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and non-empty cell: `cell_size`, the moments and the per-group columns in `carry`."""
    # Use exponentiation by squaring, which is much cheaper than `pow` and compiles quickly.
    square_cols = ["offset"]
    powers = cell_rows.withColumn("weight", F.expr("exp(-0.5d * offset * offset)"))
    while 2 ** len(square_cols) < accuracy.terms:
        square_cols.append(f"offset_{2 ** len(square_cols)}")
        powers = powers.withColumn(
            square_cols[-1], F.expr(f"{square_cols[-2]} * {square_cols[-2]}")
        )

    def build_moment(k: int, name: str) -> Column:
        factors = [
            "weight",
            *(square for bit, square in enumerate(square_cols) if k >> bit & 1),
        ]
        return F.expr(
            f"sum({' * '.join(factors)}) * {1 / math.factorial(k)}d AS {name}"
        )

    return powers.groupBy(*by, "cell").agg(
        F.count("*").alias("cell_size"),
        *(build_moment(k, name) for k, name in enumerate(accuracy.moments)),
        *(F.max(name).alias(name) for name in carry),
    )


def evaluate_polynomial(coefficients: Sequence[str], variable: str) -> Column:
    """Evaluate a polynomial with Horner's rule, given its coefficient columns with the constant term first."""
    return F.expr(
        reduce(
            lambda acc, coefficient: f"({acc}) * {variable} + {coefficient}",
            reversed(coefficients),
        )
    )


def moment_matrix(cells: pa.Table) -> np.ndarray:
    """Stack the `APPROXIMATE` moments into a matrix with one row per cell, for use inside a task."""
    return np.column_stack([cells[name].to_numpy() for name in APPROXIMATE.moments])
