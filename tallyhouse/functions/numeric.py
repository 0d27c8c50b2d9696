"""Numeric expressions: finiteness checks, evenly spaced grids, the normal PDF and rule-of-thumb KDE bandwidths."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

SQRT_TWO_PI = math.sqrt(2 * math.pi)
ZERO_TOLERANCE = 1e-12


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite.

    Spark orders NaN above infinity, so two comparisons suffice, and both support predicate pushdown.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def zero_if_negligible(value: ColumnOrName) -> Column:
    """Replace magnitudes below 1e-12 with zero to keep floating-point noise out of published results."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(as_column(value))


def grid_point(
    low: ColumnOrName, high: ColumnOrName, n_points: int, i: ColumnOrName
) -> Column:
    """Return the i-th of `n_points` evenly spaced values. The endpoints are exactly `low` and `high`."""
    low = as_column(low)
    high = as_column(high)
    i = as_column(i)
    return F.when(i == n_points - 1, high).otherwise(
        low + i * ((high - low) / (n_points - 1))
    )


def linspace(low: ColumnOrName, high: ColumnOrName, n_points: int = 100) -> Column:
    """Return an array of evenly spaced values, including both endpoints."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_points - 1)),
        lambda i: grid_point(low, high, n_points, i),
    )


def grid_index(
    low: ColumnOrName, high: ColumnOrName, n_points: int, x: ColumnOrName
) -> Column:
    """Return the index of the last grid point at or below `x`, clamped to the grid bounds."""
    low = as_column(low)
    raw_index = F.floor(
        F.try_divide(as_column(x) - low, as_column(high) - low) * (n_points - 1)
    )
    return F.least(F.greatest(raw_index, F.lit(0)), F.lit(n_points - 1)).cast("int")


def normal_pdf(x: ColumnOrName, mean: ColumnOrName, deviation: ColumnOrName) -> Column:
    """Return the normal density at `x`, or null if the standard deviation is zero."""
    z = F.try_divide(as_column(x) - as_column(mean), deviation)
    return F.try_divide(F.exp(z * z * -0.5), as_column(deviation) * SQRT_TWO_PI)


def silverman_bandwidth(n: Column, deviation: Column) -> Column:
    """Compute Silverman's bandwidth from the sample size and the population standard deviation."""
    return deviation * F.pow(n * 0.75, -0.2)


def scott_bandwidth(n: Column, deviation: Column) -> Column:
    """Compute Scott's bandwidth, first converting `deviation` from population to sample standard deviation."""
    return deviation * F.sqrt(F.try_divide(n, n - 1)) * F.pow(n, -0.2)
