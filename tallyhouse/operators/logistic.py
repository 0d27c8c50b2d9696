"""Ridge logistic regression on binary features, fitted from a single pass over the table.

Rows with identical features are interchangeable, so Spark aggregates the table to counts per feature pattern.
These counts are sufficient statistics for the likelihood at any table size, so no iteration rescans the input.
A small set of patterns is collected to the driver; a large one is materialized, and each iteration is a Spark job.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import get_hot_group_threshold
from tallyhouse.session import materialize

INTERCEPT = "intercept"
_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-10


class LogisticFit(NamedTuple):
    n: int
    coefficients: dict[str, float]


def _to_indicator(feature: Column) -> Column:
    return F.when(feature, 1.0).otherwise(0.0)


def _compute_derivatives(patterns: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the gradient (first row) and Hessian (remaining rows) of the total log loss over `patterns`."""
    (n, positives, offsets), design = patterns[:, :3].T, patterns[:, 3:]
    prob = 1 / (1 + np.exp(-offsets - design @ coefficients))
    return np.vstack(
        [
            design.T @ (n * prob - positives),
            (design.T * (n * prob * (1 - prob))) @ design,
        ]
    )


def _compute_derivatives_distributed(
    patterns: DataFrame, coefficients: np.ndarray
) -> np.ndarray:
    def compute_batch_derivatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _compute_derivatives(
                np.column_stack(batch.columns), coefficients
            ).ravel()
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    sums = (
        patterns.mapInArrow(compute_batch_derivatives, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    return np.array([value for _, value in sorted(sums.collect())]).reshape(
        -1, len(coefficients)
    )


def _build_objective(
    patterns: DataFrame,
) -> tuple[float, float, Callable[[np.ndarray], np.ndarray]]:
    """Return the row count, the positive count and a function that maps coefficients to derivatives."""
    limit = get_hot_group_threshold(patterns.sparkSession)
    collected = patterns.take(limit + 1)
    if len(collected) <= limit:
        pattern_matrix = np.array(sorted(collected), dtype=float).reshape(
            -1, len(patterns.columns)
        )
        return *pattern_matrix[:, :2].sum(axis=0), partial(
            _compute_derivatives, pattern_matrix
        )
    patterns = materialize(patterns, "patterns")
    return *patterns.agg(F.sum("n"), F.sum("positives")).first(), partial(
        _compute_derivatives_distributed, patterns
    )


def fit_logistic(
    df: DataFrame,
    outcome_col: str,
    features: Mapping[str, Column],
    penalty: float = 1.0,
    offset: Column | float = 0.0,
) -> LogisticFit | None:
    """Minimise the total log loss plus `penalty` / 2 times the sum of squared coefficients, excluding the intercept.

    Null features are treated as false. `offset` is a fixed part of the log-odds, rounded to one decimal place to
    bound the number of patterns. Return None unless both outcome classes are present.
    """
    indicators = [
        _to_indicator(feature).alias(name) for name, feature in features.items()
    ]
    patterns = (
        df.groupBy((F.rint(F.lit(offset) * 10) / 10).alias("offset"), *indicators)
        .agg(F.count("*").alias("n"), F.sum(outcome_col).alias("positives"))
        .select("n", "positives", "offset", F.lit(1.0).alias(INTERCEPT), *features)
    )
    n, positives, derivatives_at = _build_objective(patterns)
    if not 0 < positives < n:
        return None

    ridge = np.array([0.0] + [penalty] * len(features))
    coefficients = np.zeros(len(ridge))
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = derivatives_at(coefficients)
        step = np.linalg.solve(
            derivatives[1:] + np.diag(ridge), derivatives[0] + ridge * coefficients
        )
        # Damp the Newton step to avoid overshooting: changing each log-odds by at most 1 always lowers the loss.
        max_change = max(
            abs(step[0] + step[1:].clip(min=0).sum()),
            abs(step[0] + step[1:].clip(max=0).sum()),
        )
        coefficients -= step / max(1.0, max_change)
        if np.abs(step).max() < _TOLERANCE:
            break
    return LogisticFit(int(n), dict(zip([INTERCEPT, *features], coefficients.tolist())))


def log_odds(
    coefficients: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    """Return each row's fitted log-odds, excluding the offset. Features without a coefficient are ignored."""
    terms = (
        _to_indicator(feature) * coefficients[name]
        for name, feature in features.items()
        if name in coefficients
    )
    return sum(terms, F.lit(coefficients.get(INTERCEPT, 0.0)))


def log_loss(outcome_col: str, probability_col: str) -> Column:
    """Return each row's log loss, using the natural logarithm."""
    return -F.log(
        F.when(F.col(outcome_col) == 1, F.col(probability_col)).otherwise(
            1 - F.col(probability_col)
        )
    )
