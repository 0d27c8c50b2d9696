"""Cohort means for multiple breakdowns in a single pass."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import position_in_list
from tallyhouse.operators.bootstrap import bootstrap_mean_interval

COHORT = ("breakdown", "x", "hue", "position")


@dataclass(frozen=True)
class Breakdown:
    """The mean of `measure` grouped by `x` and optionally `hue`. If set, `order` filters and ranks the `x` values."""

    name: str
    measure: str
    x: str
    hue: str | None = None
    order: tuple = ()


def _dimensions(breakdowns: Sequence[Breakdown]) -> list[str]:
    return sorted(
        {
            name
            for breakdown in breakdowns
            for name in (breakdown.x, breakdown.hue)
            if name
        }
    )


def _measures(breakdowns: Sequence[Breakdown]) -> list[str]:
    return sorted({breakdown.measure for breakdown in breakdowns})


def _explode_breakdowns(
    aggregated: DataFrame,
    breakdowns: Sequence[Breakdown],
    get_measure_columns: Callable[[str], list[Column]],
) -> DataFrame:
    """Explode each row into one row per breakdown with its measure columns, dropping those with a null dimension."""

    def build_cohort_struct(breakdown: Breakdown) -> Column:
        x = F.col(breakdown.x)
        position = (
            position_in_list(x, breakdown.order)
            if breakdown.order
            else F.lit(None).cast("int")
        )
        return F.struct(
            F.lit(breakdown.name).alias("breakdown"),
            (F.when(position.isNotNull(), x) if breakdown.order else x)
            .cast("string")
            .alias("x"),
            (F.col(breakdown.hue).cast("string") if breakdown.hue else F.lit("")).alias(
                "hue"
            ),
            position.alias("position"),
            *get_measure_columns(breakdown.measure),
        )

    return aggregated.select(
        F.inline(F.array(*map(build_cohort_struct, breakdowns)))
    ).dropna(subset=["x", "hue"])


def group_mean(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return `n` and `mean` per group, excluding rows with a missing key or value."""
    return (
        df.dropna(subset=[*by, column])
        .groupBy(*by)
        .agg(F.count("*").alias("n"), F.avg(column).alias("mean"))
    )


def cohort_means(df: DataFrame, breakdowns: Sequence[Breakdown]) -> DataFrame:
    """Return `n` and `mean` for every cohort of every breakdown, in long format with `x` and `hue` as strings.

    The table is scanned once and pre-aggregated by all dimensions; each breakdown is rolled up from that result.
    """
    aggregated = df.groupBy(*_dimensions(breakdowns)).agg(
        *(F.count(measure).alias(f"n_{measure}") for measure in _measures(breakdowns)),
        *(
            F.sum(measure).cast("double").alias(f"sum_{measure}")
            for measure in _measures(breakdowns)
        ),
    )
    totals = _explode_breakdowns(
        aggregated,
        breakdowns,
        lambda measure: [
            F.col(f"n_{measure}").alias("n"),
            F.col(f"sum_{measure}").alias("sum"),
        ],
    )
    return (
        totals.filter("n > 0")
        .groupBy(*COHORT)
        .agg(F.sum("n").alias("n"), (F.sum("sum") / F.sum("n")).alias("mean"))
    )


def cohort_intervals(
    df: DataFrame,
    breakdowns: Sequence[Breakdown],
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return `cohort_means` with a bootstrap confidence interval (`ci_low`, `ci_high`) for each mean."""
    aggregated = df.groupBy(*_dimensions(breakdowns), *_measures(breakdowns)).agg(
        F.count("*").alias("copies")
    )
    value_counts = _explode_breakdowns(
        aggregated,
        breakdowns,
        lambda measure: [F.col(measure).cast("double").alias("value"), F.col("copies")],
    )
    return bootstrap_mean_interval(
        value_counts, "value", COHORT, F.col("copies"), resamples, level, seed
    )
