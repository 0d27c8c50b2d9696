"""Two-component Gaussian mixture per group, fitted by expectation-maximisation (EM).

Regular groups are shuffled once and run all their iterations inside a task. Hot groups stay distributed, and
each iteration is a pass that returns six sufficient statistics per group. Both use the same E-step and M-step on
standardised values, with parameters laid out as [weight | mean | deviation][component][group].
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.kernel_cells import (
    finite_sample,
    has_spread,
    summarise_samples,
)
from tallyhouse.operators.skew import find_hot_groups, join_null_safe

# Minimum standard deviation of a component, as a fraction of its group's. Prevents collapse onto a single value.
MIN_DEVIATION = 0.01
_GROUP_BATCH_SIZE = 32


def _init_parameters(n_groups: int) -> np.ndarray:
    """Initialise equally weighted components one standard deviation to either side of the mean."""
    return np.repeat(
        np.array([[0.5, 0.5], [-1.0, 1.0], [1.0, 1.0]])[:, :, None], n_groups, axis=2
    )


def _expect(
    parameters: np.ndarray, group_ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """E-step: compute each component's total responsibility and first two weighted moments about its mean."""
    weight, mean, stddev = parameters
    residual = values - mean.take(group_ids, axis=1)
    log_pdf = (
        np.log(weight / stddev).take(group_ids, axis=1)
        - (residual / stddev.take(group_ids, axis=1)) ** 2 / 2
    )
    odds = np.exp(np.clip(log_pdf[0] - log_pdf[1], -700, 700))
    responsibility = np.stack([odds, np.ones_like(odds)]) / (1 + odds)
    moments = (
        responsibility,
        responsibility * residual,
        responsibility * residual * residual,
    )
    return np.array(
        [
            [np.bincount(group_ids, row, weight.shape[1]) for row in moment]
            for moment in moments
        ]
    )


def _m_step(parameters: np.ndarray, stats: np.ndarray) -> np.ndarray:
    total, first_moment, second_moment = stats
    shift = first_moment / total
    variance = np.maximum(second_moment / total - shift**2, MIN_DEVIATION**2)
    return np.array(
        [total / total.sum(axis=0), parameters[1] + shift, np.sqrt(variance)]
    )


def _to_group_lists(values: np.ndarray) -> pa.Array:
    """Convert parameters or sufficient statistics to one six-element list per group."""
    return pa.array(values.reshape(6, -1).T.tolist(), pa.list_(pa.float64()))


def _fit_regular_groups(
    df: DataFrame, value: str, by: Sequence[str], iterations: int
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def fit(samples: pa.Array, means: pa.Array, stddevs: pa.Array) -> pa.Array:
        fits = []
        for start in range(0, len(samples), _GROUP_BATCH_SIZE):
            batch, mean, stddev = (
                column.slice(start, _GROUP_BATCH_SIZE)
                for column in (samples, means, stddevs)
            )
            group_ids = np.repeat(np.arange(len(batch)), batch.value_lengths())
            values = (
                batch.flatten().to_numpy() - mean.to_numpy()[group_ids]
            ) / stddev.to_numpy()[group_ids]
            parameters = _init_parameters(len(batch))
            for _ in range(iterations):
                parameters = _m_step(parameters, _expect(parameters, group_ids, values))
            fits.append(_to_group_lists(parameters))
        return pa.concat_arrays(fits)

    samples = summarise_samples(
        df.repartition(*by), value, by, F.collect_list(value).alias("sample")
    )
    return (
        samples.filter(has_spread())
        .withColumn("fit", fit("sample", "mean", "deviation"))
        .drop("sample")
    )


def _e_step_distributed(standardised: DataFrame, parameters: np.ndarray) -> np.ndarray:
    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros_like(parameters)
        for batch in batches:
            stats += _expect(
                parameters, batch["group_no"].to_numpy(), batch["z"].to_numpy()
            )
        yield pa.record_batch(
            {"group_no": np.arange(stats.shape[2]), "sums": _to_group_lists(stats)}
        )

    totals = (
        standardised.mapInArrow(
            compute_partition_stats, "group_no bigint, sums array<double>"
        )
        .groupBy("group_no")
        .agg(*(F.expr(f"sum(sums[{k}])") for k in range(6)))
    )
    return np.array([row[1:] for row in sorted(totals.collect())]).T.reshape(
        parameters.shape
    )


def _fit_hot_groups(
    df: DataFrame, value: str, by: Sequence[str], iterations: int
) -> DataFrame:
    """Fit hot groups with distributed EM. MAX_HOT_GROUPS bounds the data that is collected and broadcast."""
    spark = df.sparkSession
    summary = summarise_samples(df, value, by).filter(has_spread()).toArrow()
    parameters = _init_parameters(len(summary))
    if len(summary):
        indexed_df = spark.createDataFrame(
            summary.append_column("group_no", [np.arange(len(summary))])
        )
        z = (F.col(value) - F.col("mean")) / F.col("deviation")
        standardised = (
            join_null_safe(df, F.broadcast(indexed_df), by)
            .select("group_no", z.alias("z"))
            .persist()
        )
        try:
            for _ in range(iterations):
                parameters = _m_step(
                    parameters, _e_step_distributed(standardised, parameters)
                )
        finally:
            standardised.unpersist()
    return spark.createDataFrame(
        summary.append_column("fit", _to_group_lists(parameters))
    )


def fit_two_gaussians(
    df: DataFrame, value: str, by: Sequence[str], iterations: int = 20
) -> DataFrame:
    """Fit a mixture per group and return `n`, `weight`, `mean` and `deviation` for each `component` (1 or 2).

    Component 1 starts below the mean and component 2 above. Groups with fewer than two distinct values are skipped.
    """
    sample_df = finite_sample(df, value, by)
    # Each pass detects a bounded number of hot groups. Repeat until none remain, as regular groups must fit in memory.
    hot_fits = []
    while (is_hot := find_hot_groups(sample_df, by)) is not None:
        hot_fits.append(
            _fit_hot_groups(sample_df.filter(is_hot), value, by, iterations)
        )
        sample_df = sample_df.filter(~is_hot)
    fits = reduce(
        DataFrame.unionByName,
        hot_fits,
        _fit_regular_groups(sample_df, value, by, iterations),
    )
    weight, mean, stddev = (
        F.element_at("fit", F.col("component") + 2 * index) for index in range(3)
    )
    return fits.withColumn("component", F.explode(F.lit([1, 2]))).select(
        *by,
        "component",
        "n",
        weight.alias("weight"),
        (F.col("mean") + mean * F.col("deviation")).alias("mean"),
        (stddev * F.col("deviation")).alias("deviation"),
    )
