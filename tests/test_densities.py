"""Tests for density estimates that cannot be expressed in SQL, using brute-force NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import linspace
from tallyhouse.operators import skew
from tallyhouse.operators.density import (
    Smoothing,
    kernel_density,
    kernel_matrix,
    scaled_kernels,
)
from tallyhouse.plans.densities import series as plans
from tallyhouse.plans.densities.overall import kernel_density_curve, observation_kernels
from tallyhouse.sources.tables import OBSERVATIONS
from tests.support import assert_same_rows, collect_rows


def load_series_samples(data_dir, each_point_once=False):
    """Load the rows with finite readings by series, skipping series with fewer than two distinct readings."""
    observations = pd.read_parquet(OBSERVATIONS.path(data_dir))
    observations = (
        observations.drop_duplicates("point_id") if each_point_once else observations
    )
    by_series = observations[np.isfinite(observations.reading)].groupby("series")
    return {name: group for name, group in by_series if group.reading.nunique() > 1}


def pair_results_with_samples(df, samples):
    """Return a (result rows, input readings) pair for each series."""
    results_by_series = dict(list(df.toPandas().groupby("series")))
    assert results_by_series.keys() == samples.keys()
    return [
        (results_by_series[name], samples[name].reading.to_numpy())
        for name in results_by_series
    ]


def silverman(values):
    return values.std() * (4 / (3 * len(values))) ** 0.2


def evaluate_gaussian_kernels(eval_points, values, bandwidth):
    z = (np.asarray(eval_points)[:, None] - values) / bandwidth
    return np.exp(-(z**2) / 2) / (bandwidth * np.sqrt(2 * np.pi))


def column(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "id long, value double")


def test_kernel_density_matches_known_values(spark):
    curve = (
        kernel_density(column(spark, [-1.0, 0.0, 1.0, None, float("nan")]), "value")
        .toPandas()
        .set_index("i")
    )
    assert_allclose(curve.bandwidth, 0.694253, atol=1e-6)
    assert_allclose(curve.x[[0, 33, 49, 99]], [-3, -1, -0.030303, 3], atol=1e-6)
    assert_allclose(
        curve.kernel_sum[[0, 33, 49, 99]],
        [0.009114, 0.787341, 0.981789, 0.009114],
        atol=1e-6,
    )
    assert curve.density.sum() * 6 / 99 == pytest.approx(1, abs=0.002)


@pytest.mark.parametrize("values", [[5.0], [0.1] * 7])
def test_zero_variance_sample_returns_grid_with_null_density(spark, values):
    curve = kernel_density(column(spark, values), "value").collect()
    assert len(curve) == 100
    assert {(row.n, row.bandwidth, row.kernel_sum, row.density) for row in curve} == {
        (len(values), None, None, None)
    }
    assert scaled_kernels(column(spark, values), "value", "id").isEmpty()


@pytest.mark.parametrize(
    ("shift", "scale"), [(0, 1), (1e9, 1), (0, 1e-9), (-1e12, 1e12)]
)
def test_binned_kernel_sum_matches_direct_sum_at_any_scale(spark, shift, scale):
    sample_df = column(
        spark, (np.random.default_rng(1).standard_t(3, 2000) * scale + shift).tolist()
    )
    smoothing = Smoothing(points=257, pad=0.0, cut=8.0)
    expected = dict(
        kernel_matrix(sample_df, "value", (), smoothing, 1e-40 / scale)
        .groupBy("i")
        .sum("kernel")
        .collect()
    )
    curve = kernel_density(sample_df, "value", smoothing=smoothing).select(
        "i", "kernel_sum"
    )
    assert_same_rows(
        collect_rows(curve),
        [(i, expected.get(i, 0.0)) for i in range(257)],
        rel=1e-9,
        abs=1e-30 / scale,
    )


def test_sparse_kernels_sum_to_density_curve(spark, data_dir):
    kernels = observation_kernels(spark, data_dir).toArrow().to_pandas()
    assert (kernels.kernel > 0).all() and not kernels.duplicated(
        ["point_id", "i"]
    ).any()
    kernel_sums = (kernels.kernel * kernels.copies).groupby(kernels.i).sum()
    for point in kernel_density_curve(spark, data_dir).collect():
        assert point.kernel_sum == pytest.approx(
            kernel_sums.get(point.i, 0.0), rel=1e-9, abs=1e-9
        )


def test_linspace_includes_both_endpoints(spark):
    assert spark.range(1).select(linspace(F.lit(-1.0), F.lit(1.0), 5)).first()[0] == [
        -1.0,
        -0.5,
        0.0,
        0.5,
        1.0,
    ]


def test_scaled_kernels_reach_peak_despite_underflow(spark):
    curves = scaled_kernels(column(spark, [0.0, 1e-7, 2e-7]), "value", "id")
    assert_same_rows(
        curves.groupBy("id").max("scaled").collect(), [(0, 0.4), (1, 0.4), (2, 0.4)]
    )


def test_kernel_density_accepts_integer_and_decimal_columns(spark):
    df = spark.range(50).selectExpr(
        "id", "cast(id AS decimal(9, 2)) AS exact", "cast(id AS double) AS floating"
    )
    for col_name in ("id", "exact"):
        assert_same_rows(
            collect_rows(kernel_density(df, col_name)),
            collect_rows(kernel_density(df, "floating")),
        )


def test_kernel_density_rejects_conflicting_column_name(spark):
    with pytest.raises(ValueError, match="weight"):
        kernel_density(
            column(spark, [1.0]).withColumnRenamed("id", "Weight"),
            "value",
            by=["Weight"],
        )


def test_approx_fine_density_matches_reference(spark, data_dir):
    for curve, values in pair_results_with_samples(
        plans.approx_fine_density(spark, data_dir).orderBy("i"),
        load_series_samples(data_dir),
    ):
        assert_allclose(
            curve.x, np.linspace(values.min() - 2, values.max() + 2, 1024), atol=1e-11
        )
        assert_allclose(curve.bandwidth, silverman(values), rtol=1e-9)
        assert_allclose(
            curve.density,
            evaluate_gaussian_kernels(curve.x, values, silverman(values)).mean(axis=1),
            rtol=1e-3,
            atol=1e-12,
        )
        assert (curve.density >= 0).all()


def test_approx_point_density_matches_reference(spark, data_dir):
    samples = load_series_samples(data_dir)
    for points, values in pair_results_with_samples(
        plans.approx_point_density(spark, data_dir), samples
    ):
        assert sorted(points.point_id) == sorted(
            set(samples[points.series.iloc[0]].point_id)
        )
        assert_allclose(
            points.density,
            evaluate_gaussian_kernels(points.reading, values, silverman(values)).mean(
                axis=1
            ),
            rtol=1e-3,
        )
        assert (points.groupby("reading").density.nunique() == 1).all()


def test_bandwidth_cross_validation_matches_reference(spark, data_dir):
    scores_df = plans.bandwidth_cross_validation(spark, data_dir).orderBy("factor")
    for trials, values in pair_results_with_samples(
        scores_df, load_series_samples(data_dir, each_point_once=True)
    ):
        assert list(trials.factor) == [0.25, 0.5, 1, 2, 4] and set(trials.n) == {
            len(values)
        }
        assert_allclose(trials.bandwidth, trials.factor * silverman(values), rtol=1e-9)
        for trial in trials.itertuples():
            kernels = evaluate_gaussian_kernels(values, values, trial.bandwidth)
            np.fill_diagonal(kernels, 0)
            assert trial.score == pytest.approx(
                np.log(0.001 + kernels.sum(axis=1) / (len(values) - 1)).mean(), abs=1e-3
            )
        assert list(trials.factor[trials.chosen]) == [
            max(zip(trials.score, trials.factor))[1]
        ]


def test_mode_climb_converges_to_first_local_maximum(spark, data_dir):
    for modes, values in pair_results_with_samples(
        plans.density_mode_climb(spark, data_dir), load_series_samples(data_dir)
    ):
        bandwidth = silverman(values)
        assert sorted(modes.start_percent) == [10, 30, 50, 70, 90]
        for row in modes.itertuples():
            assert (
                row.start_x
                == np.sort(values)[-(-len(values) * row.start_percent // 100) - 1]
            )
            path_densities = evaluate_gaussian_kernels(
                np.linspace(row.start_x, row.mode_x, 500), values, bandwidth
            ).mean(axis=1)
            assert (np.diff(path_densities) >= -1e-9 * path_densities[-1]).all()
            assert row.mode_density == pytest.approx(path_densities[-1], rel=1e-9)
            adjacent_densities = evaluate_gaussian_kernels(
                row.mode_x + np.array([-0.005, 0.005]) * bandwidth, values, bandwidth
            ).mean(axis=1)
            assert (adjacent_densities < path_densities[-1]).all()


def reference_mixture(values):
    overall_std = values.std()
    weights = np.full(2, 0.5)
    means = values.mean() + np.array([-overall_std, overall_std])
    stds = np.full(2, overall_std)
    for _ in range(20):
        log_density = (
            np.log(weights / stds) - ((values[:, None] - means) / stds) ** 2 / 2
        )
        responsibilities = np.exp(log_density - np.logaddexp(*log_density.T)[:, None])
        weights = responsibilities.mean(axis=0)
        means = values @ responsibilities / responsibilities.sum(axis=0)
        variances = (responsibilities * (values[:, None] - means) ** 2).sum(
            axis=0
        ) / responsibilities.sum(axis=0)
        stds = np.maximum(np.sqrt(variances), 0.01 * overall_std)
    return np.array([weights, means, stds]).T


def test_mixture(spark, data_dir):
    for fit, values in pair_results_with_samples(
        plans.series_mixture_fit(spark, data_dir).orderBy("component"),
        load_series_samples(data_dir),
    ):
        assert list(fit.component) == [1, 2] and set(fit.n) == {len(values)}
        assert_allclose(
            fit[["weight", "mean", "deviation"]],
            reference_mixture(values),
            rtol=1e-8,
            atol=1e-12,
        )


def test_mixture_when_hot_groups_exceed_tracking_limit(
    spark, awkward_dir, crowded, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", 3)
    test_mixture(spark, awkward_dir)
