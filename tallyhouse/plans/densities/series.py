"""Distribution estimates, computed independently for each series of measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numeric import (
    finite_or_null,
    is_finite,
    scott_bandwidth,
    zero_if_negligible,
)
from tallyhouse.operators.density import (
    SILVERMAN,
    Smoothing,
    density_drift,
    density_peaks,
    grouped_density,
    kernel_density,
    rug,
)
from tallyhouse.operators.frames import zero_negligible_values
from tallyhouse.operators.kernel_cells import (
    APPROXIMATE,
    compute_bandwidth,
    summarise_samples,
)
from tallyhouse.operators.mixture import fit_two_gaussians
from tallyhouse.operators.modes import find_modes
from tallyhouse.operators.point_density import cross_validate_bandwidth, point_density
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import OBSERVATIONS

SERIES = ("series",)
FINE_POINTS = 1024


def _load_readings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load observations with a non-null series and a finite reading."""
    return OBSERVATIONS.read(spark, data_dir, spread).filter(
        F.col("series").isNotNull() & is_finite("reading")
    )


def series_bandwidths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' moments, padded grid bounds, and Silverman and Scott bandwidths."""
    observations = OBSERVATIONS.read(spark, data_dir).filter(
        F.col("series").isNotNull()
    )
    stats_df = summarise_samples(
        observations, finite_or_null("reading"), SERIES, F.count("*").alias("n_rows")
    )
    stddev = F.when(F.col("smallest") == F.col("largest"), 0.0).otherwise(
        F.col("deviation")
    )
    return zero_negligible_values(
        stats_df.withColumns(SILVERMAN.extent()).select(
            "series",
            "n",
            (F.col("n_rows") - F.col("n")).alias("n_unusable"),
            "mean",
            stddev.alias("deviation"),
            "grid_low",
            "grid_high",
            F.col("bandwidth").alias("silverman"),
            compute_bandwidth(scott_bandwidth).alias("scott"),
        )
    )


def rug_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct reading per series, for a rug plot."""
    return rug(OBSERVATIONS.read(spark, data_dir), "reading", SERIES)


def series_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a kernel density for each series, using its own 100-point grid and bandwidth."""
    curves = kernel_density(_load_readings(spark, data_dir), "reading", SERIES)
    return zero_negligible_values(
        curves.select("series", "i", "x", "kernel_sum", "density")
    )


def series_density_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks of each series' density curve. Multiple peaks indicate a mixture of populations."""
    peaks = density_peaks(
        grouped_density(_load_readings(spark, data_dir), "reading", SERIES, SILVERMAN),
        SERIES,
    )
    return zero_negligible_values(
        peaks.select("series", "i", "x", "density", "n_peaks")
    )


def monthly_density_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's drift from its series' overall distribution, from 0 (identical) to 1 (disjoint)."""
    timestamped_df = _load_readings(spark, data_dir).filter(
        F.col("observed_at").isNotNull()
    )
    monthly_df = timestamped_df.withColumn("month_start", month_start("observed_at"))
    drift = density_drift(monthly_df, "reading", SERIES, "month_start")
    return zero_negligible_values(drift.withColumnRenamed("n", "n_readings"))


def approx_fine_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate a 1024-point density curve for each series, to within 0.1% of the exact curve."""
    smoothing = Smoothing(points=FINE_POINTS)
    curves = kernel_density(
        _load_readings(spark, data_dir),
        "reading",
        SERIES,
        smoothing,
        accuracy=APPROXIMATE,
    )
    return curves.filter(F.col("bandwidth").isNotNull()).select(
        "series", "i", zero_if_negligible("x").alias("x"), "bandwidth", "density"
    )


def approx_point_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the series' density at each measurement, to within 0.1%. Outliers have low density."""
    readings = _load_readings(spark, data_dir).select("point_id", "series", "reading")
    return point_density(readings, "reading", SERIES).distinct()


def bandwidth_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score five bandwidths per series by leave-one-out cross-validation and flag the best."""
    # Deduplicate first, since a redelivered measurement would predict its original perfectly.
    deduplicated_df = (
        _load_readings(spark, data_dir, spread=True)
        .select("point_id", "series", "reading")
        .distinct()
    )
    return cross_validate_bandwidth(
        checkpoint(deduplicated_df.drop("point_id")), "reading", SERIES
    )


def density_mode_climb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the modes of each series' density by hill climbing from five of its percentiles."""
    return find_modes(_load_readings(spark, data_dir), "reading", SERIES)


def series_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component Gaussian mixture to each series with 20 iterations of expectation-maximisation."""
    return zero_negligible_values(
        fit_two_gaussians(_load_readings(spark, data_dir), "reading", SERIES)
    )
