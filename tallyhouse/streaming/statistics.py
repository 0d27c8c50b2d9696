"""Streaming aggregations for word counts, cohort means, bandwidths and densities.

Partial aggregation runs before the shuffle, so a hot key sends only one row per task to its state partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numeric import (
    SQRT_TWO_PI,
    grid_point,
    is_finite,
    silverman_bandwidth,
)
from tallyhouse.operators.frames import zero_negligible_values
from tallyhouse.operators.kernel_cells import (
    EXACT,
    compute_bandwidth,
    summarise_samples,
)
from tallyhouse.operators.words import explode_words
from tallyhouse.plans.passengers.register import with_labels
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.tables import BOOK_LINES, OBSERVATIONS, PASSENGERS
from tallyhouse.streaming.runner import (
    deduplicate_stream,
    materialize_aggregates,
    replay_table,
)

# One grid point per state row would need a lookup per point, while a full grid per row is too wide for codegen.
_POINTS_PER_STATE_ROW = 20


def keep_word_counts(lines: DataFrame, root: str) -> DataFrame:
    """Maintain the `word_counts` table with each word's count and latest load time."""
    counts = (
        explode_words(lines, "line_text", ["loaded_at"])
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.max("loaded_at").alias("last_seen"))
    )
    return materialize_aggregates(counts, root, "word_counts", ["word"])


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all book lines and return the running word counts."""
    stream = replay_table(spark, BOOK_LINES, data_dir, "loaded_at")
    return keep_word_counts(stream, new_scratch_path(spark, "word-stream"))


def keep_cohort_means(passengers: DataFrame, root: str) -> DataFrame:
    """Maintain the `cohort_means` table with the survival rate and mean age per class and person type."""
    group_cols = ["pclass", "person"]
    means = (
        with_labels(passengers)
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            F.count("survived").alias("n_outcomes"),
            F.avg("survived").alias("mean_survived"),
            F.count("age").alias("n_ages"),
            F.avg("age").alias("mean_age"),
            F.max("received_at").alias("last_received"),
        )
    )
    return materialize_aggregates(means, root, "cohort_means", group_cols)


def stream_cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all passenger records and return the survival rate and mean age per cohort."""
    stream = replay_table(spark, PASSENGERS, data_dir, "received_at")
    return keep_cohort_means(stream, new_scratch_path(spark, "cohort-stream"))


def keep_monthly_bandwidths(observations: DataFrame, root: str) -> DataFrame:
    """Maintain the `monthly_bandwidths` table with the value range and bandwidth per series and observation month."""
    group_cols = ["series", "month_start"]
    readings = observations.filter(is_finite("reading")).select(
        "point_id", "series", month_start("observed_at").alias("month_start"), "reading"
    )
    points = deduplicate_stream(readings.dropna(subset=group_cols), "point_id")
    stats = summarise_samples(points, "reading", group_cols).withColumn(
        "bandwidth", compute_bandwidth(silverman_bandwidth)
    )
    return materialize_aggregates(
        zero_negligible_values(stats.drop("deviation")),
        root,
        "monthly_bandwidths",
        group_cols,
    )


def stream_monthly_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all observations, including late and duplicate ones, and return monthly range and bandwidth per series."""
    stream = replay_table(spark, OBSERVATIONS, data_dir, "observed_at")
    return keep_monthly_bandwidths(stream, new_scratch_path(spark, "bandwidth-stream"))


def keep_series_densities(
    observations: DataFrame,
    root: str,
    low: float = -8.0,
    high: float = 8.0,
    points: int = 100,
    bandwidth: float = 0.25,
) -> DataFrame:
    """Maintain the `series_densities` table with a kernel density estimate per series.

    The grid and bandwidth are fixed in advance, so kernel sums are additive and the state size per series is constant.
    """

    def build_weight_sql(offset: int) -> str:
        z = f"(first_z + {offset * (high - low) / (points - 1) / bandwidth}d)"
        return f"sum(if(abs({z}) <= {EXACT.reach}d, exp(-0.5d * {z} * {z}), 0d))"

    def get_grid_x(index_col: str) -> Column:
        return grid_point(F.lit(low), F.lit(high), points, index_col)

    weights = F.expr(
        f"array({', '.join(map(build_weight_sql, range(_POINTS_PER_STATE_ROW)))})"
    )
    densities = (
        observations.filter(F.col("series").isNotNull() & is_finite("reading"))
        .withColumn(
            "first_i", F.explode(F.lit(list(range(0, points, _POINTS_PER_STATE_ROW))))
        )
        .withColumn("first_z", (get_grid_x("first_i") - F.col("reading")) / bandwidth)
        .groupBy("series", "first_i")
        .agg(F.count("*").alias("n"), weights.alias("weights"))
        .select("*", F.posexplode("weights").alias("place", "weight"))
        .withColumn("i", F.col("first_i") + F.col("place"))
        .filter(F.col("i") < points)
        .withColumn("kernel_sum", F.col("weight") / (bandwidth * SQRT_TWO_PI))
        .select(
            "series",
            "i",
            get_grid_x("i").alias("x"),
            "n",
            "kernel_sum",
            F.expr("kernel_sum / n AS density"),
        )
    )
    return materialize_aggregates(
        zero_negligible_values(densities), root, "series_densities", ["series", "i"]
    )


def stream_series_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all observations and return the kernel density estimate per series on a grid from -8 to 8."""
    stream = replay_table(spark, OBSERVATIONS, data_dir, "observed_at")
    return keep_series_densities(stream, new_scratch_path(spark, "density-stream"))
