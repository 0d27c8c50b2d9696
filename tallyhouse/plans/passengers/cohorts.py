"""Survival and age statistics by class, person type, port and family status (`company`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import scott_bandwidth
from tallyhouse.operators.cohorts import (
    Breakdown,
    cohort_intervals,
    cohort_means,
    group_mean,
)
from tallyhouse.operators.density import (
    Smoothing,
    clip_curve,
    grouped_density,
    smoothed_rate,
)
from tallyhouse.operators.frames import (
    category_positions,
    order_categories,
    profile,
    zero_negligible_values,
)
from tallyhouse.operators.skew import join_summary
from tallyhouse.plans.passengers.loading import SCHEMA, parse_passengers
from tallyhouse.plans.passengers.register import PORTS, has_outcome, with_labels
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import PASSENGER_FILES, PASSENGERS

# Breakdowns reported with error bars, followed by the full set used in the cohort report.
ERROR_BAR_BREAKDOWNS = (
    Breakdown("class_sex", "survived", "pclass", "sex"),
    Breakdown("class_person", "survived", "pclass", "person"),
    Breakdown("age_class_person", "age", "pclass", "person"),
    Breakdown("port", "survived", "embarked"),
    Breakdown("age_company", "age", "company"),
)
BREAKDOWNS = (
    *ERROR_BAR_BREAKDOWNS,
    Breakdown("person_class", "survived", "person", "pclass"),
    Breakdown("port_ordered", "survived", "embarked", order=PORTS),
    Breakdown("class_person_ordered", "survived", "pclass", "person", order=(1, 2, 3)),
)
# Captions for the person types, assigned in order of first appearance.
CAPTIONS = ("Men", "Women", "Children")
CUBE_DIMENSIONS = ("pclass", "person", "embarked", "company")


def _load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(PASSENGERS.read(spark, data_dir))


def write_cohort_report(
    files: DataFrame, root: str, error_bars: bool = False
) -> DataFrame:
    """Write the typed `passengers`, `profile` and `breakdowns` tables under `root` and return `breakdowns`."""
    compute_breakdowns = cohort_intervals if error_bars else cohort_means
    with Journal(files.sparkSession, root).increment() as increment:
        typed = parse_passengers(files).select(*(field.name for field in SCHEMA))
        passengers = increment.replace("passengers", typed)
        increment.replace("profile", profile(passengers))
        return increment.replace(
            "breakdowns", compute_breakdowns(with_labels(passengers), BREAKDOWNS)
        )


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight survival and age breakdowns from the raw passenger lists."""
    files = PASSENGER_FILES.read(spark, data_dir, spread=True)
    return write_cohort_report(files, new_scratch_path(spark, "cohort-report"))


def cohort_report_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight breakdowns from the raw passenger lists, with a 95% bootstrap interval for each mean."""
    files = PASSENGER_FILES.read(spark, data_dir, spread=True)
    return write_cohort_report(
        files, new_scratch_path(spark, "cohort-report"), error_bars=True
    )


def cohort_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean survival and age per cohort, with 95% confidence intervals from 1000 bootstrap resamples."""
    return cohort_intervals(
        _load_passengers(spark, data_dir), ERROR_BAR_BREAKDOWNS
    ).drop("position")


def survival_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean survival per port, once excluding missing ports and once imputing the default port."""
    ports = _load_passengers(spark, data_dir).select(
        "survived",
        F.col("embarked").alias("as_given"),
        F.col("port_filled").alias("filled"),
    )
    unpivoted = ports.unpivot("survived", ["as_given", "filled"], "treatment", "port")
    means = order_categories(
        group_mean(unpivoted, ["treatment", "port"], "survived"), "port", PORTS
    )
    return means.select(
        "treatment", "port", "position", "n", F.col("mean").alias("mean_survived")
    )


def person_survival_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean survival by class and person type. Types are numbered and captioned by first appearance."""
    passengers = _load_passengers(spark, data_dir)
    means = group_mean(passengers, ["pclass", "person"], "survived")
    return means.join(
        category_positions(passengers, "person", "row_id", CAPTIONS), "person"
    ).select(
        "pclass",
        "person",
        "position",
        "caption",
        "n",
        F.col("mean").alias("mean_survived"),
    )


def cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube survival and age by class, person type, port and family status, including all subtotals."""
    # Pre-aggregate to the finest grain so the cube's 16 grouping sets replicate aggregates, not passenger rows.
    base_aggregates = (
        _load_passengers(spark, data_dir)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("entries"),
            F.count_if(has_outcome()).alias("outcomes"),
            F.count_if(F.col("survived") == 1).alias("survivors"),
            F.count("age").alias("ages"),
            F.sum("age").alias("years"),
        )
    )
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    cube = base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        grouped_by.alias("dims"),
        F.sum("entries").alias("n"),
        F.sum("outcomes").alias("n_known"),
        F.try_divide(F.sum("survivors"), F.sum("outcomes")).alias("survival_rate"),
        F.try_divide(F.sum("years"), F.sum("ages")).alias("mean_age"),
    )
    return cube.select(
        "dims", *CUBE_DIMENSIONS, "n", "n_known", "survival_rate", "mean_age"
    )


def ship_survival_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ship's survivor count with the count expected from its mix of classes and person types."""
    cohort_key = ["pclass", "person"]
    known_outcomes = _load_passengers(spark, data_dir).filter(has_outcome())
    rates = known_outcomes.groupBy(*cohort_key).agg(F.avg("survived").alias("rate"))
    return (
        join_summary(
            known_outcomes.filter(F.col("ship").isNotNull()), rates, cohort_key
        )
        .groupBy("ship")
        .agg(
            F.count("*").alias("n"),
            F.sum("survived").alias("survivors"),
            F.sum("rate").alias("expected"),
        )
        .withColumn("ratio", F.try_divide("survivors", "expected"))
    )


def age_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age density per sex and per person type, clipped to the range from zero to the maximum age."""
    passengers = _load_passengers(spark, data_dir)
    facets = passengers.unpivot("age", ["sex", "person"], "facet", "cohort")
    curves = clip_curve(
        grouped_density(facets, "age", ["facet", "cohort"]), passengers, "age"
    )
    return zero_negligible_values(curves.drop("kernel_sum"))


def survival_by_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival rate by age for each class and sex, using Gaussian kernel smoothing."""
    passengers = (
        _load_passengers(spark, data_dir)
        .filter(has_outcome())
        .dropna(subset=["pclass", "sex"])
    )
    curves = smoothed_rate(
        passengers,
        "age",
        "survived",
        ["pclass", "sex"],
        Smoothing(scott_bandwidth, pad=0.0),
    )
    return zero_negligible_values(curves.withColumnRenamed("rate", "survival_rate"))
