"""Derived labels, profiling, previews and age imputation for the typed passenger table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import label_below, label_by_sum, recode, sum_of_counts
from tallyhouse.functions.numeric import finite_or_null
from tallyhouse.operators.frames import fill_nulls, profile, select_columns, slice_rows
from tallyhouse.operators.ranking import exact_median
from tallyhouse.operators.skew import join_summary
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import PASSENGERS

# Exclusive upper age limit for children, ports in reporting order, and the default for a missing port.
CHILD_AGE = 12
PORTS = ("S", "C", "Q")
DEFAULT_PORT = "S"
RELATIVES = ("sibsp", "parch")
HEAD_ROWS = 5


def has_outcome() -> Column:
    """Return whether the survival outcome is known. Codes other than 0 and 1 are treated as unknown."""
    return F.col("survived").isin(0, 1)


def with_labels(passengers: DataFrame) -> DataFrame:
    """Add `person`, `relatives`, `company`, `survivor` and `port_filled`; a non-finite `age` becomes null.

    `embarked` is left unchanged, so statistics by port exclude missing ports unless they use `port_filled`.
    """
    labelled = passengers.withColumns(
        {
            "age": finite_or_null("age"),
            "person": label_below("age", CHILD_AGE, "child", fallback="sex"),
            "relatives": sum_of_counts(RELATIVES),
            "company": label_by_sum(RELATIVES, positive="With Family", zero="Alone"),
            "survivor": recode("survived", {0: "no", 1: "yes"}),
        }
    )
    return fill_nulls(labelled, "embarked", DEFAULT_PORT, into="port_filled")


def passenger_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's person type, family label, imputed port and outcome label."""
    labelled = with_labels(PASSENGERS.read(spark, data_dir))
    return labelled.select(
        "row_id", "person", "relatives", "company", "port_filled", "survivor"
    )


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the passenger table: its type, non-missing count and value range."""
    return profile(PASSENGERS.read(spark, data_dir), identifiers=["row_id"])


def preview(
    passengers: DataFrame, columns: Sequence[str | int], start: int = 0, stop: int = 10
) -> DataFrame:
    """Return a slice of the labelled passengers in `row_id` order, selecting columns by name or zero-based index."""
    labelled = with_labels(passengers)
    position = F.col("position")
    return slice_rows(labelled, ["row_id"], start, stop).select(
        position,
        (position < HEAD_ROWS).alias("in_head"),
        *select_columns(labelled, *columns).columns
    )


def passenger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten passenger rows, with the first five flagged as `in_head`."""
    first_rows = preview(
        PASSENGERS.read(spark, data_dir),
        ["row_id", "survived", "pclass", "sex", "age", "person"],
    )
    return first_rows.withColumn("position", F.col("position").cast("int"))


def age_fill_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median for the passenger's class and sex, falling back to the overall median."""
    passengers = with_labels(PASSENGERS.read(spark, data_dir))
    cohort = F.when(
        F.col("pclass").isNotNull() & F.col("sex").isNotNull(),
        F.concat_ws("/", "pclass", "sex"),
    )
    passengers = passengers.select("row_id", "age", cohort.alias("cohort"))
    # Emit each age under both its own cohort and an overall cohort (""), so one ranking yields all the medians.
    ages = passengers.select(
        F.explode(F.array("cohort", F.lit(""))).alias("cohort"), "age"
    ).dropna()
    medians = checkpoint(exact_median(ages, ["cohort"], "age"))
    overall_median = medians.filter(F.col("cohort") == "").select("median").scalar()
    origin = (
        F.when(F.col("age").isNotNull(), "own")
        .when(F.col("median").isNotNull(), "cohort")
        .otherwise("overall")
    )
    return join_summary(passengers, medians, ["cohort"], "left").select(
        "row_id",
        F.coalesce("age", "median", overall_median).alias("age_filled"),
        origin.alias("origin"),
    )
