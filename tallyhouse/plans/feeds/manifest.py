"""Metadata queries over feed file names and arrival times. File content is never read."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start_from_end_date
from tallyhouse.functions.feed_names import is_eligible, parse_name_fields, name_verdict
from tallyhouse.operators.skew import GroupOps, apply_per_group
from tallyhouse.sources.tables import FEED_FILES

# A report covers one period of an advertiser, and has one slot for each of its feeds.
PERIOD_KEY = ("advertiser", "end_date")
SLOT_KEY = (*PERIOD_KEY, "audience", "report")
# Identifies a recurring feed across periods.
SUBJECT_KEY = ("advertiser", "audience", "report")
# Deduplication order within a slot: the file that sorts last is kept, even if its content is invalid.
PRECEDENCE = ("file_name", "arrived_at", "file_id")
# The last run for a month is at noon on the first day of the next.
LAST_POLL_HOUR = 12


def filter_eligible_files(files: DataFrame) -> DataFrame:
    """Filter uploads to eligible feed files and add the fields parsed from their names."""
    return files.filter(is_eligible("file_name")).withColumns(
        parse_name_fields("file_name")
    )


def period_start() -> Column:
    """Aggregate to the `start_date` of a period's last file by name. Start date is not part of the period key."""
    return F.max_by("start_date", "file_name").alias("start_date")


def feed_name_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload with its file name validation result and, if eligible, the parsed name fields."""
    validated = FEED_FILES.read(spark, data_dir).withColumn(
        "verdict", name_verdict("file_name")
    )
    eligible = F.col("verdict") == "eligible"
    fields = (
        F.when(eligible, field).alias(name)
        for name, field in parse_name_fields("file_name").items()
    )
    return validated.select("file_id", "file_name", "verdict", *fields)


def _load_eligible_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_eligible_files(
        FEED_FILES.read(spark, data_dir).select("file_name").distinct()
    )


def feed_files_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each advertiser's distinct feed file names, with their sort position and the advertiser's file count."""

    def add_position_and_count(names: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.with_totals(
            group_ops.with_position(names, ["file_name"]), n_files=F.count("*")
        )

    return apply_per_group(
        _load_eligible_names(spark, data_dir).select("advertiser", "file_name"),
        ["advertiser"],
        add_position_and_count,
    )


def feed_files_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's reporting periods with the source file names for each report."""
    names = _load_eligible_names(spark, data_dir)
    periods = names.groupBy(*PERIOD_KEY).agg(
        period_start(),
        F.size(F.collect_set("start_date")).cast("long").alias("n_start_dates"),
        F.count("*").alias("n_files"),
        F.sort_array(F.collect_list("file_name")).alias("file_names"),
    )
    return periods.join(
        names.groupBy("advertiser").agg(F.count("*").alias("advertiser_files")),
        "advertiser",
    )


def feed_delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and missing feeds per advertiser and month, using the last poll as the deadline.

    A feed is expected every month from its own first month through its advertiser's last.
    """
    month = F.col("month")
    arrived_at = F.col("arrived_at")
    deliveries = (
        filter_eligible_files(FEED_FILES.read(spark, data_dir))
        .groupBy(*SUBJECT_KEY, "end_date")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .withColumn("month", month_start_from_end_date("end_date"))
        .filter(month.isNotNull())
        .withColumn(
            "is_first", month == F.min(month).over(Window.partitionBy(*SUBJECT_KEY))
        )
    )
    last_poll = F.add_months(month, 1).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(LAST_POLL_HOUR)
    )
    monthly_counts = deliveries.groupBy("advertiser", "month").agg(
        F.count_if("is_first").alias("n_new"),
        F.count_if(arrived_at <= last_poll).alias("n_on_time"),
        F.count_if(arrived_at > last_poll).alias("n_late"),
    )

    # Fill gaps: each month with deliveries also generates rows for the empty months that follow it.
    month_window = Window.partitionBy("advertiser").orderBy("month")
    months_until_next = F.coalesce(
        F.months_between(F.lead(month).over(month_window), month).cast("int"), F.lit(1)
    )
    delivery_counts = (
        F.when(F.col("later") == 0, F.col(name)).otherwise(0).alias(name)
        for name in ("n_on_time", "n_late")
    )
    return (
        monthly_counts.withColumns(
            {
                "n_expected": F.sum("n_new").over(month_window),
                "until_next": months_until_next,
            }
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.col("until_next") - 1)))
        .select(
            "advertiser",
            F.add_months(month, "later").alias("month_start"),
            "n_expected",
            *delivery_counts
        )
        .withColumn("n_missing", F.expr("n_expected - n_on_time - n_late"))
    )
