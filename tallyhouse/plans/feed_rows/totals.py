"""Feed volumes, totals, month-over-month changes and distributions. No query shuffles an entire feed to one task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cut_rule import DEFAULT_RULE
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.density import grouped_density
from tallyhouse.operators.frames import zero_negligible_values
from tallyhouse.operators.skew import join_summary, split_hot_groups
from tallyhouse.plans.feed_rows.ranking import FEED_KEY, SUBJECT_KEY, is_usable
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import FEED_ROWS

ROLLUP_DIMENSIONS = ("report", "audience", "end_date", "advertiser")
REPORT_KEY = ("report", "entry_key")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def _load_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FEED_ROWS.read(spark, data_dir).filter(is_usable())


def feed_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed: row counts after each filter, heavy rows, distinct keys and the applicable cutoff rule."""
    usable_value = F.when(is_usable(), F.col("entry_value"))
    grouped_by_feed = FEED_ROWS.read(spark, data_dir).groupBy(*FEED_KEY)
    return grouped_by_feed.agg(
        F.count("*").alias("n_rows"),
        F.count("entry_key").alias("n_keyed"),
        F.count(usable_value).alias("n_usable"),
        F.count_if(DEFAULT_RULE.is_heavy_value(usable_value)).alias("n_heavy"),
        F.count_distinct(F.when(is_usable(), F.col("entry_key"))).alias("n_keys"),
        F.coalesce(F.sum(usable_value), F.lit(0.0)).alias("total_value"),
    ).withColumn("cut_rule", DEFAULT_RULE.label("n_heavy"))


def _aggregate_rollup_levels(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    grouping_sets = [
        ROLLUP_DIMENSIONS[:depth] for depth in range(1, len(ROLLUP_DIMENSIONS) + 1)
    ]
    depth = (len(ROLLUP_DIMENSIONS) - F.bit_count(F.grouping_id())).alias("depth")
    return df.groupingSets(grouping_sets, *ROLLUP_DIMENSIONS).agg(depth, *agg_exprs)


def _count_distinct_keys_sorted(rows_df: DataFrame) -> DataFrame:
    """Count distinct keys at each rollup depth using a single sort instead of a hash table of keys.

    With a key's rows sorted in drill-down order, a row counts as new starting at the first depth where it differs
    from the previous row. Each key is therefore counted exactly once in every group that contains it.
    """
    # Sort by the hash first, because keys such as URLs share long prefixes.
    hashed_df = rows_df.withColumn("key_hash", F.xxhash64(*REPORT_KEY))
    key_window = Window.partitionBy("key_hash", *REPORT_KEY).orderBy(
        *ROLLUP_DIMENSIONS[1:]
    )
    change_flags = [F.lag("entry_key").over(key_window).isNull()]
    change_flags += [
        ~F.lag(dimension).over(key_window).eqNullSafe(F.col(dimension))
        for dimension in ROLLUP_DIMENSIONS[1:]
    ]
    first_changed_depth = F.coalesce(
        *(
            F.when(has_changed, depth)
            for depth, has_changed in enumerate(change_flags, 1)
        )
    )
    count_columns = [f"new_in_{dimension}" for dimension in ROLLUP_DIMENSIONS]
    new_key_counts = (
        F.count_if(F.col("new_from") <= depth).alias(name)
        for depth, name in enumerate(count_columns, 1)
    )
    feed_counts_df = (
        hashed_df.withColumn("new_from", first_changed_depth)
        .groupBy(*ROLLUP_DIMENSIONS)
        .agg(*new_key_counts)
    )
    rollup_df = _aggregate_rollup_levels(
        feed_counts_df, *(F.sum(name).alias(name) for name in count_columns)
    )
    return rollup_df.withColumn(
        "n_keys", F.element_at(F.array(*count_columns), F.col("depth"))
    ).drop(*count_columns)


def feed_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and exact distinct counts per report, drilled down by audience, period and advertiser."""
    usable_df = _load_usable_rows(spark, data_dir)
    # Only the distinct key count needs a row-level shuffle. The other metrics roll up from per-feed aggregates.
    regular_df, hot_df = split_hot_groups(usable_df, REPORT_KEY)
    key_counts_df = _count_distinct_keys_sorted(regular_df)
    if hot_df is not None:
        # A hot key has too many rows to sort in one task, so reduce them with map-side partial aggregation.
        key_counts_df = key_counts_df.unionByName(
            _aggregate_rollup_levels(
                hot_df, F.count_distinct("entry_key").alias("n_keys")
            )
        )
    feed_totals_df = usable_df.groupBy(*ROLLUP_DIMENSIONS).agg(
        F.count("*").alias("n"), F.sum("entry_value").alias("total")
    )
    rollup_df = _aggregate_rollup_levels(
        feed_totals_df.withColumn("owner", F.col("advertiser")),
        F.sum("n").alias("n_rows"),
        F.count_distinct("owner").alias("n_advertisers"),
        F.sum("total").alias("total_value"),
    )
    agg_exprs = (
        F.sum(name).alias(name)
        for name in ("n_rows", "n_keys", "n_advertisers", "total_value")
    )
    return (
        rollup_df.unionByName(key_counts_df, allowMissingColumns=True)
        .groupBy("depth", *ROLLUP_DIMENSIONS)
        .agg(*agg_exprs)
    )


def key_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare key totals between consecutive calendar months that both have data, including new and dropped keys."""
    rows_df = _load_usable_rows(spark, data_dir).select(
        *SUBJECT_KEY, "entry_key", "entry_value", month_start("end_date").alias("month")
    )
    month = F.col("month")
    next_month = F.add_months("month", 1)
    subject_window = Window.partitionBy(*SUBJECT_KEY).orderBy("month")
    # Each month is used in up to two comparisons: once as the current month and once as the previous month.
    comparisons = F.array(
        F.when(F.add_months(F.lag(month).over(subject_window), 1) == month, month),
        F.when(F.lead(month).over(subject_window) == next_month, next_month),
    )
    months_df = (
        rows_df.select(*SUBJECT_KEY, "month")
        .distinct()
        .withColumn("comparisons", F.array_compact(comparisons))
    )
    is_current = month == F.col("month_start")
    value = F.col("entry_value")
    change_type = (
        F.when(F.isnull("previous_total"), "new")
        .when(F.isnull("total"), "gone")
        .otherwise("stayed")
    )
    return (
        join_summary(rows_df, months_df, [*SUBJECT_KEY, "month"])
        .withColumn("month_start", F.explode("comparisons"))
        .groupBy(*SUBJECT_KEY, "month_start", "entry_key")
        .agg(
            F.sum(F.when(is_current, value)).alias("total"),
            F.sum(F.when(~is_current, value)).alias("previous_total"),
        )
        .withColumns(
            {"ratio": F.col("total") / F.col("previous_total"), "movement": change_type}
        )
    )


def feed_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of log10 values per report, to help evaluate the cutoff thresholds."""
    log_values_df = _load_usable_rows(spark, data_dir).select(
        "report", F.log10("entry_value").alias("log_value")
    )
    curves_df = grouped_density(log_values_df, "log_value", ["report"])
    return zero_negligible_values(curves_df.select("report", "i", "x", "n", "density"))


def approx_feed_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of values per advertiser and report."""
    estimates = F.percentile_approx(
        "entry_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _load_usable_rows(spark, data_dir)
        .groupBy("advertiser", "report")
        .agg(
            F.count("*").alias("n"),
            F.max("entry_value").alias("largest"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def update_key_sketches(rows_df: DataFrame, root: str) -> DataFrame:
    """Upsert an HLL sketch per report and month into `key_sketches`, and estimate distinct keys from the full table.

    Each month in `rows_df` must be complete, because it replaces the stored sketch. Earlier months are not rescanned.
    """
    sketch_key = ["report", "month_start"]
    sketches_df = (
        rows_df.filter(F.col("entry_key").isNotNull())
        .withColumn("month_start", month_start("end_date"))
        .groupBy(*sketch_key)
        .agg(F.count("*").alias("n_rows"), distinct_sketch("entry_key").alias("sketch"))
    )
    journal = Journal(rows_df.sparkSession, root)
    with journal.increment() as increment:
        increment.upsert("key_sketches", sketches_df, key=sketch_key)
    cumulative_window = Window.partitionBy("report").orderBy("month_start")
    return journal.read("key_sketches").select(
        *sketch_key,
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("keys_in_month"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "keys_to_date"
        ),
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts per report."""
    return update_key_sketches(
        FEED_ROWS.read(spark, data_dir), new_scratch_path(spark, "key-sketches")
    )
