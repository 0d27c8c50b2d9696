"""Rank feed rows and apply cutoffs to select the rows to publish."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.cut_rule import DEFAULT_RULE, TopRowsRule
from tallyhouse.functions.numeric import finite_or_null, is_finite
from tallyhouse.operators.ranking import (
    apply_cutoff_and_deduplicate,
    top_k_per_group,
    with_position,
)
from tallyhouse.operators.skew import GroupOps, apply_per_group
from tallyhouse.sources.tables import FEED_ROWS, FEED_RUNS

# A subject identifies an advertiser's report for one audience. A feed is one reporting period of a subject.
SUBJECT_KEY = ("advertiser", "audience", "report")
FEED_KEY = (*SUBJECT_KEY, "end_date")
ROW_COLUMNS = ("row_id", *FEED_KEY, "entry_key", "entry_value")
TOP_KEYS = 1000


def is_usable() -> Column:
    """Return a predicate for publishable rows: a non-null key and a finite, positive value."""
    return (
        F.col("entry_key").isNotNull()
        & (F.col("entry_value") > 0)
        & is_finite("entry_value")
    )


def order_by_value_desc() -> list[Column]:
    """Return the feed sort order: value descending, nulls last, with ties broken by delivery order."""
    return [F.desc_nulls_last("entry_value"), F.asc("row_id")]


def ranked_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rows with a non-null key within each feed by descending value."""
    keyed_df = (
        FEED_ROWS.read(spark, data_dir)
        .filter(F.col("entry_key").isNotNull())
        .select(*ROW_COLUMNS)
    )
    return with_position(
        keyed_df.withColumn("entry_value", finite_or_null("entry_value")),
        FEED_KEY,
        order_by_value_desc(),
    )


def top_rows_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 usable rows of each feed by value."""
    usable_df = FEED_ROWS.read(spark, data_dir).filter(is_usable()).select(*ROW_COLUMNS)
    return top_k_per_group(
        usable_df, FEED_KEY, order_by_value_desc(), DEFAULT_RULE.top_rows
    )


def select_publishable_keys(
    rows_df: DataFrame, rule: TopRowsRule = DEFAULT_RULE
) -> DataFrame:
    """Apply the cutoff to each feed before deduplicating keys, keeping each key's first position and last value."""
    keys_df = apply_cutoff_and_deduplicate(
        rows_df.filter(is_usable()).select(*ROW_COLUMNS),
        FEED_KEY,
        "entry_key",
        "entry_value",
        "row_id",
        rule,
    )
    return keys_df.select(
        *FEED_KEY,
        "entry_key",
        "entry_value",
        "position",
        rule.label("n_heavy").alias("cut_rule")
    )


def adaptive_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publishable keys from each feed's top 1000 rows or, for heavy feeds, all rows with a value >= 150."""
    return select_publishable_keys(FEED_ROWS.read(spark, data_dir))


def advertiser_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 keys by total value across all periods, per advertiser, audience and report."""

    def select_top_keys(usable_df: DataFrame, group_ops: GroupOps) -> DataFrame:
        key_totals_df = (
            group_ops.gather(usable_df)
            .groupBy(*SUBJECT_KEY, "entry_key")
            .agg(
                F.sum("entry_value").alias("total"),
                F.count_distinct("end_date").alias("n_periods"),
            )
        )
        # Round to four decimals so that floating-point summation order does not affect the ranking.
        key_totals_df = group_ops.with_totals(
            key_totals_df, overall=F.sum("total")
        ).withColumn("standing", F.round("total", 4))
        return group_ops.top_k(
            key_totals_df, [F.desc("standing"), "entry_key"], TOP_KEYS
        )

    top_keys_df = apply_per_group(
        FEED_ROWS.read(spark, data_dir).filter(is_usable()),
        SUBJECT_KEY,
        select_top_keys,
    )
    share = F.col("total") / F.col("overall")
    return top_keys_df.select(
        *SUBJECT_KEY,
        "entry_key",
        "position",
        "total",
        "n_periods",
        share.alias("share")
    )


def min_value_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and share of value that each scheduled `min_value` would publish from all feeds."""
    rule, value = DEFAULT_RULE, F.col("entry_value")
    usable_df = (
        FEED_ROWS.read(spark, data_dir)
        .filter(is_usable())
        .select(*FEED_KEY, "entry_value")
    )
    # Safe to collect: the schedule is a small config table that does not grow with the data.
    min_values = sorted(
        row[0]
        for row in FEED_RUNS.read(spark, data_dir)
        .select("min_value")
        .distinct()
        .collect()
    )
    min_values_array = F.lit(min_values).cast("array<int>")
    is_heavy = rule.is_heavy_feed("n_heavy")

    def aggregate_retained_rows(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        """Return one row per feed with the row count and total value retained under each minimum."""
        with_totals_df = group_ops.with_totals(
            group_ops.gather(df, [value.desc()]),
            n_heavy=F.count_if(rule.is_heavy_value(value)),
            n_usable=F.count("*"),
            total=F.sum(value),
        )
        retained_values = [
            F.when(~is_heavy | (value >= min_value), value) for min_value in min_values
        ]
        return (
            group_ops.top_k(
                with_totals_df, [value.desc()], rule.top_rows, exempt=is_heavy
            )
            .groupBy(*FEED_KEY, "n_heavy", "n_usable", "total")
            .agg(
                F.array(*map(F.count, retained_values))
                .cast("array<bigint>")
                .alias("kept_rows"),
                F.array(*map(F.sum, retained_values))
                .cast("array<double>")
                .alias("kept_values"),
            )
        )

    return (
        apply_per_group(usable_df, FEED_KEY, aggregate_retained_rows, store_hot=True)
        .select("*", F.posexplode(min_values_array).alias("setting", "min_value"))
        .groupBy("min_value", "advertiser", "report")
        .agg(
            F.count_if(is_heavy).alias("n_heavy_feeds"),
            F.sum("n_usable").alias("n_usable"),
            F.sum(F.get("kept_rows", "setting")).alias("n_kept"),
            F.coalesce(
                F.sum(F.get("kept_values", "setting")) / F.sum("total"), F.lit(0.0)
            ).alias("kept_share"),
        )
    )
