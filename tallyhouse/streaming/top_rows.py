"""Incrementally maintain each feed's publishable rows as new rows arrive.

State is kept in stored tables because a state store would send all rows of a hot feed through a single task.
`feed_weights` counts each feed's heavy values, and `kept_rows` holds the rows selected by the rule. If the minimum
is low enough to admit non-heavy values, `reserve` buffers those rows until their feed becomes heavy.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cut_rule import DEFAULT_RULE, TopRowsRule
from tallyhouse.operators.skew import (
    DistributedGroupOps,
    broadcast_if_small,
    get_hot_group_threshold,
)
from tallyhouse.plans.feed_rows.ranking import (
    FEED_KEY,
    ROW_COLUMNS,
    is_usable,
    order_by_value_desc,
)
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.journal import Increment
from tallyhouse.sources.tables import FEED_ROWS
from tallyhouse.streaming.runner import commit_batches, replay_table

_FEED_SCHEMA = "advertiser string, audience string, report string, end_date date"
_HEAVY_COUNTS_SCHEMA = f"{_FEED_SCHEMA}, n_heavy bigint"
_TOP_ROWS_SCHEMA = f"row_id bigint, {_FEED_SCHEMA}, entry_key string, entry_value double, cut_rule string"
# `row_id` alone is unique. Including the feed and rule in the key enables predicate pushdown on those columns.
_TOP_ROWS_KEY = ("row_id", *FEED_KEY, "cut_rule")


def _compute_heavy_counts(
    batch: DataFrame, previous_counts: DataFrame, rule: TopRowsRule
) -> DataFrame:
    """For each feed in the batch, count its new rows (`n_arrived`) and its heavy values before and after the batch."""
    return (
        batch.groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("n_arrived"),
            F.count_if(rule.is_heavy_value("entry_value")).alias("added"),
        )
        .join(
            previous_counts.select(*FEED_KEY, F.col("n_heavy").alias("n_before")),
            list(FEED_KEY),
            "left",
        )
        .fillna({"n_before": 0})
        .select(
            *FEED_KEY,
            "n_arrived",
            "n_before",
            (F.col("n_before") + F.col("added")).alias("n_heavy"),
        )
    )


def _prune_candidates(df: DataFrame, rule: TopRowsRule) -> DataFrame:
    """Limit each light feed to its top K rows in the batch, since no other new row can reach its overall top K."""
    is_heavy = rule.is_heavy_feed("n_heavy")
    return (
        DistributedGroupOps(FEED_KEY)
        .top_k(df, order_by_value_desc(), rule.top_rows, exempt=is_heavy)
        .drop("position")
    )


def _compute_changes(candidates: DataFrame, rule: TopRowsRule) -> DataFrame:
    """Return the rows to insert and delete (flagged `displaced`). Rows selected by the minimum value are final."""
    # A heavy feed can be arbitrarily large, so each of its rows gets its own window partition to avoid skew.
    is_heavy = rule.is_heavy_feed("n_heavy")
    rank_window = Window.partitionBy(
        *FEED_KEY, F.when(is_heavy, F.col("row_id"))
    ).orderBy(*order_by_value_desc())
    # A stored row with a non-heavy value can only qualify again through the `reserve` table.
    qualifies = rule.reaches_minimum("entry_value") & (
        F.isnull("cut_rule") | rule.is_heavy_value("entry_value")
    )
    should_keep = F.when(is_heavy, qualifies).otherwise(
        F.row_number().over(rank_window) <= rule.top_rows
    )
    rule_by_delete_flag = F.create_map(F.lit(True), "cut_rule", F.lit(False), "verdict")
    return (
        candidates.withColumn("verdict", F.when(should_keep, rule.label("n_heavy")))
        .filter(~F.col("verdict").eqNullSafe(F.col("cut_rule")))
        .select(
            *ROW_COLUMNS, F.explode(rule_by_delete_flag).alias("displaced", "cut_rule")
        )
        .filter(F.col("cut_rule").isNotNull())
    )


def _apply_batch(batch: DataFrame, increment: Increment, rule: TopRowsRule) -> None:
    journal = increment.journal
    is_heavy = rule.is_heavy_feed("n_heavy")
    counts = _compute_heavy_counts(
        batch, journal.read_or_empty("feed_weights", _HEAVY_COUNTS_SCHEMA), rule
    )
    counts = increment.upsert("feed_weights", counts, FEED_KEY)
    end_dates, max_light_rows = counts.agg(
        F.collect_set("end_date"), F.max(F.when(~is_heavy, F.col("n_arrived")))
    ).first()
    counts = broadcast_if_small(counts)
    is_in_affected_period = F.col("end_date").isin(end_dates)

    candidates = new_rows = batch.join(counts, list(FEED_KEY))
    if (max_light_rows or 0) > get_hot_group_threshold(batch.sparkSession):
        candidates = _prune_candidates(new_rows, rule)
    if rule.min_value <= rule.heavy_value:
        may_qualify_later = (
            ~is_heavy
            & rule.reaches_minimum("entry_value")
            & ~rule.is_heavy_value("entry_value")
        )
        increment.append(
            "reserve", new_rows.filter(may_qualify_later).select(*ROW_COLUMNS)
        )
        reserve = journal.read_or_empty("reserve", batch.schema).filter(
            is_in_affected_period
        )
        candidates = candidates.unionByName(
            reserve.join(counts, list(FEED_KEY)).filter(
                is_heavy & ~rule.is_heavy_feed("n_before")
            )
        )
    existing_rows = journal.read_or_empty("kept_rows", _TOP_ROWS_SCHEMA)
    top_rows = existing_rows.filter(
        (F.col("cut_rule") == "top") & is_in_affected_period
    ).join(counts, list(FEED_KEY))
    changes = _compute_changes(
        candidates.unionByName(top_rows, allowMissingColumns=True), rule
    )
    # Sort by period so that later batches can skip the Parquet pages of other periods.
    increment.upsert(
        "kept_rows",
        changes.sortWithinPartitions("end_date"),
        _TOP_ROWS_KEY,
        delete="displaced",
    )


def keep_publishable_rows(
    rows: DataFrame, root: str, rule: TopRowsRule = DEFAULT_RULE
) -> DataFrame:
    """Maintain `kept_rows` with the `cut_rule` that selected each row. Read each batch once and write only changes."""

    def process_batch(batch: DataFrame, increment: Increment) -> None:
        try:
            _apply_batch(batch.persist(), increment, rule)
        finally:
            batch.unpersist()

    journal = commit_batches(
        rows.filter(is_usable()).select(*ROW_COLUMNS), root, process_batch
    )
    return journal.read_or_empty("kept_rows", _TOP_ROWS_SCHEMA)


def stream_adaptive_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all feed rows and return each feed's publishable rows: its top 1000, or all values of at least 150."""
    stream = replay_table(spark, FEED_ROWS, data_dir, "arrived_at")
    return keep_publishable_rows(stream, new_scratch_path(spark, "top-rows-stream"))
