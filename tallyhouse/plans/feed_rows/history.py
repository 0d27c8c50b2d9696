"""SCD Type 2 history of published rows, updated as scheduled runs ingest late rows and reapply feed cutoffs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.ranking import apply_adaptive_cutoff
from tallyhouse.operators.skew import GroupOps, broadcast_if_small, apply_per_group
from tallyhouse.plans.feed_rows.ranking import (
    FEED_KEY,
    ROW_COLUMNS,
    is_usable,
    order_by_value_desc,
)
from tallyhouse.plans.feeds.runs import RUN_RULE
from tallyhouse.plans.feeds.schedule import Schedule
from tallyhouse.session import new_scratch_path, materialize
from tallyhouse.sources.journal import Increment, Journal
from tallyhouse.sources.tables import FEED_ROWS, FEED_RUNS

HISTORY_SCHEMA = (
    "row_id bigint, advertiser string, audience string, report string, end_date date, entry_key string, "
    "entry_value double, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
# (row_id, valid_from) is already unique. Including the feed key lets filters on it be pushed down to the file scan.
_HISTORY_KEY = ("row_id", "valid_from", *FEED_KEY)


def _get_published_rows(usable_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Return each row once per `run_ts` that publishes it, among its feed's runs in `cutoffs_df`."""
    candidates_df = usable_df.join(cutoffs_df, list(FEED_KEY)).select(
        *ROW_COLUMNS, "arrived_at", F.inline("cuts")
    )

    def apply_run_cutoff(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        published_df = apply_adaptive_cutoff(
            group_ops.gather(df, order_by_value_desc()),
            group_ops,
            "entry_value",
            order_by_value_desc(),
            RUN_RULE,
        )
        return published_df.select(*ROW_COLUMNS, "run_ts")

    return apply_per_group(
        candidates_df.filter("run_ts >= arrived_at"),
        [*FEED_KEY, "run_ts"],
        apply_run_cutoff,
        store_hot=True,
    )


def _compute_changed_intervals(
    published_df: DataFrame, open_intervals_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    """Return the validity intervals that the given runs open or close.

    A row's publication state can change at each run of its feed. Consecutive transitions are paired into intervals,
    and the last interval may remain open.
    """
    events_df = published_df.unionByName(
        open_intervals_df.select(*ROW_COLUMNS, "valid_from"), allowMissingColumns=True
    )
    per_row_df = events_df.groupBy(*ROW_COLUMNS).agg(
        F.collect_list("run_ts").alias("shown"), F.max("valid_from").alias("since")
    )
    published_per_run = F.transform(
        "cuts.run_ts", lambda run_ts: F.array_contains("shown", run_ts)
    )
    timestamps = F.concat(F.array("since"), "cuts.run_ts")
    published_flags = F.concat(F.array(F.isnotnull("since")), published_per_run)
    states_df = per_row_df.join(cutoffs_df, list(FEED_KEY)).withColumns(
        {"times": timestamps, "on": published_flags}
    )
    transitions = F.filter(
        "times",
        lambda _, i: F.get("on", i) != F.coalesce(F.get("on", i - 1), F.lit(False)),
    )
    return (
        states_df.withColumn("flips", transitions)
        .select(
            *ROW_COLUMNS,
            "since",
            "flips",
            F.posexplode_outer("flips").alias("flip", "valid_from")
        )
        .withColumn("valid_to", F.get("flips", F.col("flip") + 1))
        .filter("flip % 2 = 0 AND NOT (valid_from <=> since AND valid_to IS NULL)")
        .select(*ROW_COLUMNS, "valid_from", "valid_to")
    )


def _apply_runs(
    increment: Increment,
    rows_df: DataFrame,
    schedule: Schedule,
    pending_runs: Sequence[datetime],
) -> None:
    """Reprocess only the feeds with new rows in these runs, and upsert only the intervals that open or close."""
    usable_df = rows_df.filter(
        is_usable() & (F.col("arrived_at") <= timestamp_literal(max(pending_runs)))
    )
    arrivals_df = schedule.with_settings(
        schedule.arrivals_of(usable_df, pending_runs)
        .select(*FEED_KEY, "run_ts")
        .distinct(),
        "min_value",
    )
    cutoffs_df = arrivals_df.groupBy(*FEED_KEY).agg(
        F.sort_array(F.collect_list(F.struct("run_ts", "min_value"))).alias("cuts")
    )
    cutoffs_df = broadcast_if_small(materialize(cutoffs_df, "cuts"))
    is_in_affected_period = F.col("end_date").isin(
        cutoffs_df.agg(F.collect_set("end_date")).first()[0]
    )
    history_df = increment.journal.read_or_empty("history", HISTORY_SCHEMA).filter(
        is_in_affected_period
    )
    published_df = _get_published_rows(
        usable_df.filter(is_in_affected_period), cutoffs_df
    )
    increment.upsert(
        "history",
        _compute_changed_intervals(
            published_df, history_df.filter("valid_to IS NULL"), cutoffs_df
        ),
        _HISTORY_KEY,
    )


def update_history(
    rows_df: DataFrame,
    runs_df: DataFrame,
    root: str,
    last: datetime | None = None,
    runs_per_increment: int = 20,
) -> DataFrame:
    """Apply runs up to `last` chronologically to the `history` table under `root`, and return the table.

    The table has one row per continuous interval in which a feed row was published, from the run at `valid_from` to
    the run at `valid_to` (null while the interval is open). For each feed with new rows, a run reapplies the cutoff
    to all rows received so far, using its own `min_value`. Previously applied runs are skipped, and the result does
    not depend on how runs are batched.
    """
    schedule = Schedule(runs_df)
    journal = Journal(rows_df.sparkSession, root)
    for pending_runs in schedule.pending(
        journal, last=last, per_increment=runs_per_increment
    ):
        with journal.increment(map(str, pending_runs)) as increment:
            _apply_runs(increment, rows_df, schedule, pending_runs)
    return journal.read_or_empty("history", HISTORY_SCHEMA)


def published_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's publication intervals across all runs, accounting for late rows and per-run minimums."""
    rows_df = FEED_ROWS.read(spark, data_dir)
    runs_df = FEED_RUNS.read(spark, data_dir)
    return update_history(rows_df, runs_df, new_scratch_path(spark, "row-history"))
