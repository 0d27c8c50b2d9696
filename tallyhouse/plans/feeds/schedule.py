"""Assign feed files to scheduled runs. Each file belongs to the earliest run at or after its arrival.

Each run executes once. A file that becomes visible after its run has completed is assigned to the next pending run.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import run_dates, timestamp_literal
from tallyhouse.functions.feed_names import report_folder
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.plans.feeds.manifest import (
    PERIOD_KEY,
    SLOT_KEY,
    filter_eligible_files,
    period_start,
)
from tallyhouse.plans.feeds.reports import report_name
from tallyhouse.session import materialize
from tallyhouse.sources.csv_files import get_first_chunks
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import FEED_FILES, FEED_RUNS

# Each run reports only its own files, so late-arriving files produce an additional, partial report for the period.
RUN_REPORT_KEY = ("run_ts", *PERIOD_KEY)
RUN_SLOT_KEY = ("run_ts", *SLOT_KEY)
# Journal table in which a scheduled job records the `file_id` of every file it has consumed.
CONSUMED = "consumed"
_MAX_BROADCAST_RUNS = 10_000


def _first_at_or_after(times: Sequence[datetime], timestamp_col: str) -> Column:
    """Binary search the sorted `times` for the first value at or after `timestamp_col`; null if there is none."""
    times_array = F.split(F.lit(",".join(map(str, times))), ",").try_cast(
        "array<timestamp_ntz>"
    )
    strides = F.lit([1 << bit for bit in range(len(times).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return index + F.when(
            F.get(times_array, index + stride - 1) < F.col(timestamp_col), stride
        ).otherwise(0)

    return F.get(times_array, F.aggregate(strides, F.lit(0), advance))


class Schedule:
    """Scheduled runs and their settings. The table's size depends on the calendar, not on data volume."""

    def __init__(self, runs: DataFrame):
        self.times = sorted(run[0] for run in runs.select("run_ts").collect())
        self.runs = (
            F.broadcast(runs)
            if len(self.times) <= _MAX_BROADCAST_RUNS
            else broadcast_if_small(runs)
        )

    def with_settings(self, df: DataFrame, *settings: str) -> DataFrame:
        return df.join(self.runs.select("run_ts", *settings), "run_ts")

    def arrivals_of(
        self, df: DataFrame, due: Sequence[datetime] | None = None
    ) -> DataFrame:
        """Return the rows assigned to the `due` runs (all runs by default), with their `run_ts`.

        Filtering on `arrived_at` ranges lets the scan skip data that belongs to other runs.
        """
        due = self.times if due is None else sorted(due)
        arrived_at = F.col("arrived_at")
        in_range = F.lit(False)
        for lower_bound, upper_bound in self._arrival_ranges(due):
            is_new = (
                F.lit(True)
                if lower_bound is None
                else arrived_at > timestamp_literal(lower_bound)
            )
            in_range |= is_new & (arrived_at <= timestamp_literal(upper_bound))
        return df.filter(in_range).withColumn(
            "run_ts", _first_at_or_after(due, "arrived_at")
        )

    def files_of(
        self, files: DataFrame, due: Sequence[datetime] | None = None
    ) -> DataFrame:
        """Return the eligible files assigned to the `due` runs. See `arrivals_of`."""
        return self.arrivals_of(filter_eligible_files(files), due)

    def pending(
        self,
        journal: Journal,
        first: datetime | None = None,
        last: datetime | None = None,
        per_increment: int | None = None,
    ) -> list[tuple[datetime, ...]]:
        """Return the runs from `first` to `last` that are not yet in the journal, in batches to commit together."""
        committed = journal.done()
        due = [
            run
            for run in self.times
            if (first or run) <= run <= (last or run) and str(run) not in committed
        ]
        return list(batched(due, per_increment or len(due) or 1))

    def backlog(
        self,
        files: DataFrame,
        journal: Journal,
        pending: Sequence[Sequence[datetime]],
        consumed: str = CONSUMED,
    ) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield the work units and files for each batch of `pending` runs, including files that earlier runs missed.

        The caller must add the IDs of these files to the journal table named by `consumed`.
        """
        missed = self._missed(files, journal, consumed) if pending else None
        for due in pending:
            assigned = self.files_of(files, due)
            if missed is not None:
                late = missed.filter(
                    F.col("run_ts").between(
                        timestamp_literal(min(due)), timestamp_literal(max(due))
                    )
                )
                assigned = assigned.unionByName(
                    filter_eligible_files(files).join(
                        broadcast_if_small(late), "file_id"
                    )
                )
            yield list(map(str, due)), assigned

    def _missed(
        self, files: DataFrame, journal: Journal, consumed: str
    ) -> DataFrame | None:
        """Return the `file_id` and reassigned `run_ts` of files missed by completed runs, or None if there are none."""
        committed = journal.done()
        completed_runs = [run for run in self.times if str(run) in committed]
        if not completed_runs:
            return None
        consumed_ids = journal.read_or_empty(consumed, "file_id bigint")
        next_run = _first_at_or_after(
            [run for run in self.times if str(run) not in committed], "arrived_at"
        )
        unconsumed = get_first_chunks(self.files_of(files, completed_runs)).join(
            consumed_ids, "file_id", "left_anti"
        )
        missed = materialize(
            unconsumed.select("file_id", next_run.alias("run_ts")), "missed-files"
        )
        return None if missed.isEmpty() else missed

    def _arrival_ranges(
        self, due: Sequence[datetime]
    ) -> list[tuple[datetime | None, datetime]]:
        """Return the (start, end] arrival ranges of the `due` runs, merging consecutive runs into one range."""
        previous_run = dict(zip(self.times, [None, *self.times]))
        ranges = []
        for run in sorted(due):
            is_contiguous = ranges and ranges[-1][1] == previous_run[run]
            ranges.append(
                (ranges.pop()[0] if is_contiguous else previous_run[run], run)
            )
        return ranges


def plan_reports(
    assigned_files: DataFrame, schedule: Schedule, *aggregations: Column
) -> DataFrame:
    """Return one row per run, advertiser and period that has files, with its `report_key` and run settings."""
    reports = assigned_files.groupBy(*RUN_REPORT_KEY).agg(period_start(), *aggregations)
    report_key = F.concat_ws(
        "/", report_folder("target_root", "run_ts"), report_name("created_ts")
    )
    return reports.join(schedule.runs, "run_ts").withColumn("report_key", report_key)


def feed_pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled run's new file and advertiser counts, `proceed` flag and run dates."""
    runs = FEED_RUNS.read(spark, data_dir)
    assigned_files = Schedule(runs).files_of(FEED_FILES.read(spark, data_dir))
    run_counts = (
        assigned_files.groupBy("run_ts", "advertiser")
        .agg(F.count_distinct("file_name").alias("n_files"))
        .groupBy("run_ts")
        .agg(F.sum("n_files").alias("n_files"), F.count("*").alias("n_advertisers"))
    )
    all_runs = runs.select("run_ts").join(run_counts, "run_ts", "left").fillna(0)
    return all_runs.withColumns(
        {"proceed": F.col("n_files") > 0, **run_dates("run_ts")}
    )
