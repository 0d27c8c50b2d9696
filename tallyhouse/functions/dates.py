"""Date and timestamp expressions. Timestamps are timezone-naive UTC, regardless of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring(as_column(timestamp).cast("string"), 1, 19)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, discarding fractional seconds."""
    days = F.unix_date(as_column(timestamp).cast("date")).cast("long")
    return (
        days * 86400
        + F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def format_date(
    timestamp: ColumnOrName, days_back: int = 0, compact: bool = False
) -> Column:
    """Format the date `days_back` days before a timestamp as yyyy-MM-dd, or as yyyyMMdd if `compact`."""
    date_str = F.date_sub(as_column(timestamp).cast("date"), days_back).cast("string")
    return F.translate(date_str, "-", "") if compact else date_str


def run_dates(run_ts: ColumnOrName) -> dict[str, Column]:
    """Return the run date and the previous date, each in ISO and compact format."""
    return {
        "run_day": format_date(run_ts),
        "previous_day": format_date(run_ts, days_back=1),
        "run_day_compact": format_date(run_ts, compact=True),
        "previous_day_compact": format_date(run_ts, days_back=1, compact=True),
    }


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(as_column(timestamp).cast("date"), "month")


def month_start_from_end_date(compact_date: ColumnOrName) -> Column:
    """Convert a yyyyMMdd month-end date to the first day of that month. Return null for any other string."""
    end_date = F.regexp_replace(
        compact_date, r"\A(....)(..)(..)\z", "$1-$2-$3"
    ).try_cast("date")
    return F.when(
        (end_date == F.last_day(end_date)) & (F.year(end_date) > 0),
        F.trunc(end_date, "month"),
    )
