"""Expressions that validate and parse feed file names and build report and archive paths.

A feed is named `<advertiser>-analytics-<audience>-<report>-mom-<format>-<start>-<end>.csv`.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, built_once
from tallyhouse.functions.dates import format_date, epoch_seconds, format_timestamp

# The period label ("month on month"), the supported feed formats and the advertiser excluded from reports.
PERIOD = "mom"
FORMATS = ("counts", "key_value")
EXCLUDED_ADVERTISER = "default"

# Index of each field in the hyphen-separated file name.
NAME_FIELDS = {
    "advertiser": 0,
    "audience": 2,
    "report": 3,
    "file_format": 5,
    "start_date": 6,
    "end_date": 7,
}

_FEED_CANDIDATE_PATTERN = (
    r"(?s)\A(?>.*?-analytics-)(?>.*?-)(?>.*?-mom-).*-[0-9]{8}-[0-9]{8}.csv"
)
_VALID_NAME_PATTERN = (
    r"\A[^-]*+-analytics-[^-]*+-[^-]*+-mom-[^-]*+-[0-9]{8}-[0-9]{8}\.csv\z"
)


def _contains_known_format(name: Column) -> Column:
    """Check for a known format anywhere in the name. A report called `accounts` therefore passes with any format."""
    return reduce(or_, (name.contains(file_format) for file_format in FORMATS))


def _is_excluded(name: Column) -> Column:
    return name.startswith(f"{EXCLUDED_ADVERTISER}-")


@built_once
def is_eligible(name: ColumnOrName) -> Column:
    """Check whether a file name identifies a feed that should be processed."""
    name = as_column(name)
    return (
        _contains_known_format(name)
        & ~_is_excluded(name)
        & name.rlike(_VALID_NAME_PATTERN)
    )


@built_once
def name_verdict(name: ColumnOrName) -> Column:
    """Return `eligible`, or the first failed check: `no_match`, `wrong_kind`, `excluded` or `malformed`."""
    name = as_column(name)
    return (
        F.when(is_eligible(name), "eligible")
        .when(~name.rlike(_FEED_CANDIDATE_PATTERN), "no_match")
        .when(~_contains_known_format(name), "wrong_kind")
        .when(_is_excluded(name), "excluded")
        .otherwise("malformed")
    )


def parse_name_fields(name: ColumnOrName) -> dict[str, Column]:
    """Extract the six fields of an eligible file name. Dates remain strings and are not validated."""
    name = as_column(name)
    parts = F.split(F.left(name, F.length(name) - len(".csv")), "-")
    return {field: F.get(parts, index) for field, index in NAME_FIELDS.items()}


def report_name(
    advertiser: ColumnOrName, *dates: ColumnOrName, stamp: ColumnOrName
) -> Column:
    """`<advertiser>-analytics-mom-<dates>_<stamp in epoch seconds>.json`"""
    stem = F.concat_ws("-", advertiser, F.lit("analytics"), F.lit(PERIOD), *dates)
    return F.concat(
        stem, F.lit("_"), epoch_seconds(stamp).cast("string"), F.lit(".json")
    )


def report_folder(target_root: ColumnOrName, run_ts: ColumnOrName) -> Column:
    """Build the report folder path, dated the day before the run, which is the last day the data can cover."""
    return F.concat(target_root, format_date(run_ts, days_back=1, compact=True))


def archive_key(
    archive_root: ColumnOrName, run_ts: ColumnOrName, name: ColumnOrName
) -> Column:
    """Build the archive key: `<archive_root><run time>/<name>`."""
    return F.concat(archive_root, format_timestamp(run_ts), F.lit("/"), name)
