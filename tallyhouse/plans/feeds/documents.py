"""Assemble feeds into JSON documents of the shape `data[audience][report][key]`.

Entries are serialized to JSON within their existing partitions. A document concatenates those fragments in file name
order, which also keeps an audience's feeds contiguous, so the single task that writes it only has to copy bytes.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import feed_names
from tallyhouse.functions.json_text import json_members, json_string
from tallyhouse.plans.feeds.manifest import PERIOD_KEY, period_start
from tallyhouse.sources.folders import write_from_rows

_ORDER = ("file_name", "earlier_entries")


def render_entries_json(feeds: DataFrame) -> DataFrame:
    """Replace the `entries` column with its JSON serialization, `members`."""
    return feeds.withColumn("members", json_members("entries")).drop("entries")


def _build_json_header() -> Column:
    fields = map(
        json_string, ("advertiser", F.lit(feed_names.PERIOD), "start_date", "end_date")
    )
    return F.format_string(
        '{"advertiser":%s,"period":%s,"start_date":%s,"end_date":%s,"data":{', *fields
    )


def _iter_document_bytes(
    header: bytes, feeds: Iterable[tuple[bytes, bytes, bytes]]
) -> Iterator[bytes]:
    """Yield a document's bytes from rows of (quoted audience, quoted report, JSON members)."""
    yield header
    current_audience = current_report = None
    for audience, report, members in feeds:
        if audience != current_audience:
            yield b"%s%s:{%s:{" % (
                b"}}," if current_audience else b"",
                audience,
                report,
            )
        else:
            yield b"," if report == current_report else b"},%s:{" % report
        yield members
        current_audience = audience
        current_report = report
    yield b"}}}}"


def write_documents(
    reports: DataFrame,
    rendered_feeds: DataFrame,
    root: str,
    edition: Sequence[str] = (),
) -> int:
    """Stream each report to a single file, so documents do not have to fit in memory.

    `reports` has one row per period and `edition` in `rendered_feeds`, with its `start_date` and its output `key`
    relative to `root`. If editions share a key, the last one overwrites the others.
    """
    group_cols = [*PERIOD_KEY, *edition]

    def iter_files(rows: Iterator[tuple]) -> Iterator[tuple[str, Iterable[bytes]]]:
        for _, group in groupby(rows, key=lambda row: row[: len(group_cols)]):
            *_, key, _, _, header = next(group)
            yield key, _iter_document_bytes(header, (row[-3:] for row in group))

    quoted_names = (json_string(level).alias(level) for level in ("audience", "report"))
    headers = reports.select(*group_cols, "key", _build_json_header().alias("members"))
    rows = headers.unionByName(
        rendered_feeds.select(*group_cols, *_ORDER, *quoted_names, "members"),
        allowMissingColumns=True,
    )
    # Header rows have a null file name, so they sort first.
    sorted_rows = rows.repartition(*PERIOD_KEY).sortWithinPartitions(
        *group_cols, *_ORDER
    )
    binary_cols = (
        F.col(name).cast("binary") for name in ("audience", "report", "members")
    )
    return write_from_rows(
        sorted_rows.select(*group_cols, "key", *binary_cols), root, iter_files
    )


def build_documents(rendered_feeds: DataFrame, name: Column) -> DataFrame:
    """Return one row per advertiser and period with the `report_name`, summary counts and JSON `document`."""
    opening = F.when(
        F.col("earlier_entries") == 0, F.concat(json_string("report"), F.lit(":{"))
    )
    row = F.struct(
        *_ORDER,
        json_string("audience").alias("audience"),
        opening.alias("opening"),
        "members"
    )
    periods = rendered_feeds.groupBy(*PERIOD_KEY).agg(
        period_start(),
        F.count_if(F.col("earlier_entries") == 0).alias("n_feeds"),
        F.sum("n_entries").alias("n_entries"),
        F.sort_array(F.collect_list(row)).alias("rows"),
    )

    def render_fragment(row: Column, index: Column) -> Column:
        is_same_audience = row["audience"] == F.get("rows", index - 1)["audience"]
        audience_prefix = F.concat(
            F.when(index > 0, "}},").otherwise(""), row["audience"], F.lit(":{")
        )
        prefix = F.concat(
            F.when(is_same_audience, "},").otherwise(audience_prefix), row["opening"]
        )
        return F.concat(F.coalesce(prefix, F.lit(",")), row["members"])

    return periods.select(
        "advertiser",
        "start_date",
        "end_date",
        name.alias("report_name"),
        F.size(F.array_distinct("rows.audience")).cast("long").alias("n_audiences"),
        "n_feeds",
        "n_entries",
        F.concat(
            _build_json_header(),
            F.array_join(F.transform("rows", render_fragment), ""),
            F.lit("}}}}"),
        ).alias("document"),
    )
