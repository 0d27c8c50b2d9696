"""Build feeds by selecting the highest-precedence file (the winner) for each slot and parsing its report entries.

Files are shuffled at most once, to deduplicate them by slot. A regular file's entries are then parsed within its
row. A large file is exploded into records instead, which are filtered and ranked across the cluster.

Each feed row holds `entries` in report order, their count `n_entries`, and their offset within the feed,
`earlier_entries`. Every feed has a row at offset 0; only large feeds have additional rows.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import (
    as_number,
    cell_text,
    header_and_first_record,
    split_fields,
)
from tallyhouse.functions.cut_rule import TopRowsRule
from tallyhouse.functions.feed_entries import feed_entries, feed_status
from tallyhouse.operators.ranking import apply_cutoff_and_deduplicate, last_per_group
from tallyhouse.operators.skew import broadcast_if_small, join_summary
from tallyhouse.session import checkpoint, materialize
from tallyhouse.sources.csv_files import (
    CHUNK_COLUMNS,
    as_chunks,
    explode_records,
    get_first_chunks,
    with_records,
)

ENTRIES_PER_ROW = 500
_ENTRY_COLUMNS = ("entries", "earlier_entries", "n_entries")


def with_status(feeds: DataFrame) -> DataFrame:
    """Split each file into columns and records, and derive its `status` from their counts and the file format."""
    return with_records(feeds).withColumn(
        "status", feed_status("file_format", "n_columns", "n_records")
    )


def _with_entry_count(feeds: DataFrame) -> DataFrame:
    return feeds.withColumn("n_entries", F.size("entries").cast("long"))


def _parse_entries_in_row(files: DataFrame, rule: TopRowsRule) -> DataFrame:
    """Replace each file's content with its `status` and all of its entries."""
    feeds = with_status(files).select(
        *files.drop("csv_text").columns,
        "status",
        feed_entries("status", "columns", "records", rule).alias("entries"),
        F.lit(0).cast("long").alias("earlier_entries"),
    )
    return _with_entry_count(feeds)


def rank_key_value_entries(chunks: DataFrame, rule: TopRowsRule) -> DataFrame:
    """Rank the entries of key/value files, returning one row per entry: `file_id`, `position` and `entry`."""
    records = explode_records(
        chunks.withColumn("min_value", rule.minimum()), "file_id", "min_value"
    )
    pairs = (
        records.repartition("file_id", "record_no")
        .withColumn("fields", split_fields("record"))
        .withColumns(
            {
                "key": cell_text(F.get("fields", 0)),
                "cell": cell_text(F.get("fields", 1)),
            }
        )
        .select(
            "file_id",
            "min_value",
            "record_no",
            "key",
            "cell",
            as_number("cell").alias("number"),
        )
    )
    valid_pairs = checkpoint(pairs).filter(
        F.col("key").isNotNull() & (F.col("number") > 0)
    )
    per_file_rule = replace(rule, min_value="min_value")
    ranked = apply_cutoff_and_deduplicate(
        valid_pairs,
        ["file_id"],
        "key",
        "number",
        "record_no",
        per_file_rule,
        carry=["cell"],
    )
    return ranked.select("file_id", "position", F.struct("key", "cell").alias("entry"))


def _parse_entries_distributed(
    files: DataFrame, chunks: DataFrame, rule: TopRowsRule
) -> DataFrame:
    """Parse large key/value files from their `chunks` into rows of at most `ENTRIES_PER_ROW` entries."""
    file_ids = files.select("file_id")
    ranked = rank_key_value_entries(join_summary(chunks, file_ids, ["file_id"]), rule)
    # Pad with a null entry, which collect_list skips, so a fully filtered feed still gets its first row.
    padded = ranked.unionByName(
        file_ids.withColumn("position", F.lit(1)), allowMissingColumns=True
    )
    index = F.col("position") - 1
    positioned_entry = F.when(F.col("entry").isNotNull(), F.struct("position", "entry"))
    rows = padded.groupBy(
        "file_id", (index - index % ENTRIES_PER_ROW).alias("earlier_entries")
    ).agg(F.sort_array(F.collect_list(positioned_entry))["entry"].alias("entries"))
    return join_summary(_with_entry_count(rows), files, ["file_id"])


def outranked(
    files: DataFrame, group_cols: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the `file_id` of each file that is not last in its group by `precedence`. No content is read."""
    metadata = get_first_chunks(files).select(
        *dict.fromkeys(["file_id", *group_cols, *precedence])
    )
    return metadata.join(
        last_per_group(metadata, group_cols, precedence), "file_id", "left_anti"
    ).select("file_id")


def with_winner_flag(
    files: DataFrame,
    slot_key: Sequence[str],
    precedence: Sequence[str],
    is_candidate: Column,
) -> DataFrame:
    """Add `wins`, true for each slot's top candidate. Only superseded file IDs are joined back to the files."""
    superseded = materialize(
        outranked(files.filter(is_candidate), slot_key, precedence), "outranked"
    ).withColumn("wins", F.lit(False))
    return files.join(broadcast_if_small(superseded), "file_id", "left").withColumn(
        "wins", F.coalesce("wins", is_candidate)
    )


def parse_files(files: DataFrame, rule: TopRowsRule) -> DataFrame:
    """Materialize each file's `status` and, for winners, the input to `build_feeds_from_parsed`, in a single scan."""
    wins = F.col("wins")
    is_long = F.col("is_long")
    text = F.col("csv_text")
    # The first record determines a file's status, and all of its entries unless it is a key/value feed.
    text_cols = {
        "csv_text": F.when(wins & ~is_long, text).otherwise(
            header_and_first_record(text)
        ),
        "long_text": F.when(wins & is_long, text),
    }
    return materialize(
        _parse_entries_in_row(as_chunks(files).withColumns(text_cols), rule),
        "parsed-files",
    )


def build_feeds_from_parsed(parsed: DataFrame, rule: TopRowsRule) -> DataFrame:
    """Build feeds from the parsed files flagged as `wins`."""
    winners = parsed.filter("wins").drop("wins")
    feeds = get_first_chunks(winners).drop("long_text")
    needs_all_records = F.col("is_long") & (F.col("status") == "key_value")
    partially_parsed = feeds.filter(needs_all_records).drop(*_ENTRY_COLUMNS)
    if not partially_parsed.isEmpty():
        chunks = winners.filter("is_long").withColumnRenamed("long_text", "csv_text")
        feeds = feeds.filter(~needs_all_records).unionByName(
            _parse_entries_distributed(partially_parsed, chunks, rule)
        )
    return feeds.drop(*CHUNK_COLUMNS)


def build_feeds_from_winners(
    winners: DataFrame, rule: TopRowsRule, any_is_long: bool
) -> DataFrame:
    """Build feeds from files that are already deduplicated by slot."""
    if any_is_long:
        return build_feeds_from_parsed(
            parse_files(winners.withColumn("wins", F.lit(True)), rule), rule
        )
    return _parse_entries_in_row(winners.drop("wins", *CHUNK_COLUMNS), rule)


def build_latest_feeds(
    files: DataFrame,
    slot_key: Sequence[str],
    precedence: Sequence[str],
    rule: TopRowsRule,
) -> DataFrame:
    """Build feeds from eligible files, whole or chunked, keeping the last file per slot by `precedence`."""
    chunks = as_chunks(files)
    if chunks.filter("is_long").isEmpty():
        return build_feeds_from_winners(
            last_per_group(chunks, slot_key, precedence), rule, any_is_long=False
        )
    return build_feeds_from_winners(
        with_winner_flag(chunks, slot_key, precedence, F.lit(True)).filter("wins"),
        rule,
        any_is_long=True,
    )


def explode_entries(
    feeds: DataFrame, leading_cols: Sequence[str], trailing_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per entry with its numeric or text value. An empty feed yields one row at position 0."""
    entries = feeds.select(
        *leading_cols,
        *trailing_cols,
        "earlier_entries",
        F.posexplode_outer("entries").alias("place", "entry"),
    )
    return entries.withColumn("value_number", as_number("entry.cell")).select(
        *leading_cols,
        F.zeroifnull(F.col("earlier_entries") + F.col("place") + 1).alias("position"),
        F.col("entry.key").alias("entry_key"),
        "value_number",
        F.when(F.isnull("value_number"), F.col("entry.cell")).alias("value_text"),
        *trailing_cols,
    )
