"""Expressions that convert a feed file's records into ordered report entries.

Each file is a single row, so its records are ranked, filtered and deduplicated as arrays within that row,
without a shuffle. An entry is a struct of `key` and `cell`, the original text of the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, built_once, let
from tallyhouse.functions.csv_text import as_number, cell_text, split_fields
from tallyhouse.functions.cut_rule import TopRowsRule
from tallyhouse.functions.feed_names import FORMATS

ENTRIES_TYPE = "array<struct<key: string, cell: string>>"
REJECTED_STATUSES = ("empty", "bad_width", "unknown_format")


@built_once
def feed_status(
    file_format: ColumnOrName, n_columns: ColumnOrName, n_records: ColumnOrName
) -> Column:
    """Classify a file as `empty`, `header_only`, `bad_width`, `key_value`, `counts` or `unknown_format`."""
    file_format = as_column(file_format)
    n_columns = as_column(n_columns)
    return (
        F.when(n_columns == 0, "empty")
        .when(as_column(n_records) == 0, "header_only")
        .when((file_format == "key_value") & (n_columns != 2), "bad_width")
        .when(file_format.isin(*FORMATS), file_format)
        .otherwise("unknown_format")
    )


def key_value_pairs(records: ColumnOrName) -> Column:
    """Parse records into (number, priority, key, cell). In a descending sort, `priority` keeps ties in file order."""
    cells = F.transform(
        records, lambda record: F.transform(split_fields(record), cell_text)
    )
    return F.transform(
        cells,
        lambda pair, index: F.struct(
            as_number(F.get(pair, 1)).alias("number"),
            (-index).alias("priority"),
            F.get(pair, 0).alias("key"),
            F.get(pair, 1).alias("cell"),
        ),
    )


def filter_valid_pairs(pairs: ColumnOrName) -> Column:
    """Keep pairs with a non-null key and a positive number."""
    return F.filter(pairs, lambda pair: pair["key"].isNotNull() & (pair["number"] > 0))


def count_heavy(valid_pairs: ColumnOrName, rule: TopRowsRule) -> Column:
    return F.size(
        F.filter(valid_pairs, lambda pair: rule.is_heavy_value(pair["number"]))
    )


def select_top_pairs(valid_pairs: ColumnOrName, rule: TopRowsRule) -> Column:
    """Return the pairs selected by `rule`, in descending order."""

    def apply_rule(pairs: Column) -> Column:
        threshold_pairs = F.sort_array(
            F.filter(pairs, lambda pair: rule.reaches_minimum(pair["number"])),
            asc=False,
        )
        top_n_pairs = F.slice(F.sort_array(pairs, asc=False), 1, rule.top_rows)
        return F.when(
            rule.is_heavy_feed(count_heavy(pairs, rule)), threshold_pairs
        ).otherwise(top_n_pairs)

    return let(as_column(valid_pairs), apply_rule)


def _make_entry(key: Column, cell: Column) -> Column:
    return F.struct(key.alias("key"), cell.alias("cell"))


def key_value_entries(records: ColumnOrName, rule: TopRowsRule) -> Column:
    top_pairs = select_top_pairs(filter_valid_pairs(key_value_pairs(records)), rule)
    return F.transform(top_pairs, lambda pair: _make_entry(pair["key"], pair["cell"]))


def first_record_entries(columns: ColumnOrName, records: ColumnOrName) -> Column:
    """Pair each column name with its cell in the first record."""
    return let(
        split_fields(F.get(records, 0)),
        lambda fields: F.transform(
            columns,
            lambda name, index: _make_entry(name, cell_text(F.get(fields, index))),
        ),
    )


def placeholder_entries(columns: ColumnOrName) -> Column:
    """Pair each column name with an empty string, so dashboards still get the schema of a header-only feed."""
    return F.transform(columns, lambda name: _make_entry(name, F.lit("")))


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by key, keeping each key's first position and last cell."""

    def merge_duplicates(sorted_entries: Column) -> Column:
        def get_group_boundaries(offset: int) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: ~entry["key"].eqNullSafe(
                    F.get(sorted_entries, i + offset)["key"]
                ),
            )

        indexed_entries = F.zip_with(
            get_group_boundaries(-1),
            get_group_boundaries(1),
            lambda first, last: F.struct(
                first["place"], _make_entry(last["key"], last["cell"]).alias("entry")
            ),
        )
        return F.sort_array(indexed_entries)["entry"]

    def add_index(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("place"), entry["cell"].alias("cell")
        )

    return let(
        entries,
        lambda items: F.when(
            F.size(F.array_distinct(items["key"])) == F.size(items), items
        ).otherwise(let(F.sort_array(F.transform(items, add_index)), merge_duplicates)),
    )


@built_once
def feed_entries(
    status: ColumnOrName,
    columns: ColumnOrName,
    records: ColumnOrName,
    rule: TopRowsRule,
) -> Column:
    """Build a file's report entries according to its status. Rejected files yield an empty array."""
    status = as_column(status)
    return deduplicate_entries(
        F.when(status == "key_value", key_value_entries(records, rule))
        .when(status == "counts", first_record_entries(columns, records))
        .when(status == "header_only", placeholder_entries(columns))
        .otherwise(F.array().cast(ENTRIES_TYPE))
    )
