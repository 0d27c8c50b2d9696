"""Expressions that parse CSV text into lines, fields and typed cells.

Spark's CSV reader applies one header to a whole scan. These expressions let each file have its own header
and column count. A quote is special only at the start of a field, and malformed quoting never raises.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, built_once, let
from tallyhouse.functions.numeric import finite_or_null

# Cell values that are parsed as null.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MISSING_FIELDS = [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)]

# All quantifiers are possessive, so matching takes linear time and constant stack space on fields of any length.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
# Fast path for the common case: match a line without quotes in one pass rather than field by field.
_LINE = rf'(?>[^"\r\n]*+(?!")|{_FIELD}(?:,{_FIELD})*+)'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
# Matches the next line of possibly truncated text, but only if that line is complete.
COMPLETE_LINE = rf"{_BLANK_LINES}{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+[\r\n]"

_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_PLAIN_NUMBER = r"\A(?!0[0-9])[0-9]{1,18}+(?:\.[0-9]++)?+\z"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_INFINITY = r"(?i)\A[+-]?+inf(?:inity)?+\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"

# One bit flag per candidate type. A column is compatible with a type only if all of its cells are.
TYPE_FLAGS = {"bigint": 1, "double": 2, "boolean": 4}


def split_lines(text: ColumnOrName) -> Column:
    """Split a file into its header and records, skipping blank lines and preserving quoted line breaks."""
    pattern = rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}(?![ \t]*+\z)({_LINE})"
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 1)


def header_and_first_record(text: ColumnOrName) -> Column:
    """Extract the header and first record, enough to determine a file's columns and whether it has records."""
    return F.regexp_extract(
        text, rf"\A{_BYTE_ORDER_MARK}(?:{_BLANK_LINES}{_LINE}){{2}}", 0
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields without removing their quotes."""
    line = as_column(line)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


@built_once
def cell_text(field: ColumnOrName) -> Column:
    """Return a field's unquoted, untrimmed value, or null if it is absent or in `MISSING_TOKENS`."""
    field = as_column(field)
    return F.when(~field.isin(_MISSING_FIELDS), unquote(field))


@built_once
def cells_at(line: ColumnOrName, places: ColumnOrName) -> Column:
    """Return a line's cells at the zero-based indices in `places`, with null for out-of-range indices."""
    return let(
        split_fields(line),
        lambda fields: F.transform(
            places, lambda index: cell_text(F.get(fields, index))
        ),
    )


@built_once
def column_names(header: ColumnOrName) -> Column:
    """Parse header names. An empty name at index k becomes `Unnamed: k`; the j-th duplicate of `a` becomes `a.j`."""

    def parse_name(field: Column, index: Column) -> Column:
        default_name = F.concat(F.lit("Unnamed: "), index.cast("string"))
        return F.when(field.isin("", '""'), default_name).otherwise(unquote(field))

    def rename_duplicates(names: Column) -> Column:
        def add_suffix(name: Column, index: Column) -> Column:
            prior_count = index - F.size(F.array_remove(F.slice(names, 1, index), name))
            return F.concat_ws(
                ".", name, F.when(prior_count > 0, prior_count.cast("string"))
            )

        has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
        return F.when(has_duplicates, F.transform(names, add_suffix)).otherwise(names)

    return let(F.transform(split_fields(header), parse_name), rename_duplicates)


def is_plain_number(cell: Column) -> Column:
    """Check whether a cell is a plain unsigned number, which is guaranteed to be finite and valid JSON."""
    return cell.rlike(_PLAIN_NUMBER)


@built_once
def as_number(cell: ColumnOrName) -> Column:
    """Parse a cell as a finite double, or return null. A plain cast would also accept `7d`, `0x1p3` and `inf`."""
    cell = as_column(cell)
    number = cell.try_cast("double")
    return F.when(is_plain_number(cell), number).when(
        cell.rlike(_NUMBER), finite_or_null(number)
    )


def as_int(number: ColumnOrName) -> Column:
    """Cast a number to a 32-bit integer, or return null if it is fractional or out of range."""
    number = as_column(number)
    return F.when(number == F.rint(number), number.try_cast("int"))


@built_once
def cell_kind(cell: ColumnOrName) -> Column:
    """Classify a cell as `missing`, `text`, `integer` or `decimal`."""
    cell = as_column(cell)
    return (
        F.when(cell.isNull(), "missing")
        .when(as_number(cell).isNull(), "text")
        .when(cell.rlike(_INTEGER), "integer")
        .otherwise("decimal")
    )


def compatible_type_flags(cell: ColumnOrName) -> Column:
    """Return the `TYPE_FLAGS` bitmask of a cell's compatible types. Null matches all types; infinity matches double."""
    cell = as_column(cell)
    return (
        F.when(cell.isNull(), sum(TYPE_FLAGS.values()))
        .when(
            cell.rlike(_INTEGER) & cell.try_cast("bigint").isNotNull(),
            TYPE_FLAGS["bigint"] | TYPE_FLAGS["double"],
        )
        .when(as_number(cell).isNotNull() | cell.rlike(_INFINITY), TYPE_FLAGS["double"])
        .when(cell.rlike(_BOOLEAN), TYPE_FLAGS["boolean"])
        .otherwise(0)
    )
