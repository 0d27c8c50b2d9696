"""JSON serialization for objects with ordered keys and mixed-type values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, built_once
from tallyhouse.functions.csv_text import cell_kind, is_plain_number

_NEEDS_NO_ESCAPE = r'\A[^"\\\x00-\x1F]*+\z'
_INTEGER_PADDING = r"\A(?:\+|(-))?0*(?=[0-9])"


@built_once
def json_string(text: ColumnOrName) -> Column:
    """Serialize text as a quoted and escaped JSON string. Null becomes the JSON literal `null`."""
    text, quote = as_column(text), F.lit('"')
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    return F.when(text.rlike(_NEEDS_NO_ESCAPE), F.concat(quote, text, quote)).otherwise(
        escaped
    )


def cell_to_json(cell: Column) -> Column:
    """Serialize a CSV cell as a JSON value. Integer digits are preserved to avoid precision loss beyond 2^53."""
    kind = cell_kind(cell)
    return (
        F.when(is_plain_number(cell), cell)
        .when(kind == "integer", F.regexp_replace(F.trim(cell), _INTEGER_PADDING, "$1"))
        .when(kind == "decimal", cell.try_cast("double").cast("string"))
        .otherwise(json_string(cell))
    )


@built_once
def json_members(entries: ColumnOrName) -> Column:
    """Serialize (key, cell) entries as JSON object members, in array order and without the enclosing braces."""
    members = F.transform(
        entries,
        lambda entry: F.concat_ws(
            ":", json_string(entry["key"]), cell_to_json(entry["cell"])
        ),
    )
    return F.array_join(members, ",")
