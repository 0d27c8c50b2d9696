"""Load CSV files with schema inference. Column types are inferred per file, from all of its cells."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import TYPE_FLAGS, as_number, compatible_type_flags
from tallyhouse.functions.labels import recode
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.session import new_scratch_path, materialize
from tallyhouse.sources.csv_files import explode_cells
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import PASSENGER_FILES

# Maps each logical column type to the Spark type used to store its values.
COLUMN_TYPES = {
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
    "text": "string",
}


def _matches_type(type_flags: Column, column_type: str) -> Column:
    return type_flags.bitwiseAND(TYPE_FLAGS[COLUMN_TYPES[column_type]]) > 0


def infer_column_types(
    files: DataFrame, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per file and column with its `column_type`, cell counts and numeric minimum and maximum.

    An integer column with nulls is promoted to float, and a column with no records is text. An explicit `schema`
    mapping column names to types overrides inference; columns that it omits are text.
    """
    cell, type_flags = F.col("cell"), F.col("fits")
    number = as_number(cell)
    if schema is None:
        column_type = (
            F.when(F.col("n_records") == 0, "text")
            .when(
                _matches_type(type_flags, "integer")
                & (F.col("n_present") == F.col("n_records")),
                "integer",
            )
            .when(_matches_type(type_flags, "float"), "float")
            .when(_matches_type(type_flags, "boolean"), "boolean")
        )
    elif set(schema.values()) <= COLUMN_TYPES.keys():
        column_type = recode("column_name", schema)
        number = F.when(
            (column_type == "float")
            | _matches_type(compatible_type_flags(cell), "integer"),
            number,
        )
    else:
        raise ValueError(f"A column type is one of {', '.join(COLUMN_TYPES)}.")
    by_column = (
        explode_cells(files, "list_id")
        .filter("column_no > 0")
        .groupBy("list_id", "column_no", "column_name")
    )
    column_stats = by_column.agg(
        F.max("record_no").alias("n_records"),
        F.count(cell).alias("n_present"),
        F.bit_and(compatible_type_flags(cell)).alias("fits"),
        F.min(number).alias("smallest"),
        F.max(number).alias("largest"),
    )
    typed = column_stats.withColumn(
        "column_type", F.coalesce(column_type, F.lit("text"))
    )
    is_numeric = F.col("column_type").isin("integer", "float")
    bounds = (
        F.when(is_numeric, F.col(bound)).alias(bound)
        for bound in ("smallest", "largest")
    )
    return typed.select(
        "list_id",
        "column_no",
        "column_name",
        "column_type",
        "n_records",
        "n_present",
        *bounds,
    )


def cast_cell_values(files: DataFrame, column_types: DataFrame) -> DataFrame:
    """Return one row per cell, with its value cast to the column's type. Incompatible values are kept as text.

    The types are joined to each file before it is exploded, which avoids shuffling cells.
    """
    type_no = F.array_position(F.lit(list(COLUMN_TYPES)), F.col("column_type")).alias(
        "type_no"
    )
    types = F.sort_array(F.collect_list(F.struct("column_no", type_no)))[
        "type_no"
    ].alias("types")
    schemas = broadcast_if_small(
        materialize(column_types.groupBy("list_id").agg(types), "file-schemas")
    )
    cells = explode_cells(files.join(schemas, "list_id"), "list_id", "types").filter(
        "record_no > 0"
    )
    cell = F.col("cell")
    target_type = F.element_at("types", F.col("column_no"))
    value_columns = {
        f"value_{name}": F.when(
            (target_type == index) & _matches_type(compatible_type_flags(cell), name),
            cell.try_cast(data_type),
        )
        for index, (name, data_type) in enumerate(COLUMN_TYPES.items(), 1)
        if name != "text"
    }
    is_untyped = F.coalesce(
        *(F.col(name).cast("double") for name in value_columns)
    ).isNull()
    return (
        cells.withColumns(value_columns)
        .withColumn("value_text", F.when(is_untyped, cell))
        .drop("types", "cell")
    )


def load_with_inferred_schema(
    files: DataFrame, root: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Load `files` (`list_id`, `csv_text`) into the `columns` and `values` tables under `root`; return `columns`."""
    with Journal(files.sparkSession, root).increment() as increment:
        column_types = increment.replace("columns", infer_column_types(files, schema))
        increment.replace("values", cast_cell_values(files, column_types))
    return column_types


def csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw passenger lists without a schema and return the inferred type and range per file and column."""
    return load_with_inferred_schema(
        PASSENGER_FILES.read(spark, data_dir, spread=True),
        new_scratch_path(spark, "inferred"),
    )
