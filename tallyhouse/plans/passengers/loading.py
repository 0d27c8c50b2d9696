"""Load raw passenger CSV files, each with its own header, into a single typed table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import as_int, as_number, cells_at
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.csv_files import CHUNK_COLUMNS, explode_records, read_csv_pieces
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import PASSENGER_FILES


class Field(NamedTuple):
    """Mapping from a source CSV header to a column of the typed table."""

    header: str
    name: str
    data_type: str


SCHEMA = (
    Field("Survived", "survived", "int"),
    Field("Pclass", "pclass", "int"),
    Field("Name", "full_name", "string"),
    Field("Sex", "sex", "string"),
    Field("Age", "age", "double"),
    Field("SibSp", "sibsp", "int"),
    Field("Parch", "parch", "int"),
    Field("Fare", "fare", "double"),
    Field("Cabin", "cabin", "string"),
    Field("Embarked", "embarked", "string"),
)
_NUMERIC = [field for field in SCHEMA if field.data_type != "string"]
_NUMERIC_FIRST = [*_NUMERIC, *(field for field in SCHEMA if field not in _NUMERIC)]


def read_passenger_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the `.csv` files under `root` in the `passenger_files` table format. Large files are split into chunks."""
    files = read_csv_pieces(spark, root, wanted=F.col("file_name").ilike("%.csv"))
    return files.select(
        F.col("file_id").alias("list_id"), "file_name", "csv_text", *CHUNK_COLUMNS
    )


def _cast_field(field: Field) -> Column:
    index = _NUMERIC_FIRST.index(field)
    value = F.get("numbers" if field in _NUMERIC else "cells", index)
    return (as_int(value) if field.data_type == "int" else value).alias(field.name)


def parse_passengers(files: DataFrame) -> DataFrame:
    """Parse each record into a typed row. Values that fail to cast become null and are kept in the `bad_cells` map."""
    headers = F.lit([field.header for field in _NUMERIC_FIRST])
    column_indices = F.transform(
        headers, lambda name: F.array_position("columns", name).cast("int") - 1
    )
    typed = (
        explode_records(files, "list_id", "file_name", column_indices.alias("places"))
        .withColumn("cells", cells_at("record", "places"))
        .withColumn(
            "numbers", F.transform(F.slice("cells", 1, len(_NUMERIC)), as_number)
        )
        .select("list_id", "file_name", "record_no", *map(_cast_field, SCHEMA), "cells")
    )
    invalid_values = [
        F.when(F.isnull(field.name), F.get("cells", index))
        for index, field in enumerate(_NUMERIC)
    ]
    bad_cells = F.map_from_arrays(
        F.slice(headers, 1, len(_NUMERIC)), F.array(*invalid_values)
    )
    return (
        typed.withColumn(
            "n_bad_cells",
            sum(value.isNotNull().cast("int") for value in invalid_values),
        )
        .withColumn("bad_cells", F.when(F.col("n_bad_cells") > 0, bad_cells))
        .drop("cells")
    )


def _extract_bad_cells(parsed: DataFrame) -> DataFrame:
    cells = F.explode("bad_cells").alias("column_name", "cell")
    return parsed.select("list_id", "file_name", "record_no", cells).filter(
        F.col("cell").isNotNull()
    )


def load_passengers(files: DataFrame, root: str) -> DataFrame:
    """Write the `passengers` and `bad_cells` tables under `root`, overwriting any previous load."""
    with Journal(files.sparkSession, root).increment() as increment:
        passengers = increment.replace("passengers", parse_passengers(files))
        increment.replace("bad_cells", _extract_bad_cells(passengers))
    return passengers


def passenger_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records of the raw passenger lists as typed rows, each with a count of its bad cells."""
    files = PASSENGER_FILES.read(spark, data_dir, spread=True)
    return load_passengers(files, new_scratch_path(spark, "passengers")).drop(
        "file_name", "bad_cells"
    )


def passenger_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that fails to cast to its column's type, with its source file and record number."""
    root = new_scratch_path(spark, "passengers")
    load_passengers(PASSENGER_FILES.read(spark, data_dir, spread=True), root)
    return Journal(spark, root).read("bad_cells")
