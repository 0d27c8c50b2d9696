"""Schemas and readers for the input tables, stored as `<name>.parquet` in a data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.storage import Location

# Spark splits a scan into tasks of 4 MiB to 128 MiB, but never splits a row group.
_MIN_TASK_BYTES = 4 * 1024 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def _is_underpartitioned(location: Location, cores: int) -> bool:
    core_bytes = location.size_bytes() / cores
    return core_bytes < _MIN_TASK_BYTES or (
        core_bytes < _MAX_TASK_BYTES and location.parquet_parts() < 2 * cores
    )


class Table(NamedTuple):
    """An input table definition. `key` is the primary key, or empty if the table may contain duplicates."""

    name: str
    key: tuple[str, ...]
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        return self.read_path(spark, self.path(data_dir), spread)

    def read_path(
        self, spark: SparkSession, path: str, spread: bool = False
    ) -> DataFrame:
        """Read the table from `path`. Set `spread` when expensive per-row processing follows.

        With `spread`, a small table whose scan would leave cores idle is repartitioned. Large tables never are.
        """
        df = spark.read.schema(self.schema).parquet(path)
        cores = spark.sparkContext.defaultParallelism
        return (
            df.repartition(cores, *self.key)
            if spread and _is_underpartitioned(Location(spark, path), cores)
            else df
        )


FEED_FILES = Table(
    "feed_files",
    ("file_id",),
    "file_id bigint, file_name string, arrived_at timestamp_ntz, csv_text string",
)
FEED_RUNS = Table(
    "feed_runs",
    ("run_ts",),
    "run_ts timestamp_ntz, created_ts timestamp_ntz, min_value int, destinations string, "
    "target_bucket string, target_root string, archive_root string",
)
FEED_ROWS = Table(
    "feed_rows",
    ("row_id",),
    "row_id bigint, advertiser string, audience string, report string, end_date date, "
    "entry_key string, entry_value double, arrived_at timestamp_ntz",
)
BOOK_LINES = Table(
    "book_lines",
    ("book_id", "line_no"),
    "book_id bigint, line_no bigint, line_text string, loaded_at timestamp_ntz",
)
DOCUMENTS = Table("documents", ("doc_id",), "doc_id bigint, text string, lang string")
PASSENGERS = Table(
    "passengers",
    ("row_id",),
    "row_id bigint, ship string, survived int, pclass int, sex string, age double, sibsp int, parch int, "
    "fare double, cabin string, embarked string, received_at timestamp_ntz",
)
PASSENGER_FILES = Table(
    "passenger_files", ("list_id",), "list_id bigint, file_name string, csv_text string"
)
OBSERVATIONS = Table(
    "observations",
    (),
    "point_id bigint, series string, reading double, observed_at timestamp_ntz",
)

TABLES = (
    FEED_FILES,
    FEED_RUNS,
    FEED_ROWS,
    BOOK_LINES,
    DOCUMENTS,
    PASSENGERS,
    PASSENGER_FILES,
    OBSERVATIONS,
)
