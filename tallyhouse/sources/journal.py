"""Append-only storage for job output that tolerates failures and reruns. Files are never deleted or overwritten.

Each increment writes its tables to a new numbered folder and then creates a commit marker there:

    <root>/000001/<table>/part-*.parquet
    <root>/000001/_COMMITTED

Readers only see folders with a marker, so all tables in an increment are committed atomically. The marker
lists the units of work that the increment covers, such as runs, months or micro-batches, so that a
restarted job can skip them. Each root supports only one writer at a time.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.ranking import last_per_group
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import empty_table

MARKER = "_COMMITTED"
# Compact a table into a full snapshot after this many upserts to limit read amplification.
COMPACT_AFTER = 16
_VERSION = "_version"
_DELETED = "_deleted"
_PART = "part"


class Journal:
    """Commit log of the increments under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        markers = Location(spark, f"{self.root}/*/{MARKER}").matches()
        commits = (
            json.loads(Location(spark, marker).read_text()) for marker in markers
        )
        self._commits = sorted(commits, key=lambda commit: commit["number"])

    def done(self) -> set[str]:
        """Return the committed units of work."""
        return {unit for commit in self._commits for unit in commit["units"]}

    def last_change(self, table: str) -> int:
        """Return the number of the latest increment that wrote to the table, or 0 if there is none."""
        return max(
            (commit["number"] for commit in self._commits if table in commit["tables"]),
            default=0,
        )

    def folders(self, table: str, after: int = 0) -> list[str]:
        """Return the table's active folders: its latest full snapshot and all subsequent deltas."""
        folders = []
        for commit in self._commits:
            if table in commit["tables"] and commit["number"] > after:
                if commit["tables"][table]["whole"]:
                    folders.clear()
                folders.append(f"{self.folder_of(commit['number'])}/{table}")
        return folders

    def folder_of(self, number: int) -> str:
        return f"{self.root}/{number:06d}"

    def has(self, table: str) -> bool:
        return bool(self.folders(table))

    def read(self, table: str, part: str | None = None, after: int = 0) -> DataFrame:
        """Read a table's current rows, optionally only those in partition `part` or written `after` an increment."""
        table_metadata = [
            commit["tables"][table]
            for commit in self._commits
            if table in commit["tables"]
        ]
        if not table_metadata:
            raise FileNotFoundError(
                f"No table {table!r} has been committed under {self.root}."
            )
        folders, key = self.folders(table, after), table_metadata[-1]["key"]
        if part is not None:
            partition_folders = (f"{folder}/{_PART}={part}" for folder in folders)
            folders = [
                folder
                for folder in partition_folders
                if Location(self.spark, folder).exists()
            ]
        df = _read_parquet_folders(
            self.spark, folders, StructType.fromJson(table_metadata[-1]["schema"])
        )
        if not key:
            return df
        return _drop_tombstones(
            _get_latest_records(df, key) if len(folders) > 1 else df
        )

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        return self.read(table) if self.has(table) else empty_table(self.spark, schema)

    @contextmanager
    def increment(self, units: Iterable[str] = ()) -> Iterator["Increment"]:
        """Open an increment, and commit its writes and `units` if the `with` block exits without an error."""
        candidate_numbers = count(
            self._commits[-1]["number"] + 1 if self._commits else 1
        )
        number = next(
            n
            for n in candidate_numbers
            if not Location(self.spark, self.folder_of(n)).exists()
        )
        increment = Increment(self, number, list(units))
        yield increment
        commit = {
            "number": number,
            "units": increment.units,
            "tables": increment.tables,
        }
        Location(self.spark, f"{increment.folder}/{MARKER}").create_text(
            json.dumps(commit)
        )
        self._commits.append(commit)


class Increment:
    """An uncommitted set of table writes. Each write returns its rows, read back from the new files."""

    def __init__(self, journal: Journal, number: int, units: list[str]):
        self.journal = journal
        self.number = number
        self.units = units
        self.folder = journal.folder_of(number)
        self.tables: dict[str, dict] = {}

    def append(
        self, table: str, df: DataFrame, part: Column | None = None
    ) -> DataFrame:
        """Append rows to a table, optionally partitioned by `part` so that each partition can be read separately."""
        return self._write(table, df, whole=False, part=part)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table with a full snapshot. Previous versions stay on disk but are no longer read."""
        return self._write(table, df, whole=True)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        delete: str | None = None,
        part: Column | None = None,
    ) -> DataFrame:
        """Upsert rows with unique keys, replacing any existing row with the same key.

        `delete` names a boolean column that is not stored as table data. Rows where it is true delete their key,
        unless another row in `df` reinserts that key.
        """
        df = (
            df.withColumnRenamed(delete, _DELETED)
            if delete
            else df.withColumn(_DELETED, F.lit(False))
        )
        df = df.withColumn(_VERSION, F.lit(self.number))
        compact = len(self.journal.folders(table)) >= COMPACT_AFTER
        if compact:
            existing_df = self.journal.read(table).withColumns(
                {_VERSION: F.lit(0), _DELETED: F.lit(False)}
            )
            df = _get_latest_records(df.unionByName(existing_df), key).filter(
                ~F.col(_DELETED)
            )
        return _drop_tombstones(
            self._write(table, df, compact, key, part).filter(
                F.col(_VERSION) == self.number
            )
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        whole: bool,
        key: Sequence[str] = (),
        part: Column | None = None,
    ) -> DataFrame:
        folder = f"{self.folder}/{table}"
        writer = (
            df.write
            if part is None
            else df.withColumn(_PART, part).write.partitionBy(_PART)
        )
        writer.parquet(folder)
        self.tables[table] = {
            "whole": whole,
            "key": list(key),
            "schema": df.schema.jsonValue(),
        }
        return _read_parquet_folders(self.journal.spark, [folder], df.schema)


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return last_per_group(df, key, [_VERSION, ~F.col(_DELETED)])


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(_DELETED)).drop(_VERSION, _DELETED)


def _read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    if not folders:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def publish(df: DataFrame, root: str, table: str) -> DataFrame:
    """Commit `df` as a full snapshot of the table and return the stored rows."""
    with Journal(df.sparkSession, root).increment() as increment:
        return increment.replace(table, df)
