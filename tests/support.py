"""Helpers for writing small tables and comparing results."""

import importlib
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.session import build_session
from tallyhouse.sources.tables import TABLES, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_local_session():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("tallyhouse tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def write_rows(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, table.schema.split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Iterable[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table in TABLES:
        write_rows(Path(table.path(str(data_dir))), table, rows_by_table.get(table, ()))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table.path(data_dir)}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def get_reference_sql(query) -> str | None:
    """Return the query's reference SQL from its sibling `sql` module, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), query.__name__.upper(), None
    )


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot misalign the rows being compared."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def assert_same_rows(
    actual: Iterable[tuple],
    expected: Iterable[tuple],
    rel: float = 1e-9,
    abs: float = 0.0,
) -> None:
    """Assert that the rows match in any order, comparing floats within the given tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=rel, abs_tol=abs)
        return left == right and type(left) is type(right)

    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), rows)


def read_files_recursively(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


@contextmanager
def session_settings(spark, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
