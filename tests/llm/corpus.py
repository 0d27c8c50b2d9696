"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallyhouse.llm.inputs import DOCUMENTS
from tests.support import assert_same_rows, collect_rows

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vo",
    "pel",
    "di",
    "nor",
    "qua",
    "ze",
    "bri",
    "um",
    "ox",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "naïve café  日本語　 テキスト 🫶🏽 é İstanbul ΟΔΟΣ",
    "nul\x00byte � ▁marked▁   <|endoftext|> <s> <0x41>",
    "  two  spaces \n\n and it's" + " " * 37 + "wide \n",
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "ids",
    "decoded",
    "score",
    "lang_pred",
    "spans",
    "base_spans",
    "secrets",
    "licences",
    "kept",
    "salt",
    "chunk",
    "node",
    "label",
    "host",
    "lines",
    "places",
    "clean_text",
    "queue",
    "position",
    "rank",
    "n_rows",
    "a.b",
    "maps",
    "slot",
    "lost",
    "folded",
    "draw",
    "_hits",
    "_owner",
    "__loss",
)


def generate_text(
    seed: object, n_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = DataType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` rows, adding a column for each conflicting name."""
    return table(spark, rows, DOCUMENTS.schema).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def load_sample_documents(data_dir: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(DOCUMENTS.path(data_dir)).to_pylist()
    }


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(DOCUMENTS.path(data_dir)))
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(collect_rows(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "InArrow", "InPandas")
    )
