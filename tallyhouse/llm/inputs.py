"""Input tables and vocabulary files for the corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    ("doc_id",),
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
CONVERSATIONS = Table(
    "conversations", (), "conv_id bigint, turn bigint, role string, text string"
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has fewer files or row groups than there are cores."""
    n_parts = Location(spark, DOCUMENTS.path(data_dir)).parquet_parts()
    return DOCUMENTS.read(
        spark, data_dir, spread=n_parts < spark.sparkContext.defaultParallelism
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir` (default: the `TOKENIZER_DIR` environment variable)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)
