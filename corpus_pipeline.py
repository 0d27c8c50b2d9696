"""Pipeline from raw documents to packed training sequences: `spark-submit corpus_pipeline.py TABLES TARGET`.

Each stage takes a session, the previous stage's output and the table directory. All but the last preserve the
`documents` schema. See each stage's operator for how null, empty and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.exact_duplicates import drop_exact_duplicates
from tallyhouse.llm.inputs import BYTE_BPE_FILE, read_documents, resolve_tokenizer_path
from tallyhouse.llm.language import filter_by_language_score, train_language_model
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.personal_data import (
    generate_labelled_examples,
    redact_personal_data,
    train_tagger,
)
from tallyhouse.session import build_session, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently classified as a language in `lang`."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    redacted = redact_personal_data(
        docs, train_tagger(generate_labelled_examples(docs))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each segment's token ids and their checksum."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
