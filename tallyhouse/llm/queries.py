"""Predefined queries that apply each operator to a full table and report digests in place of large outputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.exact_duplicates import exact_duplicate_groups
from tallyhouse.llm.inputs import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    read_documents,
    resolve_tokenizer_path,
)
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.line_frequency import remove_frequent_lines
from tallyhouse.llm.near_duplicates import near_duplicate_classes
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.personal_data import (
    find_personal_data,
    generate_labelled_examples,
    train_tagger,
)
from tallyhouse.llm.personal_patterns import BASE_KINDS
from tallyhouse.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from tallyhouse.llm.rows import text_or_empty
from tallyhouse.llm.secrets import BASE_RULES, scan_secrets
from tallyhouse.llm.text_statistics import is_short_or_repetitive, text_statistics


def _span_report(
    base_spans: Column, spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    """Build columns for base span counts by kind, a digest of the base spans, and all spans as `kind:start:end`."""

    def format_spans(column: Column) -> Column:
        return F.array_join(
            F.transform(
                column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = base_spans["kind"]
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
        for k in base_kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences that match the corpus's source mix, and report each chunk's position."""
    chunks = pack_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_BPE_FILE)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents flagged and held out from training."""
    docs = read_documents(spark, data_dir)
    docs = docs.withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: validated regex matches, plus additional spans from the tagger."""
    docs = read_documents(spark, data_dir)
    tagged = find_personal_data(docs, train_tagger(generate_labelled_examples(docs)))
    return tagged.select(
        "doc_id", *_span_report(F.col("base_spans"), F.col("spans"), BASE_KINDS)
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best-matching licence, if any, and all matches as `licence:start:end`."""
    matches = F.col("licences")
    best_match = F.get(
        matches,
        F.array_position(matches["dice"], F.array_max(matches["dice"])).cast("int") - 1,
    )
    spans = F.transform(
        matches,
        lambda match: F.concat_ws(":", match["licence"], match["start"], match["end"]),
    )
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        F.size(matches).cast("long").alias("n_matches"),
        F.array_join(spans, ",").alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's SentencePiece ids and of the text decoded from them."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
    return decode_pieces(
        encode_pieces(read_documents(spark, data_dir), model), model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: assignments, access keys, long hex strings and known credential formats."""
    base_kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(base_kinds))
    scanned = scan_secrets(read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned.select(
        "doc_id", *_span_report(base_spans, F.col("secrets"), base_kinds)
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using a similarity threshold of 0.8 over five-word shingles."""
    return near_duplicate_classes(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    return exact_duplicate_groups(read_documents(spark, data_dir)).drop("n_rows", "key")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, and whether it passes the base and frequent-line filters."""
    # Compute statistics first, so the join between documents and their removed lines does not need the text.
    with_stats = read_documents(spark, data_dir).withColumn(
        "statistics", text_statistics(text_or_empty())
    )
    base_failed = is_short_or_repetitive(F.col("statistics"))
    return remove_frequent_lines(with_stats).select(
        "doc_id",
        "statistics.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
        "removed_chars",
        "depleted",
    )
