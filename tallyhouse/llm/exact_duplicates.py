"""Exact deduplication using chunk manifests.

Content-defined chunking splits identical passages into identical chunks regardless of their offset. Each distinct
chunk gets an ID that is verified byte for byte, and each document is represented by its manifest (`recipe`), the list
of its chunk IDs. Two texts are equal if and only if their manifests are. Only each task's distinct chunks are
shuffled, once and in small rows; all later stages shuffle manifests, which are about 1/40 of the size.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import (
    document_key,
    with_group_representative,
    kept_rows,
    text_or_empty,
)
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 8192
ANCHOR_BYTES = 9

Fingerprint = Callable[[Column], Column]


def _anchor_byte_class(place: int) -> str:
    """Build a regex character class matching a deterministic pseudo-random half of all byte values.

    One byte is chosen from each adjacent pair, so the class covers half the byte range of every script.
    """
    choices = hashlib.shake_128(bytes([place])).digest(128)
    return (
        "["
        + "".join(
            rf"\x{2 * pair + choice % 2:02x}" for pair, choice in enumerate(choices)
        )
        + "]"
    )


def content_defined_chunks(text: Column) -> Column:
    """Split a text's UTF-8 bytes into chunks, encoded as one Latin-1 character per byte. "" yields one empty chunk.

    A chunk ends after a window of ANCHOR_BYTES whose tabulation hash, with one bit per position, is zero. This is
    equivalent to a sequence of character classes, so the rolling hash runs as a single regular expression.
    """
    anchor = "".join(map(_anchor_byte_class, range(ANCHOR_BYTES)))
    max_scan = MAX_CHUNK_BYTES - MIN_CHUNK_BYTES - ANCHOR_BYTES
    chunk_pattern = rf"(?s).{{1,{MIN_CHUNK_BYTES}}}+.{{0,{max_scan}}}?{anchor}|.{{1,{MAX_CHUNK_BYTES}}}|\A\z"
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(chunk_pattern), 0
    )


def explode_chunks(docs: DataFrame, fingerprint: Fingerprint = F.xxhash64) -> DataFrame:
    """Remove whitespace from each text and return one row per `chunk`, with its index (`place`) and `fingerprint`."""
    normalised = docs.select(
        document_key().alias("key"),
        F.length(text_or_empty()).alias("n_chars"),
        F.regexp_replace(text_or_empty(), WHITE_SPACE, "").alias("normalised"),
    )
    chunks = F.posexplode_outer(content_defined_chunks(F.col("normalised"))).alias(
        "place", "chunk"
    )
    hashed = normalised.withColumn("text_sha256", F.sha2("normalised", 256))
    occurrences = hashed.select("key", "n_chars", "text_sha256", chunks)
    return occurrences.withColumn("fingerprint", fingerprint(F.col("chunk")))


def build_chunk_store(occurrences: DataFrame) -> DataFrame:
    """Return each distinct `chunk`, keyed by its `fingerprint` and a `variant` index that resolves hash collisions."""
    variants = occurrences.groupBy("fingerprint").agg(
        F.sort_array(F.collect_set("chunk")).alias("chunks")
    )
    return variants.select(
        "fingerprint", F.posexplode("chunks").alias("variant", "chunk")
    )


def build_chunk_manifests(occurrences: DataFrame) -> DataFrame:
    """Return one row per document, with its chunk manifest (`recipe`) and input row count (`n_rows`).

    Nearly every chunk is variant 0, so only hash collisions need a lookup.
    """
    collisions = materialize(
        build_chunk_store(occurrences).filter(F.col("variant") > 0), "colliding-chunks"
    )
    with_variants = occurrences.join(
        broadcast_if_small(collisions), ["fingerprint", "chunk"], "left"
    )
    entry = F.struct(
        "place",
        F.struct("fingerprint", F.coalesce("variant", F.lit(0)).alias("variant")).alias(
            "chunk"
        ),
    )
    return with_variants.groupBy("key", "n_chars", "text_sha256").agg(
        F.sort_array(F.collect_set(entry))["chunk"].alias("recipe"),
        F.count_if(F.col("place") == 0).alias("n_rows"),
    )


def exact_duplicate_groups(
    docs: DataFrame, fingerprint: Fingerprint = F.xxhash64
) -> DataFrame:
    """Group `docs` (`doc_id`, `text`) whose texts are identical after removing ASCII whitespace.

    Returns each document's `doc_id` and `key`, the `keep_id` of its group, the `group_size` in rows, whether it is
    `kept`, and the `text_sha256` of its normalised text. The longest original text is kept, with ties broken by the
    smallest ID (nulls last). The result does not depend on the `fingerprint` function or its collision rate.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows with the same ID and text
    count as one document, returned once with the row count in `n_rows`. Empty input produces no rows. Other columns
    are ignored.
    """
    manifests = materialize(
        build_chunk_manifests(explode_chunks(docs, fingerprint)), "recipes"
    )
    grouped = with_group_representative(
        manifests, "recipe", F.struct((-F.col("n_chars")).alias("shortness"), "key")
    )
    return grouped.select(
        "key.doc_id",
        F.col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("winner.key")).alias("kept"),
        "text_sha256",
        "n_rows",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one row per group from `exact_duplicate_groups`, preserving all columns."""
    return kept_rows(docs, exact_duplicate_groups(docs))
