import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import sql
from tallyhouse.llm.exact_duplicates import (
    MAX_CHUNK_BYTES,
    explode_chunks,
    build_chunk_manifests,
    build_chunk_store,
    content_defined_chunks,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tallyhouse.llm.queries import exact_duplicate_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_no_python_udfs,
    documents,
    generate_text,
    records,
)

LONG = generate_text("long", 20_000)
OTHER = generate_text("other", 3_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *enumerate(
        [LONG, LONG.replace(" ", " \t"), LONG[:-1] + "!", LONG + OTHER, OTHER + LONG],
        10,
    ),
    *enumerate(["a" * 20_000, "a" * 28_192, "a b", "ab ", "a b", "AB"], 20),
    *[(30, "repeated row")] * 3,
    (None, "repeated row"),
    (None, "only this has no id"),
    (22, "an id used twice"),
]


def remove_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def colliding(chunk):
    return F.pmod(F.xxhash64(chunk), F.lit(2))


def reference_duplicate_groups() -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[remove_whitespace(text)].append((doc_id, text))
    expected_rows = []
    for normalised, rows in groups.items():
        canonical = min(
            rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        digest = hashlib.sha256(normalised.encode()).hexdigest()
        expected_rows += [
            (row[0], canonical[0], len(rows), row == canonical, digest, n)
            for row, n in Counter(rows).items()
        ]
    return expected_rows


@pytest.mark.parametrize("fingerprint", [F.xxhash64, colliding])
def test_duplicate_groups_match_reference_despite_hash_collisions(
    spark, either_route, fingerprint
):
    groups_df = exact_duplicate_groups(documents(spark, ROWS), fingerprint).drop("key")
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        reference_duplicate_groups()
    )


def test_normalised_texts_can_be_reconstructed_from_chunk_manifests(spark):
    chunks_df = explode_chunks(documents(spark, ROWS), colliding)
    assert_no_python_udfs(build_chunk_store(chunks_df))
    store = {
        (row.fingerprint, row.variant): row.chunk
        for row in build_chunk_store(chunks_df).collect()
    }
    assert (
        len(set(store.values())) == len(store)
        and max(map(len, store.values())) == MAX_CHUNK_BYTES
    )
    reconstructed = {
        "".join(store[key] for key in row.recipe)
        for row in build_chunk_manifests(chunks_df).collect()
    }
    assert {text.encode("latin-1").decode() for text in reconstructed} == {
        remove_whitespace(text) for _, text in ROWS
    }


@pytest.mark.parametrize(
    "text",
    [
        remove_whitespace(LONG),
        remove_whitespace(
            generate_text(1, 20_000, tuple("日本語文字列分割位置内容決定"))
        ),
    ],
    ids=["latin", "han"],
)
def test_insertion_leaves_most_chunks_unchanged(spark, text):
    docs_df = documents(spark, [(1, text), (2, f"inserted{text}")]).sort("doc_id")
    (before,), (after,) = docs_df.select(
        content_defined_chunks(F.col("text"))
    ).collect()
    assert len(set(before) & set(after)) >= 0.9 * len(before) > 20


def test_deduplication_keeps_one_row_per_text_and_preserves_schema(spark, either_route):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = Counter(
        (
            row["doc_id"],
            hashlib.sha256(remove_whitespace(row["text"]).encode()).hexdigest(),
        )
        for row in records(deduplicated_df)
    )
    assert actual == Counter(
        (doc_id, digest)
        for doc_id, _, _, is_canonical, digest, _ in reference_duplicate_groups()
        if is_canonical
    )


def test_handles_empty_table(spark):
    assert records(drop_exact_duplicates(documents(spark, []))) == []


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicate_report(spark, sample_dir),
        sql.EXACT_DUPLICATE_REPORT,
        sample_dir,
    )
