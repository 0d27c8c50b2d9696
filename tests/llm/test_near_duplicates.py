import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tallyhouse.llm.order_sketch import (
    meets_similarity_threshold,
    hash_functions,
    kmers,
    label_occurrences,
    order_sketch,
    word_hashes,
)
from tallyhouse.llm.queries import near_duplicate_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    load_sample_documents,
    table,
)


def lcs_length(a: list, b: list) -> int:
    """Return the longest common subsequence length using unbanded, bit-parallel dynamic programming."""
    position_masks = defaultdict(int)
    for position, item in enumerate(b):
        position_masks[item] |= 1 << position
    row = full_mask = (1 << len(b)) - 1
    for item in a:
        matched = row & position_masks[item]
        row = ((row + matched) | (row - matched)) & full_mask
    return len(b) - row.bit_count()


def lcs_similarity(a: list, b: list) -> float:
    n_matched = lcs_length(a, b)
    return n_matched / (len(a) + len(b) - n_matched)


def get_component_min_ids(nodes, edges) -> dict:
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            component.update(
                dict.fromkeys(merged := component[a] | component[b], merged)
            )
    return {node: min(members) for node, members in component.items()}


def reference_clusters(texts: dict[int, str]) -> dict[int, int]:
    """Cluster near-duplicates by brute force, comparing every pair of texts that share a shingle."""
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: [tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))]
        for doc_id, w in words.items()
    }
    inverted_index = defaultdict(set)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].add(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(doc_ids), 2)
    }
    shingle_sets = {
        doc_id: set(doc_shingles) for doc_id, doc_shingles in shingles.items()
    }
    jaccard_matches = (
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= 0.8
    )
    return get_component_min_ids(
        texts,
        [
            (a, b)
            for a, b in jaccard_matches
            if lcs_similarity(shingles[a], shingles[b]) >= 0.8
        ],
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=30)


@settings(max_examples=1000, deadline=None)
@given(SEQUENCES, SEQUENCES, st.sampled_from([0.25, 0.5, 0.8, 1.0]))
def test_banded_alignment_matches_full_alignment(a, b, threshold):
    assert meets_similarity_threshold(np.array(a), np.array(b), threshold) == (
        lcs_similarity(a, b) >= threshold
    )


@pytest.mark.parametrize(("moved", "is_alike"), [(1000, True), (1001, False)])
def test_alignment_band_widens_to_exact_similarity_threshold(moved, is_alike):
    assert (
        meets_similarity_threshold(
            np.arange(9000), np.roll(np.arange(9000), moved), 0.8
        )
        == is_alike
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    hash_fns = hash_functions(400)
    sequence = kmers(word_hashes(generate_text(0, 500)), 5)

    def compute_collision_rate(a: np.ndarray, b: np.ndarray) -> float:
        return np.mean(order_sketch(a, hash_fns, 4) == order_sketch(b, hash_fns, 4))

    assert compute_collision_rate(sequence, sequence[:446]) == pytest.approx(
        0.9**4, abs=0.08
    )
    assert compute_collision_rate(sequence, sequence[::-1]) == 0
    assert compute_collision_rate(sequence, np.tile(sequence, 4)) < 0.05
    assert len(set(label_occurrences(np.tile(sequence, 4)))) == 4 * len(sequence)


def test_clusters_match_reference_with_large_lsh_buckets(spark, either_route):
    rng = random.Random(0)
    prefix = generate_text("passage", 150)
    original = generate_text("original", 150)
    texts = [apply_random_edits(original, rng.randint(2, 7), rng) for _ in range(300)]
    shared_prefix_texts = [
        f"{prefix} {generate_text(i, rng.randint(12, 60))}" for i in range(100)
    ]
    texts += shared_prefix_texts + [
        apply_random_edits(text, 2, rng) for text in shared_prefix_texts[:40]
    ]
    texts.append(generate_text("chain", 200))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    rng.shuffle(texts)
    expected = reference_clusters(dict(enumerate(texts)))
    cluster_sizes = Counter(expected.values())
    assert len(cluster_sizes) > 100 and max(cluster_sizes.values()) > 100
    actual = (
        near_duplicate_classes(documents(spark, enumerate(texts)))
        .drop("key", "n_rows")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (i, min_id, cluster_sizes[min_id], i == min_id)
        for i, min_id in expected.items()
    ]


def test_handles_edge_case_rows_long_texts_reordered_passages_and_boilerplate(spark):
    long_text = generate_text("long", 70_000)
    first = generate_text("first", 300)
    second = generate_text("second", 300)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, apply_random_edits(long_text, 500, random.Random(0)).upper()),
        (12, long_text[: len(long_text) // 2] + generate_text("other end", 35_000)),
        (13, f"{first} {second}"),
        (14, f"{second} {first}"),
        *[(15, "two words")] * 3,
        (15, "an id used twice"),
        (16, generate_text("own", 100) + " buy now" * 1000),
        (17, generate_text("another", 100) + " buy now" * 1000),
        (None, "Two\nwords"),
        (None, "only this has no id"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    retained_ids = [row["doc_id"] for row in records(deduplicated_df.sort("doc_id"))]
    assert retained_ids == [None, 0, 3, 4, 5, 6, 10, 12, 13, 14, 15, 15, 16, 17]


def test_handles_empty_table(spark):
    assert records(near_duplicate_classes(documents(spark, []))) == []


def test_connected_components_of_chains_stars_and_cycles(spark, either_route):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], leaf) for leaf in nodes[201:290]),
    ]
    edges += combinations(nodes[290:], 2)
    labels = dict(
        connected_components(
            table(spark, [*edges, (7000, 7000)], "a long, b long")
        ).collect()
    )
    expected = get_component_min_ids({node for edge in edges for node in edge}, edges)
    assert get_component_min_ids(labels, labels.items()) == expected
    assert len(set(labels.values())) == 3


def test_report_matches_brute_force_clusters(spark, sample_dir):
    expected = reference_clusters(
        {
            doc_id: doc["text"]
            for doc_id, doc in load_sample_documents(sample_dir).items()
        }
    )
    assert (
        dict(
            near_duplicate_report(spark, sample_dir)
            .select("doc_id", "class_id")
            .collect()
        )
        == expected
    )
