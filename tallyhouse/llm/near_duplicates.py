"""Cluster near duplicates using Order MinHash for candidate generation and banded alignment for verification.

1. Sketch every text in one pass. Texts with identical word sequences are deduplicated into one node.
2. Bucket nodes by sketch entry, and align each member with its bucket's leader. Verified pairs become edges.
3. A bucket remains unresolved if it has more than two members and one falls outside the leader's cluster, e.g. when
   many texts share a passage or are loose variants of each other. These buckets are never truncated or expanded into
   all pairs. Their members are rebucketed by their rarest k-mers, and a pair is aligned only if it spans two clusters
   and passes exact similarity bounds, so no connection between two members of a bucket is missed.
"""

from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.components import connected_components, with_component_label
from tallyhouse.llm.joins import join_lookup, join_salted
from tallyhouse.llm.order_sketch import (
    EPSILON,
    are_near_duplicates,
    distinct,
    hash_functions,
    kmers,
    order_sketch,
    word_hashes,
)
from tallyhouse.llm.rows import (
    document_key,
    with_group_representative,
    kept_rows,
    text_or_empty,
)
from tallyhouse.operators.skew import broadcast_if_small, find_hot_groups
from tallyhouse.session import materialize

_PARITY_WORDS = 8
_SLICE_MEMBERS = 256
_PIVOT_GROWTH = 64


class OrderMinHash(NamedTuple):
    """Order MinHash parameters: words per k-mer, similarity threshold, entries per sketch and k-mers per entry.

    Texts with similarity s share a bucket with a probability of about 1 - (1 - s ** n_picks) ** n_functions or more.
    With the defaults, this is 0.9998 at the threshold.
    """

    k: int = 5
    threshold: float = 0.8
    n_functions: int = 16
    n_picks: int = 4

    def needed_matches(self, size: Column, other_size: Column) -> Column:
        return self.threshold / (1 + self.threshold) * (size + other_size) - EPSILON


def _compute_sketches(docs: DataFrame, config: OrderMinHash) -> DataFrame:
    """Return each row's `key`, a 128-bit `digest` of its words, and the `buckets` of its sketch."""
    multipliers = hash_functions(config.n_functions)

    def sketch_batch(texts: pa.Array) -> list[tuple]:
        return [
            (
                xxhash.xxh3_128_digest(words),
                order_sketch(kmers(words, config.k), multipliers, config.n_picks),
            )
            for words in map(word_hashes, texts.to_pylist())
        ]

    sketches = map_batches(
        docs.sparkSession,
        text_or_empty(),
        "digest binary, buckets array<long>",
        lambda: sketch_batch,
    )
    return docs.select(document_key().alias("key"), sketches.alias("sketch")).select(
        "key", "sketch.*"
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per `node` in each multi-member `bucket`, with the bucket's `leader` and `n_members`."""
    entries = nodes.select(
        "node", F.xxhash64("digest").alias("draw"), F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n_members"), F.min_by("node", "draw").alias("leader")
    )
    shared_buckets = materialize(buckets.filter(F.col("n_members") > 1), "buckets")
    return join_lookup(entries.drop("draw"), shared_buckets, ["bucket"])


def _word_sequences(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the hashed `words` of each `node` in `candidates`, looking up its text by `key`."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    candidate_texts = texts.join(broadcast_if_small(candidates), "key").dropDuplicates(
        ["node"]
    )
    words = map_batches(
        docs.sparkSession,
        F.col("text"),
        "binary",
        lambda: lambda batch: list(map(word_hashes, batch.to_pylist())),
    )
    return candidate_texts.select("node", words.alias("words"))


def _verify_pairs(
    pairs: DataFrame, sequences: DataFrame, config: OrderMinHash
) -> DataFrame:
    """Filter materialized candidate pairs (`a`, `b`) to verified near duplicates.

    The join key `a` can be skewed, so that join is salted and runs last.
    """

    def verify_batch(batch: pa.StructArray) -> list[bool]:
        sides = (
            (kmers(words, config.k) for words in side.to_pylist())
            for side in batch.flatten()
        )
        return [are_near_duplicates(a, b, config.threshold) for a, b in zip(*sides)]

    a_words, b_words = (
        sequences.withColumnsRenamed({"node": side, "words": f"{side}_words"})
        for side in "ab"
    )
    joined = join_salted(
        pairs.distinct().join(b_words, "b"),
        a_words,
        ["a"],
        find_hot_groups(pairs, ["a"]),
    )
    is_match = map_batches(
        pairs.sparkSession,
        F.struct("a_words", "b_words"),
        "boolean",
        lambda: verify_batch,
    )
    return materialize(
        joined.select("a", "b", is_match.alias("is_link"))
        .filter("is_link")
        .drop("is_link"),
        "links",
    )


def _find_unresolved_nodes(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the nodes of buckets that may still contain uncompared pairs from different clusters."""
    large_bucket_members = members.filter(F.col("n_members") > 2).select(
        "bucket", "node"
    )
    by_bucket = with_component_label(
        large_bucket_members, clusters, "node", "label"
    ).groupBy("bucket")
    split_buckets = (
        by_bucket.agg((F.min("label") < F.max("label")).alias("is_split"))
        .filter("is_split")
        .select("bucket")
    )
    return (
        join_lookup(
            large_bucket_members,
            materialize(split_buckets, "split-buckets"),
            ["bucket"],
        )
        .select("node")
        .distinct()
    )


def _rare_kmer_profiles(sequences: DataFrame, config: OrderMinHash) -> DataFrame:
    """Compute the per-node k-mer statistics used to prune candidate pairs.

    `length` and `size` are the total and distinct k-mer counts. `n_shared` counts the k-mers that also occur in
    another node, and `parity` is their XOR bitmap.

    With shared k-mers sorted by ascending frequency, two similar texts must each have at least `threshold` of their
    size remaining at their first common k-mer (prefix filtering; Xiao et al., 2008). `rarest` is the prefix of k-mers
    that satisfy this condition.
    """

    def extract_kmer_sets(batch: pa.Array) -> list[tuple]:
        all_kmers = (kmers(words, config.k) for words in batch.to_pylist())
        return [
            (len(doc_kmers), distinct(doc_kmers).view(np.int64))
            for doc_kmers in all_kmers
        ]

    kmer_set = map_batches(
        sequences.sparkSession,
        F.col("words"),
        "length long, kmers array<long>",
        lambda: extract_kmer_sets,
    )
    kmer_sets = sequences.select("node", kmer_set.alias("text")).select(
        "node", "text.*"
    )
    kmer_sets = materialize(kmer_sets.withColumn("size", F.size("kmers")), "kmers")
    node_kmers = kmer_sets.select(
        "node", "length", "size", F.explode("kmers").alias("kmer")
    )
    shared_kmers = materialize(
        node_kmers.groupBy("kmer").count().filter(F.col("count") > 1), "shared-kmers"
    )
    kmer = F.col("kmer")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), kmer.bitwiseAND(63).cast("int")
    )
    word_index = F.pmod(F.shiftright(kmer, 6), F.lit(_PARITY_WORDS))
    parity = F.array(
        *(
            F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
            for i in range(_PARITY_WORDS)
        )
    )
    prefix_len = F.count("*") - F.ceil(config.threshold * F.col("size") - EPSILON) + 1
    prefix = F.slice(
        F.sort_array(F.collect_list(F.struct("count", "kmer")))["kmer"],
        1,
        F.greatest(prefix_len, F.lit(0)),
    )
    by_node = join_lookup(node_kmers, shared_kmers, ["kmer"]).groupBy(
        "node", "length", "size"
    )
    return by_node.agg(
        F.count("*").alias("n_shared"), parity.alias("parity"), prefix.alias("rarest")
    )


def _rare_kmer_members(profiles: DataFrame, config: OrderMinHash) -> DataFrame:
    """Bucket nodes by the rare k-mers in their prefix.

    `reach` is an upper bound on a member's matches with any text whose first common k-mer is this bucket's.
    `turn` is the round in which it is a pivot: 0 for the most central member, then growing batches of the others.
    """
    entries = profiles.select(
        "*", F.posexplode("rarest").alias("place", "bucket")
    ).drop("rarest")
    entries = entries.withColumn("reach", F.col("n_shared") - F.col("place"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n_members"),
        F.min("size").alias("least_size"),
        F.max_by("node", F.col("reach") / F.col("size")).alias("leader"),
    )
    members = join_lookup(
        entries,
        materialize(buckets.filter(F.col("n_members") > 1), "buckets"),
        ["bucket"],
    )
    hash_slot = F.pmod(F.xxhash64("node"), F.col("n_members"))
    pivot_round = F.floor(F.log(float(_PIVOT_GROWTH), hash_slot + 1)) + 1
    return members.filter(
        F.col("reach") >= config.needed_matches(F.col("size"), F.col("least_size"))
    ).withColumns(
        {
            "turn": F.when(F.col("node") == F.col("leader"), 0).otherwise(pivot_round),
            "slice": F.floor(hash_slot / _SLICE_MEMBERS),
        }
    )


def _pivot_pairs(
    members: DataFrame, clusters: DataFrame, round_no: int, config: OrderMinHash
) -> DataFrame:
    """Pair this round's pivots (`a`) with members of other clusters (`b`) that pass the similarity bounds.

    Every cross-cluster pair has a member outside the leader's cluster, so only those members need to be pivots after
    round 0. Large buckets are salted into slices, and the pivots are replicated to each slice.
    """
    labelled = with_component_label(
        with_component_label(members, clusters, "node", "label"),
        clusters,
        "leader",
        "leader_label",
    )
    labelled = labelled.withColumn(
        "with_leader", F.col("label") == F.col("leader_label")
    )
    member = F.struct(
        "node",
        "label",
        "with_leader",
        "turn",
        "length",
        "size",
        "n_shared",
        "reach",
        "parity",
    )
    slices = F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("n_members") - 1) / _SLICE_MEMBERS)
    )
    pivots = labelled.filter(
        (F.col("turn") == round_no) & (F.lit(round_no == 0) | ~F.col("with_leader"))
    )
    pivots = pivots.select(
        "bucket", F.explode(slices).alias("slice"), member.alias("a")
    )
    non_leaders = labelled.filter(F.col("turn") > 0).select(
        "bucket", "slice", member.alias("b")
    )

    a, b = F.col("a"), F.col("b")
    is_pending = (
        b["with_leader"]
        | (b["turn"] > round_no)
        | ((b["turn"] == round_no) & (b["node"] > a["node"]))
    )
    # Bitmap filter: each differing parity bit implies a k-mer found in only one text (Sandes, Teodoro and Melo, 2020).
    hamming_dist = reduce(
        add,
        (
            F.bit_count(a["parity"][i].bitwiseXOR(b["parity"][i]))
            for i in range(_PARITY_WORDS)
        ),
    )
    max_matches = F.least(
        a["reach"], b["reach"], (a["n_shared"] + b["n_shared"] - hamming_dist) / 2
    )
    is_candidate = (
        (a["label"] != b["label"])
        & is_pending
        & (
            F.least(a["length"], b["length"])
            >= config.needed_matches(a["length"], b["length"])
        )
        & (max_matches >= config.needed_matches(a["size"], b["size"]))
    )
    return (
        pivots.join(non_leaders, ["bucket", "slice"])
        .filter(is_candidate)
        .select(a["node"].alias("a"), b["node"].alias("b"))
    )


def _label_linked_nodes(
    docs: DataFrame, nodes: DataFrame, config: OrderMinHash
) -> DataFrame:
    """Return the cluster `label` of each `node` that has at least one verified edge."""
    members = materialize(_bucket_members(nodes), "bucket-members")
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node").select("node", "key"),
        "candidates",
    )
    sequences = materialize(_word_sequences(docs, candidates), "word-sequences")
    leader_pairs = members.filter(F.col("node") != F.col("leader")).select(
        F.col("leader").alias("a"), F.col("node").alias("b")
    )
    edges = _verify_pairs(leader_pairs, sequences, config)
    clusters = connected_components(edges)

    unresolved = materialize(_find_unresolved_nodes(members, clusters), "unsettled")
    if unresolved.isEmpty():
        return clusters
    sequences = sequences.join(broadcast_if_small(unresolved), "node", "left_semi")
    profiles = materialize(_rare_kmer_profiles(sequences, config), "profiles")
    members = materialize(_rare_kmer_members(profiles, config), "rare-kmer-members")
    for round_no in sorted(members.agg(F.collect_set("turn")).first()[0]):
        pairs = materialize(_pivot_pairs(members, clusters, round_no, config), "pairs")
        if not pairs.isEmpty():
            edges = edges.unionByName(_verify_pairs(pairs, sequences, config))
            clusters = connected_components(edges)
    return clusters


def near_duplicate_classes(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster `docs` (`doc_id`, `text`) into connected components of verified near-duplicate pairs.

    Returns each document's `doc_id`, `key`, `class_id` (the smallest id in its cluster, nulls last), `class_size`
    (in rows) and `kept` (whether it is the cluster's representative). Case and whitespace differences are ignored.

    Texts are sketched and aligned without truncation. A text with fewer than k words matches only its duplicates, and
    null, empty and blank texts form one cluster. The similarity threshold is inclusive. Rows with the same id and text
    are one document, returned once with their count in `n_rows`. Empty input returns no rows. Other columns are
    ignored.
    """
    sketches = materialize(_compute_sketches(docs, config), "sketches")
    distinct_texts = sketches.dropDuplicates(["digest"])
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id()),
        "distinct-texts",
    )
    labels = nodes.join(
        broadcast_if_small(_label_linked_nodes(docs, nodes, config)), "node"
    ).select("digest", "label")
    documents = sketches.groupBy("key", "digest").agg(F.count("*").alias("n_rows"))
    documents = join_lookup(
        documents, materialize(labels, "linked-texts"), ["digest"], "left"
    )
    group_key = F.struct(
        "label", F.when(F.isnull("label"), F.col("digest")).alias("lone_text")
    )
    return with_group_representative(
        documents.select("key", "n_rows", group_key.alias("group")),
        "group",
        F.col("key"),
    ).select(
        "key.doc_id",
        F.col("winner.doc_id").alias("class_id"),
        F.col("group_size").alias("class_size"),
        (F.col("key") == F.col("winner")).alias("kept"),
        "n_rows",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate `docs` to one row per `near_duplicate_classes` cluster, preserving all columns."""
    return kept_rows(docs, near_duplicate_classes(docs, config))
