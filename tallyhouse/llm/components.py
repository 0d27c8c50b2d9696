"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.joins import join_lookup
from tallyhouse.operators.skew import get_hot_group_threshold
from tallyhouse.session import materialize


def with_component_label(
    df: DataFrame, labels: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component label for `node_col`. Nodes missing from the materialized `labels` default to their own ID."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("label").alias(output_col)
    )
    return join_lookup(df, lookup, [node_col], "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components in memory with union-find.

    Links each root to its smallest adjacent root and compresses paths until no edge connects two different trees.
    """
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    (a, b), root = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "label": nodes[root]})


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return each `node` in `edges` (`a`, `b`) with a `label`, the representative node of its component.

    Each iteration merges every node into the lowest-hash node in its neighbourhood. On average this shrinks any graph,
    including a long chain, by a constant factor. Once the edge count is at or below the hot group threshold, the
    remaining graph is labelled in a single task. Each iteration is materialized to the shared directory. Self-loops
    are ignored.
    """
    a, b = F.col("a"), F.col("b")
    edges = edges.filter(a != b).select("a", "b")
    if edges.count() <= get_hot_group_threshold(edges.sparkSession):
        return materialize(
            edges.coalesce(1).mapInArrow(_label_small_graph, "node long, label long"),
            "components",
        )
    endpoints = edges.select(F.explode(F.array(a, b)).alias("node"), a, b)
    neighbours = endpoints.select("node", F.explode(F.array(a, b)).alias("near"))
    parents = neighbours.groupBy("node").agg(
        F.min_by("near", F.xxhash64("near", F.lit(depth))).alias("label")
    )
    parents = materialize(parents, "hooks")
    merged = with_component_label(
        with_component_label(edges, parents, "a", "x"), parents, "b", "y"
    ).filter(F.col("x") != F.col("y"))
    contracted = merged.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).distinct()
    parent_labels = connected_components(
        materialize(contracted, "contracted"), depth + 1
    )
    labelled = with_component_label(
        parents.withColumnRenamed("label", "hook"), parent_labels, "hook", "label"
    )
    return materialize(labelled.drop("hook"), "components")
