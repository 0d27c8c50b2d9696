"""Remove boilerplate lines that repeat across a host's documents, such as menus, banners and footers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let
from tallyhouse.functions.text import lower_case
from tallyhouse.llm.joins import join_lookup
from tallyhouse.llm.rows import document_key, unique_column_names, text_or_empty
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.session import materialize


class LineLimits(NamedTuple):
    """Thresholds for a line's per-host document frequency and for the content a cleaned document must retain.

    A line may appear in up to `host_share` of a host's documents, with that limit clamped between `least_docs` and
    `most_docs`. A document that has lines removed is flagged as depleted if fewer than `kept_chars` characters, or
    less than `kept_share` of its characters, remain. Line feeds are not counted.
    """

    host_share: float = 0.001
    least_docs: int = 10
    most_docs: int = 1000
    kept_chars: int = 100
    kept_share: float = 0.3


def line_hashes(text: Column) -> Column:
    """Hash each line, ignoring case, whitespace, punctuation and numeric values. Lines left empty hash to null."""
    normalized = F.regexp_replace(
        F.replace(lower_case(text), F.lit(" ")), r"[^\p{L}\p{M}\p{N}\n]+", ""
    )
    lines = F.split(F.regexp_replace(normalized, r"\p{N}+", "0"), "\n")
    return F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))


def _find_frequent_lines(
    hashed_docs: DataFrame, lines: DataFrame, limits: LineLimits
) -> DataFrame:
    """Return the (`host`, `line`) pairs whose document frequency exceeds the limit.

    Both distinct counts are partitioned by document key before the partial counts are summed.
    """
    host_sizes = hashed_docs.groupBy("host").agg(
        F.count_distinct("key").alias("host_docs")
    )
    host_limit = F.least(
        F.col("host_docs") * limits.host_share, F.lit(limits.most_docs)
    ).alias("limit")
    large_hosts = materialize(
        host_sizes.select("host", host_limit).filter(
            F.col("limit") > limits.least_docs
        ),
        "large-hosts",
    )
    counts = lines.groupBy("host", "line").agg(F.count_distinct("key").alias("n_docs"))
    with_limit = counts.filter(F.col("n_docs") > limits.least_docs).join(
        broadcast_if_small(large_hosts), "host", "left"
    )
    return with_limit.filter(
        F.isnull("limit") | (F.col("n_docs") > F.col("limit"))
    ).select("host", "line")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def _compute_line_removals(
    lines: DataFrame, frequent_lines: DataFrame, limits: LineLimits
) -> DataFrame:
    """Return each affected document's removed line indices (`places`), character count (`lost`) and `depleted` flag."""
    removed = F.collect_set(F.struct("place", "size"))
    matches_by_doc = join_lookup(
        lines, frequent_lines, ["host", "line"], "left_semi"
    ).groupBy("key", "host", "total")
    removals = matches_by_doc.agg(
        removed["place"].alias("places"), _array_sum(removed["size"]).alias("lost")
    )
    min_chars = F.greatest(F.col("total") * limits.kept_share, F.lit(limits.kept_chars))
    return removals.withColumn(
        "depleted", F.col("total") - F.col("lost") < min_chars
    ).drop("total")


def _drop_lines(text: Column, indices: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices),
            lambda i: lines[i],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")


def remove_frequent_lines(
    docs: DataFrame, host_col: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Add a copy of the text without each host's frequent lines to `docs` (`doc_id`, `text` and `host_col`).

    Adds `clean_text`, `n_removed_lines`, `removed_chars` and `depleted`, which flags documents to reject. Existing
    columns with these names are replaced. Counting shuffles only line hashes and never gathers all of a host's rows
    in one partition.

    Texts of any length are split on line feeds. Lines without a letter or digit are always kept, as are lines whose
    count equals the limit. Null or empty text is unchanged and is not flagged. A null host is treated as its own host.
    Rows with the same id and text count as one document, but all are returned. Empty input returns no rows.
    """
    key_cols = document_key().alias("key"), F.xxhash64(host_col).alias("host")
    line_lengths = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.length(line)
    )
    hashed_docs = docs.select(
        *key_cols,
        line_hashes(text_or_empty()).alias("lines"),
        line_lengths.alias("sizes")
    )
    hashed_docs = materialize(
        hashed_docs.withColumn("total", _array_sum(F.col("sizes"))), "line-hashes"
    )
    lines = hashed_docs.select(
        "key", "host", "sizes", "total", F.posexplode("lines").alias("place", "line")
    )
    lines = (
        lines.filter(F.isnotnull("line"))
        .withColumn("size", F.col("sizes")[F.col("place")])
        .drop("sizes")
    )
    frequent_lines = materialize(
        _find_frequent_lines(hashed_docs, lines, limits), "frequent-lines"
    )
    join_key, removal_col = unique_column_names(docs, "owner", "loss")
    removals = materialize(
        _compute_line_removals(lines, frequent_lines, limits), "removed-lines"
    ).select(
        F.struct("key", "host").alias(join_key),
        F.struct("places", "lost", "depleted").alias(removal_col),
    )
    keyed = docs.withColumn(join_key, F.struct(*key_cols))
    removals = broadcast_if_small(removals)
    text = F.col("text")
    removed_indices = F.col(removal_col)["places"]
    new_cols = {
        "clean_text": F.when(removed_indices.isNull(), text).otherwise(
            _drop_lines(text, removed_indices)
        ),
        "n_removed_lines": F.coalesce(F.array_size(removed_indices), F.lit(0)).cast(
            "long"
        ),
        "removed_chars": F.coalesce(F.col(removal_col)["lost"], F.lit(0)).cast("long"),
        "depleted": F.coalesce(F.col(removal_col)["depleted"], F.lit(False)),
    }
    return (
        keyed.join(removals, keyed[join_key] == removals[join_key], "left")
        .withColumns(new_cols)
        .drop(join_key, removal_col)
    )
