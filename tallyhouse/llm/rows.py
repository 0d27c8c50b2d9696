"""Helpers for keying documents, selecting group representatives, and applying deduplication decisions to rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.session import materialize


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with the columns of `df`."""
    prefix = "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))
    return [prefix + base_name for base_name in base_names]


def document_key() -> Column:
    """Build a compact join key that identifies a document even when ids are null or duplicated.

    Keys sort by `doc_id`, nulls last. Rows with the same id and text share a key and count as one document.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def with_group_representative(
    members: DataFrame, group_col: str, rank: Column
) -> DataFrame:
    """Add each group's minimum `rank` as `winner`, and the sum of its `n_rows` as `group_size`.

    Rows are salted by `key` to handle skew: even for the largest group, a task sees at most one partial aggregate
    per shuffle partition. `members` is read twice.
    """
    n_salts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = members.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(n_salts)))
    window = Window.partitionBy(group_col)
    group_stats = salted.groupBy(group_col, "salt").agg(
        F.min(F.min(rank)).over(window).alias("winner"),
        F.sum(F.sum("n_rows")).over(window).alias("group_size"),
    )
    return salted.join(group_stats, [group_col, "salt"]).drop("salt")


def kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each document marked as kept in `decisions` (`key`, `kept`, `n_rows`).

    Only the keys of dropped or duplicated documents are joined to the texts. Among duplicate rows, an arbitrary
    one is kept.
    """
    affected_keys = decisions.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
        "key", "kept"
    )
    affected_keys = materialize(affected_keys, "contested-rows")
    keyed = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    result = keyed.join(broadcast_if_small(affected_keys), "key", "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        result = result.unionByName(
            keyed.join(
                broadcast_if_small(duplicate_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return result.select("row.*")
