"""Skew-aware joins between a DataFrame that may have hot keys and a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    find_hot_groups,
    fits_broadcast,
    get_hot_group_threshold,
)

_SALT = "_salt"


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left or semi join, salting hot keys across partitions and replicating their lookup rows.

    The salt is a hash of the row, so partitioning stays deterministic across task retries.
    """
    if is_hot is None:
        return df.join(lookup, list(on), how)
    spark = df.sparkSession
    # Cap the salt count so that a lookup row never has more replicas than its key has rows.
    n_salts = max(
        1,
        min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            get_hot_group_threshold(spark),
        ),
    )
    salt = F.when(is_hot, F.pmod(F.hash(*df.columns), F.lit(n_salts))).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    return (
        df.withColumn(_SALT, salt)
        .join(lookup.withColumn(_SALT, all_salts), [*on, _SALT], how)
        .drop(_SALT)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join the materialized `lookup` if it is small. Otherwise count the keys in `df` and salt hot keys."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return join_salted(df, lookup.hint("merge"), on, find_hot_groups(df, on), how)
