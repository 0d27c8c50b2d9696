"""Bucket wide rows so that narrow columns can be joined on later, without a broadcast or a shuffle of the wide rows."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import new_scratch_path

ROW_ADDRESS_COLUMNS = ("part", "row_no")

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_BLOCK_BITS = 12
_TASKS_PER_PART = 4


def _n_buckets(spark: SparkSession) -> int:
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(key)) for key in config_keys)


def materialize_bucketed(df: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, but add ROW_ADDRESS_COLUMNS and bucket by partition id (`part`), writing one file per task.

    Spark reads bucketing metadata only from the catalog, so the files are temporarily registered as an external table.
    """
    spark = df.sparkSession
    table = f"tallyhouse_{uuid.uuid4().hex}"
    indexed_df = df.withColumns(
        {"part": F.spark_partition_id(), "row_no": F.monotonically_increasing_id()}
    )
    writer = indexed_df.write.bucketBy(_n_buckets(spark), "part")
    original_max_writers = spark.conf.get(_OPEN_FILES_SETTING)
    # Without concurrent writers, each task sorts all its rows by bucket first, even though it writes only one bucket.
    spark.conf.set(_OPEN_FILES_SETTING, "2")
    try:
        writer.saveAsTable(table, format="parquet", path=new_scratch_path(spark, label))
        return spark.table(table)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, original_max_writers)
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def choose_task_count(df: DataFrame) -> int:
    """Return the task count for a `materialize_bucketed` result: one per bucket, or fewer if most buckets are empty."""
    return max(
        1, min(_n_buckets(df.sparkSession), _TASKS_PER_PART * len(df.inputFiles()))
    )


def join_bucketed(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Join the columns of `values_df` onto `df`, a `materialize_bucketed` result.

    `values_df` must have exactly one row per materialized row, keyed by ROW_ADDRESS_COLUMNS.

    Only `values_df` is shuffled. Spark avoids shuffling the bucketed side only if the bucket column is the sole join
    key, so values are grouped into blocks of consecutive rows. Each row finds its block among the few in its `part`
    and looks up its values by offset.
    """
    value_cols = [name for name in values_df.columns if name not in ROW_ADDRESS_COLUMNS]
    sorted_values = F.sort_array(F.collect_list(F.struct("row_no", *value_cols)))
    blocks = (
        values_df.repartition(_n_buckets(df.sparkSession), "part")
        .groupBy(F.col("part").alias("of_part"), F.shiftright("row_no", _BLOCK_BITS))
        .agg(
            F.min("row_no").alias("first"),
            F.max("row_no").alias("last"),
            *(sorted_values[c].alias(c) for c in value_cols),
        )
    )
    join_condition = (F.col("part") == F.col("of_part")) & F.col("row_no").between(
        F.col("first"), F.col("last")
    )
    offset = (F.col("row_no") - F.col("first")).cast("int")
    row_values = (F.get(name, offset).alias(name) for name in value_cols)
    return (
        df.join(blocks.hint("shuffle_hash"), join_condition)
        .select(*df.columns, *row_values)
        .coalesce(choose_task_count(df))
    )
