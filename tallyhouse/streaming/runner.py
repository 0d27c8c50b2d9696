"""Helpers for reading tables as streams and committing each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.session import is_local, new_scratch_path
from tallyhouse.sources.journal import Increment, Journal
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import Table

REPLAY_BATCHES = 3

# State grows with the number of distinct words or IDs, so use RocksDB to keep it off the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the table's declared schema."""
    # By default, Spark silently ignores new files more than a week older than the newest file it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "365000d"}
    return spark.readStream.schema(table.schema).options(**options).parquet(folder)


def replay_table(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    time_col: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, as in a backfill.

    Micro-batches consume whole files. A table with enough files is streamed in place; otherwise its rows are first
    copied unchanged into more files, range-partitioned by `time_col`.
    """
    folder = table.path(data_dir)
    if Location(spark, folder).file_count() <= n_batches:
        folder = new_scratch_path(spark, f"replay-{table.name}")
        n_files = n_batches * spark.sparkContext.defaultParallelism
        # The row ID is a tiebreaker that lets many rows with the same timestamp be split across files.
        indexed_df = table.read(spark, data_dir).withColumn(
            "_row", F.monotonically_increasing_id()
        )
        indexed_df.repartitionByRange(n_files, time_col, "_row").drop(
            "_row"
        ).write.parquet(folder)
    return read_stream(
        spark, table, folder, -(-Location(spark, folder).file_count() // n_batches)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`, keeping the first row. There is no watermark, so keys stay in state indefinitely.

    Spark would shuffle all duplicates of a row to one task, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup, so it retains them."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Adaptive query execution cannot coalesce state partitions, and every micro-batch commits each of them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_configs = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_configs.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_configs:
            spark.conf.unset(name)


def run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, root: str
) -> None:
    """Run a stream until it has caught up with its source, resuming from `<root>/checkpoint`."""
    with _apply_state_defaults(spark):
        query = (
            writer.option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def commit_batches(
    stream: DataFrame,
    root: str,
    write_batch: Callable[[DataFrame, Increment], object],
    output_mode: str = "append",
) -> Journal:
    """Write each micro-batch with `write_batch` and commit it as one increment of the journal at `<root>/tables`.

    Spark replays a batch if it stopped before checkpointing it. The journal makes these replays idempotent.
    """
    journal = Journal(stream.sparkSession, f"{root}/tables")

    def commit(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch {batch_id}"
        if unit in journal.done():
            # An already committed batch must still be evaluated to advance the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        with journal.increment([unit]) as increment:
            write_batch(batch, increment)

    run_until_caught_up(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(commit),
        root,
    )
    return journal


def materialize_aggregates(
    aggregates: DataFrame, root: str, table: str, key: Sequence[str]
) -> DataFrame:
    """Materialize a streaming aggregation as a table. Each micro-batch upserts only the groups that changed."""
    journal = commit_batches(
        aggregates,
        root,
        lambda batch, increment: increment.upsert(table, batch, key),
        "update",
    )
    return journal.read_or_empty(table, aggregates.schema)
