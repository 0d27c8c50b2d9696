"""Notify destination queues of completed reports: persist messages to an outbox, then dispatch them via a sender."""

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_seconds, format_timestamp
from tallyhouse.plans.feeds.schedule import (
    CONSUMED,
    RUN_REPORT_KEY,
    Schedule,
    plan_reports,
)
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.folders import Folder, escape_name
from tallyhouse.sources.journal import Increment, Journal
from tallyhouse.sources.tables import FEED_FILES, FEED_RUNS, empty_table

MESSAGE_KEY = (*RUN_REPORT_KEY, "destination_no")
OUTBOX_SCHEMA = (
    "run_ts timestamp_ntz, advertiser string, end_date string, destination_no int, destination string, "
    "message_id string, report_key string, payload string"
)

# Called on executors with a destination, a delivery ID and a payload. It signals failure by raising.
Sender = Callable[[str, str, str], None]


@dataclass(frozen=True)
class MessageSettings:
    """Constant message fields that identify a deployment."""

    source: str = "tallyhouse"
    job_name: str = "feed_reports"
    status: str = "complete"
    group_name: str = "analytics"
    id_prefix: str = "analytics_dashboard"


DEFAULT_SETTINGS = MessageSettings()


def _literal_struct(**fields: Column | str) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def completion_messages(
    reports: DataFrame, settings: MessageSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one JSON message per report and item in its run's `destinations`, which are not trimmed or deduplicated."""
    created_epoch = epoch_seconds("created_ts").cast("string")
    message_id = F.concat_ws(
        "_", F.lit(settings.id_prefix), format_timestamp("run_ts"), created_epoch
    )
    report_for = _literal_struct(
        type="analytics_report",
        group_name=settings.group_name,
        advertiser=F.col("advertiser"),
        processed_file_loc=F.col("archive_root"),
        count="1",
    )
    location = _literal_struct(bucket=F.col("target_bucket"), key=F.col("report_key"))
    payload = _literal_struct(
        source=settings.source,
        message_id=message_id,
        message_type="response",
        job_name=settings.job_name,
        status=settings.status,
        result=_literal_struct(report_for=report_for, report_data_location=location),
        created_ts=created_epoch,
    )
    return (
        reports.withColumns({"message_id": message_id, "payload": F.to_json(payload)})
        .select(
            "*",
            F.posexplode(F.split("destinations", ",")).alias("place", "destination"),
        )
        .withColumn("destination_no", F.col("place") + 1)
        .select(*MESSAGE_KEY, "destination", "message_id", "report_key", "payload")
    )


def destination_partition() -> Column:
    """Return a destination's partition folder name, hashed because a destination may be empty or a long URL."""
    return F.md5("destination")


def store_outbox(
    increment: Increment, reports: DataFrame, settings: MessageSettings
) -> None:
    increment.append(
        "outbox", completion_messages(reports, settings), destination_partition()
    )


def read_outbox(spark: SparkSession, root: str, destination: str) -> DataFrame:
    """Read the messages for one destination, scanning only its partition."""
    journal = Journal(spark, root)
    if not journal.has("outbox"):
        return empty_table(spark, OUTBOX_SCHEMA)
    return journal.read("outbox", part=hashlib.md5(destination.encode()).hexdigest())


def write_outbox(
    files: DataFrame,
    runs: DataFrame,
    root: str,
    settings: MessageSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append the messages of all pending runs to the `outbox` table under `root`, and return the table."""
    schedule = Schedule(runs)
    journal = Journal(files.sparkSession, root)
    for run_ids, batch_files in schedule.backlog(
        files, journal, schedule.pending(journal)
    ):
        with journal.increment(run_ids) as increment:
            store_outbox(increment, plan_reports(batch_files, schedule), settings)
            increment.append(CONSUMED, batch_files.select("file_id"))
    return journal.read_or_empty("outbox", OUTBOX_SCHEMA)


def feed_notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion message for every report and destination queue."""
    files = FEED_FILES.read(spark, data_dir)
    runs = FEED_RUNS.read(spark, data_dir)
    return write_outbox(files, runs, new_scratch_path(spark, "outbox"))


def dispatch(outbox: DataFrame, send: Sender, root: str) -> DataFrame:
    """Send every message that has no successful receipt under `root` yet, and return all `receipts`.

    A failed send is recorded with its `error` and retried on the next call. Delivery is at least once,
    since a retried task resends its messages; the `delivery_id` is stable, so queues can deduplicate on it.
    """

    def try_send(message: dict) -> str | None:
        try:
            send(message["destination"], message["delivery_id"], message["payload"])
        except Exception as error:
            return f"{type(error).__name__}: {error}"
        return None

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = pa.array(map(try_send, batch.to_pylist()), pa.string())
            yield batch.drop_columns("payload").append_column("error", errors)

    spark = outbox.sparkSession
    journal = Journal(spark, root)
    delivery_id = F.md5(F.to_json(F.struct(*MESSAGE_KEY, "report_key"))).alias(
        "delivery_id"
    )
    unsent = outbox.select(
        *MESSAGE_KEY, "destination", "report_key", delivery_id, "payload"
    )
    if journal.has("receipts"):
        unsent = unsent.join(
            journal.read("receipts").filter("sent"), "delivery_id", "left_anti"
        ).select(*unsent.columns)
    # Sending is bound by latency rather than data size, so repartition across all cores even for a small outbox.
    receipts = unsent.repartition(
        spark.sparkContext.defaultParallelism, "delivery_id"
    ).mapInArrow(
        send_partition, unsent.drop("payload").schema.toDDL() + ", error string"
    )
    with journal.increment() as increment:
        increment.upsert(
            "receipts", receipts.withColumn("sent", F.isnull("error")), key=MESSAGE_KEY
        )
    return journal.read("receipts")


def make_spool_sender(spark: SparkSession, root: str) -> Sender:
    """Create a sender for folder-backed queues that writes each message to `<root>/<destination>/<delivery id>.json`."""
    spool = Folder(spark, root)

    def send(destination: str, delivery_id: str, payload: str) -> None:
        if not re.fullmatch(r"\S+", destination):
            raise ValueError(f"{destination!r} is not a queue name.")
        spool.write(
            f"{escape_name(destination)}/{delivery_id}.json", [payload.encode()]
        )

    return send


def feed_notification_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the outbox to spool folders, with a receipt per message; blank or padded queue names fail."""
    root = new_scratch_path(spark, "dispatch")
    return dispatch(
        feed_notification_outbox(spark, data_dir),
        make_spool_sender(spark, f"{root}/queues"),
        f"{root}/tables",
    )
