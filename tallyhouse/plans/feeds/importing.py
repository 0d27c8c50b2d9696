"""Dashboard-side consumer of the feed job: read a queue's messages and import the reports they reference."""

from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.plans.feeds.notifications import read_outbox
from tallyhouse.plans.feeds.runs import run_feed_job
from tallyhouse.session import new_scratch_path, materialize
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.json_files import JsonObjectReader, Scalar
from tallyhouse.sources.tables import FEED_FILES, FEED_RUNS

DASHBOARD_QUEUE = "queue_board"
LOCATION_COLUMNS = ("bucket", "report_key")
ENTRIES_SCHEMA = (
    "bucket string, report_key string, advertiser string, start_date string, end_date string, audience string, "
    "report string, position bigint, entry_key string, value_number double, value_integer bigint, value_text string"
)

_HEADER_FIELDS = ("advertiser", "start_date", "end_date")
_BATCH_ENTRIES = 10_000
_REPORTS_PER_TASK = 10_000


def _to_typed_values(value: Scalar) -> tuple[float | None, int | None, str | None]:
    if isinstance(value, bool) or not isinstance(value, int | float):
        return None, None, value if isinstance(value, str) else None
    return (
        float(value),
        int(value) if value.is_integer() and -(2**63) <= value < 2**63 else None,
        None,
    )


def report_entries(file: BinaryIO) -> Iterator[tuple]:
    """Yield a report's entries (`advertiser` to `value_text`) in document order. The header must precede `data`."""
    reader = JsonObjectReader(file)
    header = {}
    has_data = False
    for name in reader.keys():
        if name != "data":
            header[name] = reader.scalar()
            continue
        period, has_data = tuple(map(header.get, _HEADER_FIELDS)), True
        if not all(isinstance(field, str) for field in period):
            raise ValueError(
                "The advertiser and both dates must stand before the data."
            )
        for audience in reader.keys():
            for report in reader.keys():
                position = 0
                for position, key in enumerate(reader.keys(), 1):
                    yield *period, audience, report, position, key, *_to_typed_values(
                        reader.scalar()
                    )
                if not position:
                    yield *period, audience, report, 0, None, *_to_typed_values(None)
    reader.finish()
    if not has_data:
        raise ValueError("The document has no data.")


def _read_reports(locations: DataFrame, stores: str) -> DataFrame:
    """Stream each report's entries. If a read fails, the report's last row holds the error in `problem`."""
    schema = DataType.fromDDL(f"{ENTRIES_SCHEMA}, problem string")
    source = Folder(locations.sparkSession, stores)
    row_type = to_arrow_type(schema)
    null_entry = (None,) * (len(schema) - len(LOCATION_COLUMNS) - 1)

    def iter_report_rows(bucket: str, report_key: str) -> Iterator[tuple]:
        try:
            with source.open(source.path_of(f"{bucket}/{report_key}")) as file:
                for entry in report_entries(file):
                    yield bucket, report_key, *entry, None
        except (OSError, OverflowError, ValueError) as error:
            yield bucket, report_key, *null_entry, f"{type(error).__name__}: {error}"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for location in batch.to_pylist()
            for row in iter_report_rows(**location)
        )
        for row_batch in batched(rows, _BATCH_ENTRIES):
            yield pa.RecordBatch.from_struct_array(pa.array(row_batch, row_type))

    return locations.mapInArrow(read_partition, schema)


def import_reports(
    spark: SparkSession, outbox_root: str, stores: str, destination: str, root: str
) -> DataFrame:
    """Import the reports referenced by `destination`'s outbox messages into `entries` under `root`; return that table.

    Each report is imported atomically and only once, even if several messages reference it. Messages for missing or
    unreadable reports go to the `failed` table with the error in `problem`, and are retried on the next call.
    """
    journal = Journal(spark, root)
    location_exprs = {
        name: F.get_json_object("payload", f"$.result.report_data_location.{field}")
        for name, field in zip(LOCATION_COLUMNS, ("bucket", "key"))
    }
    imported = journal.read_or_empty("imported", "bucket string, report_key string")
    messages = read_outbox(spark, outbox_root, destination).withColumns(location_exprs)
    pending = materialize(
        messages.select(*LOCATION_COLUMNS)
        .distinct()
        .join(imported, list(LOCATION_COLUMNS), "left_anti"),
        "announced",
    )
    if n_pending := pending.count():
        n_tasks = max(
            spark.sparkContext.defaultParallelism, n_pending // _REPORTS_PER_TASK
        )
        entries = materialize(
            _read_reports(pending.repartition(n_tasks, *LOCATION_COLUMNS), stores),
            "report-entries",
        )
        failures = broadcast_if_small(
            entries.where(F.isnotnull("problem")).select(*LOCATION_COLUMNS, "problem")
        )
        with journal.increment() as increment:
            increment.append(
                "entries",
                entries.drop("problem").join(
                    failures, list(LOCATION_COLUMNS), "left_anti"
                ),
            )
            increment.append(
                "imported", pending.join(failures, list(LOCATION_COLUMNS), "left_anti")
            )
            increment.replace("failed", messages.join(failures, list(LOCATION_COLUMNS)))
    return journal.read_or_empty("entries", ENTRIES_SCHEMA)


def feed_report_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all scheduled runs, then import the entries of every report referenced in the dashboard's queue."""
    root = new_scratch_path(spark, "report-import")
    run_feed_job(
        FEED_FILES.read(spark, data_dir), FEED_RUNS.read(spark, data_dir), root
    )
    return import_reports(
        spark, f"{root}/tables", f"{root}/stores", DASHBOARD_QUEUE, f"{root}/dashboard"
    )
