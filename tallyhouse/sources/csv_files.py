"""CSV sources. Files with their own headers are stored one per row, in a `csv_text` column.

A large file may instead be split into chunks. Each chunk is a row that repeats the header, is flagged `is_long`,
and stores its record offset within the file in `earlier_records`.
"""

import io
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyhouse.functions import csv_text
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.frames import quoted_col
from tallyhouse.session import materialize
from tallyhouse.sources.folders import list_files, with_text
from tallyhouse.sources.storage import Location

LARGE_FILE_SETTING = "spark.tallyhouse.longFileBytes"
DEFAULT_LARGE_FILE_BYTES = 4_000_000
CHUNK_COLUMNS = ("earlier_records", "is_long")
_COMPLETE_LINE = re.compile(csv_text.COMPLETE_LINE)


def get_large_file_threshold(spark: SparkSession) -> int:
    """Return the size in bytes above which a file's records are distributed across tasks."""
    return int(spark.conf.get(LARGE_FILE_SETTING, str(DEFAULT_LARGE_FILE_BYTES)))


def _list_new_uploads(
    spark: SparkSession, root: str, escaped: bool, known: DataFrame | None
) -> DataFrame:
    """List the files whose `file_id` is not in `known`.

    The ID is a hash of path, modification time and size, so a re-uploaded file gets a new ID.
    """

    def exclude_known_files(listing_df: DataFrame) -> DataFrame:
        uploads_df = listing_df.withColumn(
            "file_id", F.xxhash64("path", "modified_at", "size_bytes")
        )
        return (
            uploads_df
            if known is None
            else uploads_df.join(known.select("file_id"), "file_id", "left_anti")
        )

    return list_files(spark, root, escaped, exclude_known_files)


def _to_files_table(files_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    arrived_at = F.col("modified_at").alias("arrived_at")
    text = F.col("text").alias("csv_text")
    return files_df.select("file_id", "file_name", arrived_at, text, *extra_cols)


def read_csv_folder(
    spark: SparkSession,
    root: str,
    wanted: Column,
    escaped: bool = False,
    known: DataFrame | None = None,
) -> DataFrame:
    """Read a directory snapshot with the columns `file_id`, `file_name`, `arrived_at` and `csv_text`.

    Every file whose ID is not in `known` gets a row, including zero-byte files. Only those matching `wanted` are read.
    """
    return materialize(
        _to_files_table(
            with_text(_list_new_uploads(spark, root, escaped, known), root, wanted)
        ),
        "csv-files",
    )


def cut_between_records(file: BinaryIO, characters: int) -> Iterator[tuple[int, str]]:
    """Split a CSV file at record boundaries, yielding (record offset, text) chunks that each repeat the header."""
    reader = io.TextIOWrapper(file, encoding="utf-8-sig", errors="replace", newline="")
    header = ""
    lines_parsed = 0
    buffer = reader.read(characters)
    while next_block := reader.read(characters):
        prefix = header
        record_offset = max(lines_parsed - 1, 0)
        split_pos = 0
        while line_match := _COMPLETE_LINE.match(buffer, split_pos):
            header = header or line_match.group()
            lines_parsed = lines_parsed + 1
            split_pos = line_match.end()
        if lines_parsed - 1 > record_offset:
            yield record_offset, prefix + buffer[:split_pos]
        buffer = buffer[split_pos:] + next_block
    yield max(lines_parsed - 1, 0), header + buffer


def read_csv_pieces(
    spark: SparkSession,
    root: str,
    wanted: Column,
    escaped: bool = False,
    known: DataFrame | None = None,
) -> DataFrame:
    """Read a snapshot like `read_csv_folder`, but support files of any size and include `path` and `size_bytes`.

    Large files are streamed into chunks, and only those chunks are repartitioned across tasks.
    """
    threshold = get_large_file_threshold(spark)
    uploads_df = _list_new_uploads(spark, root, escaped, known)
    is_large = F.col("size_bytes") > threshold
    chunker = partial(cut_between_records, characters=threshold)
    small_df, large_df = (
        with_text(uploads_df.filter(cond), root, wanted, chunker)
        for cond in (~is_large, is_large)
    )
    chunks_df = small_df.unionByName(large_df.repartition("file_id", "offset"))
    metadata_cols = (
        F.col("offset").alias("earlier_records"),
        is_large.alias("is_long"),
        "path",
        "size_bytes",
    )
    return materialize(_to_files_table(chunks_df, *metadata_cols), "csv-pieces")


def is_chunked(files_df: DataFrame) -> bool:
    return "earlier_records" in files_df.columns


def as_chunks(files_df: DataFrame) -> DataFrame:
    """Represent each unchunked file as a single chunk, so that jobs can handle both input forms uniformly."""
    if is_chunked(files_df):
        return files_df
    is_large = F.zeroifnull(F.octet_length("csv_text")) > get_large_file_threshold(
        files_df.sparkSession
    )
    return files_df.withColumns(
        {"earlier_records": F.lit(0).cast("long"), "is_long": is_large}
    )


def get_first_chunks(files_df: DataFrame) -> DataFrame:
    """Return each file's first chunk, which contains at least its header and first record."""
    return as_chunks(files_df).filter("earlier_records = 0")


def spool_csv_folder(spark: SparkSession, root: str, spool_path: str) -> None:
    """Append new `.csv` uploads under `root` to the Parquet table at `spool_path`, for use as a streaming source.

    Spark's file stream source would skip zero-byte files and re-uploads under the same name. The table itself tracks
    which files were ingested, so an interruption at any point causes no data loss or duplicates.
    """
    Location(spark, spool_path).create_folder()
    known_df = spark.read.schema("file_id bigint").parquet(spool_path)
    uploads_df = _list_new_uploads(spark, root, False, known_df).filter(
        F.col("file_name").endswith(".csv")
    )
    if not uploads_df.isEmpty():
        _to_files_table(with_text(uploads_df, root, F.lit(True))).write.mode(
            "append"
        ).parquet(spool_path)


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator, which blocks predicate pushdown so filters never recompute it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def with_records(files_df: DataFrame) -> DataFrame:
    """Add each file's `columns`, `records` (the lines after the header), `n_columns` and `n_records`."""
    lines_df = _with_pushdown_barrier(
        files_df, "_lines", csv_text.split_lines("csv_text")
    ).withColumn("_header", F.get("_lines", 0))
    n_records = F.greatest(F.size("_lines") - 1, F.lit(0))
    parsed_cols = {
        "columns": F.coalesce(csv_text.column_names("_header"), F.array()),
        "records": F.slice("_lines", 2, n_records),
        "n_columns": F.zeroifnull(F.array_size(csv_text.split_fields("_header"))),
        "n_records": n_records.cast("long"),
    }
    return lines_df.withColumns(parsed_cols).drop("_lines", "_header")


def truncate_to_first_record(files_df: DataFrame) -> DataFrame:
    """Truncate each file to its header and first record, for queries that need nothing else."""
    return files_df.withColumn("csv_text", csv_text.header_and_first_record("csv_text"))


def explode_records(files_df: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Return one row per `record`, with a 1-based `record_no`. `keep_cols` are evaluated once per input row."""
    parsed_df = with_records(as_chunks(files_df)).select(
        *keep_cols, "earlier_records", "records"
    )
    return (
        parsed_df.select("*", F.posexplode("records").alias("place", "record"))
        .withColumn("record_no", F.col("earlier_records") + F.col("place") + 1)
        .drop("earlier_records", "records", "place")
    )


def explode_cells(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record and header column, with `record_no`, `column_no`, `column_name` and `cell`.

    Numbering is 1-based. To keep every file in the output, a file without records gets a placeholder record 0 with
    null cells, and a file without a header gets a placeholder column 0.
    """
    chunks_df = with_records(as_chunks(files_df)).filter(
        "earlier_records = 0 OR n_records > 0"
    )
    records_df = chunks_df.select(
        "*", F.posexplode_outer("records").alias("record_place", "record")
    )
    record_no = F.zeroifnull(
        F.col("earlier_records") + F.col("record_place") + 1
    ).alias("record_no")
    cells_df = records_df.withColumn("fields", csv_text.split_fields("record")).select(
        *keep_cols,
        record_no,
        "fields",
        F.posexplode_outer("columns").alias("column_place", "column_name"),
    )
    return cells_df.select(
        *keep_cols,
        "record_no",
        F.coalesce(F.col("column_place") + 1, F.lit(0)).alias("column_no"),
        "column_name",
        csv_text.cell_text(F.get("fields", "column_place")).alias("cell"),
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    split_files: bool = False,
) -> DataFrame:
    """Read CSV files of any size with a common header, inferring each column as bigint, double, boolean or string.

    Spark's schema inference supports only one null token and would infer a numeric column containing `NA` as string.
    Passing `schema` selects columns by name and skips the inference scan; values that fail to cast become null.
    Set `split_files` to split large files across tasks, but only if no field contains a line break.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, multiLine=not split_files
    )

    def null_if_missing(name: str) -> Column:
        return F.when(
            ~quoted_col(name).isin(*csv_text.MISSING_TOKENS), quoted_col(name)
        )

    def get_narrowest_type(flags: int | None) -> str:
        return next(
            (
                data_type
                for data_type, bit in csv_text.TYPE_FLAGS.items()
                if bit & (flags or 0)
            ),
            "string",
        )

    if schema is None:
        type_flags = raw_df.agg(
            *(
                F.bit_and(csv_text.compatible_type_flags(null_if_missing(name)))
                for name in raw_df.columns
            )
        ).first()
        column_types = zip(raw_df.columns, map(get_narrowest_type, type_flags))
    else:
        column_types = (
            (f.name, f.dataType)
            for f in (DataType.fromDDL(schema) if isinstance(schema, str) else schema)
        )
    return raw_df.select(
        *(
            null_if_missing(name).try_cast(data_type).alias(name)
            for name, data_type in column_types
        )
    )
