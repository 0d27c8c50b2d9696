"""List, read and write individually named files on the executors.

Spark's file sources skip zero-byte files and names that start with `_` or `.`, and its writers generate their
own file names. Ingesting a landing directory requires those files, and published reports need exact names, so
these tasks use Arrow file systems instead: local or mounted paths, HDFS, S3, GCS and Azure.
"""

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial, reduce
from itertools import batched, groupby
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint
from tallyhouse.sources.storage import Location

_UNSAFE = re.compile(r"[%/\\:\x00-\x1f]|\A\.(?=\.?\Z)")
# Percent-encoding always follows `%` with two hex digits, so these three markers cannot collide with escaped names.
_EMPTY_NAME = "%"
_CONTINUED = "%/"
_DRAFT = "%~draft-"
_MAX_NAME_BYTES = 255
_NAME_PIECE_CHARACTERS = 60
_BATCH_FILES = 10_000
_BATCH_BYTES = 16 * 1024 * 1024
_TASK_BYTES = 128 * 1024 * 1024
# Opening a file costs about as much as reading this many bytes of it.
_OPEN_COST_BYTES = 16 * 1024

_LISTING = "path string, file_name string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"

TextChunker = Callable[[BinaryIO], Iterator[tuple[int, str]]]


def escape_name(name: str) -> str:
    """Encode any name as a relative path that is safe from path traversal. Ordinary names are returned unchanged."""
    encoded = (
        _UNSAFE.sub(lambda match: f"%{ord(match.group()):02X}", name) or _EMPTY_NAME
    )
    if len(encoded.encode()) <= _MAX_NAME_BYTES:
        return encoded
    offsets = range(0, len(encoded), _NAME_PIECE_CHARACTERS)
    return _CONTINUED.join(
        encoded[start : start + _NAME_PIECE_CHARACTERS].replace(".", "%2E")
        for start in offsets
    )


def unescape_name(path: str) -> str:
    """Decode the original name from a path that ends with the output of `escape_name`."""
    encoded = posixpath.basename(path.replace(_CONTINUED, ""))
    return "" if encoded == _EMPTY_NAME else unquote(encoded)


class Folder:
    """A serializable directory handle for use in tasks. A file path is treated as a directory with only that file."""

    def __init__(self, spark: SparkSession, root: str):
        location = Location(spark, root)
        self._uri = re.sub(r"\As3[an]:", "s3:", location.uri())
        self._is_file = location.is_file()
        self._last_parent = None

    @cached_property
    def _connection(self) -> tuple[arrow_fs.FileSystem, str]:
        return arrow_fs.FileSystem.from_uri(self._uri)

    def children(self, path: str) -> Iterator[dict[str, arrow_fs.FileInfo]]:
        """Yield the files and directories directly under `path` in bounded batches, keyed by relative path."""
        entries = (
            info
            for info in self._entries(path)
            if not info.base_name.startswith(_DRAFT)
        )
        for infos in batched(entries, _BATCH_FILES):
            yield {posixpath.join(path, info.base_name): info for info in infos}

    def _entries(self, path: str) -> Iterator[arrow_fs.FileInfo]:
        """Yield directory entries, lazily for local or mounted paths. Arrow can only list other stores eagerly."""
        fs, root = self._connection
        if self._is_file:
            yield fs.get_file_info(root)
        elif isinstance(fs, arrow_fs.LocalFileSystem):
            with os.scandir(posixpath.join(root, path)) as entries:
                yield from (fs.get_file_info(entry.path) for entry in entries)
        else:
            yield from fs.get_file_info(
                arrow_fs.FileSelector(posixpath.join(root, path))
            )

    def path_of(self, key: str) -> str:
        """Convert `key` to a relative path, escaping segments that allow traversal or that the file system rejects."""
        forbidden = "\0:" if self._uri.startswith(("hdfs:", "viewfs:")) else "\0"

        def is_safe_segment(part: str) -> bool:
            return (
                part not in (".", "..")
                and len(part.encode()) <= _MAX_NAME_BYTES
                and set(part).isdisjoint(forbidden)
            )

        return "/".join(
            part if is_safe_segment(part) else escape_name(part)
            for part in key.split("/")
            if part
        )

    def open(self, path: str) -> pa.NativeFile:
        fs, root = self._connection
        return fs.open_input_stream(
            root if self._is_file else posixpath.join(root, path), compression=None
        )

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write to a temporary file and then rename it, so that a retried task leaves one complete copy."""
        fs, root = self._connection
        path = posixpath.join(root, path)
        parent = posixpath.dirname(path)
        temp_path = posixpath.join(parent, f"{_DRAFT}{uuid.uuid4().hex}")
        if parent != self._last_parent:
            fs.create_dir(parent)
            self._last_parent = parent
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        fs.move(temp_path, path)


def write_from_rows(
    df: DataFrame,
    root: str,
    generate_files: Callable[[Iterator[tuple]], Iterator[tuple[str, Iterable[bytes]]]],
) -> int:
    """Write the (key, content) pairs that `generate_files` yields for each partition and return the file count."""
    Location(df.sparkSession, root).create_folder()
    target = Folder(df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        n_written = 0
        for key, content in generate_files(rows):
            target.write(target.path_of(key), content)
            n_written += 1
        yield pa.record_batch({"written": [n_written]})

    return sum(
        result["written"]
        for result in df.mapInArrow(write_partition, "written bigint").collect()
    )


def write_files(chunks_df: DataFrame, root: str, escaped: bool = True) -> int:
    """Write UTF-8 files to `<root>/<folder>/<name>` and return the file count.

    `chunks_df` has the columns `file_key`, `folder`, `name` and `text`. Consecutive rows in a partition with
    the same key are streamed into one file, so a file never has to fit in memory. With `escaped`, names are encoded
    so that a listing can always recover them; otherwise they are left unchanged wherever possible.
    """

    def generate_files(rows: Iterator[tuple]) -> Iterator[tuple[str, Iterable[bytes]]]:
        for (_, folder, name), group in groupby(rows, key=lambda row: row[:3]):
            yield f"{folder}/{escape_name(name) if escaped else name}", (
                row[3] or b"" for row in group
            )

    return write_from_rows(
        chunks_df.select("file_key", "folder", "name", F.col("text").cast("binary")),
        root,
        generate_files,
    )


def copy_files(manifest_df: DataFrame, source_root: str, root: str) -> int:
    """Stream the file at each `path` under `source_root`, byte for byte, to its `key` under `root`."""
    source = Folder(manifest_df.sparkSession, source_root)

    def generate_files(rows: Iterator[tuple]) -> Iterator[tuple[str, Iterable[bytes]]]:
        for path, key in rows:
            with source.open(path) as file:
                yield key, iter(partial(file.read, _BATCH_BYTES), b"")

    return write_from_rows(manifest_df.select("path", "key"), root, generate_files)


def list_files(
    spark: SparkSession,
    root: str,
    escaped: bool = False,
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Recursively list the files under `root` with their relative `path`, `file_name`, `size_bytes` and `modified_at`.

    Directories at the same depth are listed in parallel. With `escaped`, names are decoded to the originals passed
    to `write_files`. The optional `refine` transform is applied, then the listing is repartitioned so that each
    task can read the files in its partition.
    """
    source = Folder(spark, root)
    get_file_name = unescape_name if escaped else posixpath.basename

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for entries in (
            entry_batch for path in paths for entry_batch in source.children(path)
        ):
            infos = entries.values()
            yield pa.record_batch(
                {
                    "path": pa.array(list(entries), pa.string()),
                    "file_name": pa.array(map(get_file_name, entries), pa.string()),
                    "is_folder": pa.array(
                        [info.type == arrow_fs.FileType.Directory for info in infos],
                        pa.bool_(),
                    ),
                    "size_bytes": pa.array([info.size for info in infos], pa.int64()),
                    "modified_at": pa.array(
                        [info.mtime for info in infos], pa.timestamp("us")
                    ),
                }
            )

    parallelism = spark.sparkContext.defaultParallelism
    dirs_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    n_dirs = 1
    level_dfs, total_cost = [], 0
    while n_dirs:
        level_df = checkpoint(dirs_df.mapInArrow(list_children, _LISTING))
        n_dirs, cost = level_df.agg(
            F.count_if("is_folder"), F.sum(level_df.size_bytes + _OPEN_COST_BYTES)
        ).first()
        total_cost += cost or 0
        level_dfs.append(
            level_df.filter("NOT is_folder AND size_bytes IS NOT NULL").drop(
                "is_folder"
            )
        )
        dirs_df = (
            level_df.filter("is_folder")
            .select("path")
            .repartition(max(1, min(parallelism, n_dirs)))
        )
    listing_df = reduce(DataFrame.unionByName, level_dfs)
    return (refine(listing_df) if refine else listing_df).repartition(
        max(parallelism, total_cost // _TASK_BYTES), "path"
    )


def with_checksum(listing_df: DataFrame, root: str) -> DataFrame:
    """Add each listed file's MD5 as `checksum`. Files are streamed, so they need not fit in memory."""
    source = Folder(listing_df.sparkSession, root)

    def compute_md5(path: str) -> str:
        with source.open(path) as stream:
            return hashlib.file_digest(stream, "md5").hexdigest()

    @F.arrow_udf("string")
    def checksum(paths: pa.Array) -> pa.Array:
        return pa.array(map(compute_md5, paths.to_pylist()), pa.string())

    return listing_df.withColumn("checksum", checksum("path"))


def whole_text(file: BinaryIO) -> Iterator[tuple[int, str]]:
    """Yield the entire file as a single chunk.

    Invalid UTF-8 is decoded as the replacement character, so one malformed file cannot fail the job.
    """
    yield 0, file.read().decode(errors="replace")


def with_text(
    listing_df: DataFrame, root: str, wanted: Column, chunker: TextChunker = whole_text
) -> DataFrame:
    """Add the content of files matching `wanted` as `text`; other files are not opened and get null.

    Each file produces one row per chunk yielded by `chunker`, with the chunk's `offset`.
    """
    source = Folder(listing_df.sparkSession, root)

    def read_chunks(path: str | None) -> Iterator[tuple[int, str | None]]:
        if path is None:
            yield 0, None
        else:
            with source.open(path) as file:
                yield from chunker(file)

    def build_batch(
        file_batch: pa.RecordBatch, buffer: list[tuple[int, int, str | None]]
    ) -> pa.RecordBatch:
        row_indices, offsets, texts = zip(*buffer)
        metadata = file_batch.drop_columns("to_open").take(list(row_indices))
        return metadata.append_column("offset", pa.array(offsets)).append_column(
            "text", pa.array(texts, pa.string())
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch in batches:
            buffer, buffer_size = [], 0
            for row_index, path in enumerate(file_batch["to_open"].to_pylist()):
                for offset, text in read_chunks(path):
                    buffer.append((row_index, offset, text))
                    buffer_size += len(text or "")
                    if buffer_size >= _BATCH_BYTES:
                        yield build_batch(file_batch, buffer)
                        buffer, buffer_size = [], 0
            if buffer:
                yield build_batch(file_batch, buffer)

    requests_df = listing_df.withColumn("to_open", F.when(wanted, F.col("path")))
    return requests_df.mapInArrow(
        read_partition, f"{listing_df.schema.toDDL()}, offset bigint, text string"
    )
