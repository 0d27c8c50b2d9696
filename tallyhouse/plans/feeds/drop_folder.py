"""Read and write the drop folder as files on a filesystem rather than as the `feed_files` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.feed_names import is_eligible
from tallyhouse.operators.ranking import last_per_group
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.csv_files import read_csv_folder, read_csv_pieces
from tallyhouse.sources.folders import list_files, with_checksum, write_files
from tallyhouse.sources.tables import FEED_FILES

FILES_PER_SUBFOLDER = 1000


def read_drop_folder(
    spark: SparkSession,
    root: str,
    known: DataFrame | None = None,
    escaped: bool = False,
    in_pieces: bool = False,
) -> DataFrame:
    """Read a folder recursively into the `feed_files` schema, using modification time as the arrival time.

    Ineligible files are listed but not opened, and uploads whose `file_id` is in `known` are skipped. Set `escaped`
    for a folder written by `export_uploads`. Set `in_pieces` to read files of any size in chunks.
    """
    read = read_csv_pieces if in_pieces else read_csv_folder
    return read(spark, root, is_eligible("file_name"), escaped, known)


def export_uploads(files: DataFrame, root: str) -> int:
    """Write the latest upload for each file name, bucketed into subfolders that can be listed in parallel."""
    n_subfolders = files.count() // FILES_PER_SUBFOLDER + 1
    latest = last_per_group(files, ["file_name"], ["arrived_at", "file_id"]).select(
        F.col("file_id").alias("file_key"),
        F.pmod(F.xxhash64("file_name"), n_subfolders).cast("string").alias("folder"),
        F.col("file_name").alias("name"),
        F.col("csv_text").alias("text"),
    )
    return write_files(latest, root)


def build_folder_inventory(
    spark: SparkSession, root: str, escaped: bool = False
) -> DataFrame:
    """List every file under a folder with its size and MD5 checksum, including zero-byte and hidden files."""
    return with_checksum(list_files(spark, root, escaped), root)


def feed_folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the uploads to a scratch drop folder and return its inventory."""
    root = new_scratch_path(spark, "drop-folder")
    export_uploads(FEED_FILES.read(spark, data_dir), root)
    return build_folder_inventory(spark, root, escaped=True).select(
        "file_name", "size_bytes", "checksum"
    )
