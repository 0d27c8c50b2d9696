"""Read and write plain UTF-8 text files, one row per line."""

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file, or of all files under a folder, into a `line_text` column."""
    return spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line_text"
    )


def write_sorted_lines(sorted_df: DataFrame, line_col: str, path: str) -> None:
    """Write one column of a sorted DataFrame as text to a new folder, preserving order across numbered part files."""
    sorted_df.select(line_col).write.text(path)
