"""Kernel density estimates over a whole column, and their per-observation kernels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import tokenize
from tallyhouse.operators.density import (
    Smoothing,
    grouped_density,
    kernel_density,
    kernel_matrix,
    scaled_kernels,
)
from tallyhouse.operators.frames import quoted_col, zero_negligible_values
from tallyhouse.session import checkpoint, new_scratch_path
from tallyhouse.sources.journal import publish
from tallyhouse.sources.tables import DOCUMENTS, OBSERVATIONS


def write_density_curve(
    df: DataFrame, column: str, root: str, points: int = 100, pad: float = 2.0
) -> DataFrame:
    """Estimate the density of a numeric column and write it to the `curve` table under `root`."""
    sample_df = df.select(quoted_col(column).cast("double").alias("value"))
    curve = kernel_density(
        sample_df, "value", smoothing=Smoothing(points=points, pad=pad)
    )
    return publish(zero_negligible_values(curve), root, "curve")


def kernel_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overall density of all readings by summing one Gaussian kernel per reading."""
    return write_density_curve(
        OBSERVATIONS.read(spark, data_dir),
        "reading",
        new_scratch_path(spark, "density"),
    )


def observation_kernels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero, unscaled kernel values that each measurement adds to the density, including duplicates."""
    readings = OBSERVATIONS.read(spark, data_dir, spread=True).select(
        "point_id", "reading"
    )
    return zero_negligible_values(kernel_matrix(readings, "reading").drop("reading"))


def scaled_kernel_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each measurement's kernel on the shared grid, scaled to a peak of 0.4 for plotting."""
    return zero_negligible_values(
        scaled_kernels(
            OBSERVATIONS.read(spark, data_dir, spread=True), "reading", "point_id"
        )
    )


def document_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of document length (log10 of the word count) per language."""
    documents = DOCUMENTS.read(spark, data_dir, spread=True).dropna(
        subset=["lang", "text"]
    )
    # log10 returns null for a word count of zero. Checkpoint so that later passes do not tokenize the text again.
    lengths = checkpoint(
        documents.select("lang", F.log10(F.size(tokenize("text"))).alias("log_words"))
    )
    return zero_negligible_values(
        grouped_density(lengths, "log_words", ["lang"]).select(
            "lang", "i", "x", "n", "density"
        )
    )
