"""Batch jobs, with one package per data domain.

Functions that take `(spark, data_dir)` are predefined queries over the tables in `tallyhouse.sources.tables`. Those
that write output use a new directory under `spark.checkpoint.dir`; the corresponding job functions take the
output path as an argument. Each package's `sql` module provides equivalent DuckDB queries for the tests.
"""
