"""Readers and writers for Parquet tables, text, CSV, directories of named files and journaled output."""
