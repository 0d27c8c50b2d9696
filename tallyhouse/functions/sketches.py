"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

# 2^14 registers use at most 16 KB and give a standard error of 0.8%, so a 5% error is about six standard deviations.
_LOG_REGISTERS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashing them first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(value), _LOG_REGISTERS)
