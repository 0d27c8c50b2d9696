"""Expressions that map numbers and codes to category labels."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.numeric import is_finite


def label_below(
    value: ColumnOrName, threshold: float, label: str, fallback: ColumnOrName
) -> Column:
    """Return `label` if the value is finite and below the threshold, otherwise the fallback column."""
    return F.when(is_finite(value) & (as_column(value) < threshold), label).otherwise(
        as_column(fallback)
    )


def sum_of_counts(count_cols: Sequence[ColumnOrName]) -> Column:
    """Return the 64-bit sum of integer columns, or null if any input is null."""
    return reduce(add, (as_column(count_col).cast("long") for count_col in count_cols))


def label_by_sum(
    count_cols: Sequence[ColumnOrName], positive: str, zero: str
) -> Column:
    """Return the `positive` or `zero` label based on the columns' sum, or null if the sum is negative or null."""
    total = sum_of_counts(count_cols)
    return F.when(total > 0, positive).when(total == 0, zero)


def recode(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a value in `mapping`. Unmapped values become null."""
    map_literals = (F.lit(item) for pair in mapping.items() for item in pair)
    return F.try_element_at(F.create_map(*map_literals), as_column(value))


def position_in_list(value: ColumnOrName, items: Sequence) -> Column:
    """Return the value's one-based position in `items`, or null if it is not found."""
    return recode(value, {item: position for position, item in enumerate(items, 1)})
