"""The rule that selects which rows of a key/value feed are published."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class TopRowsRule:
    """Keep a feed's `top_rows` highest-valued rows, unless more than that many exceed `heavy_value`.

    In that case the feed is "heavy" and keeps all rows with a value of at least `min_value`, regardless of
    row count. `min_value` may be a column name if the threshold varies by feed.
    """

    min_value: float | str = 150
    heavy_value: float = 100
    top_rows: int = 1000

    def is_heavy_value(self, value: ColumnOrName) -> Column:
        return as_column(value) > self.heavy_value

    def is_heavy_feed(self, n_heavy: ColumnOrName) -> Column:
        return as_column(n_heavy) > self.top_rows

    def minimum(self) -> Column:
        return (
            F.col(self.min_value)
            if isinstance(self.min_value, str)
            else F.lit(self.min_value)
        )

    def reaches_minimum(self, value: ColumnOrName) -> Column:
        return as_column(value) >= self.minimum()

    def label(self, n_heavy: ColumnOrName) -> Column:
        """Return the branch of the rule that applies: `minimum` or `top`."""
        return F.when(self.is_heavy_feed(n_heavy), "minimum").otherwise("top")


DEFAULT_RULE = TopRowsRule()
