"""DataFrame inspection and cleaning: projection, slicing, profiling, null filling and category ordering."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.labels import position_in_list, recode
from tallyhouse.functions.numeric import finite_or_null, zero_if_negligible
from tallyhouse.operators.ranking import with_position
from tallyhouse.operators.skew import Order, get_hot_group_threshold

_TYPE_CATEGORIES = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, *columns: str | int) -> DataFrame:
    """Select columns by name or zero-based index."""
    return df.select(
        *(
            quoted_col(df.columns[column] if isinstance(column, int) else column)
            for column in columns
        )
    )


def slice_rows(
    df: DataFrame, order: Order, start: int = 0, stop: int = 10
) -> DataFrame:
    """Return the rows whose zero-based `position` in the given order is in the range [start, stop)."""
    if not 0 <= start <= stop:
        raise ValueError(f"Expected 0 <= start <= stop, got {start} and {stop}.")
    if stop <= get_hot_group_threshold(df.sparkSession):
        # Each task returns only its top rows, which avoids a full sort.
        top_rows = (
            df.orderBy(*order).limit(stop).coalesce(1).sortWithinPartitions(*order)
        )
        numbered = top_rows.withColumn("position", F.monotonically_increasing_id())
    else:
        numbered = with_position(df, [], order).withColumn(
            "position", F.col("position") - 1
        )
    return numbered.filter(F.col("position").between(start, stop - 1))


def head_rows(df: DataFrame, order: Order, n: int = 5) -> DataFrame:
    return slice_rows(df, order, 0, n).drop("position")


def _type_category(data_type: DataType) -> str:
    return next(
        (name for types, name in _TYPE_CATEGORIES if isinstance(data_type, types)),
        data_type.typeName(),
    )


def profile(df: DataFrame, identifiers: Collection[str] = ()) -> DataFrame:
    """Return one row per column with its type category, non-null count and finite min and max, in a single pass.

    NaN is treated as null. Min and max are null for identifiers and non-numeric columns.
    """
    column_profiles = []
    for ordinal, field in enumerate(df.schema, 1):
        column = quoted_col(field.name)
        category = _type_category(field.dataType)
        non_nan_value = (
            F.when(~F.isnan(column), column) if category == "float" else column
        )
        is_measure = category in ("integer", "float") and field.name not in identifiers
        measure = (
            finite_or_null(column.cast("double"))
            if is_measure
            else F.lit(None).cast("double")
        )
        column_profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(ordinal).alias("column_no"),
                F.lit(category).alias("column_kind"),
                F.count("*").alias("n_rows"),
                F.count(non_nan_value).alias("n_present"),
                F.min(measure).alias("smallest"),
                F.max(measure).alias("largest"),
            )
        )
    return df.agg(F.array(*column_profiles).alias("descriptions")).select(
        F.inline("descriptions")
    )


def fill_nulls(
    df: DataFrame, column: str, value: object, into: str | None = None
) -> DataFrame:
    """Replace nulls with a constant, overwriting `column` or writing to the new column `into`."""
    return df.withColumn(into or column, F.coalesce(column, F.lit(value)))


def order_categories(df: DataFrame, column: str, order: Sequence) -> DataFrame:
    """Filter to the categories in `order` and add each one's `position` in that list."""
    return df.filter(F.col(column).isin(*order)).withColumn(
        "position", position_in_list(column, order)
    )


def category_positions(
    df: DataFrame, column: str, order_col: str, captions: Sequence[str] = ()
) -> DataFrame:
    """Number the non-null categories by first appearance and assign `captions` in that order."""
    first_seen = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(order_col).alias("first_seen"))
    )
    numbered = with_position(first_seen, [], ["first_seen", column]).select(
        column, F.col("position").cast("int")
    )
    if not captions:
        return numbered
    return numbered.withColumn(
        "caption", recode("position", dict(enumerate(captions, 1)))
    )


def zero_negligible_values(df: DataFrame) -> DataFrame:
    """Replace near-zero values with zero in every double column."""
    return df.withColumns(
        {
            name: zero_if_negligible(name)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )
