"""Small helpers for composing Column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression at every reference inside a higher-order function, so a lambda that
    references a computed array would otherwise take quadratic time.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for calls with the same column names and settings.

    Each expression node costs several JVM calls, which a streaming job would otherwise repeat for every micro-batch.
    """

    @lru_cache
    def build_cached(_context: SparkContext, *args, **kwargs) -> Column:
        """Cache per SparkContext, since expressions are JVM objects and should not be reused across contexts."""
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        if any(isinstance(value, Column) for value in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return build_cached(SparkSession.active().sparkContext, *args, **kwargs)

    return wrapper
