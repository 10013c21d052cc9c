"""Column expressions. All use built-in Spark functions, so they benefit from code generation."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, transform

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def built_once(build: Callable) -> Callable:
    """Memoize the expressions returned by `build`, keyed by its hashable arguments and the active SparkContext.

    Every operator in an expression costs several JVM calls, which adds up in small jobs and micro-batches.
    """
    cached_build = lru_cache(lambda context, *args, **kwargs: build(*args, **kwargs))
    return wraps(build)(
        lambda *args, **kwargs: cached_build(
            SparkContext.getOrCreate(), *args, **kwargs
        )
    )
