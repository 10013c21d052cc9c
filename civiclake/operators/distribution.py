"""Exact medians, percentiles and ranks of integer measures, for groups of any size.

`histogram` counts rows per group and value. The shuffle key includes the value, so a skewed group is spread across
the cluster and reduced to one row per distinct value: at most 526,000 for each year that a response time in minutes
can span, regardless of the number of requests. The other functions are aggregates over the histogram:

    histogram(requests, ["borough"], "minutes").groupBy("borough").agg(median(), mean())

The second grouping needs no further shuffle. Unlike Spark's `percentile`, no step keeps a group on the heap.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, try_divide, when

from civiclake.functions import ColumnOrName, as_column, built_once


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    *,
    weight: ColumnOrName | None = None,
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group and distinct `value`, including null.

    In the output, `weight` counts rows with that value, `below` rows with a smaller value and `size` rows with any
    non-null value. Pass `weight` for pre-aggregated input, and `tallies` for additional aggregates.
    """
    value_counts = df.groupBy(*keys, as_column(value).alias("value")).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("weight"),
        *(agg_expr.alias(name) for name, agg_expr in (tallies or {}).items()),
    )
    ordered_window = Window.partitionBy(*keys).orderBy("value")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return value_counts.withColumns(
        {
            "below": coalesce(count().over(preceding_window), lit(0)),
            "size": count().over(group_window),
        }
    )


def count_where(condition: Column) -> Column:
    """Count the rows whose `value` meets the condition."""
    return F.sum(when(condition, col("weight")).otherwise(0))


def count_all() -> Column:
    """Count all rows, including those with a null value."""
    return F.sum("weight")


@built_once
def count() -> Column:
    """Count the rows with a non-null value."""
    return count_where(col("value").isNotNull())


@built_once
def total() -> Column:
    """Return the sum of the values, or null if there are none."""
    return F.sum(col("value") * col("weight"))


def mean() -> Column:
    """Return the mean of the values, or null if there are none."""
    return try_divide(total(), count())


def value_at_rank(rank: Column) -> Column:
    """Return the value at a 1-based ascending rank. The rank expression may reference the `size` column."""
    return F.max(when(col("below") < rank, col("value")))


@built_once
def percentile(fraction: float) -> Column:
    """Return the exact percentile, linearly interpolated between the two nearest values, or null if there are none."""
    position = (col("size") - 1) * fraction
    lower = value_at_rank(floor(position) + 1)
    upper = value_at_rank(ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - floor(position))


def median() -> Column:
    """Return the exact median, averaging the two middle values if the count is even."""
    return percentile(0.5)
