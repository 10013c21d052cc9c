"""Ranking, top-N selection and deduplication within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when

from civiclake.functions import ColumnOrName, as_column


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    size: int,
) -> DataFrame:
    """Return the first `size` rows of each group sorted by `order_by`, with a 1-based `position` column.

    Spark applies this window group limit both before and after the shuffle, so a hot key sends at most `size`
    rows per input partition. That holds up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000).
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= size)


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], recency_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, including null keys, keeping the row with the greatest `recency_cols`. Nulls sort last."""
    order_by = [as_column(column).desc_nulls_last() for column in recency_cols]
    return top_per_group(df, keys, order_by, 1).drop("position")


def best_by(label: ColumnOrName, score: ColumnOrName) -> Column:
    """Return an aggregate that selects the non-null label with the highest score. Ties go to the smallest label."""
    label = as_column(label)
    candidate = struct((-as_column(score)).alias("deficit"), label.alias("label"))
    return F.min(when(label.isNotNull(), candidate))["label"]


def with_position(report: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort by `order_by` and prepend a 1-based `position`. Meant for aggregates: a single task numbers all rows."""
    return report.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    ).orderBy("position")
