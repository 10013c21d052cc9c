"""Skew-resistant join, prefix sum and sampling utilities that keep tasks balanced when the data has hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from civiclake.functions import ColumnOrName
from civiclake.llm.columns import unique_column_name
from civiclake.storage import materialize

# Maximum number of keys to salt, most frequent first. Any key beyond this limit holds less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_SALT = 64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    frequency: str,
    by: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to `lookup_df`, salting hot keys to mitigate skew.

    The `frequency` column of `lookup_df` gives each key's row count in `df`. Rows with a hot key are salted by the
    hash of `by`, and the matching lookup rows are replicated for each salt value. `lookup_df` is read three times
    and should be materialized.
    """
    n_salts_col = unique_column_name(df, "_salts")
    salt_col = unique_column_name(df, "_salt")
    salts_per_hot_key = least(
        ceil(F.max(frequency) / MIN_ROWS_PER_SALT), lit(4 * get_shuffle_partitions(df))
    )
    hot_keys = (
        lookup_df.where(col(frequency) > MIN_ROWS_PER_SALT)
        .orderBy(desc(frequency), key)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = broadcast(
        hot_keys.groupBy(key).agg(salts_per_hot_key.alias(n_salts_col))
    )

    n_salts = coalesce(n_salts_col, lit(1))
    salted_df = df.join(salt_counts, key, "left").withColumn(
        salt_col, pmod(xxhash64(*by), n_salts)
    )
    replicated_df = lookup_df.join(salt_counts, key, "left").withColumn(
        salt_col, explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    return (
        salted_df.drop(n_salts_col)
        .join(replicated_df.drop(n_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add `sum_before`, the sum of `amount` over the preceding rows in each group. Ties are ordered arbitrarily.

    Rows are range-partitioned evenly regardless of group sizes, and only one subtotal per partition and group is
    carried forward. `df` is read twice and should be narrow.
    """
    repartitioned_df = df.withColumn("_amount", amount.cast("long")).repartitionByRange(
        *group_cols, *order_cols
    )
    with_partition_ids = materialize(
        repartitioned_df.withColumn("_slab", spark_partition_id())
    )

    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_slab")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        with_partition_ids.groupBy(*group_cols, "_slab")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumns(
            {
                "_amount": coalesce(
                    F.sum("_amount").over(preceding_partitions), lit(0)
                ),
                "_carried": lit(True),
            }
        )
    )
    preceding_rows = (
        Window.partitionBy("_slab", *group_cols)
        .orderBy(desc_nulls_last("_carried"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_partition_ids.unionByName(partition_offsets, allowMissingColumns=True)
        .withColumn("sum_before", F.sum("_amount").over(preceding_rows))
        .where(col("_carried").isNull())
        .drop("_amount", "_slab", "_carried")
    )


def bounded_sample(df: DataFrame, by: str, size: int) -> DataFrame:
    """Return up to `size` distinct rows with the lowest hashes of `by`, prefiltering to keep the shuffle small."""
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    uniform_hash = xxhash64(by) / 2.0**64 + 0.5
    return (
        df.where(uniform_hash <= fraction)
        .distinct()
        .orderBy(uniform_hash, by)
        .limit(size)
    )
