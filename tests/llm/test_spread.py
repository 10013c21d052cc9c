from itertools import accumulate

from pyspark.sql.functions import col, count, expr, spark_partition_id

from civiclake.llm.spread import bounded_sample, salted_join, with_exclusive_prefix_sum
from tests.builders import values


def make_skewed_df(spark, size: int = 6_000):
    """Build a skewed DataFrame where half the rows have key 0 and some have a null key."""
    return spark.range(size).withColumn(
        "key", expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END")
    )


def test_salted_join_matches_plain_join_and_balances_partitions(spark, many_tasks):
    skewed_df = make_skewed_df(spark)
    counts_df = skewed_df.where("key < 400").groupBy("key").count()
    joined_df = salted_join(
        skewed_df,
        counts_df.hint("merge"),
        "key",
        frequency="count",
        by=["id"],
        how="left",
    )
    assert values(joined_df, "id", "key", "count") == values(
        skewed_df.join(counts_df, "key", "left"), "id", "key", "count"
    )
    assert (
        max(
            values(
                joined_df.groupBy(spark_partition_id()).agg(
                    count("count").alias("rows")
                ),
                "rows",
            )
        )
        < 1_500
    )


def test_prefix_sum_carries_across_partitions_of_hot_key(spark, many_tasks):
    rows = values(
        with_exclusive_prefix_sum(
            make_skewed_df(spark, 900), ["key"], ["id"], col("id")
        ),
        "key",
        "id",
        "sum_before",
    )
    for key in {row[0] for row in rows}:
        _, amounts, prefix_sums = zip(
            *(row for row in rows if row[0] == key), strict=True
        )
        assert list(prefix_sums) == list(accumulate(amounts[:-1], initial=0))
    assert len(rows) == 900


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = values(bounded_sample(spark.range(5_000), "id", 50), "id")
    assert len(sample) == 50 and sample == values(
        bounded_sample(spark.range(5_000).repartition(3), "id", 50), "id"
    )
