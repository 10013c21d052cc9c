"""Match deliveries that show a request as open with those that show it as closed within the match window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count_if,
    every,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from civiclake.functions.clock import seconds_between, time_slot
from civiclake.plans.staging import cast_columns
from civiclake.schema import LONG, TEXT, TIME, make_schema
from civiclake.storage import held
from civiclake.streaming.job import StreamJob
from civiclake.streaming.sinks import PartitionedTable, get_partition_ids

MATCH_WINDOW = timedelta(days=7)
PAIRS_PER_TASK = 1_000_000

_DELIVERY_SCHEMA = make_schema(
    delivery_id=LONG, unique_key=TEXT, agency=TEXT, fetched_at=TIME, closed_date=TIME
)
_MATCH_SCHEMA = make_schema(
    open_delivery_id=LONG,
    close_delivery_id=LONG,
    closed_date=TIME,
    wait_seconds=LONG,
    week=LONG,
)


class ClosureMatcher(StreamJob):
    """Runs a left outer interval self-join on the feed.

    Spark's built-in stream-stream outer join requires a watermark, which would drop late rows. Instead, deliveries
    are partitioned by fetch week, and each micro-batch reads only its own weeks and the adjacent ones.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.deliveries = PartitionedTable(
            spark, f"{base_dir}/deliveries", _DELIVERY_SCHEMA
        )
        self.matches = PartitionedTable(spark, f"{base_dir}/matches", _MATCH_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            cast_columns(stream.dropna(subset="unique_key"))
            .select(*_DELIVERY_SCHEMA.names)
            .writeStream.foreachBatch(self.apply)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's deduplicated deliveries and the new matches they produce."""
        with held(self.spark, batch) as incoming:
            weeks = get_partition_ids(incoming, _week_bucket("fetched_at"))
            existing = self.deliveries.read(
                {week + offset for week in weeks for offset in (-1, 0, 1)},
                before=batch_id,
            )
            deduplicated = (
                existing.withColumn("is_new", lit(False))
                .union(incoming.withColumn("is_new", lit(True)))
                .groupBy(*_DELIVERY_SCHEMA.names)
                .agg(every("is_new").alias("is_new"))
            )
            with held(self.spark, deduplicated) as candidates:
                week = _week_bucket("fetched_at")
                self.deliveries.write(
                    batch_id, candidates.where(week.isin(weeks)), week, weeks
                )
                matches = self.matches.read(weeks, before=batch_id).unionByName(
                    find_new_matches(candidates)
                )
                self.matches.write(batch_id, matches, col("week"), weeks)

    def result(self) -> DataFrame:
        open_df = _select_open_deliveries(self.deliveries.read())
        joined = open_df.join(self.matches.read(), "open_delivery_id", "left")
        id_columns = ["open_delivery_id", "close_delivery_id"]
        return joined.select(
            *id_columns,
            "unique_key",
            "agency",
            "open_fetched_at",
            "closed_date",
            "wait_seconds",
        )


def _week_bucket(timestamp: Column | str) -> Column:
    return time_slot(timestamp, MATCH_WINDOW)


def _select_open_deliveries(deliveries: DataFrame) -> DataFrame:
    renames = {name: f"open_{name}" for name in ("delivery_id", "fetched_at", "is_new")}
    return (
        deliveries.where(col("closed_date").isNull())
        .drop("closed_date")
        .withColumnsRenamed(renames)
    )


def find_new_matches(
    deliveries: DataFrame, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Return the open/closed pairs in which at least one side `is_new`, with the `week` of a new side.

    Existing open deliveries join only to new closed ones. Adaptive query execution cannot detect that a few input
    rows will produce many pairs, so hot (request, week) keys are salted to target `pairs_per_task` pairs per task.
    """
    start = col("open_fetched_at")
    end = col("open_fetched_at") + lit(MATCH_WINDOW)
    join_keys = ["unique_key", "week", "open_is_new"]
    open_df = _select_open_deliveries(deliveries).withColumn(
        "week", explode(array(_week_bucket(start), _week_bucket(end)))
    )
    closed_df = (
        deliveries.dropna(subset="closed_date")
        .withColumn("week", _week_bucket("fetched_at"))
        .withColumn(
            "open_is_new", explode(array_distinct(array(lit(True), ~col("is_new"))))
        )
    )
    sides = (
        df.select(*join_keys, lit(df is open_df).alias("opens"))
        for df in (open_df, closed_df)
    )
    num_salts = ceil(
        count_if("opens") * count_if(~col("opens")) / pairs_per_task
    ).alias("parts")
    salt_counts = (
        DataFrame.union(*sides)
        .groupBy(*join_keys)
        .agg(num_salts)
        .where(col("parts") > 0)
    )

    num_partitions = int(
        deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = open_df.join(salt_counts, join_keys).withColumn(
        "part", pmod(xxhash64("open_delivery_id"), "parts")
    )
    replicated = closed_df.join(salt_counts, join_keys).withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    return (
        salted.repartition(num_partitions, *join_keys, "part")
        .join(replicated.hint("merge"), [*join_keys, "part"])
        .where(
            (col("delivery_id") > col("open_delivery_id"))
            & col("fetched_at").between(start, end)
        )
        .select(
            "open_delivery_id",
            col("delivery_id").alias("close_delivery_id"),
            "closed_date",
            seconds_between(start, "fetched_at").alias("wait_seconds"),
            when(col("is_new"), col("week"))
            .otherwise(_week_bucket(start))
            .alias("week"),
        )
    )
