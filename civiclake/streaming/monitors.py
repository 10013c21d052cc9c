"""Streaming counts and alerts on the feed, backed by Spark's state store."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, count_if, greatest, when, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from civiclake import storage
from civiclake.functions.clock import day_of
from civiclake.operators import distribution
from civiclake.plans.staging import (
    closed_before_created,
    enrich_requests,
    cast_columns,
    valid_requests,
)
from civiclake.schema import DATE, LONG, REQUIRED_COLUMNS, TEXT, TIME, make_schema
from civiclake.streaming.dedup import first_occurrences
from civiclake.streaming.job import StreamJob
from civiclake.streaming.sinks import SnapshotTable
from civiclake.vocabulary import BOROUGHS, STATUSES


class LiveCounts(StreamJob):
    """A streaming aggregate bounded by the number of time periods, so each batch can write it in complete mode."""

    output_schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.snapshots = SnapshotTable(spark, f"{folder}/counts", self.output_schema)

    @abstractmethod
    def counts(self, deliveries: DataFrame) -> DataFrame:
        """Aggregate deliveries whose columns have already been cast."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.counts(cast_columns(stream))
            .writeStream.outputMode("complete")
            .foreachBatch(self.apply)
        )

    def apply(self, counts: DataFrame, batch_id: int) -> None:
        """Write a snapshot of the aggregate as of this batch."""
        self.snapshots.write(batch_id, counts)

    def result(self) -> DataFrame:
        return self.snapshots.last()


class SlidingVolume(LiveCounts):
    """Counts deduplicated reports per borough in 24-hour windows that slide every six hours."""

    output_schema = make_schema(
        window_start=TIME, window_end=TIME, borough=TEXT, reports=LONG
    )

    def counts(self, deliveries: DataFrame) -> DataFrame:
        return (
            deliveries.dropna(subset=REQUIRED_COLUMNS)
            .select("unique_key", "created_date", "borough")
            .transform(first_occurrences)
            .groupBy(window("created_date", "24 hours", "6 hours"), "borough")
            .agg(count("*").alias("reports"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )


class QualityMonitor(LiveCounts):
    """Rates the data quality of each day's deliveries as pass, warn or error, using the same severities as a build."""

    output_schema = make_schema(
        fetch_day=DATE,
        n_rows=LONG,
        null_keys=LONG,
        bad_created=LONG,
        closed_early=LONG,
        bad_borough=LONG,
        bad_status=LONG,
        verdict=TEXT,
    )

    def counts(self, deliveries: DataFrame) -> DataFrame:
        error_checks = {
            "null_keys": col("unique_key").isNull(),
            "bad_created": col("created_date").isNull(),
        }
        warning_checks = {
            "closed_early": closed_before_created(),
            "bad_borough": ~col("borough").isin(*BOROUGHS),
            "bad_status": ~col("status").isin(*STATUSES),
        }

        def has_failures(checks: dict[str, Column]) -> Column:
            return greatest(*checks) > 0

        failure_counts = (
            count_if(condition).alias(name)
            for name, condition in (error_checks | warning_checks).items()
        )
        return (
            deliveries.groupBy(day_of("fetched_at").alias("fetch_day"))
            .agg(count("*").alias("n_rows"), *failure_counts)
            .withColumn(
                "verdict",
                when(has_failures(error_checks), "error")
                .when(has_failures(warning_checks), "warn")
                .otherwise("pass"),
            )
        )


def slow_closure_thresholds(requests: DataFrame, min_requests: int = 20) -> DataFrame:
    """Compute the p90 response time in minutes for each complaint type with at least `min_requests` valid requests."""
    history = valid_requests(requests).dropna(subset="complaint_type")
    return (
        distribution.histogram(history, ["complaint_type"], "response_time")
        .where(col("size") >= min_requests)
        .groupBy("complaint_type")
        .agg(
            distribution.value_at_rank(ceil(9 * col("size") / 10)).alias(
                "threshold_minutes"
            )
        )
    )


class SlowClosureAlerts(StreamJob):
    """Appends an alert, exactly once, for each closure whose response time exceeds its complaint type's threshold."""

    output_schema = make_schema(
        unique_key=TEXT, complaint_type=TEXT, response_time=LONG, threshold_minutes=LONG
    )

    def seed(self, requests: DataFrame) -> None:
        """Write thresholds from historical enriched requests. Call before the first run; the stream only reads them."""
        slow_closure_thresholds(requests).write.parquet(
            f"{self.folder}/thresholds", mode="overwrite"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        alerts = (
            valid_requests(
                enrich_requests(cast_columns(stream.dropna(subset="unique_key")))
            )
            .join(
                self.spark.read.parquet(f"{self.folder}/thresholds"), "complaint_type"
            )
            .where(col("response_time") > col("threshold_minutes"))
            .select(*self.output_schema.names)
            .transform(first_occurrences)
        )
        return alerts.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def result(self) -> DataFrame:
        return storage.read_or_empty(
            self.spark, f"{self.folder}/alerts", self.output_schema
        )
