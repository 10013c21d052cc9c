"""Streaming job that maintains the current set of open requests."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from civiclake.functions.clock import wall_clock
from civiclake.operators.ranking import latest_per_key
from civiclake.plans.staging import cast_columns
from civiclake.schema import LONG, REQUIRED_COLUMNS, TEXT, TIME, make_schema
from civiclake.storage import held
from civiclake.streaming.dedup import first_occurrences
from civiclake.streaming.job import StreamJob
from civiclake.streaming.sinks import PartitionedTable

OVERDUE_AFTER = timedelta(days=30)

_VERSION_SCHEMA = make_schema(
    unique_key=TEXT,
    created_date=TIME,
    closed_date=TIME,
    agency=TEXT,
    borough=TEXT,
    status=TEXT,
    deliveries=LONG,
)
_SNAPSHOT_PARTITION = 0


class OpenRequests(StreamJob):
    """Tracks each key's latest delivery in the state store. Each batch writes a delta containing only its own keys.

    Deltas are merged with the snapshot on read and compacted into it every `batches_per_compaction` batches.
    """

    batches_per_compaction = 16

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = PartitionedTable(spark, f"{folder}/open", _VERSION_SCHEMA)

    def seed(self, requests: DataFrame) -> None:
        """Initialize the snapshot from staged requests. Call this once, before the first run."""
        snapshot = _filter_open(requests.dropna(subset="unique_key")).withColumn(
            "deliveries", lit(0).cast(LONG)
        )
        self.versions.write(
            -1, snapshot, lit(_SNAPSHOT_PARTITION), [_SNAPSHOT_PARTITION]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        version_cols = ["created_date", "closed_date", "agency", "borough", "status"]
        current_versions = (
            cast_columns(stream)
            .dropna(subset=REQUIRED_COLUMNS)
            .select("delivery_id", "unique_key", *version_cols)
            .transform(first_occurrences)
            .groupBy("unique_key")
            .agg(
                max_by(struct(*version_cols), "delivery_id").alias("version"),
                count("*").alias("deliveries"),
            )
            .select("unique_key", "version.*", "deliveries")
        )
        return current_versions.writeStream.outputMode("update").foreachBatch(
            self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the current versions of the batch's keys, including closed requests, which act as tombstones."""
        partition_id = (batch_id + 1) % self.batches_per_compaction
        # Spark commits state only when the batch is computed, so materialize it even if its output already exists.
        with held(self.spark, batch_df) as versions:
            if partition_id == _SNAPSHOT_PARTITION:
                versions = _get_open_requests(
                    self.versions.read(before=batch_id).unionByName(versions)
                )
            self.versions.write(
                batch_id,
                versions,
                lit(partition_id),
                [partition_id],
                keep_others=partition_id != _SNAPSHOT_PARTITION,
            )

    def result(self) -> DataFrame:
        return _get_open_requests(self.versions.read()).drop("closed_date")


def _filter_open(versions: DataFrame) -> DataFrame:
    return versions.where(col("closed_date").isNull())


def _get_open_requests(versions: DataFrame) -> DataFrame:
    """Return each key's latest version if it is open. Every change adds a delivery, so the highest count is latest."""
    return _filter_open(latest_per_key(versions, ["unique_key"], ["deliveries"]))


def flag_overdue(open_requests: DataFrame, as_of: datetime) -> DataFrame:
    """Add `is_overdue`. The flag depends on the query time, so it is not stored."""
    return open_requests.withColumn(
        "is_overdue", col("created_date") < wall_clock(as_of - OVERDUE_AFTER)
    )
