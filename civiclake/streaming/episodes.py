"""Sessionize reports into episodes: bursts of one complaint type at one address."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exists,
    explode,
    lead,
    lit,
    sequence,
    some,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from civiclake.functions.clock import time_slot
from civiclake.schema import LONG, TEXT, TIME, make_schema
from civiclake.storage import held
from civiclake.streaming.job import StreamJob
from civiclake.streaming.sinks import PartitionedTable, get_partition_ids

MAX_GAP = timedelta(hours=6)
# Must be a multiple of MAX_GAP so that each time slot falls within a single partition.
PARTITION_SPAN = timedelta(days=28)

_LOCATION_KEYS = ["incident_address", "complaint_type"]
_EPISODE_KEYS = [*_LOCATION_KEYS, "first_created", "last_created"]
_EPISODE_SCHEMA = make_schema(
    incident_address=TEXT,
    complaint_type=TEXT,
    first_created=TIME,
    last_created=TIME,
    requests=LONG,
)


class AddressEpisodes(StreamJob):
    """Session windows with an exact distinct count. Late rows can extend or merge sessions at any time.

    Spark's session windows would keep all keys of an address in one task's state. This job instead stores reports in
    four-week partitions, and each episode in every partition it spans. A batch reads and rewrites only the partitions
    of the episodes it changes. An isolated report is not stored as an episode; later batches read it from `reports`.
    """

    input_schema = make_schema(
        unique_key=TEXT, created_date=TIME, incident_address=TEXT, complaint_type=TEXT
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reports = PartitionedTable(
            spark,
            f"{folder}/reports",
            StructType([*self.input_schema, *make_schema(batch_id=LONG)]),
        )
        self.episodes = PartitionedTable(spark, f"{folder}/episodes", _EPISODE_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            stream.select(*self.input_schema.names)
            .dropna()
            .writeStream.foreachBatch(self.apply)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and replace the episodes that it extends or merges."""
        first, last, requests = (
            col(name) for name in ("first_created", "last_created", "requests")
        )
        nearby_partitions = self._file_reports(batch_df, batch_id)
        existing = self.episodes.read(nearby_partitions, before=batch_id)
        bursts = _aggregate_bursts(
            self.reports.read(nearby_partitions, before=batch_id + 1), batch_id
        )
        with held(self.spark, _merge_episodes(existing, bursts)) as merged:
            changed = merged.where(requests.isNull())
            unchanged = merged.where(requests.isNotNull())
            affected_partitions = get_partition_ids(
                changed, _explode_partitions(first, last)
            )
            recounted = _count_requests(
                changed, self.reports.read(affected_partitions, before=batch_id + 1)
            )

            # A long episode can extend beyond the nearby partitions. Preserve the other episodes stored there.
            was_merged = exists(
                sequence(_time_partition(first), _time_partition(last)),
                lambda p: p.isin(nearby_partitions),
            )
            retained = (
                self.episodes.read(
                    affected_partitions - nearby_partitions, before=batch_id
                )
                .where(~was_merged)
                .distinct()
            )
            output = (
                recounted.unionByName(unchanged)
                .unionByName(retained)
                .withColumn("shelf", _explode_partitions(first, last))
            )
            self.episodes.write(
                batch_id,
                output.where(col("shelf").isin(affected_partitions)),
                col("shelf"),
                affected_partitions,
            )

    def _file_reports(self, batch_df: DataFrame, batch_id: int) -> set[int]:
        """Add a batch to the reports table and return the ids of partitions within `MAX_GAP` of any of its reports."""
        created = col("created_date")
        with held(self.spark, batch_df) as new_reports:
            slots = get_partition_ids(new_reports, time_slot(created, MAX_GAP))
            partition_ids = {_partition_for_slot(slot) for slot in slots}
            reports = self.reports.read(partition_ids, before=batch_id).union(
                new_reports.withColumn("batch_id", lit(batch_id))
            )
            self.reports.write(
                batch_id, reports, _time_partition(created), partition_ids
            )
        return {
            _partition_for_slot(slot + offset)
            for slot in slots
            for offset in (-1, 0, 1)
        }

    def result(self) -> DataFrame:
        return self.episodes.read().where(col("requests") > 1).distinct()


def _time_partition(timestamp: Column) -> Column:
    return time_slot(timestamp, PARTITION_SPAN)


def _partition_for_slot(slot: int) -> int:
    return int(slot * MAX_GAP / PARTITION_SPAN)


def _explode_partitions(start: Column, end: Column) -> Column:
    return explode(sequence(_time_partition(start), _time_partition(end)))


def _aggregate_bursts(reports: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate reports into one interval per location and `MAX_GAP` slot. Each group always belongs to one episode."""
    return (
        reports.groupBy(*_LOCATION_KEYS, time_slot("created_date", MAX_GAP))
        .agg(
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
            (count("*") == 1).alias("is_single"),
            some(col("batch_id") == batch_id).alias("is_new"),
        )
        .select(*_EPISODE_KEYS, "is_single", "is_new")
    )


def _merge_episodes(existing: DataFrame, bursts: DataFrame) -> DataFrame:
    """Merge `existing` episodes and `bursts` into multi-report episodes. Those with a new report get null `requests`.

    Regardless of report volume, a location has at most four episodes and four bursts per day.
    """
    first = col("first_created")
    last = col("last_created")
    gap = lit(MAX_GAP)
    location_window = Window.partitionBy(*_LOCATION_KEYS).orderBy(first)
    max_prior_end = F.max(last).over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = lead(first).over(location_window)
    is_episode_start = max_prior_end.isNull() | (first > max_prior_end + gap)
    is_isolated = (
        col("is_single")
        & is_episode_start
        & (next_start.isNull() | (next_start > last + gap))
    )
    episode_window = Window.partitionBy(*_LOCATION_KEYS, "start")
    requests = when(
        ~some("is_new").over(episode_window), F.max("requests").over(episode_window)
    )
    return (
        existing.unionByName(bursts, allowMissingColumns=True)
        .fillna(False, ["is_single", "is_new"])
        .withColumns({"starts": is_episode_start, "is_lone": is_isolated})
        .where(~col("is_lone"))
        .withColumn("start", F.max(when(col("starts"), first)).over(location_window))
        .withColumns(
            {"last_created": F.max(last).over(episode_window), "requests": requests}
        )
        .where("starts")
        .select(*_EPISODE_SCHEMA.names)
    )


def _count_requests(episodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Count distinct keys per episode. Episodes at a location never share a slot, so an equi-join is sufficient."""
    slots = sequence(
        time_slot("first_created", MAX_GAP), time_slot("last_created", MAX_GAP)
    )
    return (
        reports.withColumn("slot", time_slot("created_date", MAX_GAP))
        .join(episodes.withColumn("slot", explode(slots)), [*_LOCATION_KEYS, "slot"])
        .groupBy(*_EPISODE_KEYS)
        .agg(count_distinct("unique_key").alias("requests"))
    )
