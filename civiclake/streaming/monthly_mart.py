"""Incrementally update the monthly mart as requests are closed or change complaint type or creation date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    explode,
    max_by,
    struct,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from civiclake.functions.clock import month_start
from civiclake.plans.staging import (
    enrich_requests,
    cast_columns,
    valid_response_minutes,
)
from civiclake.schema import DATE, DOUBLE, LONG, TEXT, make_schema
from civiclake.sources.records import with_creation_time
from civiclake.storage import held
from civiclake.streaming.job import StreamJob
from civiclake.streaming.sinks import PartitionedTable, SnapshotTable, get_partition_ids

_VERSION_SCHEMA = make_schema(
    unique_key=TEXT, period=DATE, complaint_type=TEXT, minutes=LONG
)
_MART_SCHEMA = make_schema(
    period=DATE,
    complaint_type=TEXT,
    total_requests=LONG,
    valid_requests=LONG,
    total_response_time=LONG,
    avg_response_time=DOUBLE,
)


class MonthlyMart(StreamJob):
    """Tracks in the state store each key's current version and every month partition that may hold an earlier one.

    Each batch upserts its keys into a narrow table of current versions and re-aggregates the affected months.
    Other month partitions are neither read nor written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = PartitionedTable(spark, f"{folder}/versions", _VERSION_SCHEMA)
        self.snapshots = SnapshotTable(spark, f"{folder}/mart", _MART_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        version_struct = struct(
            "period", "complaint_type", valid_response_minutes().alias("minutes")
        )
        current_versions = (
            enrich_requests(
                cast_columns(with_creation_time(stream.dropna(subset="unique_key")))
            )
            .withColumn("period", month_start("created_date"))
            .groupBy("unique_key")
            .agg(
                max_by(version_struct, struct("created_date", "delivery_id")).alias(
                    "share"
                ),
                collect_set(_period_partition()).alias("shelves"),
            )
            .select("unique_key", "share.*", "shelves")
        )
        return current_versions.writeStream.outputMode("update").foreachBatch(
            self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the current versions of the batch's keys and refresh the mart, dropping groups that become empty."""
        with held(self.spark, batch_df) as updates:
            affected_partitions = get_partition_ids(updates, explode("shelves"))
            unchanged = self.versions.read(affected_partitions, before=batch_id).join(
                updates, "unique_key", "left_anti"
            )
            self.versions.write(
                batch_id,
                unchanged.unionByName(updates.drop("shelves")),
                _period_partition(),
                affected_partitions,
            )
        aggregates = (
            self.versions.read(affected_partitions, before=batch_id + 1)
            .groupBy("period", "complaint_type")
            .agg(count("*"), count("minutes"), F.sum("minutes"), avg("minutes"))
        )
        self.snapshots.write(
            batch_id,
            self.snapshots.last(before=batch_id)
            .where(~_period_partition().isin(affected_partitions))
            .union(aggregates),
        )

    def result(self) -> DataFrame:
        return self.snapshots.last()


def _period_partition() -> Column:
    return unix_date("period")
