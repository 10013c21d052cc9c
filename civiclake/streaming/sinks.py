"""Idempotent Parquet sinks for micro-batches.

A retried batch reads only the output of earlier batches, so it is applied exactly once.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructType

from civiclake import storage
from civiclake.schema import BOOLEAN, LONG, make_schema

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


@dataclass(frozen=True)
class _BatchOutput:
    spark: SparkSession
    root: str
    schema: StructType

    def _read(self, paths: Sequence[str], **extra_columns: DataType) -> DataFrame:
        schema = StructType([*self.schema, *make_schema(**extra_columns)])
        if not paths:
            return storage.create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def get_partition_ids(rows: DataFrame, shelf: Column) -> set[int]:
    """Collect the distinct values of partition expression `shelf`. Partitions are time ranges, so the set is small."""
    return {row[0] for row in rows.select(shelf).distinct().collect()}


class PartitionedTable(_BatchOutput):
    """A table partitioned by an integer `shelf`, such as a week. A batch reads and rewrites only the partitions it needs.

    A partition is always rewritten in full, so it stays compact. Writes alternate between two `side` directories, and
    a small per-batch index records the active one. The previous table version therefore stays readable after a batch.
    """

    def read(
        self, partition_ids: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) as of the last committed batch, or just before batch `before`."""
        active_sides = self._index(before)
        selected_ids = (
            active_sides.keys()
            if partition_ids is None
            else active_sides.keys() & partition_ids
        )
        paths = [
            f"{self.root}/shelf={partition_id}/side={active_sides[partition_id]}"
            for partition_id in sorted(selected_ids)
        ]
        return (
            self._read(paths, _is_bookend=BOOLEAN)
            .where(col("_is_bookend").isNull())
            .drop("_is_bookend")
        )

    def write(
        self,
        batch_id: int,
        rows: DataFrame,
        shelf: Column,
        partition_ids: Collection[int],
        *,
        keep_others: bool = True,
    ) -> None:
        """Overwrite the given partitions with `rows`, partitioned by `shelf`. Skip batches already committed."""
        if storage.exists(self.spark, self._index_path(batch_id)):
            return
        active_sides = self._index(before=batch_id)
        new_sides = {
            partition_id: 1 - active_sides.get(partition_id, 1)
            for partition_id in partition_ids
        }
        # Dynamic overwrite replaces only partitions that receive rows, so give each a sentinel row that reads exclude.
        sentinel_rows = storage.create_small_dataframe(
            rows.sparkSession,
            [(partition_id, True) for partition_id in new_sides],
            make_schema(shelf=LONG, _is_bookend=BOOLEAN),
        )
        (
            rows.select(*self.schema.names, shelf.cast(LONG).alias("shelf"))
            .unionByName(sentinel_rows, allowMissingColumns=True)
            .withColumn(
                "side",
                col("shelf")
                .isin(
                    [
                        partition_id
                        for partition_id in new_sides
                        if new_sides[partition_id]
                    ]
                )
                .cast("int"),
            )
            .hint("rebalance", "shelf")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.root, "overwrite", partitionBy=["shelf", "side"])
        )
        index = (active_sides if keep_others else {}) | new_sides
        storage.write_text(self.spark, self._index_path(batch_id), json.dumps(index))

    def _index_path(self, batch_id: int) -> str:
        return f"{self.root}/_index/{batch_id}"

    def _index(self, before: int | None) -> dict[int, int]:
        """Map each partition id to its active side. Assumes batch ids are consecutive and every batch writes."""
        if before is None:
            before = (
                max(
                    map(
                        int, storage.list_file_names(self.spark, f"{self.root}/_index")
                    ),
                    default=0,
                )
                + 1
            )
        path = self._index_path(before - 1)
        raw_index = (
            json.loads(storage.read_text(self.spark, path))
            if storage.exists(self.spark, path)
            else {}
        )
        return {int(partition_id): side for partition_id, side in raw_index.items()}


class SnapshotTable(_BatchOutput):
    """A small table that each batch rewrites in full.

    Writes rotate through three directories, which keeps the previous snapshot intact during a write and bounds storage.
    """

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write the snapshot for a batch."""
        snapshot = rows.select(*self.schema.names, lit(batch_id).alias("batch"))
        slots = self._slots()
        snapshot.write.options(**_WRITE_OPTIONS).parquet(
            slots[batch_id % len(slots)], "overwrite", partitionBy="batch"
        )

    def last(self, before: int | None = None) -> DataFrame:
        """Read the latest committed non-empty snapshot, optionally limited to batches earlier than `before`."""
        snapshots = sorted(
            (int(name.removeprefix("batch=")), f"{slot}/{name}")
            for slot in filter(self._is_finished, self._slots())
            for name in storage.list_subfolders(self.spark, slot)
        )
        return self._read(
            [
                path
                for batch_id, path in snapshots
                if before is None or batch_id < before
            ][-1:]
        )

    def _is_finished(self, path: str) -> bool:
        return storage.exists(self.spark, f"{path}/_SUCCESS")

    def _slots(self) -> list[str]:
        return [f"{self.root}/slot-{i}" for i in range(3)]
