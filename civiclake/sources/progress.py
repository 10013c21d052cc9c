"""Load job state persisted between runs: the high-water mark and a log of attempted windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from civiclake import storage
from civiclake.schema import CHECKPOINT_SCHEMA, LOG_SCHEMA


class LogEntry(NamedTuple):
    """Outcome of one load window. `records` is the fetched row count; `mark` is the watermark after the window."""

    run_at: datetime
    batch_start: datetime
    batch_end: datetime
    records: int
    seconds: float
    status: Literal["success", "empty", "failed"]
    detail: str | None
    mark: date | None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the log and checkpoint."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Progress:
    """Stores the checkpoint and log as two append-only Parquet tables, so a failed write loses no existing data."""

    spark: SparkSession
    checkpoint_path: str
    log_path: str

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str) -> "Progress":
        """Create an instance that stores both the checkpoint and the log under `base_dir`."""
        return cls(spark, f"{base_dir}/ingest_checkpoint", f"{base_dir}/ingest_log")

    def mark(self) -> date | None:
        """Return the last saved watermark, or None before the first run. The next run starts at 00:00 on that date."""
        checkpoints = storage.read_or_empty(
            self.spark, self.checkpoint_path, CHECKPOINT_SCHEMA
        )
        latest = checkpoints.orderBy(
            desc("saved_at"), desc("last_created_date")
        ).first()
        return None if latest is None else latest.last_created_date

    def save_mark(self, watermark: date) -> None:
        """Save a new watermark. Call this only after all rows up to it have been written."""
        self._append([(watermark, utc_now())], CHECKPOINT_SCHEMA, self.checkpoint_path)

    def log(self) -> DataFrame:
        """Return the log entries of all runs. Entries from the same run share a `run_at`."""
        return storage.read_or_empty(self.spark, self.log_path, LOG_SCHEMA)

    def append_log(self, entries: Sequence[LogEntry]) -> None:
        """Append entries to the log."""
        self._append(entries, LOG_SCHEMA, self.log_path)

    def _append(self, rows: Sequence[Sequence], schema: StructType, path: str) -> None:
        storage.create_small_dataframe(self.spark, rows, schema).coalesce(
            1
        ).write.parquet(path, mode="append")
