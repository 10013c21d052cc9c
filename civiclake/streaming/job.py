"""Base class for streaming jobs: checkpointing, incremental file processing and backfills from a table."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from civiclake.schema import FEED_SCHEMA

FILES_PER_BATCH = 1_000
ROWS_PER_STATE_PARTITION = 20_000_000

# No stream drops late rows, so state grows without bound and belongs on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _override_settings(
    spark: SparkSession, overrides: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily apply `overrides` and any unset state store settings while a query copies the session config."""
    with _SETTINGS_LOCK:
        original_conf = {
            name: spark.conf.get(name, None) for name in (*STATE_SETTINGS, *overrides)
        }
        for name in original_conf:
            spark.conf.set(
                name, overrides.get(name) or original_conf[name] or STATE_SETTINGS[name]
            )
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


class StreamJob(ABC):
    """A job that stores its checkpoint, state and output in `folder`. A new instance on the same folder resumes it."""

    input_schema: StructType = FEED_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink for a stream matching `input_schema`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its latest batch."""

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query on any stream, with a trigger such as `processingTime="1 minute"`.

        The first run permanently sets the number of state partitions, by default to the session's shuffle partitions.
        State is stored in RocksDB unless the session configures another provider.
        """
        writer = (
            self.writer(stream)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with _override_settings(
            self.spark,
            (
                {"spark.sql.shuffle.partitions": state_partitions}
                if state_partitions
                else {}
            ),
        ):
            return writer.start()

    def catch_up(
        self,
        input_dir: str,
        state_partitions: int | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        """Process the Parquet files in `input_dir` that earlier runs have not processed, then stop."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        self.start(
            reader.parquet(input_dir), state_partitions, availableNow=True
        ).awaitTermination()

    def replay(self, df: DataFrame, order_col: str, num_chunks: int = 3) -> DataFrame:
        """Backfill a new job from a stored table and return its result.

        The table is split into `num_chunks` of roughly equal size by the numeric column `order_col`. The job stops
        after each chunk and restarts from its checkpoint, as in scheduled runs. Adaptive query execution cannot
        repartition state, so the number of state partitions is derived from the row count.
        """
        input_dir = f"{self.folder}/inbox"
        quantiles = [i / num_chunks for i in range(num_chunks)]
        row_count, lower_bounds = df.agg(
            count("*"), percentile_approx(order_col, quantiles, 100)
        ).first()
        state_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            row_count // ROWS_PER_STATE_PARTITION,
        )
        for lower, upper in pairwise(
            [None, *sorted(set(lower_bounds or ()))[1:], None]
        ):
            chunk = df if lower is None else df.where(col(order_col) >= lower)
            chunk = chunk if upper is None else chunk.where(col(order_col) < upper)
            chunk.write.parquet(input_dir, mode="append")
            self.catch_up(input_dir, state_partitions)
        return self.result()
