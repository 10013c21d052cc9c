"""Working copies for the built-in queries, which never modify their input.

Each call creates a new lake, warehouse or checkpoint in the shared directory. These are retained for inspection.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from civiclake.sources.lake import Lake
from civiclake.sources.monthly import needs_rebalance
from civiclake.sources.progress import Progress
from civiclake.sources.tables import read_lake, read_watermark
from civiclake.sources.warehouse import Warehouse
from civiclake.storage import new_temp_path

# Default reference timestamps for the queries, which never use the system clock.
LAKE_LOADED_AT = datetime(2024, 12, 29, 9)
RUN_TIME = datetime(2025, 4, 15, 9)
RUN_DATE = RUN_TIME.date()


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake at a new temporary path."""
    return Lake(spark, new_temp_path(spark, "lake"))


def create_partitioned_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Copy the lake table in `data_dir` into a new lake partitioned by month."""
    lake = create_empty_lake(spark)
    df = read_lake(spark, data_dir)
    lake.write(df, rebalance=needs_rebalance(df))
    return lake


def create_empty_progress(spark: SparkSession) -> Progress:
    """Create an empty ingestion checkpoint and log."""
    return Progress.under(spark, new_temp_path(spark, "progress"))


def create_checkpointed_progress(spark: SparkSession, data_dir: str) -> Progress:
    """Create a checkpoint at the high-water mark of `data_dir`, with an empty log."""
    progress = create_empty_progress(spark)
    progress.save_mark(read_watermark(spark, data_dir))
    return progress


def create_empty_warehouse(
    spark: SparkSession, purpose: str = "warehouse"
) -> Warehouse:
    """Create an empty warehouse at a new temporary path."""
    return Warehouse(spark, new_temp_path(spark, purpose))
