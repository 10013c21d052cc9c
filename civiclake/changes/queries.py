"""Change data capture queries on the feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.changes import arrivals, history
from civiclake.sources.tables import read_feed, read_lake, read_watermark
from civiclake.workspace import create_empty_warehouse


def feed_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered request as new, changed or unchanged relative to the lake."""
    return arrivals.capture_changes(
        read_lake(spark, data_dir), read_feed(spark, data_dir)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag from creation to arrival for new requests and updates."""
    return arrivals.compute_arrival_lags(
        read_lake(spark, data_dir), read_feed(spark, data_dir)
    )


def missed_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per agency, the closures an incremental load misses and the lookback needed to capture them."""
    return arrivals.missed_closures(
        read_lake(spark, data_dir),
        read_feed(spark, data_dir),
        read_watermark(spark, data_dir),
    )


def request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each request's status and agency history to a table and return it."""
    warehouse = create_empty_warehouse(spark, "history")
    return warehouse.replace_table(
        history.HISTORY_TABLE, history.build_status_periods(read_feed(spark, data_dir))
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions and their wait times per agency."""
    return history.summarize_status_transitions(read_feed(spark, data_dir))
