"""Queries that backfill a streaming job from a data directory over several runs and return its final output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans.staging import read_requests
from civiclake.sources.tables import read_feed, read_lake, read_pages
from civiclake.storage import new_temp_path
from civiclake.streaming.closures import ClosureMatcher
from civiclake.streaming.episodes import AddressEpisodes
from civiclake.streaming.ingest import PageIngest
from civiclake.streaming.monitors import (
    QualityMonitor,
    SlidingVolume,
    SlowClosureAlerts,
)
from civiclake.streaming.monthly_mart import MonthlyMart
from civiclake.streaming.open_requests import OpenRequests, flag_overdue
from civiclake.workspace import RUN_TIME


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the landed pages and return the resulting lake records."""
    return PageIngest(spark, new_temp_path(spark, "page-ingest")).replay(
        read_pages(spark, data_dir), "page_id"
    )


def stream_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart from the current version of each request in the feed."""
    return MonthlyMart(spark, new_temp_path(spark, "monthly-mart")).replay(
        read_feed(spark, data_dir), "delivery_id"
    )


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per borough in 24-hour windows that slide every six hours."""
    return SlidingVolume(spark, new_temp_path(spark, "sliding-volume")).replay(
        read_feed(spark, data_dir), "delivery_id"
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the data quality of each day's deliveries as pass, warn or error."""
    return QualityMonitor(spark, new_temp_path(spark, "quality-monitor")).replay(
        read_feed(spark, data_dir), "delivery_id"
    )


def stream_closure_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivery of an open request to the deliveries that show it closed within a week."""
    return ClosureMatcher(spark, new_temp_path(spark, "closure-match")).replay(
        read_feed(spark, data_dir), "delivery_id"
    )


def stream_address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports by address and complaint type, and return the episodes with multiple requests."""
    reports = read_lake(spark, data_dir).select(
        "arrival_id", *AddressEpisodes.input_schema.names
    )
    return AddressEpisodes(spark, new_temp_path(spark, "address-episodes")).replay(
        reports, "arrival_id"
    )


def stream_open_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the requests that are open after applying the feed to the lake, with overdue ones flagged."""
    job = OpenRequests(spark, new_temp_path(spark, "open-requests"))
    job.seed(read_requests(spark, data_dir))
    return flag_overdue(job.replay(read_feed(spark, data_dir), "delivery_id"), as_of)


def stream_slow_closure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closures in the feed that exceed the lake's p90 response time for their complaint type."""
    job = SlowClosureAlerts(spark, new_temp_path(spark, "slow-closures"))
    job.seed(read_requests(spark, data_dir))
    return job.replay(read_feed(spark, data_dir), "delivery_id")
