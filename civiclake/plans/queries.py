"""Queries that compute the warehouse models directly from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.clock import month_start
from civiclake.plans import marts, reports
from civiclake.plans.staging import (
    STAGING_NAME,
    select_current_versions,
    read_requests,
    stage_requests,
)
from civiclake.sources.tables import read_lake


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each request, with its arrival ID and without casting string columns."""
    return select_current_versions(read_lake(spark, data_dir))


def staging(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return one typed row per request and register the result as the temp view `stg_requests`."""
    staged = stage_requests(read_lake(spark, data_dir), strict)
    staged.createOrReplaceTempView(STAGING_NAME)
    return staged


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its response time, validity flag and calendar features."""
    return read_requests(spark, data_dir)


def response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's response time, in minutes from creation to closure, and its validity flag."""
    return read_requests(spark, data_dir).select(
        "unique_key",
        "created_date",
        "closed_date",
        "response_time",
        "is_response_time_valid",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday, time of day and weekend flag for each request's `created_date`."""
    return read_requests(spark, data_dir).select(
        "unique_key", "created_date", "day_of_week", "time_of_day", "is_weekend"
    )


def mart_geo_borough_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and response time by known borough."""
    return marts.borough_overall(read_requests(spark, data_dir))


def mart_geo_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and response time by borough and complaint type."""
    return marts.borough_summary(read_requests(spark, data_dir))


def mart_geo_community_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and response time by residential community board."""
    return marts.community_board(read_requests(spark, data_dir))


def mart_time_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and response time by creation month and complaint type."""
    return marts.monthly_volume(read_requests(spark, data_dir))


def mart_time_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and response time by time of day, weekday and complaint type."""
    return marts.weekday_hour(read_requests(spark, data_dir))


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total request count and the number of distinct boroughs."""
    return reports.totals(
        marts.aggregate_volume(read_requests(spark, data_dir), "borough")
    )


def report_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by month, oldest first."""
    period = month_start("created_date").alias("period")
    return reports.monthly_series(
        marts.aggregate_volume(read_requests(spark, data_dir), period)
    )


def report_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by weekday, pivoted on time of day."""
    return reports.weekday_pivot(
        marts.aggregate_volume(
            read_requests(spark, data_dir), "day_of_week", "time_of_day"
        )
    )


def report_borough_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by median response time, fastest first."""
    return reports.speed_ranking(mart_geo_borough_overall(spark, data_dir), "borough")


def report_board_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank residential community boards by median response time, fastest first."""
    return reports.speed_ranking(
        mart_geo_community_board(spark, data_dir), "community_board"
    )
