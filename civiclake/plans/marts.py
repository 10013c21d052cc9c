"""Marts that aggregate the volume and response time of enriched requests by geography and time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, month, year

from civiclake.functions import ColumnOrName
from civiclake.functions.clock import month_name, month_start
from civiclake.functions.places import is_known_borough, is_residential_board
from civiclake.operators import distribution
from civiclake.plans.staging import valid_response_minutes

# Enriched request columns required by the marts.
MART_INPUTS = (
    "unique_key",
    "created_date",
    "complaint_type",
    "borough",
    "community_board",
    "response_time",
    "is_response_time_valid",
    "day_of_week",
    "time_of_day",
)


def aggregate_volume(requests: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute only the `total_requests` column of `aggregate_measures`, for reports built without a stored mart."""
    return requests.groupBy(*keys).agg(count("unique_key").alias("total_requests"))


def aggregate_measures(requests: DataFrame, *keys: str) -> DataFrame:
    """Per group, count requests with a non-null key and compute the sum, mean and exact median of valid response times.

    Staged keys are unique, so the count does not need DISTINCT.
    """
    return (
        distribution.histogram(
            requests,
            keys,
            valid_response_minutes(),
            tallies={"keyed": count("unique_key")},
        )
        .groupBy(*keys)
        .agg(
            F.sum("keyed").alias("total_requests"),
            distribution.total().alias("total_response_time"),
            distribution.mean().alias("avg_response_time"),
            distribution.median().alias("median_response_time"),
        )
    )


def borough_overall(requests: DataFrame) -> DataFrame:
    """Aggregate measures by known borough, across all complaint types."""
    return aggregate_measures(requests.where(is_known_borough()), "borough").drop(
        "total_response_time"
    )


def borough_summary(requests: DataFrame) -> DataFrame:
    """Aggregate measures by borough and complaint type, including unknown boroughs."""
    return aggregate_measures(requests, "borough", "complaint_type")


def community_board(requests: DataFrame) -> DataFrame:
    """Aggregate measures by residential community board."""
    return aggregate_measures(requests.where(is_residential_board()), "community_board")


def monthly_volume(requests: DataFrame) -> DataFrame:
    """Aggregate measures by creation month and complaint type."""
    return aggregate_measures(
        requests.withColumn("period", month_start("created_date")),
        "period",
        "complaint_type",
    ).select(
        month_name("period").alias("month_name"),
        month("period").cast("long").alias("month_number"),
        year("period").cast("long").alias("year"),
        "*",
    )


def weekday_hour(requests: DataFrame) -> DataFrame:
    """Aggregate measures by time of day, weekday and complaint type."""
    return aggregate_measures(requests, "time_of_day", "day_of_week", "complaint_type")


MONTHLY_MART = "mart_time_monthly_volume"
MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_geo_borough_overall": borough_overall,
    "mart_geo_borough_summary": borough_summary,
    "mart_geo_community_board": community_board,
    MONTHLY_MART: monthly_volume,
    "mart_time_weekday_hour": weekday_hour,
}
