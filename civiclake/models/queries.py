"""Queries that fit the models on the lake in a data directory. Predictive models are evaluated on held-out requests."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.models import borders, districts, outcomes, shifts, volume
from civiclake.plans.staging import read_located, read_requests
from civiclake.sources.tables import read_log
from civiclake.workspace import LAKE_LOADED_AT

# Default train/test split for the response time models. Requests created before this date are used for training.
DEFAULT_CUTOFF = date(2024, 1, 1)


def response_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual response times for requests created on or after the cutoff."""
    return outcomes.predict_response_times(read_requests(spark, data_dir), cutoff)


def slow_request_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    as_of: datetime = LAKE_LOADED_AT,
) -> DataFrame:
    """Predict the risk of still being open after a week for requests created on or after the cutoff."""
    return outcomes.predict_slow_request_risks(
        read_requests(spark, data_dir), cutoff, as_of
    )


def board_type_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of district and complaint type on response time."""
    return districts.two_way_effects(read_requests(spark, data_dir))


def board_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts into five groups with a similar mix of complaints."""
    return districts.peer_groups(read_requests(spark, data_dir))


def board_from_coordinates(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Impute missing districts from coordinates, and predict the districts of later requests as a holdout test."""
    return borders.predict_boards(read_located(spark, data_dir), cutoff)


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redraw districts as compact zones around demand, and report how many requests would not be reassigned."""
    return borders.demand_zones(read_located(spark, data_dir))


def volume_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each complaint type's daily volume trend, controlling for weekday and month seasonality."""
    return volume.fit_trends(read_requests(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each agency's daily volume for the last eight weeks from the preceding history."""
    return volume.forecast_volume(read_requests(spark, data_dir))


def volume_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of persistent level shifts in each complaint type's volume."""
    return shifts.detect_change_points(
        read_requests(spark, data_dir), read_log(spark, data_dir)
    )
