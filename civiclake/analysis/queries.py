"""Analysis queries that run against the lake in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.analysis import (
    geography,
    incidents,
    response,
    seasonality,
    sketches,
    workload,
)
from civiclake.plans.staging import read_located, read_requests
from civiclake.sources.tables import read_lake
from civiclake.workspace import LAKE_LOADED_AT, create_empty_warehouse


def agency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly service levels per agency."""
    return response.compute_service_levels(read_requests(spark, data_dir))


def board_median_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's median response time with a 95% confidence interval."""
    return response.compute_median_intervals(read_requests(spark, data_dir))


def borough_mix_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute borough response times adjusted to the citywide mix of complaint types."""
    return response.compute_mix_adjusted_response(read_requests(spark, data_dir))


def board_response_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's response times with the citywide baseline for the same complaint types."""
    return response.compute_response_index(read_requests(spark, data_dir))


def borough_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether response time differs between boroughs for each complaint type."""
    return response.compute_kruskal_wallis(read_requests(spark, data_dir))


def response_time_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of variance in log response time explained by each attribute."""
    return response.compute_explained_variance(read_requests(spark, data_dir))


def misrouted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each complaint type is routed away from its usual agency, and compare response times."""
    return response.summarize_misrouting(read_requests(spark, data_dir))


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly volume and response time at city, borough and district level."""
    return geography.aggregate_by_geo_level(read_requests(spark, data_dir))


def board_top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent complaint types in each district."""
    return geography.rank_top_complaints(read_requests(spark, data_dir))


def chronic_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 addresses with the most requests in each borough."""
    return geography.rank_top_addresses(read_requests(spark, data_dir))


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density and response time per grid cell, flagging neighbourhoods far above average volume."""
    return geography.build_density_grid(read_located(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each agency's high-volume grid cells into contiguous regions."""
    return geography.find_dense_regions(read_located(spark, data_dir))


def nearby_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that duplicate an earlier report within one hour and 100 metres."""
    return incidents.find_probable_duplicates(read_located(spark, data_dir))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports that are close in space and time into incidents."""
    return incidents.assign_incidents(read_located(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year change in volume per complaint type."""
    return seasonality.compute_volume_growth(read_requests(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each agency's monthly volume into trend, seasonal and remainder components."""
    return seasonality.decompose_monthly_volume(read_requests(spark, data_dir))


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when an agency's volume is far above its baseline for that weekday."""
    return seasonality.detect_volume_spikes(read_requests(spark, data_dir))


def weekend_night_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each complaint type's contribution to the weekend night peak."""
    return seasonality.compare_weekend_night_volume(read_requests(spark, data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open requests per agency and borough at the end of each day."""
    return workload.compute_daily_backlog(read_requests(spark, data_dir))


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age distribution of each agency's open requests at the start of each month."""
    return workload.compute_backlog_aging(read_requests(spark, data_dir))


def closure_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = LAKE_LOADED_AT
) -> DataFrame:
    """Estimate the probability that a request is still open after each hour, per agency."""
    return workload.compute_survival_curves(read_requests(spark, data_dir), as_of)


def queue_depth_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's queue depth at creation alongside its response time."""
    return workload.compute_queue_depth(read_requests(spark, data_dir))


def repeat_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a complaint recurs at the same address within 30 days of closure."""
    return workload.compute_recurrence_rates(read_requests(spark, data_dir))


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time percentiles per district and complaint type."""
    return sketches.estimate_response_quantiles(read_requests(spark, data_dir))


def approx_quantile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a response time sketch per borough and month, then roll up percentiles from the stored sketches."""
    monthly_sketches = sketches.build_monthly_sketches(read_requests(spark, data_dir))
    warehouse = create_empty_warehouse(spark, "summaries")
    return sketches.roll_up_sketches(
        warehouse.replace_table(sketches.SUMMARY_TABLE, monthly_sketches)
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct address counts per borough for each month and its trailing year."""
    return sketches.estimate_distinct_addresses(read_requests(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent addresses in each year's raw rows."""
    return sketches.estimate_frequent_addresses(read_lake(spark, data_dir))
