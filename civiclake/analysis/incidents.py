"""Duplicate detection and incident clustering for requests of the same type that are close in space and time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civiclake.functions.clock import seconds_between
from civiclake.functions.places import metres_between
from civiclake.operators.clusters import cluster_points
from civiclake.operators.neighbours import find_latest_neighbours
from civiclake.operators.proximity import ProximityThreshold


def _select_reports(located_requests: DataFrame) -> DataFrame:
    return located_requests.dropna(subset=["unique_key", "complaint_type"]).select(
        col("complaint_type").alias("group"),
        col("created_date").alias("time"),
        col("arrival_id").alias("id"),
        "latitude",
        "longitude",
        col("unique_key").alias("label"),
    )


def find_probable_duplicates(
    located_requests: DataFrame, threshold: ProximityThreshold = ProximityThreshold()
) -> DataFrame:
    """Return requests that duplicate a recent nearby report, each paired with the latest such report."""
    return find_latest_neighbours(_select_reports(located_requests), threshold).select(
        col("point.label").alias("unique_key"),
        col("group").alias("complaint_type"),
        col("earlier.label").alias("earlier_key"),
        seconds_between("earlier.time", "point.time").alias("gap_seconds"),
        metres_between(col("point"), col("earlier")).alias("distance_metres"),
    )


def assign_incidents(
    located_requests: DataFrame, threshold: ProximityThreshold = ProximityThreshold()
) -> DataFrame:
    """Assign each request to an incident: a cluster of transitively linked reports, keyed by its earliest report."""
    return cluster_points(_select_reports(located_requests), threshold).select(
        col("label").alias("unique_key"),
        col("first.label").alias("incident_key"),
        col("size").alias("incident_size"),
        col("first.time").alias("first_created"),
        col("last_time").alias("last_created"),
    )
