"""Status history of each request, with versions ordered by fetch time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from civiclake.functions.clock import minutes_between
from civiclake.operators import distribution
from civiclake.operators.joins import join_null_safe
from civiclake.operators.ordered import collapse_consecutive_runs
from civiclake.sources.records import deduplicate_deliveries
from civiclake.storage import materialize

HISTORY_TABLE = "request_status_history"


def _group_state_runs(feed: DataFrame, *state_cols: str) -> DataFrame:
    versions = deduplicate_deliveries(
        feed.dropna(subset="unique_key"), "unique_key", "fetched_at", "status", "agency"
    )
    return collapse_consecutive_runs(
        versions, ["unique_key"], ["fetched_at", "delivery_id"], state_cols
    )


def build_status_periods(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each request's status and agency. Periods have no gaps or overlaps."""
    return _group_state_runs(feed, "status", "agency").select(
        "unique_key",
        col("run_number").cast("int").alias("version_number"),
        "start.status",
        "start.agency",
        col("start.fetched_at").alias("valid_from"),
        col("next_start.fetched_at").alias("valid_to"),
        col("next_start").isNull().alias("is_current"),
        col("run_length").alias("deliveries"),
    )


def summarize_status_transitions(feed: DataFrame) -> DataFrame:
    """Compute transition counts and the median wait for each agency and pair of statuses."""
    keys = ["agency", "from_status", "to_status"]
    transitions = materialize(
        _group_state_runs(feed.dropna(subset="status"), "status")
        .where(col("next_start").isNotNull())
        .select(
            "unique_key",
            "next_start.agency",
            col("start.status").alias("from_status"),
            col("next_start.status").alias("to_status"),
            minutes_between("start.fetched_at", "next_start.fetched_at").alias("wait"),
        )
    )
    counts = transitions.groupBy(*keys).agg(
        count("*").alias("transitions"), count_distinct("unique_key").alias("requests")
    )
    wait_histogram = distribution.histogram(transitions, keys, "wait").groupBy(*keys)
    return join_null_safe(
        counts,
        wait_histogram.agg(distribution.median().alias("median_wait_minutes")),
        keys,
    )
