"""Data freshness checks that detect stalled ingestion."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from civiclake.functions.clock import wall_clock
from civiclake.sources.lake import Lake

WARN_AFTER_HOURS = 30
ERROR_AFTER_HOURS = 48


def evaluate_freshness(
    df: DataFrame,
    as_of_times: Sequence[datetime],
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the age and freshness status of the latest request as of each timestamp (`error` if there is none).

    All timestamps are evaluated in a single pass over `created_date`.
    """
    created = col("created_date")
    age = col("age_hours")
    latest_created_aggs = (
        struct(
            as_of.alias("as_of"),
            F.max(when(created <= as_of, created)).alias("newest_created"),
        )
        for as_of in map(wall_clock, as_of_times)
    )
    age_seconds = (
        (col("as_of") - col("newest_created")).cast("decimal(20,6)").cast("double")
    )
    status = (
        when(age <= warn_after_hours, "pass")
        .when(age <= error_after_hours, "warn")
        .otherwise("error")
    )
    return (
        df.agg(array(*latest_created_aggs).alias("readings"))
        .select(inline("readings"))
        .withColumn("age_hours", age_seconds / 3600)
        .withColumn("status", status)
    )


def evaluate_lake_freshness(lake: Lake, as_of: datetime) -> Row:
    """Evaluate freshness from the lake's recent monthly partitions, with a full scan only if no request is found."""
    lookback_bounds = (as_of - timedelta(hours=ERROR_AFTER_HOURS), as_of)
    result = evaluate_freshness(
        lake.read({bound.date().replace(day=1) for bound in lookback_bounds}), [as_of]
    ).first()
    return (
        result
        if result.newest_created
        else evaluate_freshness(lake.read(), [as_of]).first()
    )
