"""Incrementally refresh the monthly mart after a batch, recomputing only the affected cells."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct

from civiclake.functions.clock import calendar_date, month_start
from civiclake.operators.joins import join_null_safe, prefilter_by_keys
from civiclake.operators.ranking import latest_per_key
from civiclake.plans.marts import MONTHLY_MART, monthly_volume
from civiclake.plans.staging import (
    select_current_versions,
    enrich_requests,
    cast_columns,
)
from civiclake.sources.monthly import partition_month
from civiclake.sources.warehouse import Warehouse
from civiclake.storage import materialize

CELL = ("period", "complaint_type")


def find_affected_cells(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the old and new (period, complaint_type) cells of every key that the batch inserts or updates."""
    version = struct("created_date", "complaint_type")
    incoming = select_current_versions(batch).select("unique_key", version.alias("new"))
    existing = select_current_versions(
        prefilter_by_keys(raw, "unique_key", to=batch)
    ).select("unique_key", version.alias("old"))
    return (
        join_null_safe(incoming, existing, ["unique_key"], "left")
        .where(
            col("old").isNull() | (col("new.created_date") >= col("old.created_date"))
        )
        .select(inline(array_compact(array("new", "old"))))
        .select(month_start("created_date").alias("period"), "complaint_type")
        .distinct()
    )


def select_versions_to_stage(
    raw: DataFrame, batch: DataFrame, cells: DataFrame, periods: Collection[date]
) -> DataFrame:
    """Return the candidate current versions of every key with a row in `cells`, which must fall within `periods`.

    A row can only be superseded by one with the same or a later creation time. In a lake partitioned by month, keys
    are therefore read from the partitions in `periods`, and all earlier partitions are pruned.
    """

    def read_partitions(month_filter: Callable[[Column], Column]) -> DataFrame:
        existing, incoming = (
            df.where(month_filter(partition_month(df))) for df in (raw, batch)
        )
        return existing.withColumn("_is_new", lit(False)).unionByName(
            incoming.withColumn("_is_new", lit(True)), allowMissingColumns=True
        )

    period_rows = read_partitions(
        lambda month: month.isin(*map(calendar_date, periods))
    )
    with_period = period_rows.withColumn("period", month_start("created_date"))
    keys = materialize(
        join_null_safe(with_period, cells, CELL, "left_semi")
        .select("unique_key")
        .distinct()
    )
    versions = prefilter_by_keys(
        read_partitions(lambda month: month >= calendar_date(min(periods))),
        "unique_key",
        to=keys,
    )
    return join_null_safe(versions, keys, ["unique_key"], "left_semi")


def refresh_monthly_mart(
    warehouse: Warehouse, raw: DataFrame, batch: DataFrame
) -> DataFrame:
    """Update the mart built from `raw` as if `batch` had been appended to `raw`. Both use the lake schema.

    Returns the stored mart with a `refreshed` flag on the replaced cells. Medians cannot be updated incrementally, so
    these cells are recomputed from their requests, and only their periods are rewritten. The refresh is idempotent.
    """
    cells = materialize(find_affected_cells(raw, batch))
    periods = [row.period for row in cells.select("period").distinct().collect()]
    mart = warehouse.table(MONTHLY_MART)
    if periods:
        versions = select_versions_to_stage(raw, batch, cells, periods)
        latest = latest_per_key(
            cast_columns(versions),
            ["unique_key"],
            ["created_date", "_is_new", "arrival_id"],
        )
        requests = enrich_requests(latest).withColumn(
            "period", month_start("created_date")
        )
        recomputed = monthly_volume(join_null_safe(requests, cells, CELL, "left_semi"))
        period_rows = mart.where(col("period").isin(*map(calendar_date, periods)))
        merged = join_null_safe(period_rows, cells, CELL, "left_anti").unionByName(
            recomputed
        )
        mart = warehouse.replace_rows(MONTHLY_MART, "period", periods, merged)
    flagged = join_null_safe(
        mart, cells.withColumn("refreshed", lit(True)), CELL, "left"
    )
    return flagged.fillna(False, ["refreshed"])
