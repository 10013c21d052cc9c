"""Publish the dashboard datasets, provided the build passed its data quality checks."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from civiclake.jobs.build import (
    CHECKS_TABLE,
    BuildResult,
    last_build_passed,
    plan_build,
)
from civiclake.operators.ranking import with_position
from civiclake.plans import reports
from civiclake.plans.marts import MARTS
from civiclake.sources.warehouse import Warehouse
from civiclake.vocabulary import DAY_PARTS

logger = logging.getLogger(__name__)


def build_and_publish(
    raw: DataFrame, warehouse: Warehouse, dashboard: Warehouse
) -> tuple[BuildResult, dict[str, DataFrame]]:
    """Write drafts of the marts and their derived datasets, and commit both if the quality checks passed.

    Nothing is committed until all writes finish. Returns the build result and the datasets, even if unpublished.
    """
    report, tables = plan_build(raw, warehouse)
    warehouse_draft = warehouse.draft(tables)
    dashboard_draft = dashboard.draft(reports.build_datasets(warehouse_draft.tables))
    warehouse.commit(warehouse_draft, only=None if report.passed else [CHECKS_TABLE])
    if report.passed:
        dashboard.commit(dashboard_draft)
    return (
        BuildResult(report, {name: warehouse_draft.tables[name] for name in MARTS}),
        dashboard_draft.tables,
    )


def publish(warehouse: Warehouse, dashboard: Warehouse) -> bool:
    """Atomically publish datasets from the stored marts if the latest build passed. Returns True if published."""
    if not last_build_passed(warehouse):
        logger.error(
            "The latest build of %s did not pass; the released datasets stay in place.",
            warehouse.root,
        )
        return False
    dashboard.replace_tables(reports.build_datasets(warehouse.tables(MARTS)))
    return True


def build_release_overview(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five dashboard datasets into one narrow DataFrame for reviewing a release."""
    day_part_counts = [coalesce(day_part.lower(), lit(0)) for day_part in DAY_PARTS]
    pivot = datasets["report_weekday_pivot"].withColumn(
        "total_requests", sum(day_part_counts)
    )
    dataset_specs = {
        "report_totals": (
            datasets["report_totals"].withColumn("position", lit(1)),
            lit("all"),
        ),
        "report_monthly_volume": (
            with_position(datasets["report_monthly_volume"], ["period"]),
            col("period"),
        ),
        "report_weekday_pivot": (
            with_position(pivot, ["day_sort"]),
            col("day_of_week"),
        ),
        "report_borough_ranking": (datasets["report_borough_ranking"], col("borough")),
        "report_board_ranking": (
            datasets["report_board_ranking"],
            col("community_board"),
        ),
    }
    labeled_dfs = (
        df.withColumns({"dataset": lit(name), "label": label.cast("string")})
        for name, (df, label) in dataset_specs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_dfs,
    ).select("dataset", "position", "label", "total_requests", "median_response_time")
