"""Dashboard datasets. Each is derived from a single mart, never from request-level rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count_distinct,
    lit,
    when,
)

from civiclake.operators.ranking import with_position
from civiclake.vocabulary import DAY_PARTS, WEEKDAYS


def totals(by_borough: DataFrame) -> DataFrame:
    """Return the number of distinct boroughs and the total request count."""
    return by_borough.agg(
        count_distinct("borough").alias("boroughs"),
        F.sum("total_requests").alias("total_requests"),
    )


def monthly_series(by_month: DataFrame) -> DataFrame:
    """Return request counts by month, oldest first."""
    return (
        by_month.groupBy("period")
        .agg(F.sum("total_requests").alias("total_requests"))
        .orderBy("period")
    )


def weekday_pivot(by_day_part: DataFrame) -> DataFrame:
    """Return request counts by weekday, Monday first, pivoted on time of day. Cells with no requests are null."""
    pivot_cols = (
        F.sum(when(col("time_of_day") == part, col("total_requests"))).alias(
            part.lower()
        )
        for part in DAY_PARTS
    )
    day_sort = array_position(lit(list(WEEKDAYS)), col("day_of_week")).cast("int")
    return (
        by_day_part.groupBy("day_of_week", day_sort.alias("day_sort"))
        .agg(*pivot_cols)
        .orderBy("day_sort")
    )


def speed_ranking(by_area: DataFrame, area_col: str) -> DataFrame:
    """Rank areas by median response time, fastest first. Areas with no valid response time sort last."""
    return with_position(by_area, [asc_nulls_last("median_response_time"), area_col])


def build_datasets(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build all five dashboard datasets from the marts. Both input and output are keyed by name."""
    return {
        "report_totals": totals(marts["mart_geo_borough_summary"]),
        "report_monthly_volume": monthly_series(marts["mart_time_monthly_volume"]),
        "report_weekday_pivot": weekday_pivot(marts["mart_time_weekday_hour"]),
        "report_borough_ranking": speed_ranking(
            marts["mart_geo_borough_overall"], "borough"
        ),
        "report_board_ranking": speed_ranking(
            marts["mart_geo_community_board"], "community_board"
        ),
    }
