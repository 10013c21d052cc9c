"""Seasonality and trend analysis of request volume.

Requests are pre-aggregated by day or month, so each time series window is bounded by the number of calendar periods.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lag,
    lead,
    lit,
    month,
    row_number,
    sequence,
    size,
    sort_array,
    try_divide,
    weekday,
    when,
)

from civiclake.functions.clock import day_of, is_weekend, month_start
from civiclake.operators.series import date_span, fill_calendar
from civiclake.storage import materialize
from civiclake.vocabulary import NIGHT


def count_by_month(requests: DataFrame, key: str) -> DataFrame:
    """Count `requests` per `key` and month (`period`), filling gaps across the dataset's full date range."""
    period = month_start("created_date").alias("period")
    counts = materialize(
        requests.groupBy(key, period).agg(count("*").alias("requests"))
    )
    return fill_calendar(counts, [key], "period", date_span(counts, "period"), "month")


def count_by_day(requests: DataFrame, key: str) -> DataFrame:
    """Count `requests` per `key` and `calendar_day`, filling gaps across the dataset's full date range."""
    day = day_of("created_date").alias("calendar_day")
    counts = materialize(requests.groupBy(key, day).agg(count("*").alias("requests")))
    return fill_calendar(
        counts, [key], "calendar_day", date_span(counts, "calendar_day")
    )


def compute_volume_growth(requests: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year volume ratios and trailing 12-month totals per complaint type."""
    monthly_window = Window.partitionBy("complaint_type").orderBy("period")
    trailing_window = monthly_window.rowsBetween(-11, 0)
    return count_by_month(requests, "complaint_type").withColumns(
        {
            "month_ratio": try_divide(
                "requests", lag("requests", 1).over(monthly_window)
            ),
            "year_ratio": try_divide(
                "requests", lag("requests", 12).over(monthly_window)
            ),
            "trailing_year": when(
                count("*").over(trailing_window) == 12,
                F.sum("requests").over(trailing_window),
            ),
        }
    )


def decompose_monthly_volume(requests: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition (trend, seasonal, remainder) to each agency's monthly volume."""
    agency_window = Window.partitionBy("agency")
    monthly_window = agency_window.orderBy("period")
    endpoint_sum = lag("requests", 6).over(monthly_window) + lead("requests", 6).over(
        monthly_window
    )
    trend = (
        2 * F.sum("requests").over(monthly_window.rowsBetween(-5, 5)) + endpoint_sum
    ) / 24
    seasonal_factor = avg(try_divide("requests", "trend")).over(
        Window.partitionBy("agency", month("period"))
    )

    # The first twelve rows contain each calendar month's seasonal factor exactly once.
    first_year_factor = when(row_number().over(monthly_window) <= 12, col("factor"))
    mean_factor = when(
        count("once").over(agency_window) == 12, avg("once").over(agency_window)
    )
    return (
        count_by_month(requests, "agency")
        .withColumn("trend", trend)
        .withColumn("factor", seasonal_factor)
        .withColumn("once", first_year_factor)
        .withColumn("seasonal_index", try_divide("factor", mean_factor))
        .withColumn("adjusted", try_divide("requests", "seasonal_index"))
        .withColumn("remainder", try_divide("adjusted", "trend"))
        .drop("factor", "once")
    )


def detect_volume_spikes(requests: DataFrame, lookback_weeks: int = 8) -> DataFrame:
    """Flag spikes in each agency's daily volume against its same-weekday median over the preceding `lookback_weeks`."""
    lookback_window = (
        Window.partitionBy("agency", weekday("calendar_day"))
        .orderBy("calendar_day")
        .rowsBetween(-lookback_weeks, -1)
    )
    history = col("history")
    median = (
        get(history, (lookback_weeks - 1) // 2) + get(history, lookback_weeks // 2)
    ) / 2
    return (
        count_by_day(requests, "agency")
        .withColumn(
            "history", sort_array(collect_list("requests").over(lookback_window))
        )
        .withColumn("baseline", when(size(history) == lookback_weeks, median))
        # The +5 margin prevents a few requests from being flagged as a spike when the baseline is low.
        .withColumn(
            "is_spike", coalesce(col("requests") >= 2 * col("baseline") + 5, lit(False))
        )
        .drop("history")
    )


def compare_weekend_night_volume(requests: DataFrame) -> DataFrame:
    """Compare night requests per day on weekends and weekdays for each complaint type."""
    is_night = col("time_of_day") == NIGHT
    on_weekend = col("is_weekend")
    global_window = Window.partitionBy()
    calendar = sequence(
        F.min("first_day").over(global_window), F.max("last_day").over(global_window)
    )
    weekend_days = size(F.filter("calendar", is_weekend))
    return (
        requests.groupBy("complaint_type")
        .agg(
            count_if(is_night & on_weekend).alias("weekend_night"),
            count_if(is_night & ~on_weekend).alias("weekday_night"),
            day_of(F.min("created_date")).alias("first_day"),
            day_of(F.max("created_date")).alias("last_day"),
        )
        .withColumn("calendar", calendar)
        .where(col("weekend_night") + col("weekday_night") > 0)
        .withColumn("weekend_rate", try_divide("weekend_night", weekend_days))
        .withColumn(
            "weekday_rate", try_divide("weekday_night", size("calendar") - weekend_days)
        )
        .withColumn("lift", try_divide("weekend_rate", "weekday_rate"))
        .withColumn(
            "weekend_share",
            try_divide("weekend_night", F.sum("weekend_night").over(global_window)),
        )
        .drop("first_day", "last_day", "calendar")
    )
