"""Detect ingestion gaps: days not covered by any successful load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from civiclake.functions.clock import calendar_date, day_of
from civiclake.operators.series import DateSpan, date_span, fill_calendar
from civiclake.storage import materialize

_OUTCOMES = ("success", "empty", "failed")


def daily_coverage(load_log: DataFrame, span: DateSpan) -> DataFrame:
    """Count batches by outcome for each day in `span` covered by at least one batch window.

    A fetch truncates both bounds to midnight, so a window includes its start date and excludes its end date.
    """
    first_day = greatest(day_of("batch_start"), calendar_date(span.first))
    last_day = least(date_sub(day_of("batch_end"), 1), calendar_date(span.last))
    return (
        load_log.where(lit(span.days > 0) & (first_day <= last_day))
        .withColumn("calendar_day", explode(sequence(first_day, last_day)))
        .groupBy("calendar_day")
        .agg(
            *(
                count_if(col("status") == outcome).alias(f"{outcome}_batches")
                for outcome in _OUTCOMES
            )
        )
    )


def drop_gap_days(df: DataFrame, load_log: DataFrame, span: DateSpan) -> DataFrame:
    """Drop rows whose `calendar_day` is in a gap between successful loads. Days outside the loaded range are kept."""
    loaded_days = daily_coverage(load_log, span).where(col("success_batches") > 0)
    first_day, last_day = map(calendar_date, date_span(loaded_days, "calendar_day"))
    is_gap = col("success_batches").isNull() & col("calendar_day").between(
        first_day, last_day
    )
    return (
        df.join(loaded_days, "calendar_day", "left")
        .where(~is_gap.eqNullSafe(True))
        .select(*df.columns)
    )


def find_load_gaps(raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return daily row and batch counts over the lake's date range. `is_gap` flags days with no successful load."""
    lake_counts = materialize(
        raw.groupBy(day_of("created_date").alias("calendar_day")).agg(
            count("*").alias("lake_rows"),
            count_distinct("unique_key").alias("distinct_keys"),
        )
    )
    span = date_span(lake_counts, "calendar_day")
    counts = lake_counts.unionByName(
        daily_coverage(load_log, span), allowMissingColumns=True
    )
    return fill_calendar(counts, [], "calendar_day", span).withColumn(
        "is_gap", col("success_batches") == 0
    )
