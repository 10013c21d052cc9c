"""Backlog and closure metrics over time. A request is open until its `closed_date`, regardless of status."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    product,
    sequence,
    struct,
    when,
)

from civiclake.functions.clock import (
    TICK,
    calendar_date,
    day_of,
    minutes_between,
    month_start_before,
    month_start,
    seconds_between,
    wall_clock,
)
from civiclake.operators import distribution
from civiclake.operators.joins import join_null_safe
from civiclake.operators.ordered import cumulative_aggregate
from civiclake.operators.series import date_span, fill_calendar
from civiclake.plans.staging import closed_before_created, valid_response_minutes
from civiclake.storage import materialize

QUEUE_KEYS = ("agency", "borough")


def _event_struct(event_time: Column, **fields: int | Column | None) -> Column:
    """Build an event struct from a timestamp (`at`) and the given fields."""
    return struct(
        event_time.alias("at"),
        *(lit(value).alias(name) for name, value in fields.items()),
    )


def compute_daily_backlog(requests: DataFrame) -> DataFrame:
    """Count opened requests, closed requests and the end-of-day backlog per agency, borough and day."""
    open_event = _event_struct(col("created_date"), opened=1, closed=0)
    close_event = _event_struct(col("closed_date"), opened=0, closed=1)
    daily_counts = materialize(
        requests.where(~closed_before_created())
        .select(*QUEUE_KEYS, inline(array(open_event, close_event)))
        .groupBy(*QUEUE_KEYS, day_of("at").alias("calendar_day"))
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    span = date_span(daily_counts.where(col("opened") > 0), "calendar_day")
    filled_counts = fill_calendar(
        daily_counts.where(col("calendar_day") <= calendar_date(span.last)),
        QUEUE_KEYS,
        "calendar_day",
        span,
    )
    cumulative_window = Window.partitionBy(*QUEUE_KEYS).orderBy("calendar_day")
    return filled_counts.withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def compute_backlog_aging(requests: DataFrame) -> DataFrame:
    """Summarize the age in days of each agency's open requests at midnight on the 1st of each month.

    Requests are pre-aggregated into cohorts by creation day and last snapshot, then exploded to one row per snapshot.
    """
    day = day_of("created_date").alias("day")
    last_open = month_start_before("closed_date").alias("last_open")
    cohorts = materialize(requests.groupBy("agency", day, last_open).count())
    first_snapshot = add_months(month_start("day"), 1)
    last_snapshot = least("last_open", cohorts.agg(month_start(F.max("day"))).scalar())
    snapshot_dates = sequence(first_snapshot, last_snapshot, expr("INTERVAL 1 MONTH"))
    snapshots = cohorts.where(first_snapshot <= last_snapshot).withColumn(
        "snapshot_date", explode(snapshot_dates)
    )
    keys = ["snapshot_date", "agency"]
    age = col("value")
    return (
        distribution.histogram(
            snapshots, keys, datediff("snapshot_date", "day"), weight="count"
        )
        .groupBy(*keys)
        .agg(
            distribution.count().alias("open_requests"),
            distribution.count_where(age <= 7).alias("age_1_7"),
            distribution.count_where(age.between(8, 30)).alias("age_8_30"),
            distribution.count_where(age.between(31, 90)).alias("age_31_90"),
            distribution.count_where(age > 90).alias("age_over_90"),
            distribution.median().alias("median_age"),
            F.max(age).alias("max_age"),
        )
    )


def compute_survival_curves(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each agency's hourly Kaplan-Meier probability that a request is still open, censored at `as_of`."""
    cutoff = wall_clock(as_of)
    duration_hours = floor(
        seconds_between("created_date", least("closed_date", cutoff)) / 3600
    )
    agency_window = Window.partitionBy("agency")
    conditional_survival = 1 - col("closed") / col("at_risk")
    return (
        requests.where((col("created_date") <= cutoff) & ~closed_before_created())
        .groupBy("agency", duration_hours.alias("duration_hours"))
        .agg(
            count("*").alias("at_risk"),
            count_if(col("closed_date") <= cutoff).alias("closed"),
        )
        .withColumn(
            "at_risk",
            F.sum("at_risk").over(agency_window.orderBy(desc("duration_hours"))),
        )
        .where(col("closed") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(agency_window.orderBy("duration_hours")),
        )
    )


def compute_queue_depth(requests: DataFrame) -> DataFrame:
    """Count open requests and trailing 24-hour arrivals in each request's agency and borough at its creation time.

    To avoid a self-join, each request emits delta events for two counters in its queue. The deltas are summed per
    timestamp, accumulated into running totals, and joined back on creation time.
    """
    created = col("created_date")
    closed = col("closed_date")
    projected = materialize(
        requests.select(
            "unique_key",
            *QUEUE_KEYS,
            created,
            closed,
            valid_response_minutes().alias("valid_minutes"),
        )
    )
    is_ever_open = closed.isNull() | (closed > created)
    deltas = array(
        _event_struct(created, open=is_ever_open.cast("int"), recent=1),
        _event_struct(created + lit(timedelta(days=1) + TICK), open=0, recent=-1),
        _event_struct(when(is_ever_open, closed), open=-1, recent=0),
    )
    events = projected.select(*QUEUE_KEYS, inline(deltas))
    # Subtracted below so that requests created at the same timestamp do not count each other.
    timestamp_counts = {
        "opened": count_if(col("open") > 0),
        "arrived": count_if(col("recent") > 0),
    }
    depth_at_creation = (
        cumulative_aggregate(
            events,
            QUEUE_KEYS,
            "at",
            {"open": F.sum, "recent": F.sum},
            tallies=timestamp_counts,
        )
        .where(col("arrived") > 0)
        .select(
            *QUEUE_KEYS,
            col("at").alias("created_date"),
            (col("open") - col("opened")).alias("open_ahead"),
            (col("recent") - col("arrived")).alias("arrivals_last_day"),
        )
    )
    return join_null_safe(
        projected, depth_at_creation, ["created_date", *QUEUE_KEYS]
    ).select(
        "unique_key", *QUEUE_KEYS, "open_ahead", "arrivals_last_day", "valid_minutes"
    )


def compute_recurrence_rates(
    requests: DataFrame, max_gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute how often each complaint type recurs at the same address within `max_gap` of closure.

    Creation and closure events share one timeline per type and address; each closure is matched to the next creation.
    """
    keys = ["incident_address", "complaint_type"]
    created = col("created_date")
    event_time = col("at")
    next_created = col("back_at")
    closed = when(col("is_response_time_valid"), col("closed_date")).alias(
        "closed_date"
    )
    projected = materialize(requests.dropna(subset=keys).select(*keys, created, closed))
    # Shift creation events one tick earlier, so a closure only matches creations strictly after it.
    events = array(
        _event_struct(created - lit(TICK), back_at=created),
        _event_struct(col("closed_date"), back_at=None),
    )
    closures = cumulative_aggregate(
        projected.select(*keys, inline(events)),
        keys,
        "at",
        {"back_at": F.min},
        tallies={"closures": count_if(next_created.isNull())},
        backwards=True,
    ).where(col("closures") > 0)
    gap_minutes = when(
        next_created <= event_time + lit(max_gap),
        minutes_between(event_time, next_created),
    )
    return (
        distribution.histogram(
            closures, ["complaint_type"], gap_minutes, weight="closures"
        )
        .groupBy("complaint_type")
        .agg(
            distribution.count_all().alias("closures"),
            distribution.count().alias("recurred"),
            (distribution.count() / distribution.count_all()).alias("recurrence_rate"),
            distribution.median().alias("median_gap_minutes"),
        )
    )
