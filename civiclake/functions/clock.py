"""Wall-clock arithmetic and calendar labels.

Request timestamps are timezone-naive and every day has 24 hours. This module avoids `date_trunc`, `timestampdiff`,
`unix_timestamp` and `lit(datetime)`, whose timezone conversions shift values around daylight saving transitions.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_format,
    get,
    lit,
    trunc,
    weekday,
    when,
)

from civiclake.functions import ColumnOrName, as_column
from civiclake.vocabulary import DAYTIME_HOURS, NIGHT, WEEKDAYS

# Timestamp resolution.
TICK = timedelta(microseconds=1)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`, which may be a date or a datetime."""
    return datetime.combine(day, time.min)


def next_month_start(day: date) -> date:
    """Return the first day of the month following `day`."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def wall_clock(moment: date | None) -> Column:
    """Create a `timestamp_ntz` literal from a datetime, or from a date at midnight."""
    return lit(None if moment is None else moment.isoformat()).cast("timestamp_ntz")


def calendar_date(day: date | None) -> Column:
    """Create a date literal. `lit(date)` would use Java's legacy calendar, which mishandles early years."""
    return wall_clock(day).cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds elapsed from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("long")


def time_slot(moment: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the time bucket containing `moment`. Buckets span `interval`, a whole number of seconds."""
    return call_function(
        "div",
        seconds_between(wall_clock(date.min), moment),
        lit(int(interval.total_seconds())),
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of minute boundaries crossed: 10:00:59 to 10:01:00 is 1."""
    minute = timedelta(minutes=1)
    return time_slot(end, minute) - time_slot(start, minute)


def day_of(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return trunc(day_of(moment), "month")


def month_start_before(moment: ColumnOrName) -> Column:
    """Return the latest month start strictly before `moment`, so midnight on the 1st maps to the previous month."""
    return month_start(as_column(moment) - lit(TICK))


def weekday_name(moment: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAYS)), weekday(moment))


def month_name(moment: ColumnOrName) -> Column:
    """Return the full English name of the month."""
    return date_format(month_start(moment), "MMMM")


def day_part(moment: ColumnOrName) -> Column:
    """Classify a timestamp as Morning, Afternoon, Evening or Night."""
    hour = F.hour(moment)
    daytime_cases = (
        when(hour.between(first, last), name)
        for name, (first, last) in DAYTIME_HOURS.items()
    )
    return coalesce(*daytime_cases, lit(NIGHT))


def is_weekend(moment: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(moment) >= 5
