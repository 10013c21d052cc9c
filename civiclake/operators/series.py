"""The time that a table spans, and daily or monthly series without holes."""

from collections.abc import Sequence
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from civiclake.functions.clock import calendar_date

Step = Literal["day", "month"]


class DateSpan(NamedTuple):
    """A first and a last date, both included. Both are None if there was no date to span."""

    first: date | None
    last: date | None

    @property
    def days(self) -> int:
        """Number of dates in the span."""
        return 0 if self.first is None else (self.last - self.first).days + 1

    def dates(self, step: Step = "day") -> Column:
        """An array of the dates from first to last."""
        return sequence(
            calendar_date(self.first),
            calendar_date(self.last),
            expr(f"INTERVAL 1 {step}"),
        )


def date_span(rows: DataFrame, column: str) -> DateSpan:
    """The range of a date column. This runs a job, so pass rows that are stored."""
    return DateSpan(*rows.agg(F.min(column), F.max(column)).first())


def fill_calendar(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    span: DateSpan,
    step: Step = "day",
) -> DataFrame:
    """Give every group of `counts` a row for each date of `span`.

    All columns other than `keys` and the date `column` are counts, and are 0 on the added dates. A group of the
    result is as long as the calendar however many rows were counted, so it is safe to run a window over it.
    """
    measures = [name for name in counts.columns if name not in (*keys, column)]
    calendar = (
        counts.select(*keys).distinct().withColumn(column, explode(span.dates(step)))
    )
    return (
        counts.unionByName(calendar.withColumns(dict.fromkeys(measures, lit(0))))
        .groupBy(*keys, column)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
