"""Conform source records to the lake schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from civiclake.functions.clock import wall_clock
from civiclake.functions.parsing import has_time_format, try_parse_timestamp
from civiclake.schema import REQUEST_COLUMNS, TEXT, TIME


class RecordSource(Protocol):
    """Interface for sources that supply records to the load job."""

    def __call__(
        self, since: date, until: date, max_records: int | None = None
    ) -> DataFrame:
        """Return at least the records created in (`since` 00:00, `until` 00:00], with their `arrival_order` columns.

        A source must raise if it cannot return them all. If `max_records` is set, it may return only the oldest N.
        """


def conform(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select only the `keep` columns, then the request columns in schema order, filling missing ones with null."""
    existing = set(records.columns)
    fields = (
        col(name) if name in existing else lit(None).cast(TEXT).alias(name)
        for name in REQUEST_COLUMNS
    )
    return records.select(*keep, *fields)


def arrival_order(records: DataFrame) -> list[str]:
    """Return the arrival sort columns: `arrival_id`, then `record_index` as a tiebreaker if present."""
    return (
        ["arrival_id", "record_index"]
        if "record_index" in records.columns
        else ["arrival_id"]
    )


def with_creation_time(records: DataFrame) -> DataFrame:
    """Parse `created_date` and drop records where it is null or invalid, since they cannot be partitioned."""
    created = col("created_date")
    if records.schema["created_date"].dataType == TEXT:
        # Downstream filters on the column inline its expression, so the slow format check is applied separately.
        records = records.where(has_time_format(created)).withColumn(
            "created_date", created.try_cast(TIME)
        )
    return records.where(created.isNotNull())


def to_lake_rows(records: DataFrame) -> DataFrame:
    """Convert records to the lake schema, dropping those without a valid `created_date`."""
    return with_creation_time(conform(records, keep=arrival_order(records)))


def feed_to_lake_rows(feed: DataFrame) -> DataFrame:
    """Convert feed deliveries to the lake schema, using `delivery_id` as the arrival order."""
    return to_lake_rows(feed.withColumnRenamed("delivery_id", "arrival_id"))


def deduplicate_deliveries(feed: DataFrame, *columns: str | Column) -> DataFrame:
    """Select distinct `delivery_id` and `columns`. Duplicate deliveries are identical, so they combine map-side."""
    return feed.select("delivery_id", *columns).distinct()


def created_within(since: date, until: date) -> Column:
    """Return a predicate for `created_date` in (`since`, `until`], matching the source's range semantics."""
    return (col("created_date") > wall_clock(since)) & (
        col("created_date") <= wall_clock(until)
    )


@dataclass(frozen=True)
class FeedSource:
    """Record source for the load job, backed by a table of deliveries."""

    feed: DataFrame

    def __call__(
        self, since: date, until: date, max_records: int | None = None
    ) -> DataFrame:
        # Timestamp strings sort chronologically. Filtering before parsing allows Parquet predicate pushdown.
        in_range = col("created_date").between(
            since.isoformat(), (until + timedelta(days=1)).isoformat()
        )
        return self.feed.where(in_range).withColumnRenamed("delivery_id", "arrival_id")

    def split_undatable(self) -> tuple["FeedSource", DataFrame]:
        """Return a source of deliveries with a valid `created_date`, and the invalid rows, which match no range."""
        has_valid_date = try_parse_timestamp("created_date").isNotNull()
        invalid_rows = self.feed.where(~has_valid_date).withColumnRenamed(
            "delivery_id", "arrival_id"
        )
        return FeedSource(self.feed.where(has_valid_date)), invalid_rows


def feed_source(feed: DataFrame) -> FeedSource:
    """Wrap a table of deliveries as a record source for the load job."""
    return FeedSource(feed)
