"""Parse raw responses from the paginated API and determine which fetches completed."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    some,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from civiclake.functions import bind, built_once
from civiclake.functions.clock import calendar_date
from civiclake.functions.parsing import try_parse_timestamp
from civiclake.operators.graphs import traverse_chains
from civiclake.operators.ranking import top_per_group
from civiclake.schema import RECORD_SCHEMA, REQUEST_COLUMNS
from civiclake.sources.records import RecordSource, with_creation_time
from civiclake.storage import materialize

HTTP_OK = 200
MAX_ATTEMPTS = 3

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Cheap prefilter: matches every body containing a JSON number, with few false positives.
_MAYBE_NUMBER_PATTERN = r"[:,\[]\s*+-?\d[\d.eE+-]*+\s*+[,}\]]"
# Group 1 captures the text before the next JSON number outside a string; group 2 captures the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


class IncompleteFetch(RuntimeError):
    """Raised when a paginated fetch is missing a page, so loading it would lose records."""


@built_once
def page_records(record_type: DataType = RECORD_SCHEMA) -> Column:
    """Parse a page into an array of records, or null unless it is an HTTP 200 with one complete JSON array of objects.

    `from_json` treats a single error object as a one-element array and ignores text after the closing bracket.
    To reject both, the body is wrapped in an outer array and must be followed directly by a random marker.
    `from_json` also converts numbers through doubles, which alters their text. To preserve them, numbers are quoted
    between markers that are stripped after parsing. `record_type` is a map, or a struct with at least `unique_key`.
    """
    marker = uuid.uuid4().hex
    marked_body = regexp_replace(
        "body", _NEXT_NUMBER_PATTERN, f'$1"<{marker}$2{marker}>"'
    )
    body = when(col("body").rlike(_MAYBE_NUMBER_PATTERN), marked_body).otherwise(
        col("body")
    )
    suffix = lit(f',[{{"unique_key":"{marker}"}}]]')
    wrapped_body = when(col("http_status") == HTTP_OK, concat(lit("["), body, suffix))

    def strip_markers(value: Column) -> Column:
        return regexp_replace(value, f'"?<{marker}|{marker}>"?', "")

    def restore_numbers(record: Column) -> Column:
        if isinstance(record_type, StructType):
            return struct(
                *(strip_markers(record[name]).alias(name) for name in record_type.names)
            )
        return transform_values(record, lambda _, value: strip_markers(value))

    def parse(text: Column) -> Column:
        def unwrap(outer: Column) -> Column:
            records = get(outer, 0)
            is_complete = get(get(outer, 1), 0)["unique_key"] == marker
            restored = when(
                text.contains(f"<{marker}"), transform(records, restore_numbers)
            ).otherwise(records)
            return when(
                is_complete & forall(records, lambda record: record.isNotNull()),
                restored,
            )

        return bind(
            from_json(text, ArrayType(ArrayType(record_type)), _STANDARD_JSON), unwrap
        )

    return bind(wrapped_body, parse)


def _explode_records(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode valid pages into one row per record: `page_columns`, a zero-based `record_index` and its fields."""
    exploded = pages.select(
        *page_columns, posexplode(page_records()).alias("record_index", "record")
    )
    return exploded.select(*page_columns, "record_index", "record.*")


def extract_records(pages: DataFrame) -> DataFrame:
    """Return records from valid pages with their arrival order: `arrival_id` (the page ID), then `record_index`."""
    return _explode_records(pages, "page_id").withColumnRenamed("page_id", "arrival_id")


def extract_window_records(pages: DataFrame) -> DataFrame:
    """Return records created within their page's requested time window, with `created_date` parsed."""
    created = col("created_date")
    start, end = (
        col(bound).cast("timestamp_ntz") for bound in ("window_start", "window_end")
    )
    return (
        with_creation_time(
            _explode_records(pages, "page_id", "window_start", "window_end")
        )
        .where((created > start) & (created <= end))
        .select("page_id", "record_index", *REQUEST_COLUMNS)
    )


class FetchReplay:
    """Replays pagination over landed pages, starting at offset 0 and advancing by the number of records received.

    The earliest valid response for each offset is used. A short or empty page completes its fetch; a fetch that
    never reaches one has failed. Bodies are parsed once, and the replay reads only page metadata.
    """

    def __init__(self, pages: DataFrame):
        records = when(col("attempt") <= MAX_ATTEMPTS, page_records())
        self._parsed = materialize(
            pages.withColumn("records", records)
            .withColumn("received", array_size("records"))
            .select("*", posexplode_outer("records").alias("record_index", "record"))
            .drop("body", "records")
        )
        self.pages = self._parsed.where(
            col("record_index").isNull() | (col("record_index") == 0)
        )
        received = col("received")
        is_last = (received < col("page_limit")) | (received == 0)
        edges = top_per_group(
            self.pages.dropna(subset="received"),
            ["fetch_id", "page_offset"],
            ["page_id"],
            1,
        ).select(
            "fetch_id",
            "page_id",
            "page_offset",
            is_last.alias("is_last"),
            when(~is_last, col("page_offset") + received).alias("next_offset"),
        )
        self.reached = traverse_chains(
            edges, ["fetch_id"], "page_offset", "next_offset", start=0
        )
        self.complete = self.reached.where("is_last").select(
            "fetch_id", lit(True).alias("is_complete")
        )

    def records(self) -> DataFrame:
        """Return records from completed fetches, with `fetch_id` and their arrival order."""
        completed_pages = self.reached.join(self.complete, "fetch_id", "left_semi")
        return (
            self._parsed.dropna(subset="record_index")
            .join(completed_pages, "page_id", "left_semi")
            .select(
                "fetch_id",
                col("page_id").alias("arrival_id"),
                "record_index",
                "record.*",
            )
        )

    def setbacks(self) -> DataFrame:
        """Return the `fetch_id`, `page_offset`, `attempt` and `cause` of every failed page attempt."""
        failed_attempts = self.pages.where(col("received").isNull())
        return failed_attempts.select(
            "fetch_id", "page_offset", "attempt", _failure_reason().alias("cause")
        )

    def outcomes(self) -> DataFrame:
        """Return one row per fetch with its `status`, page and record statistics, retries, duration and failure cause.

        A failed fetch yields no records. Its `cause` comes from the last attempt at `failed_offset`.
        """
        is_complete = coalesce("is_complete", lit(False))
        elapsed = (
            (F.max("fetched_at") - F.min("fetched_at"))
            .cast("decimal(24, 6)")
            .cast("double")
        )
        attempt_stats = self.pages.groupBy("fetch_id").agg(
            count_if(col("attempt") > 1).alias("retries"), elapsed.alias("seconds")
        )
        progress = self.reached.groupBy("fetch_id").agg(
            count("*").alias("pages_read"),
            some("is_last").alias("is_complete"),
            F.max("next_offset").alias("next"),
        )
        record_stats = (
            self.records()
            .groupBy("fetch_id")
            .agg(
                count("*").alias("records"),
                count_distinct("unique_key").alias("distinct_keys"),
                F.max(try_parse_timestamp("created_date")).alias("newest_created"),
            )
        )
        causes = self.pages.groupBy(
            "fetch_id", col("page_offset").alias("failed_offset")
        ).agg(max_by(_failure_reason(), "page_id").alias("cause"))
        status = (
            when(col("records") > 0, "success")
            .when(is_complete, "empty")
            .otherwise("failed")
        )
        return (
            attempt_stats.join(progress, "fetch_id", "left")
            .join(record_stats, "fetch_id", "left")
            .withColumn("failed_offset", when(~is_complete, coalesce("next", lit(0))))
            .join(causes, ["fetch_id", "failed_offset"], "left")
            .fillna(0, ["pages_read", "records", "distinct_keys"])
            .withColumns(
                {
                    "status": status,
                    "cause": when(~is_complete, coalesce("cause", lit("no_answer"))),
                }
            )
            .drop("is_complete", "next")
        )

    def first_unread_day(self, since: date, until: date) -> date | None:
        """Return the first day in [`since`, `until`) that was requested but has no completed fetch, or None."""
        first_day = greatest("window_start", calendar_date(since))
        last_day = date_sub(least("window_end", calendar_date(until)), 1)
        return (
            self.pages.where(first_day <= last_day)
            .select("fetch_id", "window_start", "window_end")
            .distinct()
            .join(self.complete, "fetch_id", "left")
            .withColumn("day", explode(sequence(first_day, last_day)))
            .groupBy("day")
            .agg(count("is_complete").alias("complete_fetches"))
            .where(col("complete_fetches") == 0)
            .agg(F.min("day"))
            .first()[0]
        )


def _failure_reason() -> Column:
    """Return the failure reason for a page attempt that is already known to have failed."""
    status = col("http_status")
    http_error = concat(lit("http_"), status.cast("string"))
    return (
        when(status.isNull(), "timeout")
        .when(status == HTTP_OK, "bad_body")
        .otherwise(http_error)
    )


def fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Return one row per fetch with its status, pages read, record and key counts, and latest creation time."""
    outcomes = FetchReplay(pages).outcomes()
    return outcomes.select(
        "fetch_id", "status", "pages_read", "records", "distinct_keys", "newest_created"
    )


def landed_source(pages: DataFrame) -> RecordSource:
    """Wrap landed pages as a record source for the load job.

    Only completed fetches yield records. A day that was requested but never fully fetched raises `IncompleteFetch`,
    so the checkpoint cannot advance past it.
    """

    def fetch(since: date, until: date, max_records: int | None = None) -> DataFrame:
        overlaps = (col("window_start") < calendar_date(until)) & (
            col("window_end") > calendar_date(since)
        )
        replay = FetchReplay(pages.where(overlaps))
        if incomplete_day := replay.first_unread_day(since, until):
            raise IncompleteFetch(
                f"Every read of {incomplete_day} lacks a page after {MAX_ATTEMPTS} attempts."
            )
        return replay.records()

    return fetch
