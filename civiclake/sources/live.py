"""Read the paginated API directly from the executors.

A date range is split into days and each task paginates through its own days, holding one page in memory at a time.
Every attempt is landed in the shared directory with the schema that `civiclake.sources.pages` reads, so retrying
downstream steps does not call the API again.
"""

import json
import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from http.client import HTTPException
from math import inf
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.schema import INT, PAGE_SCHEMA, REQUEST_COLUMNS, TEXT, make_schema
from civiclake.sources.pages import (
    HTTP_OK,
    MAX_ATTEMPTS,
    IncompleteFetch,
    extract_records,
)
from civiclake.sources.records import RecordSource
from civiclake.storage import materialize

logger = logging.getLogger(__name__)

# Takes since, until, offset and limit; returns the HTTP status and the body. If there is no response, the status is
# None and the body holds the error message.
PageReader = Callable[[date, date, int, int], tuple[int | None, str | None]]

# A landed page, plus its record count (`received`) on success or its error message (`problem`) on failure.
_FETCH_ATTEMPT_SCHEMA = StructType(
    [*PAGE_SCHEMA, *make_schema(received=INT, problem=TEXT)]
)

_PAGE_IDS_PER_DAY = 10**9
# Parquet writers and readers buffer by row count, and a full page is a single row of tens of megabytes.
_RECORDS_PER_FILE = 200_000


@dataclass(frozen=True)
class Paging:
    """Page size, retry backoff and concurrency settings. Backoff is linear: by default 5 seconds, then 10."""

    page_size: int = 50_000
    wait_seconds: float = 5.0
    connections: int = 8


@dataclass(frozen=True)
class HttpPageReader:
    """Page reader for an open-data endpoint that accepts `$select`, `$where`, `$order`, `$limit` and `$offset`."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def address(self, since: date, until: date, offset: int, limit: int) -> str:
        """Build a page URL. The key is a sort tiebreaker; without it, paging could skip rows with equal timestamps."""
        query = {
            "$select": ",".join(REQUEST_COLUMNS),
            "$where": f"created_date > '{since}' AND created_date <= '{until}'",
            "$order": "created_date,unique_key",
            "$limit": limit,
            "$offset": offset,
        }
        return f"{self.url}?{urlencode(query)}"

    def __call__(
        self, since: date, until: date, offset: int, limit: int
    ) -> tuple[int | None, str | None]:
        request = Request(self.address(since, until, offset, limit))
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8")
        except HTTPError as http_error:
            return http_error.code, str(http_error.reason)
        except (OSError, HTTPException, UnicodeDecodeError) as error:
            return None, f"{type(error).__name__}: {error}"


def fetch_pages(
    spark: SparkSession,
    read_page: PageReader,
    since: date,
    until: date,
    paging: Paging = Paging(),
    max_records: int | None = None,
) -> DataFrame:
    """Run one fetch per day from `since` to `until` and return every attempt as a landed page.

    Each task stops at its first failed day. If `max_records` is set, a single task reads the days in order and
    requests only as many records as it still needs.
    """
    arrow_schema = to_arrow_schema(_FETCH_ATTEMPT_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining = inf if max_records is None else max_records
        for day in (day for batch in batches for day in batch.column("id").to_pylist()):
            for index, attempt in enumerate(
                read_day(read_page, date.fromordinal(day), paging, remaining)
            ):
                page = {
                    "page_id": day * _PAGE_IDS_PER_DAY + index,
                    "fetch_id": day,
                    **attempt,
                }
                yield pa.RecordBatch.from_pylist([page], arrow_schema)
                remaining -= attempt["received"] or 0
                if attempt["problem"] and attempt["attempt"] == MAX_ATTEMPTS:
                    return

    num_partitions = paging.connections if max_records is None else 1
    days_df = spark.range(
        since.toordinal(), until.toordinal(), numPartitions=num_partitions
    )
    pages_per_file = max(1, _RECORDS_PER_FILE // paging.page_size)
    return materialize(
        days_df.mapInArrow(read_partition, _FETCH_ATTEMPT_SCHEMA),
        maxRecordsPerFile=pages_per_file,
    )


def live_source(
    spark: SparkSession, read_page: PageReader, paging: Paging = Paging()
) -> RecordSource:
    """Wrap the paginated API as a source for the load job. Every failed attempt is logged with its offset and cause."""

    def fetch(since: date, until: date, max_records: int | None = None) -> DataFrame:
        pages_df = fetch_pages(spark, read_page, since, until, paging, max_records)
        failures_df = pages_df.dropna(subset="problem").select(
            "window_start", "page_offset", "attempt", "problem"
        )
        for day, offset, attempt, error_message in failures_df.orderBy(
            failures_df.columns
        ).toLocalIterator():
            logger.warning(
                "%s, offset %d, attempt %d: %s", day, offset, attempt, error_message
            )
            if attempt == MAX_ATTEMPTS:
                raise IncompleteFetch(
                    f"{day} lacks the page at offset {offset} after {attempt} attempts: {error_message}"
                )
        return materialize(extract_records(pages_df.where(col("problem").isNull())))

    return fetch


def read_day(
    read_page: PageReader, day: date, paging: Paging, max_records: float = inf
) -> Iterator[dict]:
    """Yield every page attempt for one day, stopping at the last page, at `max_records` or when retries run out."""
    next_day = day + timedelta(days=1)
    offset, failures = 0, 0
    while failures < MAX_ATTEMPTS and offset < max_records:
        time.sleep(paging.wait_seconds * failures)
        limit = min(paging.page_size, max_records - offset)
        status, body = read_page(day, next_day, offset, limit)
        record_count, error_message = _validate_response(status, body)
        yield {
            "window_start": day,
            "window_end": next_day,
            "page_offset": offset,
            "page_limit": limit,
            "attempt": failures + 1,
            "fetched_at": datetime.now(),
            "http_status": status,
            "body": body,
            "received": record_count,
            "problem": error_message,
        }
        if error_message:
            failures += 1
        elif record_count < limit:
            return
        else:
            offset, failures = offset + record_count, 0


def _validate_response(
    status: int | None, body: str | None
) -> tuple[int | None, str | None]:
    """Return (record count, None) for a successful response with a JSON array of objects, else (None, error)."""
    if status is None:
        return None, f"no answer ({body or 'timeout'})"
    if status != HTTP_OK:
        return None, f"HTTP {status} {body or '':.200}".rstrip()
    try:
        # NaN and Infinity are not valid JSON, and `int` rejects both.
        records = json.loads(body or "", parse_constant=int)
    except ValueError as error:
        return None, f"unreadable body ({error})"
    is_valid_page = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return (
        (len(records), None)
        if is_valid_page
        else (None, f"not an array of records: {body:.200}")
    )
