"""Ingestion job: fetch records in a creation date range, upsert them into the lake, then update the checkpoint.

Data is written before the checkpoint is updated and the upsert is idempotent, so a run can stop at any point and
be resumed without losing or duplicating requests.
"""

import logging
import time
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from civiclake.functions.clock import (
    day_of,
    start_of_day,
    month_start_before,
    month_start,
    time_slot,
    wall_clock,
)
from civiclake.operators.ranking import with_position
from civiclake.sources.lake import Lake
from civiclake.sources.progress import LogEntry, Progress, utc_now
from civiclake.sources.records import (
    RecordSource,
    arrival_order,
    to_lake_rows,
    created_within,
)
from civiclake.storage import materialize, scratch

logger = logging.getLogger(__name__)


class IngestError(RuntimeError):
    """Raised when a load cannot start or a window fails. Earlier windows remain committed."""


class MonthWindow(NamedTuple):
    """A creation time range within one month, with `start` exclusive and `end` inclusive."""

    start: datetime
    end: datetime

    @property
    def month(self) -> date:
        """The first day of the window's month."""
        return self.start.date().replace(day=1)


@dataclass(frozen=True)
class LoadOptions:
    """Options that override the default daily load behaviour.

    max_records: load at most this many records across all windows, oldest first. Intended for trial runs.
    lookback_days: start this many days before the checkpoint to capture late-arriving requests and recent closures.
    advance_on_empty: advance the checkpoint past empty windows. Disable if the source publishes late.
    windows_per_commit: number of windows per batch. With 1, an interrupted load loses at most one month of progress.
        None puts all windows in one batch, which avoids scanning a table source once per month.
    """

    max_records: int | None = None
    lookback_days: int = 0
    advance_on_empty: bool = True
    windows_per_commit: int | None = 1


SINGLE_COMMIT_OPTIONS = LoadOptions(windows_per_commit=None)


def split_into_month_windows(since: datetime, until: datetime) -> list[MonthWindow]:
    """Split a time range at month boundaries. Returns an empty list unless `since` is before `until`."""
    if since >= until:
        return []
    month_indices = range(since.year * 12 + since.month, until.year * 12 + until.month)
    boundaries = {
        since,
        until,
        *(datetime(index // 12, index % 12 + 1, 1) for index in month_indices),
    }
    return [MonthWindow(*bounds) for bounds in pairwise(sorted(boundaries))]


def fetch_range(
    source: RecordSource, since: date, until: date, max_records: int | None = None
) -> DataFrame:
    """Fetch records between midnight on `since` and `until` as lake rows, limited to the oldest `max_records` if set."""
    df = to_lake_rows(source(since, until, max_records)).where(
        created_within(since, until)
    )
    return df if max_records is None else _take_oldest(df, max_records)


def _take_oldest(df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows by creation time and arrival order.

    A naive top-k would send `limit` full rows from each input partition to one task. Pre-aggregating two columns by
    minute finds the cutoff, so the second scan returns only slightly more than `limit` rows in total. It also gives
    an arrival ID range that lets the Parquet reader skip row groups, which a `timestamp_ntz` filter cannot do.
    """
    minute_stats = (
        df.groupBy(time_slot("created_date", timedelta(minutes=1)))
        .agg(
            F.max("created_date"), F.min("arrival_id"), F.max("arrival_id"), count("*")
        )
        .toDF("minute", "newest", "first_id", "last_id", "records")
        .orderBy("minute")
        .limit(limit)
        .withColumn(
            "earlier", F.sum("records").over(Window.orderBy("minute")) - col("records")
        )
        .where(col("earlier") < limit)
    )
    cutoff, *id_bounds = minute_stats.agg(
        F.max("newest"), F.min("first_id"), F.max("last_id")
    ).first()
    candidates = df.where(
        (col("created_date") <= wall_clock(cutoff))
        & col("arrival_id").between(*id_bounds)
    )
    return candidates.orderBy("created_date", *arrival_order(df)).limit(limit)


def preview_extract(
    source: RecordSource, since: date, until: date, max_records: int
) -> DataFrame:
    """Return the records a capped load would fetch, with their `position` and window start, without writing them."""
    oldest_df = fetch_range(source, since, until, max_records)
    batch_start = greatest(
        month_start_before("created_date").cast("timestamp_ntz"), wall_clock(since)
    )
    extract = with_position(
        oldest_df.select(batch_start.alias("batch_start"), "*"),
        ["created_date", *arrival_order(oldest_df)],
    )
    return extract.withColumn("position", col("position").cast("long"))


def compute_window_stats(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the record count, latest creation date (`mark`) and `extra_aggs` for each non-empty month window."""
    return df.groupBy(month_start_before("created_date").alias("month")).agg(
        count("*").alias("records"),
        day_of(F.max("created_date")).alias("mark"),
        *extra_aggs,
    )


def ingest(
    source: RecordSource,
    lake: Lake,
    progress: Progress,
    *,
    until: datetime,
    since: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> list[LogEntry]:
    """Load records from `since` (default: the checkpoint) up to `until` and return the new log entries.

    A failed window is logged with its cause and aborts the run with an `IngestError`. If a batch of several windows
    fails, they are retried one at a time, so all windows before the failing one are committed.
    """
    mark = progress.mark()
    if since is None:
        if mark is None:
            raise IngestError(
                "There is no checkpoint yet; give the first load a start date."
            )
        since = start_of_day(mark) - timedelta(days=options.lookback_days)

    windows = split_into_month_windows(since, until)
    batch_size = options.windows_per_commit or max(len(windows), 1)
    pending = deque(
        windows[offset : offset + batch_size]
        for offset in range(0, len(windows), batch_size)
    )
    run = _IngestRun(source, lake, progress, options, mark)
    while pending and run.budget != 0:
        batch = pending.popleft()
        start_time = time.monotonic()
        try:
            with scratch(lake.spark):
                window_stats = run.store(batch)
        except Exception as error:
            if len(batch) == 1:
                run.record_failure(batch[0], error, time.monotonic() - start_time)
                raise IngestError(
                    f"The window from {batch[0].start} to {batch[0].end} failed: {error}"
                ) from error
            logger.warning(
                "Loading %d windows at once failed; taking them one at a time: %s",
                len(batch),
                error,
            )
            pending.extendleft([window] for window in reversed(batch))
        else:
            run.commit(batch, window_stats, time.monotonic() - start_time)
    logger.info(
        "Loaded %d records in %d windows.",
        sum(entry.records for entry in run.entries),
        len(run.entries),
    )
    return run.entries


class _IngestRun:
    """State of one ingestion run: its checkpoint, remaining record budget and log entries."""

    def __init__(
        self,
        source: RecordSource,
        lake: Lake,
        progress: Progress,
        options: LoadOptions,
        mark: date | None,
    ):
        self.source = source
        self.lake = lake
        self.progress = progress
        self.advance_on_empty = options.advance_on_empty
        self.budget = options.max_records
        self.mark = mark
        self.run_at = utc_now()
        self.entries: list[LogEntry] = []

    def store(self, windows: Sequence[MonthWindow]) -> dict[date, tuple[int, date]]:
        """Upsert consecutive windows and return their record counts and latest creation dates, keyed by month."""
        df = fetch_range(
            self.source, windows[0].start.date(), windows[-1].end.date(), self.budget
        )
        if self.budget is not None:
            df = materialize(df)
        window_stats = compute_window_stats(
            df, F.min(month_start("created_date")).alias("first_month")
        ).collect()
        # A window's inclusive end can fall in the next month, so include the partitions of its oldest and newest rows.
        months = {
            month
            for row in window_stats
            for month in (row.first_month, row.mark.replace(day=1))
        }
        self.lake.upsert(df, months=months)
        return {row.month: (row.records, row.mark) for row in window_stats}

    def commit(
        self,
        windows: Sequence[MonthWindow],
        window_stats: dict[date, tuple[int, date]],
        seconds: float,
    ) -> None:
        """Advance the checkpoint past the written windows and log them, prorating elapsed time by record count."""
        total_records = sum(record_count for record_count, _ in window_stats.values())
        entries = []
        for window in windows:
            record_count, latest_date = window_stats.get(
                window.month, (0, window.end.date())
            )
            if record_count or self.advance_on_empty:
                self.mark = latest_date
            status = "success" if record_count else "empty"
            share = record_count / total_records if total_records else 1 / len(windows)
            entries.append(
                LogEntry(
                    self.run_at,
                    *window,
                    record_count,
                    round(seconds * share, 1),
                    status,
                    None,
                    self.mark,
                )
            )
            if self.budget is not None:
                self.budget -= record_count
                if self.budget == 0:
                    break
        if self.mark is not None:
            self.progress.save_mark(self.mark)
        self.progress.append_log(entries)
        self.entries += entries

    def record_failure(
        self, window: MonthWindow, error: Exception, seconds: float
    ) -> None:
        """Log a failed window without advancing the checkpoint."""
        detail = f"{type(error).__name__}: {error}"
        self.progress.append_log(
            [
                LogEntry(
                    self.run_at,
                    *window,
                    0,
                    round(seconds, 1),
                    "failed",
                    detail,
                    self.mark,
                )
            ]
        )
