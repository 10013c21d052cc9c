from datetime import date, datetime
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.jobs.ingest import (
    SINGLE_COMMIT_OPTIONS,
    IngestError,
    LoadOptions,
    ingest,
    split_into_month_windows,
)
from civiclake.quality.quarantine import with_quarantine
from civiclake.sources.records import feed_source
from civiclake.sources.tables import read_feed
from tests.builders import at, get_data_file_mtimes, make_feed_row, make_feed_df, values
from tests.comparing import select

SINCE = at("2024-01-15")
UNTIL = at("2024-05-10T09:00")


@pytest.fixture(scope="module")
def source(spark):
    created_dates = {
        "at since": "2024-01-15T00:00:00",
        "january": "2024-01-20T10:00:00",
        "first of february": "2024-02-01T00:00:00",
        "march": "2024-03-05T10:00:00",
        "april": "2024-04-30T23:00:00",
        "today": "2024-05-10T00:00:01",
        "unreadable": "2024-03-05",
    }
    return feed_source(
        make_feed_df(
            spark,
            *(
                make_feed_row(i, key, created_date)
                for i, (key, created_date) in enumerate(created_dates.items())
            )
        )
    )


def outcomes(entries):
    return [(entry.records, entry.status, entry.mark) for entry in entries]


@settings(database=None, deadline=None)
@given(*[st.datetimes(datetime(2019, 1, 1), datetime(2026, 1, 1))] * 2)
def test_windows_cover_range_contiguously_without_crossing_months(since, until):
    windows = split_into_month_windows(since, until)
    assert bool(windows) == (since < until)
    assert not windows or (windows[0].start, windows[-1].end) == (since, until)
    assert all(
        previous.end
        == current.start
        == datetime(previous.end.year, previous.end.month, 1)
        for previous, current in pairwise(windows)
    )
    assert all(
        (window.end - datetime.resolution).date().replace(day=1) == window.month
        for window in windows
    )


def test_range_ending_on_month_boundary_has_no_empty_trailing_window():
    assert split_into_month_windows(at("2024-12-01"), at("2025-01-01")) == [
        (at("2024-12-01"), at("2025-01-01"))
    ]


@pytest.mark.parametrize("windows_per_commit", [None, 2])
def test_initial_load(source, lake, progress, windows_per_commit):
    options = LoadOptions(windows_per_commit=windows_per_commit)
    entries = ingest(source, lake, progress, since=SINCE, until=UNTIL, options=options)
    assert outcomes(entries) == [
        (2, "success", date(2024, 2, 1)),
        (0, "empty", date(2024, 3, 1)),
        (1, "success", date(2024, 3, 5)),
        (1, "success", date(2024, 4, 30)),
        (0, "empty", date(2024, 5, 10)),
    ]
    lake_rows = values(lake.read(), "created_month", "unique_key")
    assert lake_rows == [
        (1, "january"),
        (2, "first of february"),
        (3, "march"),
        (4, "april"),
    ]
    assert progress.mark() == date(2024, 5, 10)
    assert sorted(map(tuple, progress.log().collect())) == entries


def test_ingest_requires_start_or_checkpoint(source, lake, progress):
    with pytest.raises(IngestError, match="no checkpoint"):
        ingest(source, lake, progress, until=UNTIL)


def test_empty_range_is_noop(source, lake, progress, tmp_path):
    assert ingest(source, lake, progress, since=UNTIL, until=UNTIL) == []
    assert get_data_file_mtimes(tmp_path) == {}


def test_explicit_start_overrides_checkpoint(source, lake, progress):
    progress.save_mark(date(2024, 5, 1))
    ingest(source, lake, progress, since=at("2024-03-01"), until=at("2024-04-01"))
    assert values(lake.read(), "unique_key") == ["march"]
    assert progress.mark() == date(2024, 3, 5)


def test_max_records_applies_across_all_windows(source, lake, progress):
    entries = ingest(
        source,
        lake,
        progress,
        since=SINCE,
        until=UNTIL,
        options=LoadOptions(max_records=3),
    )
    assert [entry.records for entry in entries] == [2, 0, 1]
    assert values(lake.read(), "unique_key") == [
        "first of february",
        "january",
        "march",
    ]
    assert progress.mark() == date(2024, 3, 5)


def test_reaching_max_records_mid_batch_stops_checkpoint_at_last_record(
    source, lake, progress
):
    options = LoadOptions(max_records=1, windows_per_commit=12)
    entries = ingest(source, lake, progress, since=SINCE, until=UNTIL, options=options)
    assert outcomes(entries) == [(1, "success", date(2024, 1, 20))]
    assert values(lake.read(), "unique_key") == ["january"]


def test_lookback_without_advancing_checkpoint_on_empty_windows(source, lake, progress):
    progress.save_mark(date(2024, 5, 1))
    ingest(
        source,
        lake,
        progress,
        until=UNTIL,
        options=LoadOptions(lookback_days=1, advance_on_empty=False),
    )
    assert values(lake.read(), "unique_key") == ["april"]
    assert progress.mark() == date(2024, 4, 30)


@pytest.mark.parametrize("options", [LoadOptions(), SINGLE_COMMIT_OPTIONS])
def test_failed_run_keeps_earlier_windows_and_next_run_resumes(
    source, lake, progress, options
):
    def fail_on_april_window(since, until, max_records):
        if until > date(2024, 4, 1):
            raise ConnectionError("no answer")
        return source(since, until)

    with pytest.raises(IngestError, match="no answer"):
        ingest(
            fail_on_april_window,
            lake,
            progress,
            since=SINCE,
            until=UNTIL,
            options=options,
        )
    assert progress.mark() == date(2024, 3, 5)
    assert values(lake.read(), "unique_key") == [
        "first of february",
        "january",
        "march",
    ]
    log_rows = values(progress.log(), "batch_start", "status", "detail")
    assert log_rows[3:] == [(at("2024-04-01"), "failed", "ConnectionError: no answer")]

    resumed_entries = ingest(source, lake, progress, until=UNTIL)
    assert (resumed_entries[0].batch_start, resumed_entries[0].records) == (
        at("2024-03-05"),
        1,
    )
    assert values(lake.read(), "unique_key") == [
        "april",
        "first of february",
        "january",
        "march",
    ]


def test_checkpoint_does_not_advance_when_lake_write_fails(
    source, lake, progress, monkeypatch
):
    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    monkeypatch.setattr(lake, "write", raise_disk_full)
    with pytest.raises(IngestError, match="disk full"):
        ingest(source, lake, progress, since=SINCE, until=UNTIL)
    assert progress.mark() is None


def test_source_is_evaluated_twice_per_commit(spark, lake, progress):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    feed_df = make_feed_df(spark, make_feed_row(1, "a", "2024-02-01T00:00:00"))
    source = feed_source(feed_df.mapInArrow(count_rows, feed_df.schema))
    ingest(
        source, lake, progress, since=SINCE, until=UNTIL, options=SINGLE_COMMIT_OPTIONS
    )
    assert (rows_evaluated.value, values(lake.read(), "created_month")) == (2, [2])


def test_records_without_valid_created_date_are_quarantined_once(
    spark, data_root, lake, progress, tmp_path
):
    feed_df = read_feed(spark, str(data_root / "sf0.1"))
    quarantine_dir = str(tmp_path / "quarantine")
    for _ in range(2):
        ingest(
            with_quarantine(feed_source(feed_df), quarantine_dir),
            lake,
            progress,
            since=at("2025-02-01"),
            until=at("2025-03-01"),
        )
    invalid_date_rows = select(
        data_root / "sf0.1",
        "SELECT DISTINCT delivery_id FROM deliveries WHERE created IS NULL",
    )
    quarantined_df = spark.read.parquet(quarantine_dir).where(
        "exists(problems, problem -> problem.column_name = 'created_date')"
    )
    assert (
        values(quarantined_df, "arrival_id")
        == sorted(row["delivery_id"] for row in invalid_date_rows)
        != []
    )
