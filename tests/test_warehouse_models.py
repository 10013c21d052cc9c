"""Test staging, marts and reports on small datasets with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from civiclake.plans import marts, reports
from civiclake.plans.staging import stage_requests
from tests.builders import make_lake_df, make_requests_df, make_lake_row, values


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        ("a", "01-01T04:59:59", "01-01T05:00:00", "BRONX", "01 BRONX"),
        ("b", "01-01T05:00:00", "01-01T05:02:00", "BRONX", "01 BRONX"),
        ("c", "01-02T11:59:00", "01-02T12:03:00", "BRONX", "26 BRONX"),
        ("d", "02-03T12:00:00", "02-03T12:10:00", "BRONX", "Unspecified BRONX"),
        ("d", "01-03T12:00:00", None, "QUEENS", "02 QUEENS"),
        ("e", "02-04T16:59:30", "02-04T16:59:10", "BRONX", "01 BRONX"),
        ("f", "02-29T17:00:00", None, "QUEENS", "02 QUEENS"),
        ("g", "03-01T20:59:00", "03-01T20:58:59", "QUEENS", "02 QUEENS"),
        ("h", "03-01T21:00:00", "03-01T21:00:00", "Unspecified", "0 Unspecified"),
        ("i", "03-10T02:30:00", "03-10T04:00:00", None, None),
    ]
    return make_requests_df(
        spark,
        *(
            make_lake_row(
                key,
                f"2024-{created}",
                closed and f"2024-{closed}",
                borough=borough,
                community_board=board,
            )
            for key, created, closed, borough, board in rows
        ),
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_enrichment(requests):
    assert values(
        requests,
        "unique_key",
        "response_time",
        "is_response_time_valid",
        "day_of_week",
        "time_of_day",
    ) == [
        ("a", 1, True, "Monday", "Night"),
        ("b", 2, True, "Monday", "Morning"),
        ("c", 4, True, "Tuesday", "Morning"),
        ("d", 10, True, "Saturday", "Afternoon"),
        ("e", 0, False, "Sunday", "Afternoon"),
        ("f", None, False, "Thursday", "Evening"),
        ("g", -1, False, "Friday", "Evening"),
        ("h", 0, True, "Friday", "Night"),
        ("i", 90, True, "Sunday", "Night"),
    ]


def test_borough_without_valid_response_times_ranks_last(requests):
    ranking_df = reports.speed_ranking(marts.borough_overall(requests), "borough")
    assert collect_tuples(ranking_df) == [
        (1, "BRONX", 5, 4.25, 3.0),
        (2, "QUEENS", 2, None, None),
    ]


def test_filtering_out_latest_version_does_not_restore_older_version(requests):
    assert sorted(collect_tuples(marts.community_board(requests))) == [
        ("01 BRONX", 3, 3, 1.5, 1.5),
        ("02 QUEENS", 2, None, None, None),
    ]


def test_borough_count_includes_unspecified_and_excludes_null(requests):
    assert collect_tuples(reports.totals(marts.borough_summary(requests))) == [(3, 9)]


def test_monthly_series_is_sorted_chronologically(requests):
    series_df = reports.monthly_series(marts.monthly_volume(requests))
    assert collect_tuples(series_df) == [
        (date(2024, month, 1), 3) for month in (1, 2, 3)
    ]


def test_weekday_pivot_starts_on_monday_and_leaves_empty_cells_null(requests):
    pivot_rows = collect_tuples(reports.weekday_pivot(marts.weekday_hour(requests)))
    assert [row[1] for row in pivot_rows] == [1, 2, 4, 5, 6, 7]
    assert pivot_rows[0] == ("Monday", 1, 1, None, None, 1)


def test_staging_breaks_ties_by_latest_arrival_and_deduplicates_null_keys(spark):
    raw_df = make_lake_df(
        spark,
        *(
            make_lake_row(key, "2024-01-01", status=status)
            for key in ("a", None)
            for status in "123"
        ),
    )
    assert values(stage_requests(raw_df), "unique_key", "status") == [
        (None, "3"),
        ("a", "3"),
    ]


@pytest.mark.parametrize("column", ["closed_date", "latitude"])
def test_strict_staging_raises_on_malformed_value_in_latest_version(spark, column):
    malformed_row = {**make_lake_row("a", "2024-01-01"), column: "n/a"}
    valid_row = make_lake_row("a", "2024-01-01")
    assert values(
        stage_requests(make_lake_df(spark, malformed_row, valid_row), strict=True),
        column,
    ) == [None]
    with pytest.raises(SparkRuntimeException, match=f"Unreadable {column}: n/a"):
        stage_requests(
            make_lake_df(spark, valid_row, malformed_row), strict=True
        ).collect()
