"""Test queries against hand-calculated results on synthetic rows with ties, null groups and boundary values.

The SQL definitions and the Spark code could share a logic error, so the expected values are independent of both.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import count

import pytest

from civiclake.catalog import QUERIES
from tests.builders import (
    at,
    make_feed_row,
    assign_arrival_ids,
    page,
    make_api_record,
    make_lake_row,
    values,
    write_data_dir,
)

START = "2024-01-01T10:00"
EXAMPLES = {}

_keys = map(str, count())


def register_example(
    query: str, expected: list[tuple], lake=(), shown: str = "true", **tables
) -> None:
    """Register a test case. `expected` lists the result rows matching the SQL predicate `shown`, sorted nulls first."""
    EXAMPLES[query] = (
        {"request_lake": assign_arrival_ids(lake), **tables},
        shown,
        expected,
    )


def make_request_with_duration(
    minutes: int | None, created: str = START, **fields
) -> dict:
    """Build a request with a unique key that closes after `minutes`, or stays open if `minutes` is None."""
    closed = (
        None
        if minutes is None
        else (at(created) + timedelta(minutes=minutes)).isoformat()
    )
    return make_lake_row(next(_keys), created, closed, **fields)


def make_open_requests(created: str = START, times: int = 1, **fields) -> list[dict]:
    return [make_request_with_duration(None, created, **fields) for _ in range(times)]


def each(minutes: list[int | None], **fields) -> list[dict]:
    return [make_request_with_duration(duration, **fields) for duration in minutes]


def make_requests_in_cell(row: int, column: int, times: int) -> list[dict]:
    return make_open_requests(
        times=times, latitude=f"{row / 200:.3f}", longitude=f"{column / 200:.3f}"
    )


def january(day: int) -> date:
    return date(2024, 1, day)


register_example(
    "agency_scorecard",
    lake=[
        *each([1440, 1441, None], agency="A"),
        *each([0, 2881]),
        *each([43_200], agency="B"),
        *each([-1], agency="C"),
    ],
    expected=[
        (None, january(1), 2, 2, 1, 2, 2, 1440.5, 2592.9, 2852.19, 1),
        ("A", january(1), 3, 2, 1, 2, 2, 1440.5, 1440.9, 1440.99, 1),
        ("B", january(1), 1, 1, 0, 0, 1, 43_200, 43_200, 43_200, 3),
        ("C", january(1), 1, 0, 0, 0, 0, None, None, None, None),
    ],
)

register_example(
    "backlog_aging",
    lake=[
        make_lake_row("7 days", "2024-01-25T23:59"),
        make_lake_row("8 days", "2024-01-24", "2024-02-01T00:00:01"),
        make_lake_row("31 days", "2024-01-01", "n/a"),
        make_lake_row("closed on the stroke", "2024-01-02", "2024-02-01T00:00:00"),
        make_lake_row("created on the stroke", "2024-02-01"),
        make_lake_row("closed too early", "2024-01-10", "2024-01-09T00:00:00"),
    ],
    expected=[(date(2024, 2, 1), None, 3, 1, 1, 1, 0, 8, 31)],
)

register_example(
    "board_response_index",
    lake=[
        *each([10, 30], community_board="A", complaint_type=None),
        make_request_with_duration(30, community_board="B", complaint_type=None),
        make_request_with_duration(50, community_board="26 BRONX", complaint_type=None),
        make_request_with_duration(0, community_board="C", complaint_type="Rats"),
        make_request_with_duration(5, community_board="D"),
        make_request_with_duration(1),
    ],
    expected=[
        ("A", 2, 40 / 60, 0.3125, 0),
        ("B", 1, 1, 0.5, 0),
        ("C", 1, None, 0.5, 0),
        ("D", 1, 5 / 3, 0.75, 1),
    ],
)

register_example(
    "board_top_complaints",
    lake=[
        *(
            make_request_with_duration(
                None, community_board="A", complaint_type=complaint_type
            )
            for complaint_type in [*"fedcbaf", None]
        ),
        make_request_with_duration(None, community_board="B", complaint_type="a"),
        make_request_with_duration(
            None, community_board="0 Unspecified", complaint_type="a"
        ),
    ],
    expected=[
        ("A", 1, "f", 2, 2 / 7, 8 / 7),
        ("A", 2, "a", 1, 1 / 7, 4 / 7),
        ("A", 3, "b", 1, 1 / 7, 8 / 7),
        ("A", 4, "c", 1, 1 / 7, 8 / 7),
        ("A", 5, "d", 1, 1 / 7, 8 / 7),
        ("B", 1, "a", 1, 1, 4),
    ],
)

register_example(
    "borough_mix_adjusted",
    lake=[
        *each([10, 20, 60], borough="X"),
        make_request_with_duration(100, borough="X", complaint_type=None),
        *each([40, None], borough="Y"),
        make_request_with_duration(999, borough="Unspecified"),
    ],
    expected=[("X", 4, 47.5, 44, 36, 1), ("Y", 1, 40, 40, 40, 0.8)],
)

register_example(
    "borough_rank_test",
    lake=[
        *each([1, 2], borough="X"),
        *each([2, 3], borough="Y"),
        *(
            make_request_with_duration(5, borough=borough, complaint_type=None)
            for borough in "YX"
        ),
    ],
    expected=[(None, 2, 2, None, None, "X"), ("Noise", 4, 2, 1.5, 0.5, "Y")],
)

register_example(
    "chronic_addresses",
    lake=[
        *make_open_requests(times=3, incident_address="2 OAK", complaint_type=None),
        *make_open_requests(
            "2024-01-01T23:59", incident_address=" 1  elm ", complaint_type="Rats"
        ),
        *make_open_requests("2024-01-02", incident_address="1 ELM"),
        *make_open_requests(
            "2024-01-04", incident_address="1 Elm", complaint_type=None
        ),
        *make_open_requests(incident_address="  "),
    ],
    expected=[
        (None, 1, "1 ELM", 3, 0.5, 3, 2, "Noise"),
        (None, 2, "2 OAK", 3, 0.5, 1, 1, None),
    ],
)

register_example(
    "closure_survival",
    lake=[
        *each([59, -1]),
        make_request_with_duration(60, "2024-12-29T08:00"),
        make_request_with_duration(91, "2024-12-29T07:30"),
        make_request_with_duration(120, "2024-12-29T06:00"),
        make_request_with_duration(0, "2024-12-29T09:00:01"),
    ],
    expected=[(None, 0, 4, 1, 0.75), (None, 1, 3, 1, 0.5), (None, 2, 1, 1, 0)],
)

register_example(
    "daily_backlog",
    lake=[
        make_lake_row("a", "2024-01-01", "2024-01-02T23:59:59", agency="A"),
        make_lake_row("b", "2024-01-03", "2024-01-09T00:00:00", agency="A"),
        make_request_with_duration(-1, "2024-01-05", agency="B"),
        make_request_with_duration(0, "2024-01-02"),
    ],
    expected=[
        (None, None, january(1), 0, 0, 0),
        (None, None, january(2), 1, 1, 0),
        (None, None, january(3), 0, 0, 0),
        ("A", None, january(1), 1, 0, 1),
        ("A", None, january(2), 0, 1, 0),
        ("A", None, january(3), 1, 0, 1),
    ],
)

register_example(
    "daily_volume_spikes",
    lake=[
        *(
            make_request_with_duration(None, f"2024-01-{day:02}")
            for day in (1, 8, 15, 22)
        ),
        *make_open_requests("2024-02-26", times=6),
        *make_open_requests("2024-02-26", times=4, agency="A"),
    ],
    shown="calendar_day >= '2024-02-25'",
    expected=[
        (None, date(2024, 2, 25), 0, None, False),
        (None, date(2024, 2, 26), 6, 0.5, True),
        ("A", date(2024, 2, 25), 0, None, False),
        ("A", date(2024, 2, 26), 4, 0, False),
    ],
)

register_example(
    "geo_rollup",
    lake=[
        *each([10, 20], borough="X", community_board="1"),
        make_request_with_duration(60, borough="X"),
        make_request_with_duration(100, unique_key=None),
    ],
    expected=[
        (2024, "board", None, None, 0, 100, 100, 100),
        (2024, "board", "X", None, 1, 60, 60, 60),
        (2024, "board", "X", "1", 2, 30, 15, 15),
        (2024, "borough", None, None, 0, 100, 100, 100),
        (2024, "borough", "X", None, 3, 90, 30, 20),
        (2024, "city", None, None, 3, 190, 47.5, 40),
    ],
)

# With 68 requests in 36 cells, 18 times the mean count per cell is exactly 34.
register_example(
    "grid_hotspots",
    lake=[
        *make_open_requests(times=33, latitude="0.005", longitude="-0.001"),
        make_request_with_duration(7, latitude="0.0049", longitude="0"),
        *(
            make_request_with_duration(None, latitude=str(degrees), longitude="0")
            for degrees in range(10, 44)
        ),
    ],
    shown="cell_row <= 2000",
    expected=[
        (0, 0, 1, 7, 34, True),
        (1, -1, 33, None, 34, True),
        (2000, 0, 1, None, 1, False),
    ],
)

register_example(
    "hotspot_regions",
    lake=[
        *(
            request
            for cell in [(0, 1), (1, 0), (5, 5)]
            for request in make_requests_in_cell(*cell, times=3)
        ),
        *make_requests_in_cell(6, 6, times=2),
        *(
            request
            for row in (20, 21, 22)
            for request in make_requests_in_cell(row, 0, times=1)
        ),
    ],
    expected=[
        (None, 0, 1, 3, 0, 1, 2, 6),
        (None, 1, 0, 3, 0, 1, 2, 6),
        (None, 5, 5, 3, 5, 5, 1, 3),
    ],
)

REPORTS = [
    make_lake_row("a", "2024-01-01T10:00", latitude="40", longitude="0"),
    make_lake_row("b", "2024-01-01T11:00", latitude="40.0009", longitude="0"),
    make_lake_row("c", "2024-01-01T11:00", latitude="40.0018", longitude="0"),
    make_lake_row("late", "2024-01-01T12:00:01", latitude="40.0018", longitude="0"),
    make_lake_row(
        "other",
        "2024-01-01T10:00",
        latitude="40",
        longitude="0",
        complaint_type="noise",
    ),
    make_lake_row("remote", "2024-01-01T10:00", latitude="39.99909", longitude="0"),
]
register_example(
    "nearby_duplicates",
    lake=REPORTS,
    expected=[("b", "Noise", "a", 3600, 99.9), ("c", "Noise", "b", 0, 99.9)],
)
register_example(
    "incident_clusters",
    lake=REPORTS,
    expected=[
        *((key, "a", 3, at(START), at("2024-01-01T11:00")) for key in "abc"),
        ("late", "late", 1, at("2024-01-01T12:00:01"), at("2024-01-01T12:00:01")),
        *((key, key, 1, at(START), at(START)) for key in ("other", "remote")),
    ],
)

register_example(
    "misrouted_requests",
    lake=[*each([30, 50], agency="B"), *each([10, 20], agency="A"), *each([1, 2, 3])],
    expected=[("Noise", "B", 2, 40, 0.5, "A", 15)],
)

register_example(
    "monthly_growth",
    lake=[
        make_request_with_duration(None, created, complaint_type=None)
        for created in [
            "2023-01-31",
            "2023-01-01",
            "2023-12-31T23:59:59",
            *["2024-01-01"] * 3,
        ]
    ],
    shown="period >= '2023-11-01'",
    expected=[
        (None, date(2023, 11, 1), 0, None, None, None),
        (None, date(2023, 12, 1), 1, None, None, 3),
        (None, date(2024, 1, 1), 3, 3, 1.5, 4),
    ],
)

register_example(
    "queue_depth_at_creation",
    lake=[
        make_lake_row("a", START, "2024-01-02T10:00:00"),
        make_lake_row("b", START),
        make_lake_row("c", "2024-01-02T10:00"),
        make_lake_row("d", "2024-01-02T10:00:01"),
        make_lake_row("e", "2024-01-02T11:00", borough="X"),
    ],
    expected=[
        ("a", None, None, 0, 0, 1440),
        ("b", None, None, 0, 0, None),
        ("c", None, None, 1, 2, None),
        ("d", None, None, 2, 1, None),
        ("e", None, "X", 0, 0, None),
    ],
)

register_example(
    "repeat_after_closure",
    lake=[
        make_request_with_duration(minutes, created, incident_address="1 ELM")
        for minutes, created in [
            (60, START),
            (None, "2024-01-01T11:00"),
            (60, "2024-01-31T11:00"),
            (None, "2024-03-01T12:00:01"),
        ]
    ],
    expected=[("Noise", 2, 1, 0.5, 43_200)],
)

# In units of ln 2, the four values of ln(1 + minutes) are 0, 1, 2 and 3.
register_example(
    "response_time_drivers",
    lake=[
        make_request_with_duration(0, agency="A"),
        make_request_with_duration(1),
        make_request_with_duration(3, agency="A", complaint_type=None),
        make_request_with_duration(7, complaint_type=None),
    ],
    shown="factor IN ('agency', 'complaint_type', 'hour')",
    expected=[("agency", 2, 0.2, 1), ("complaint_type", 2, 0.8, 0), ("hour", 1, 0, 0)],
)

register_example(
    "seasonal_decomposition",
    lake=[
        request
        for year in (2022, 2023)
        for month in range(1, 13)
        for request in make_open_requests(
            f"{year}-{month:02}-01", times=13 if month == 1 else 1
        )
    ],
    shown="period IN (DATE '2022-06-01', DATE '2022-07-01', DATE '2023-01-01')",
    expected=[
        (None, date(2022, 6, 1), 1, None, 0.5, 2, None),
        (None, date(2022, 7, 1), 1, 2, 0.5, 2, 1),
        (None, date(2023, 1, 1), 13, 2, 6.5, 2, 1),
    ],
)

# The input spans Friday through Monday.
register_example(
    "weekend_night_lift",
    lake=[
        *(
            make_request_with_duration(None, f"2024-01-0{day_and_time}")
            for day_and_time in ("5T21:00", "6T04:59:59", "6T05:00", "7T23:00")
        ),
        make_request_with_duration(None, "2024-01-06T21:00", complaint_type=None),
        make_request_with_duration(None, "2024-01-08T20:59:59", complaint_type="Rats"),
    ],
    expected=[(None, 1, 0, 0.5, 0, None, 1 / 3), ("Noise", 2, 1, 1, 0.5, 2, 2 / 3)],
)

register_example(
    "feed_change_capture",
    lake=[
        make_lake_row("same", START, status="Open"),
        make_lake_row("moved", "2024-01-31T23:59", status="Open"),
        make_request_with_duration(None),
    ],
    request_feed=[
        *[make_feed_row(1, "same", "2024-01-01T10:00:00.000", status="Open")] * 2,
        make_feed_row(2, "new", "2025-01-01T00:00:00"),
        make_feed_row(3, "moved", "2024-02-01T00:00:00", status="Closed", agency="A"),
        make_feed_row(4, "moved", "n/a"),
    ],
    expected=[
        ("moved", "update", "created_date,agency,status", "Open", "Closed", True),
        ("new", "insert", None, None, None, False),
        ("same", "unchanged", None, "Open", "Open", False),
    ],
)

# All feed rows were fetched on 2025-01-01.
register_example(
    "late_arrival_profile",
    lake=[make_lake_row("known", START)],
    request_feed=[
        make_feed_row(1, "known", "2024-12-31T23:59:59"),
        *[make_feed_row(2, "a", "2025-01-02T00:00:00")] * 2,
        make_feed_row(3, "a", "2024-12-30T00:00:00"),
        make_feed_row(4, "b", "n/a"),
        make_feed_row(5, "b", "2025-01-01T05:00:00"),
        make_feed_row(6, None, "2025-01-01T05:00:00"),
    ],
    expected=[
        ("new", -1, 1, 0.5),
        ("new", 0, 1, 1),
        ("update", 1, 1, 0.5),
        ("update", 2, 1, 1),
    ],
)

# The checkpoint is 2024-12-28, and the load window's lower bound (midnight) is exclusive.
register_example(
    "missed_closures",
    lake=[
        make_lake_row("a", "2024-12-20"),
        make_lake_row("b", "2024-12-28"),
        make_lake_row("caught", "2024-12-28T00:00:01"),
        make_lake_row("known", "2024-12-01", "2024-12-02T00:00:00"),
    ],
    request_feed=[
        make_feed_row(1, "a", "2024-12-20T00:00:00", "2024-12-20T00:10:00"),
        make_feed_row(2, "b", "2024-12-28T00:00:00", "2024-12-28T00:30:00"),
        make_feed_row(3, "caught", "2024-12-28T00:00:01", "2024-12-29T00:00:00"),
        make_feed_row(4, "known", "2024-12-01T00:00:00", "2024-12-02T00:00:00"),
    ],
    expected=[(None, 2, 20, 9)],
)

MONDAY = at("2025-01-06")
TUESDAY = at("2025-01-07")
register_example(
    "request_status_history",
    request_feed=[
        make_feed_row(1, "a", None, status="Open", fetched_at=TUESDAY),
        *[make_feed_row(2, "a", None, fetched_at=TUESDAY)] * 2,
        make_feed_row(3, "a", None, status="Open", fetched_at=MONDAY),
        make_feed_row(4, "a", None, status="Open", fetched_at=TUESDAY),
        make_feed_row(5, None, None),
    ],
    expected=[
        ("a", 1, "Open", None, MONDAY, TUESDAY, False, 2),
        ("a", 2, None, None, TUESDAY, TUESDAY, False, 1),
        ("a", 3, "Open", None, TUESDAY, None, True, 1),
    ],
)

register_example(
    "status_transitions",
    request_feed=[
        make_feed_row(
            index,
            "a",
            None,
            status=status,
            agency=agency,
            fetched_at=at(f"2025-01-06T10:{minute_and_second}"),
        )
        for index, (minute_and_second, status, agency) in enumerate(
            [
                ("00:59", "Open", None),
                ("05:00", "Open", "B"),
                ("07:00", None, None),
                ("10:00", "Closed", "A"),
                ("20:00", "Open", None),
                ("50:00", "Closed", "A"),
            ]
        )
    ],
    expected=[(None, "Closed", "Open", 1, 1, 10), ("A", "Open", "Closed", 2, 1, 20)],
)

register_example(
    "column_profile",
    lake=[
        make_lake_row("a", START, borough=value)
        for value in ("b", "B", "  ", "", None, "😀é")
    ],
    shown="column_name IN ('agency', 'borough', 'unique_key')",
    expected=[
        (2024, "agency", 6, 6, 0, 0, None, None, 0),
        (2024, "borough", 6, 1, 2, 5, 2, "", 1),
        (2024, "unique_key", 6, 0, 0, 1, 1, "a", 6),
    ],
)

register_example(
    "page_schema_drift",
    api_pages=[
        page(
            1,
            [
                make_api_record("a", Status=0, status=None),
                make_api_record("b", status="Open"),
            ],
        ),
        page(2, [make_api_record("c")]),
        page(3, []),
        page(4, [make_api_record("d", agency="A")], http_status=503),
    ],
    shown="lower(field_name) IN ('agency', 'status')",
    expected=[
        (date(2025, 1, 1), "Status", False, 3, 1, 1),
        (date(2025, 1, 1), "agency", True, 3, 0, 2),
        (date(2025, 1, 1), "status", True, 3, 1, 1),
    ],
)

register_example(
    "ingest_gap_audit",
    lake=[
        make_lake_row("a", START),
        make_lake_row("a", START),
        make_lake_row(None, START),
        make_lake_row("b", "2024-01-03"),
    ],
    ingest_log=[
        {
            "batch_start": at(f"2024-01-0{start}"),
            "batch_end": at(f"2024-01-0{end}"),
            "status": status,
        }
        for start, end, status in [
            *[("1T09", "2T09", "success")] * 2,
            ("2", "4", "empty"),
            ("3T01", "3T09", "failed"),
        ]
    ],
    expected=[
        (january(1), 3, 1, 2, 0, 0, False),
        (january(2), 0, 0, 0, 1, 0, True),
        (january(3), 1, 1, 0, 1, 0, True),
    ],
)

register_example(
    "complaint_label_variants",
    lake=[
        make_request_with_duration(None, complaint_type=complaint_type)
        for complaint_type in ("loud party ", "Loud  party", "é", None)
    ],
    expected=[
        ("Loud  party", "LOUD PARTY", "Loud  party", 1, 2, 2),
        ("loud party ", "LOUD PARTY", "Loud  party", 1, 2, 2),
        ("é", "é", "é", 1, 1, 1),
    ],
)

register_example(
    "board_fill_from_zip",
    lake=[
        *(
            make_request_with_duration(
                None, incident_zip="10001", borough=board[-1], community_board=board
            )
            for board in ("2X", "1X")
        ),
        *make_open_requests(
            times=2, incident_zip="10001", borough="Y", community_board="3Y"
        ),
        *make_open_requests(incident_zip="00000", community_board="1X"),
        make_lake_row("a", START, incident_zip="10001", borough="X"),
        make_lake_row(
            "b",
            START,
            incident_zip="10001",
            borough="Unspecified",
            community_board="0 Unspecified",
        ),
        make_lake_row("c", START, incident_zip="00000"),
    ],
    expected=[
        ("a", "10001", "1X", 1, 0.5),
        ("b", "10001", "3Y", 2, 0.5),
        ("c", "00000", None, 0, None),
    ],
)

register_example(
    "field_contradictions",
    lake=[
        make_lake_row("a", START, "n/a", status="Closed"),
        *(
            make_request_with_duration(5, status=status)
            for status in ("Open", "Canceled", None)
        ),
        *(
            make_request_with_duration(
                None, borough=borough, community_board="01 BRONX"
            )
            for borough in (" bronx", "QUEENS", "Unspecified")
        ),
    ],
    expected=[(None, 7, 1, 1, 1)],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield result futures by query name. Run examples concurrently because one small query leaves most cores idle."""
    root = tmp_path_factory.mktemp("examples")

    def run_example(query: str) -> list[tuple]:
        tables, predicate, _ = EXAMPLES[query]
        result_df = QUERIES[query](spark, write_data_dir(root / query, **tables))
        return values(result_df.where(predicate), *result_df.columns)

    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(run_example, query) for query in EXAMPLES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_hand_calculated_result(results, query):
    expected = [
        tuple(
            pytest.approx(value) if type(value) in (int, float) else value
            for value in row
        )
        for row in EXAMPLES[query][2]
    ]
    assert results[query].result() == expected
