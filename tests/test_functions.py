from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from civiclake.functions import clock, parsing, places
from civiclake.schema import TEXT, make_schema
from civiclake.storage import create_small_dataframe
from tests.awkward import MALFORMED_NUMBERS, MALFORMED_TIMESTAMPS
from tests.builders import at


def apply(spark, expression, texts):
    return [
        row[0]
        for row in create_small_dataframe(spark, zip(texts), make_schema(text=TEXT))
        .select(expression)
        .collect()
    ]


def test_try_parse_timestamp_accepts_only_exact_format(spark):
    valid_timestamps = [
        "2024-03-10T02:30:00",
        "2024-02-29T23:59:59.999999",
        "0001-01-01T00:00:00.5",
    ]
    parsed = apply(
        spark,
        parsing.try_parse_timestamp("text"),
        [*valid_timestamps, None, *MALFORMED_TIMESTAMPS],
    )
    assert parsed == [
        *map(at, valid_timestamps),
        *[None] * (1 + len(MALFORMED_TIMESTAMPS)),
    ]


def test_try_parse_number_accepts_only_plain_decimals(spark):
    parsed = apply(
        spark, parsing.try_parse_number("text"), ["-73.5", "007", *MALFORMED_NUMBERS]
    )
    assert parsed == [-73.5, 7.0, *[None] * len(MALFORMED_NUMBERS)]


def test_normalize_text_changes_only_spaces_and_ascii_letters(spark):
    texts = ["  loud   Music ", "straße  é", "\ta\tb", None]
    assert apply(spark, parsing.normalize_text("text"), texts) == [
        "LOUD MUSIC",
        "STRAßE é",
        "\tA\tB",
        None,
    ]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Pacific/Apia", "Asia/Kathmandu"]
)
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    cases = [
        ("2024-03-10T02:30:00", "2024-03-10T04:00:00", 90),
        ("2024-11-03T00:30:00", "2024-11-03T02:30:00", 120),
        ("2011-12-29T12:00:00", "2011-12-31T12:00:00", 2_880),
        ("2024-01-01T10:00:59", "2024-01-01T10:01:00", 1),
        ("2024-01-01T10:00:30", "2024-01-01T10:00:10", 0),
        ("1900-01-01T00:00:00", "1899-12-31T23:59:59.5", -1),
    ]
    minutes = (
        clock.minutes_between(clock.wall_clock(at(start)), clock.wall_clock(at(end)))
        for start, end, _ in cases
    )
    assert list(session.range(1).select(*minutes).first()) == [
        expected for _, _, expected in cases
    ]


def test_day_part_classifies_every_hour(spark):
    day_parts = apply(
        spark,
        clock.day_part(parsing.try_parse_timestamp("text")),
        [f"2024-03-10T{hour:02}:59:59" for hour in range(24)],
    )
    assert (
        day_parts
        == ["Night"] * 5
        + ["Morning"] * 7
        + ["Afternoon"] * 5
        + ["Evening"] * 4
        + ["Night"] * 3
    )


def test_month_start_before_returns_previous_month_at_boundary(spark):
    month_boundary = clock.wall_clock(datetime(2024, 2, 1))
    months = (
        spark.range(1)
        .select(
            clock.month_start_before(month_boundary), clock.month_start(month_boundary)
        )
        .first()
    )
    assert tuple(months) == (date(2024, 1, 1), date(2024, 2, 1))


def test_grid_cell_index_uses_exact_decimal_value(spark):
    nines, zeros = "9" * 60, "0" * 60
    expected_cells = {
        "40.705": 8141,
        f"40.704{nines}": 8140,
        f"40.705{zeros}": 8141,
        "-40.705": -8141,
        f"-40.705{zeros}1": -8142,
        f"{zeros}90": 18000,
        f"90.{zeros}1": None,
        nines: None,
        "4e1": None,
    }
    assert apply(
        spark, places.grid_cell_index("text", limit=90), expected_cells
    ) == list(expected_cells.values())


def test_boards_are_residential_unless_denylisted_or_null(spark):
    expected_flags = {
        "01 BRONX": True,
        "26 BRONX": False,
        "26 QUEENS": True,
        "0 Unspecified": False,
        "unspecified": True,
    }
    flags = apply(
        spark, places.is_residential_board(col("text")), [*expected_flags, None]
    )
    assert flags == [*expected_flags.values(), False]
