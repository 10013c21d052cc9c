import logging
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from civiclake.quality import queries, rules
from civiclake.quality.checks import check_build
from civiclake.quality.freshness import evaluate_freshness
from civiclake.quality.quarantine import ACCEPTED_TABLE, QUARANTINE_TABLE, quarantine
from tests.builders import (
    at,
    make_feed_row,
    make_feed_df,
    make_lake_df,
    make_requests_df,
    make_lake_row,
    values,
)


def failures(report) -> dict:
    failed_results = (result for result in report.results if result.failures)
    return {
        (result.layer, result.name): (result.failures, result.status)
        for result in failed_results
    }


def test_warnings_do_not_fail_the_build(spark):
    rows = [
        make_lake_row(
            "a",
            "2024-01-02",
            "2024-01-01T00:00:00",
            borough="Unspecified",
            status="In Progress",
        )
    ] * 2
    report = check_build(make_lake_df(spark, *rows), make_requests_df(spark, *rows))
    assert report.passed
    assert failures(report) == {
        ("raw", "key_unique"): (1, "warn"),
        ("staging", "borough_accepted"): (1, "warn"),
        ("staging", "status_accepted"): (1, "warn"),
        ("staging", "closed_after_created"): (1, "warn"),
    }


def test_every_error_level_check_can_fail(spark):
    rows = [make_lake_row(None, "2024-01-01")] * 2 + [
        make_lake_row("a", None),
        make_lake_row("b", "2024-01-01", "2024-01-02T00:00:00"),
    ]
    # Corrupt the data deliberately: correct staging never duplicates a key or flags a negative response time as valid.
    requests_df = make_requests_df(spark, *rows)
    corrupt_df = requests_df.union(
        requests_df.where("unique_key = 'b'").withColumn("response_time", lit(-5))
    )
    report = check_build(make_lake_df(spark, *rows), corrupt_df)
    assert not report.passed
    assert failures(report) == {
        ("raw", "key_not_null"): (2, "error"),
        ("raw", "created_not_null"): (1, "error"),
        ("staging", "key_not_null"): (1, "error"),
        ("staging", "key_unique"): (1, "error"),
        ("staging", "created_not_null"): (1, "error"),
        ("enriched", "validity_flag"): (1, "error"),
    }


def test_detects_corrupt_derived_columns(spark):
    # Corrupt the data deliberately, since correct enrichment passes both checks.
    corrupt_df = make_requests_df(
        spark, make_lake_row("a", "2024-01-06", "2024-01-07T00:00:00")
    ).withColumns({"day_of_week": lit("Sat"), "response_time": lit(-5)})
    observed_df = rules.count_observed_values(corrupt_df, rules.DERIVED_DOMAINS)
    assert values(observed_df, "observed_value", "is_accepted") == [
        ("Night", True),
        ("Sat", False),
    ]
    assert values(
        rules.validity_breakdown(corrupt_df), "response_sign", "is_failure"
    ) == [("negative", True)]


@pytest.mark.parametrize(
    ("check", "level"),
    [
        (queries.check_not_null, logging.ERROR),
        (queries.check_accepted_values, logging.WARNING),
        (queries.check_validity_flag, logging.INFO),
    ],
)
def test_check_log_level_matches_status(spark, awkward_dir, caplog, check, level):
    with caplog.at_level(logging.INFO, "civiclake"):
        check(spark, awkward_dir)
    assert [
        record.levelno
        for record in caplog.records
        if record.name.startswith("civiclake")
    ] == [level]


def test_freshness_thresholds_are_inclusive(spark):
    latest_created = at("2024-03-09T12:00")
    ages = [
        timedelta(hours=hours, microseconds=microseconds)
        for hours in (30, 48)
        for microseconds in (0, 1)
    ]
    as_of_times = [
        latest_created - timedelta(seconds=1),
        *(latest_created + age for age in ages),
    ]
    results = values(
        evaluate_freshness(
            make_lake_df(spark, make_lake_row("a", latest_created)), as_of_times
        ),
        "as_of",
        "status",
    )
    assert [status for _, status in results] == [
        "error",
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_each_delivery_is_either_accepted_or_quarantined(spark, warehouse):
    valid_row = make_feed_row(
        1,
        "a",
        "2024-01-02T00:00:00",
        "2024-01-01T00:00:00",
        latitude="40.5",
        status="Odd",
    )
    invalid_row = make_feed_row(2, None, "2024-01-02T00:00:00", latitude=" 40.5")
    violations_df = quarantine(
        make_feed_df(spark, valid_row, valid_row, invalid_row, invalid_row), warehouse
    )
    assert values(violations_df, "column_name", "problem") == [
        ("latitude", "unreadable"),
        ("unique_key", "missing"),
    ]
    accepted_df = warehouse.table(ACCEPTED_TABLE)
    assert values(accepted_df, "delivery_id", "created_date", "latitude") == [
        (1, at("2024-01-02"), 40.5)
    ]
    assert values(warehouse.table(QUARANTINE_TABLE), "delivery_id", "latitude") == [
        (2, " 40.5")
    ]
