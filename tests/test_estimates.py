"""Check that approximate queries stay within their error bounds relative to exact results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import length

from civiclake.analysis import queries, sketches
from tests.comparing import select


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir):
    """Return the dataset path: `sf0.1` is large enough to trigger sketch compaction, and `awkward` covers edge cases."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def collect_by_key(rows, *key_columns) -> dict:
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def pair_with_exact(estimates, exact_rows, *key_columns) -> list:
    """Pair estimated and exact rows by key, asserting that both sides have the same keys."""
    estimates, exact_rows = collect_by_key(
        estimates.collect(), *key_columns
    ), collect_by_key(exact_rows, *key_columns)
    assert estimates.keys() == exact_rows.keys()
    return [(estimates[key], exact_rows[key]) for key in exact_rows]


def is_between_ranks(value, sorted_values, lower_rank, upper_rank) -> bool:
    ranks = math.floor(lower_rank), math.ceil(upper_rank) + 1
    start_value, end_value = (
        sorted_values[min(max(rank, 1), len(sorted_values)) - 1] for rank in ranks
    )
    return min(start_value, end_value) <= value <= max(start_value, end_value)


def is_near_percentile(value, sorted_values, quantile, rank_error) -> bool:
    return is_between_ranks(
        value,
        sorted_values,
        (quantile - rank_error) * len(sorted_values),
        (quantile + rank_error) * len(sorted_values),
    )


def test_response_quantiles(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT community_board, complaint_type, list(minutes ORDER BY minutes) AS minutes
           FROM requests WHERE minutes IS NOT NULL GROUP BY ALL""",
    )
    estimates_df = queries.approx_response_quantiles(spark, data_dir)
    for row, expected in pair_with_exact(
        estimates_df, exact_rows, "community_board", "complaint_type"
    ):
        assert (
            row.valid_requests == len(expected["minutes"])
            and row.p50 <= row.p90 <= row.p99
        )
        assert all(
            is_near_percentile(row[f"p{p}"], expected["minutes"], p / 100, 0.005)
            for p in (50, 90, 99)
        )


def test_quantile_rollup_from_monthly_sketches(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT borough, grain, period, list(minutes ORDER BY minutes) AS minutes
           FROM (
               SELECT borough, minutes, unnest(['month', 'year', 'all']) AS grain,
                      unnest([period, date_trunc('year', period)::DATE, NULL]) AS period
               FROM requests WHERE minutes IS NOT NULL
           ) GROUP BY ALL""",
    )
    for row, expected in pair_with_exact(
        queries.approx_quantile_rollup(spark, data_dir),
        exact_rows,
        "borough",
        "grain",
        "period",
    ):
        assert row.valid_requests == len(expected["minutes"])
        assert all(
            is_near_percentile(row[f"p{p}"], expected["minutes"], p / 100, 0.02)
            for p in (50, 90)
        )


def test_sketch_size_is_bounded(spark):
    requests_df = spark.range(1_000_000).selectExpr(
        "id AS response_time",
        "true AS is_response_time_valid",
        "'BRONX' AS borough",
        "DATE '2024-01-01' AS created_date",
    )
    assert (
        sketches.build_monthly_sketches(requests_df).select(length("sketch")).first()[0]
        < 25_000
    )


def test_distinct_addresses(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT DISTINCT borough, period, count(*) OVER month AS requests,
                  count(DISTINCT incident_address) OVER month AS month_addresses,
                  count(DISTINCT incident_address) OVER year AS year_addresses
           FROM requests WHERE incident_address IS NOT NULL
           WINDOW month AS (PARTITION BY borough, period),
                  year AS (PARTITION BY borough ORDER BY period RANGE INTERVAL 11 MONTH PRECEDING)""",
    )
    for row, expected in pair_with_exact(
        queries.approx_distinct_addresses(spark, data_dir),
        exact_rows,
        "borough",
        "period",
    ):
        assert row.requests == expected["requests"]
        for column in ("month_addresses", "year_addresses"):
            assert row[column] == pytest.approx(expected[column], rel=0.05, abs=2)


def test_frequent_addresses(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT created_year, incident_address, count(*) AS size,
                  sum(size) OVER (PARTITION BY created_year)::BIGINT AS total
           FROM (SELECT year(created_date) AS created_year, * FROM request_lake WHERE incident_address IS NOT NULL)
           GROUP BY created_year, incident_address""",
    )
    key_columns = "created_year", "incident_address"
    estimates, exact_rows = collect_by_key(
        queries.approx_frequent_addresses(spark, data_dir).collect(), *key_columns
    ), collect_by_key(exact_rows, *key_columns)
    assert {
        key
        for key, expected in exact_rows.items()
        if expected["size"] >= 0.002 * expected["total"]
    } <= estimates.keys()
    for key, row in estimates.items():
        exact_count = exact_rows[key]["size"]
        year_total = exact_rows[key]["total"]
        assert row.year_rows == year_total and exact_count >= 0.001 * year_total >= abs(
            row.estimated_rows - exact_count
        )


def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 1002 = 1 THEN 'seldom' ELSE string(id) END"
    raw_df = spark.range(600_000, numPartitions=6).selectExpr(
        f"{address_expr} AS incident_address", "DATE '2024-01-01' AS created_date"
    )
    (row,) = sketches.estimate_frequent_addresses(raw_df).collect()
    assert (row.incident_address, row.year_rows) == ("often", 600_000)
    assert row.estimated_rows == pytest.approx(1_200, abs=600)


def test_median_intervals(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT community_board, list(minutes ORDER BY minutes) AS minutes
           FROM requests WHERE minutes IS NOT NULL AND is_residential GROUP BY ALL""",
    )
    for row, expected in pair_with_exact(
        queries.board_median_intervals(spark, data_dir), exact_rows, "community_board"
    ):
        minutes = expected["minutes"]
        sample_size = len(expected["minutes"])
        assert (row.valid_requests, row.median_response_time) == (
            sample_size,
            np.median(minutes),
        )
        if sample_size < 30:
            assert row.lower_bound is None and row.upper_bound is None
        else:
            ranks = sample_size / 2 - 1.4 * math.sqrt(
                sample_size
            ), sample_size / 2 - 0.6 * math.sqrt(sample_size)
            assert is_between_ranks(row.lower_bound, minutes, *ranks)
            assert is_between_ranks(row.upper_bound, minutes[::-1], *ranks)
