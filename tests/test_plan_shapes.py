"""Tests for physical plan properties that determine cost at scale but are not visible in results on small data."""

import re
from datetime import date
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from civiclake.catalog import QUERIES
from civiclake.definitions import load_sql_definitions
from civiclake.jobs.ingest import fetch_range, preview_extract
from civiclake.schema import FEED_SCHEMA, LAKE_SCHEMA
from civiclake.sources.records import feed_source
from tests.builders import (
    make_feed_row,
    assign_arrival_ids,
    make_lake_df,
    make_lake_row,
    values,
    write_data_dir,
    write_parquet,
)
from tests.comparing import assert_same_table, run_sql
from tests.scans import (
    measure_shuffle_bytes,
    measure_action_shuffle_bytes,
    measure_action_input_rows,
    measure_scan_rows,
)


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def parse_read_columns(plan_text: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", "".join(re.findall(r"ReadSchema: struct<(.*)>", plan_text))
        )
    )


def test_staging_reduces_skewed_keys_before_its_only_shuffle(plan):
    operators = parse_operators(plan("enriched"))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_mart_prunes_unused_columns(plan):
    expected_columns = {
        "arrival_id",
        "unique_key",
        "created_date",
        "closed_date",
        "borough",
    }
    assert parse_read_columns(plan("mart_geo_borough_overall")) == expected_columns


def test_volume_report_does_not_read_closed_date(plan):
    assert parse_read_columns(plan("report_monthly_volume")) == {
        "arrival_id",
        "unique_key",
        "created_date",
    }


def test_medians_avoid_object_hash_aggregate(plan):
    assert "ObjectHashAggregate" not in parse_operators(
        plan("mart_geo_borough_summary")
    )


def test_date_range_pushdown_skips_feed_row_groups(spark, tmp_path):
    for month in range(1, 7):
        write_parquet(
            tmp_path / f"{month}.parquet",
            [make_feed_row(month, "a", f"2025-0{month}-10T10:00:00")],
            FEED_SCHEMA,
        )
    fetched_df = fetch_range(
        feed_source(spark.read.parquet(str(tmp_path))),
        date(2025, 3, 1),
        date(2025, 4, 1),
    )
    assert measure_scan_rows(fetched_df) == [1]


def test_limited_lake_read_scans_only_earliest_month_partitions(spark, lake):
    lake.write(
        make_lake_df(
            spark,
            *(
                make_lake_row(key, f"2024-{month:02}-10")
                for month in range(1, 13)
                for key in "abc"
            ),
        )
    )
    extract_df = preview_extract(
        lake.fetch, date(2024, 3, 1), date(2025, 1, 1), max_records=4
    )
    assert measure_scan_rows(extract_df) == [6]
    assert values(extract_df, "position", "unique_key") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "a"),
    ]


def test_limited_unpartitioned_read_scans_full_rows_only_from_required_files(
    spark, tmp_path
):
    for month in range(1, 13):
        rows = [make_lake_row("a", f"2024-{month:02}-10", arrival_id=month)]
        write_parquet(tmp_path / f"{month}.parquet", rows, LAKE_SCHEMA)
    lake_df = spark.read.parquet(str(tmp_path))
    assert measure_scan_rows(
        preview_extract(
            lambda *_: lake_df, date(2024, 3, 1), date(2025, 1, 1), max_records=2
        )
    ) == [2]


def test_multi_month_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    created_dates = [f"2024-0{month}-10T10:00:00" for month in range(1, 5)]
    # Use random status values to make the rows wide and incompressible.
    keys = [*map(str, range(1_500)), "twice", "twice", None, None]
    lake_rows = [
        make_lake_row(key, created_date, status=rng.randbytes(3_000).hex())
        for created_date in created_dates[:3]
        for key in keys
    ]
    feed_rows = [
        make_feed_row(delivery_id, *row)
        for delivery_id, row in enumerate(
            zip(["7", None, "new", "7"], created_dates, strict=True)
        )
    ]
    data_dir = write_data_dir(
        tmp_path, request_lake=assign_arrival_ids(lake_rows), request_feed=feed_rows
    )
    original_write = DataFrameWriter.parquet
    write_shuffle_bytes = []

    def measured_write(writer, *args, **kwargs):
        write_shuffle_bytes.append(measure_shuffle_bytes(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measured_write)
    result_df = QUERIES["partition_upsert"](spark, data_dir)
    assert len(write_shuffle_bytes) == 2
    assert (
        0
        < sum(write_shuffle_bytes) + measure_shuffle_bytes(result_df)
        < (tmp_path / "request_lake.parquet").stat().st_size / 20
    )
    assert_same_table(
        result_df, run_sql(data_dir, load_sql_definitions()["partition_upsert"])
    )

    monkeypatch.undo()
    total_shuffle_bytes = measure_action_shuffle_bytes(
        spark, lambda: QUERIES["partition_upsert"](spark, data_dir).collect()
    )
    assert (
        0
        < total_shuffle_bytes
        < (tmp_path / "request_lake.parquet").stat().st_size / 20
    )


def test_upsert_and_report_share_one_key_scan(spark, tmp_path):
    created_dates = [f"2024-0{month}-10T10:00:00" for month in range(1, 4)]
    lake_rows = [
        make_lake_row(str(key), created_date)
        for created_date in created_dates
        for key in range(200)
    ]
    feed_rows = [
        make_feed_row(key, str(key), created_dates[key % 3]) for key in range(50)
    ]
    data_dir = write_data_dir(
        tmp_path, request_lake=assign_arrival_ids(lake_rows), request_feed=feed_rows
    )
    rows_read = measure_action_input_rows(
        spark, lambda: QUERIES["partition_upsert"](spark, data_dir).collect()
    )
    # Partitioning, rewriting and reporting each scan the lake twice. The feed is scanned for its months, keys and rows.
    assert 0 < rows_read <= 7 * len(lake_rows) + 3 * len(feed_rows)


def test_build_quality_checks_run_in_two_scans(spark, sample_dir, monkeypatch):
    df_class, collected_dfs = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: collected_dfs.append(df) or original_collect(df)
    )
    QUERIES["quality_report"](spark, sample_dir)
    monkeypatch.undo()
    assert [len(measure_scan_rows(df)) for df in collected_dfs] == [2]


def test_page_bodies_are_parsed_once_and_never_shuffled(plan):
    plan_text = plan("json_window_scan")
    assert plan_text.count("from_json(") == 1
    assert "Exchange" not in parse_operators(plan_text)


def test_nearby_duplicates_are_detected_without_a_join(plan):
    operators = parse_operators(plan("nearby_duplicates"))
    assert operators.count("Exchange") == 2
    assert not any("Join" in operator for operator in operators)
