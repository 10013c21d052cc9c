from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from civiclake.definitions import load_sql_definitions
from civiclake.jobs.compaction import compact_lake
from civiclake.plans.staging import stage_requests
from civiclake.sources.lake import (
    find_affected_keys,
    read_with_merged_schema,
    classify_upsert_actions,
)
from civiclake.sources.monthly import needs_rebalance
from civiclake.sources.queries import partition_upsert
from tests.builders import (
    ARCHIVE_SCHEMA,
    get_data_file_mtimes,
    make_feed_row,
    assign_arrival_ids,
    make_lake_df,
    make_lake_row,
    values,
    write_data_dir,
    write_parquet,
)
from tests.comparing import assert_same_table, run_sql


def list_month_partitions(lake) -> set[str]:
    return {str(Path(name).parent) for name in get_data_file_mtimes(lake.root)}


def test_rows_are_written_to_zero_padded_month_partitions(spark, lake):
    lake.upsert(
        make_lake_df(
            spark,
            make_lake_row("a", "2024-02-01T00:00:00"),
            make_lake_row("b", "0987-11-30T23:59:59"),
        )
    )
    assert list_month_partitions(lake) == {
        "created_year=2024/created_month=02",
        "created_year=0987/created_month=11",
    }
    assert values(
        lake.read([date(987, 11, 1)]), "unique_key", "created_year", "created_month"
    ) == [("b", 987, 11)]


def test_empty_batch_writes_nothing(spark, lake):
    assert lake.upsert(make_lake_df(spark)) == set()
    assert not Path(lake.root).exists()
    assert lake.read().isEmpty()


def test_upsert_keeps_latest_arrival_and_leaves_other_partitions_unchanged(spark, lake):
    january = [
        make_lake_row("twice", "2024-01-05"),
        make_lake_row("twice", "2024-01-05"),
        make_lake_row("moved", "2024-01-09"),
    ]
    february = [
        make_lake_row("a", "2024-02-20", status="Open"),
        make_lake_row(None, "2024-02-02"),
        make_lake_row(None, "2024-02-01"),
    ]
    lake.write(make_lake_df(spark, *january, *february))
    january_mtimes = get_data_file_mtimes(
        f"{lake.root}/created_year=2024/created_month=01"
    )

    batch_df = make_lake_df(
        spark,
        make_lake_row("a", "2024-02-10", status="Closed"),
        make_lake_row("moved", "2024-03-01"),
    )
    assert lake.upsert(batch_df) == {date(2024, 2, 1), date(2024, 3, 1)}
    assert values(lake.read(), "created_month", "unique_key", "status") == [
        (1, "moved", None),
        (1, "twice", None),
        (1, "twice", None),
        (2, None, None),
        (2, "a", "Closed"),
        (3, "moved", None),
    ]
    assert (
        get_data_file_mtimes(f"{lake.root}/created_year=2024/created_month=01")
        == january_mtimes
    )

    after_first_upsert = lake.read().toArrow()
    lake.upsert(batch_df)
    assert_same_table(lake.read(), after_first_upsert)


def test_out_of_order_batch_does_not_overwrite_later_arrival(spark, lake):
    lake.upsert(
        make_lake_df(
            spark, make_lake_row("a", "2024-01-01", status="Closed", arrival_id=9)
        ),
        out_of_order=True,
    )
    lake.upsert(
        make_lake_df(
            spark, make_lake_row("a", "2024-01-01", status="Open", arrival_id=3)
        ),
        out_of_order=True,
    )
    assert values(lake.read(), "status") == ["Closed"]


def test_multi_partition_upserts_respect_arrival_ids_and_avoid_small_files(spark, lake):
    days = ["2024-01-01", "2024-02-01", "2024-03-01"]
    for key, arrival_id in [("a", 5), ("b", 6), ("a", 2), ("b", 7)]:
        lake.upsert(
            make_lake_df(
                spark, *(make_lake_row(key, day, arrival_id=arrival_id) for day in days)
            ),
            out_of_order=True,
        )
    assert (
        values(lake.read(), "unique_key", "arrival_id")
        == [("a", 5)] * 3 + [("b", 7)] * 3
    )
    assert len(get_data_file_mtimes(lake.root)) == 3


def test_upsert_repopulates_empty_partitions(spark, lake):
    months = [date(2024, month, 1) for month in (1, 2, 3)]
    lake.write_empty(months)
    lake.upsert(
        make_lake_df(
            spark, *(make_lake_row("a", month.isoformat()) for month in months * 2)
        )
    )
    assert values(lake.read(), "created_month", "arrival_id") == [
        (1, 3),
        (2, 4),
        (3, 5),
    ]


def test_upsert_actions_include_only_batch_keys(spark):
    existing_df = make_lake_df(
        spark,
        *(make_lake_row(key, "2024-01-05") for key in ("once", "twice", "twice", None)),
    )
    batch_df = make_lake_df(
        spark, *(make_lake_row(key, "2024-01-09") for key in ("new", "new", None))
    )
    for keys in (None, find_affected_keys(existing_df, batch_df)):
        actions_df = classify_upsert_actions(existing_df, batch_df, keys=keys)
        assert values(actions_df, "unique_key", "action") == [
            (None, "updated"),
            ("new", "inserted"),
        ]


@pytest.mark.parametrize("n_months", [0, 1, 4])
def test_upsert_report_handles_null_empty_and_duplicate_keys(spark, tmp_path, n_months):
    days = [
        f"{month}-01T00:00:00"
        for month in ("0987-11", "2024-01", "2024-02", "2024-03", "2024-04")
    ]
    rows = [
        make_lake_row(key, day)
        for day in days
        if day != days[3]
        for key in ("a", "b", "twice", "twice", "", None, None)
    ]
    incoming = [
        (key, day)
        for day in (*days[:n_months], None, "")
        for key in ("a", "new", "new", "", None)
    ]
    feed = [
        make_feed_row(index, *row, status=str(index))
        for index, row in enumerate(incoming)
    ]
    data_dir = write_data_dir(
        tmp_path, request_lake=assign_arrival_ids(rows), request_feed=feed + feed[::2]
    )
    assert_same_table(
        partition_upsert(spark, data_dir),
        run_sql(data_dir, load_sql_definitions()["partition_upsert"]),
    )


def test_rebalance_is_needed_only_when_tasks_span_many_months(spark):
    def make_dates_df(month_offset_expr: str):
        return spark.range(0, 96, numPartitions=4).selectExpr(
            f"add_months(DATE'2023-01-01', {month_offset_expr}) AS created_date"
        )

    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert needs_rebalance(make_dates_df("id % 24"))
    assert not needs_rebalance(make_dates_df("id DIV 4"))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


def test_failed_write_leaves_existing_data_unchanged(spark, lake):
    lake.write(
        make_lake_df(
            spark,
            make_lake_row("1", "2024-01-01"),
            make_lake_row("not a number", "2024-02-01"),
        )
    )
    mtimes_before = get_data_file_mtimes(lake.root)
    failing_df = lake.read().withColumn("arrival_id", col("unique_key").cast("long"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        lake.write(failing_df, rebalance=False)
    assert mtimes_before.items() <= get_data_file_mtimes(lake.root).items()
    assert values(lake.read(), "arrival_id", "unique_key") == [
        (0, "1"),
        (1, "not a number"),
    ]


def test_in_place_partition_overwrite_survives_task_retries(spark, lake):
    lake.write(
        make_lake_df(
            spark, *(make_lake_row(str(n), f"2024-0{1 + n % 2}-01") for n in range(50))
        )
    )
    before = lake.read().toArrow()

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = lake.read()
    lake.write(df.mapInArrow(fail_on_first_attempt, df.schema), rebalance=False)
    assert_same_table(lake.read(), before)


def test_compaction_drops_only_superseded_rows(spark, lake):
    null_key_rows = [
        make_lake_row(None, "2024-02-01"),
        make_lake_row(None, "2024-02-01"),
    ]
    versions = [
        make_lake_row("a", "2024-03-09"),
        make_lake_row("a", "2024-03-01"),
        make_lake_row("a", "2024-01-01"),
    ]
    lake.write(make_lake_df(spark, *null_key_rows, *versions))
    staged = stage_requests(lake.read()).toArrow()
    february_mtimes = get_data_file_mtimes(
        f"{lake.root}/created_year=2024/created_month=02"
    )

    report = values(
        compact_lake(lake),
        "created_month",
        "rows_after",
        "dropped_same_month",
        "dropped_other_month",
    )
    assert report == [(1, 0, 0, 1), (2, 2, 0, 0), (3, 1, 1, 0)]
    assert values(lake.read(), "arrival_id") == [0, 1, 2]
    assert (
        get_data_file_mtimes(f"{lake.root}/created_year=2024/created_month=02")
        == february_mtimes
    )
    assert_same_table(stage_requests(lake.read()), staged)

    compacted_mtimes = get_data_file_mtimes(lake.root)
    compact_lake(lake)
    assert get_data_file_mtimes(lake.root) == compacted_mtimes


def test_merged_schema_includes_extra_columns_from_older_files(spark, lake):
    lake.write(make_lake_df(spark, make_lake_row("new", "2024-01-01", agency="AAA")))
    old_file = Path(lake.root, "created_year=2021", "created_month=05", "old.parquet")
    write_parquet(
        old_file,
        [make_lake_row("old", "2021-05-01", intake_desk="North")],
        ARCHIVE_SCHEMA,
    )
    rows = values(
        read_with_merged_schema(spark, [lake.root]),
        "created_year",
        "unique_key",
        "agency",
        "intake_desk",
    )
    assert rows == [(2021, "old", None, "North"), (2024, "new", "AAA", None)]
