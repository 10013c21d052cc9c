"""Tests that restart each streaming job from its checkpoint between late, duplicated or replayed batches."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, spark_partition_id

from civiclake.definitions import load_sql_definitions
from civiclake.plans.staging import read_requests, cast_columns
from civiclake.storage import run_concurrently
from civiclake.streaming.closures import ClosureMatcher, find_new_matches
from civiclake.streaming.episodes import PARTITION_SPAN, AddressEpisodes
from civiclake.streaming.ingest import PageIngest
from civiclake.streaming.monitors import (
    QualityMonitor,
    SlidingVolume,
    SlowClosureAlerts,
)
from civiclake.streaming.monthly_mart import MonthlyMart
from civiclake.streaming.open_requests import OpenRequests
from civiclake.streaming.sinks import PartitionedTable, SnapshotTable
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    get_data_file_mtimes,
    make_feed_row,
    make_feed_df,
    assign_arrival_ids,
    page,
    make_api_record,
    make_requests_df,
    make_lake_row,
    values,
    write_data_dir,
    write_parquet,
)
from tests.comparing import assert_same_table, run_sql
from tests.scans import measure_action_input_rows, measure_scan_rows

JANUARY = "2025-01-10T10:00:00"
FEBRUARY = "2025-02-10T10:00:00"


class StreamingJobHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def job(self, job_class):
        return job_class(self.spark, str(self.folder / "job"))

    def run(self, job_class, *rows, crash=False):
        """Land `rows` and process them with a new job instance. With `crash`, a first attempt fails after writing output."""
        input_dir = self.folder / "inbox"
        if rows:
            self.files += 1
            write_parquet(
                input_dir / f"{self.files}.parquet", rows, job_class.input_schema
            )
        if crash:

            class CrashingJob(job_class):
                def apply(self, batch_df, batch_id):
                    super().apply(batch_df, batch_id)
                    raise RuntimeError("lost before the commit")

            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                self.job(CrashingJob).catch_up(str(input_dir))
        job = self.job(job_class)
        job.catch_up(str(input_dir))
        return job.result()


@pytest.fixture
def stream(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def test_old_snapshots_are_deleted(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), spark.range(0).schema)
    for batch_id in range(8, 13):
        snapshots.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert values(snapshots.last(), "id") == [12]
    assert values(snapshots.last(before=12), "id") == [11]
    assert len(get_data_file_mtimes(tmp_path)) == 3


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), spark.range(0).schema)
    table.write(0, spark.range(1), lit(7), [7])
    write_parquet(
        tmp_path / "shelf=7" / "side=1" / "part-0.parquet", [{"id": 1}], table.schema
    )
    assert values(table.read(), "id") == [0]


def test_partitions_stay_compacted_and_can_be_emptied(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), spark.range(0).schema)
    for batch_id in range(5):
        df = table.read([0], before=batch_id).union(spark.range(batch_id, batch_id + 1))
        table.write(batch_id, df, lit(0), [0])
    assert (values(table.read(), "id"), len(get_data_file_mtimes(tmp_path))) == (
        [0, 1, 2, 3, 4],
        2,
    )
    table.write(5, spark.range(0), lit(0), [0])
    assert table.read().isEmpty() and table.read(before=5).count() == 5


@pytest.mark.parametrize(
    "job_class", [ClosureMatcher, AddressEpisodes, MonthlyMart, OpenRequests]
)
def test_rows_scanned_per_batch_do_not_grow_with_history(
    stream, monkeypatch, job_class
):
    def make_rows(*years):
        if job_class is AddressEpisodes:
            return [
                make_lake_row(f"{year}{n}", f"{year}-06-01", incident_address="1 ELM")
                for year in years
                for n in (1, 2)
            ]
        timestamps = {year: f"{year}-06-01T00:00:00" for year in years}
        return [
            make_feed_row(year, str(year), timestamp, fetched_at=at(timestamp))
            for year, timestamp in timestamps.items()
        ]

    original_read = PartitionedTable.read
    original_apply = job_class.apply
    rows_scanned = []

    def measured_read(*args, **kwargs):
        rows_scanned[-1] += sum(measure_scan_rows(original_read(*args, **kwargs)))
        return original_read(*args, **kwargs)

    def measured_apply(*args):
        rows_scanned.append(0)
        with monkeypatch.context() as patcher:
            patcher.setattr(PartitionedTable, "read", measured_read)
            original_apply(*args)

    monkeypatch.setattr(job_class, "apply", measured_apply)
    # The second and last batches each redeliver two years, but the last pair spans ten times as much history.
    for years in ([2001, 2002], [2001, 2002], [2000, *range(2003, 2021)], [2000, 2020]):
        stream.run(job_class, *make_rows(*years))
    assert rows_scanned[3] == rows_scanned[1]


def test_closure_matching_splits_skewed_key_across_tasks(spark):
    rows = [
        make_feed_row(
            delivery_id, "busy", JANUARY, FEBRUARY if delivery_id >= 40 else None
        )
        for delivery_id in range(80)
    ]
    deliveries_df = cast_columns(make_feed_df(spark, *rows)).select(
        "delivery_id", "unique_key", "fetched_at", "closed_date"
    )
    matches_df = find_new_matches(
        deliveries_df.withColumn("is_new", col("delivery_id") % 2 == 0),
        pairs_per_task=50,
    )
    partition_counts = values(matches_df.groupBy(spark_partition_id()).count(), "count")
    assert (
        sum(partition_counts) == 40 * 40 - 20 * 20
        and max(partition_counts) < sum(partition_counts) / 2
    )


def test_mart_stream_avoids_python_udfs_and_uses_rocksdb_state_store(
    spark, tmp_path, capsys
):
    write_parquet(
        tmp_path / "inbox" / "rows.parquet",
        [make_feed_row(1, "a", JANUARY)],
        MonthlyMart.input_schema,
    )
    feed_df = spark.readStream.schema(MonthlyMart.input_schema).parquet(
        str(tmp_path / "inbox")
    )
    query = MonthlyMart(spark, str(tmp_path / "job")).start(feed_df, availableNow=True)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not any(
        keyword in plan for keyword in ("Pandas", "Python", "Arrow")
    )
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_compaction_preserves_open_requests(spark, stream, monkeypatch):
    monkeypatch.setattr(OpenRequests, "batches_per_compaction", 2)
    stream.job(OpenRequests).seed(
        make_requests_df(
            spark,
            make_lake_row("old", "2024-06-01"),
            make_lake_row("stays", "2024-06-01"),
        )
    )
    stream.run(
        OpenRequests,
        make_feed_row(1, "old", JANUARY, FEBRUARY),
        make_feed_row(2, "new", JANUARY),
    )
    open_df = stream.run(
        OpenRequests, make_feed_row(3, "new", JANUARY, FEBRUARY), crash=True
    )
    assert values(open_df, "unique_key") == ["stays"]
    assert stream.job(OpenRequests).versions.read().count() == 1
    assert values(
        stream.run(OpenRequests, make_feed_row(4, "old", JANUARY)), "unique_key"
    ) == ["old", "stays"]


def test_page_upsert_is_idempotent_and_prefers_highest_page_id(stream, tmp_path):
    newer_page = page(
        9,
        [make_api_record("a", status="Pending"), make_api_record("a", status="Closed")],
    )
    stream.run(PageIngest, newer_page)
    lake_df = stream.run(
        PageIngest,
        page(3, [make_api_record("a", status="Open"), make_api_record("a", FEBRUARY)]),
        crash=True,
    )
    assert values(lake_df, "created_month", "status") == [(1, "Closed"), (2, None)]

    mtimes_before = get_data_file_mtimes(tmp_path / "job")
    stream.run(PageIngest)
    assert get_data_file_mtimes(tmp_path / "job") == mtimes_before


def test_superseded_version_is_retracted_from_mart(stream):
    january_row = make_feed_row(5, "1001", JANUARY, "2025-01-10T10:30:00")
    february_row = make_feed_row(
        6, "1002", FEBRUARY, "2025-02-10T10:10:00", complaint_type=None
    )
    mart_df = stream.run(MonthlyMart, january_row, february_row)
    assert values(mart_df, "period", "total_response_time") == [
        (date(2025, 1, 1), 30),
        (date(2025, 2, 1), 10),
    ]

    redated_row = make_feed_row(1, "1001", FEBRUARY, complaint_type=None)
    stale_row = make_feed_row(2, "1002", FEBRUARY)
    mart_df = stream.run(MonthlyMart, january_row, redated_row, stale_row, crash=True)
    assert values(mart_df, *mart_df.columns) == [
        (date(2025, 2, 1), None, 2, 1, 10, 10.0)
    ]


def test_open_requests_track_closures_and_reopenings(spark, stream):
    history_df = make_requests_df(
        spark,
        make_lake_row("old", "2024-06-01"),
        make_lake_row("done", "2024-07-01", "2024-07-02T00:00:00"),
    )
    stream.job(OpenRequests).seed(history_df)
    close_event = make_feed_row(5, "new", JANUARY, FEBRUARY)
    assert stream.run(
        OpenRequests,
        close_event,
        make_feed_row(6, "old", "2024-06-01T00:00:00", JANUARY),
    ).isEmpty()

    reopen_event = make_feed_row(7, "new", JANUARY)
    late_event = make_feed_row(1, "old", "2024-06-01T00:00:00")
    open_df = stream.run(
        OpenRequests, close_event, reopen_event, late_event, crash=True
    )
    assert values(open_df, "unique_key", "deliveries") == [("new", 2)]


def test_late_report_merges_two_episodes(stream):
    def make_report(key, hour):
        return make_lake_row(
            key,
            at("2024-03-09T20:00") + timedelta(hours=hour),
            incident_address="1 ELM ROW",
        )

    episodes_df = stream.run(
        AddressEpisodes,
        make_report("a", 0),
        make_report("b", 1),
        make_report("a", 13),
        make_report("c", 19),
    )
    assert values(episodes_df, "requests") == [2, 2]
    episodes_df = stream.run(
        AddressEpisodes,
        make_report("d", 7),
        make_report("c", 19),
        make_report("e", 25.001),
        crash=True,
    )
    assert values(episodes_df, "first_created", "last_created", "requests") == [
        (at("2024-03-09T20:00"), at("2024-03-10T15:00"), 4)
    ]


def test_isolated_reports_have_bounded_scans_and_merge_with_late_reports(spark, stream):
    isolated_rows = [
        make_lake_row(str(n), JANUARY, incident_address=f"{n} ELM ROW")
        for n in range(1_000)
    ]
    scan_count = measure_action_input_rows(
        spark, lambda: stream.run(AddressEpisodes, *isolated_rows).collect()
    ) // len(isolated_rows)
    assert 0 < scan_count <= 4
    episodes_df = stream.run(
        AddressEpisodes,
        make_lake_row("late", "2025-01-10T04:00:00", incident_address="7 ELM ROW"),
    )
    assert values(episodes_df, "incident_address", "requests") == [("7 ELM ROW", 2)]


def test_episodes_spanning_partitions_match_sql_with_nulls_and_duplicates(
    stream, tmp_path
):
    partition_boundary = datetime.min + 26_400 * PARTITION_SPAN
    partition_hours = PARTITION_SPAN // timedelta(hours=1)

    def make_reports(address, *hours, **fields):
        return [
            make_lake_row(
                str(hour),
                partition_boundary + timedelta(hours=hour),
                incident_address=address,
                **fields,
            )
            for hour in hours
        ]

    batches = [
        [
            *make_reports("LONG", *range(-6, partition_hours + 25, 6)),
            *make_reports(
                "BYSTANDER",
                -50,
                -49,
                -1,
                1,
                99,
                partition_hours - 1,
                partition_hours + 1,
            ),
            *make_reports("LONE", -6, 6),
            *make_reports("ONE KEY", -2, -2, 3, unique_key="same"),
        ],
        [
            *make_reports(None, 1, 2),
            *make_reports("LONE", 0, unique_key=None),
            *make_reports("LONE", 0, 1, complaint_type=None),
        ],
        make_reports("LONG", partition_hours + 30),
        [
            *make_reports("LONE", 0, 0),
            *make_reports("ONE KEY", 9),
            *make_reports("BYSTANDER", 99, unique_key="same instant"),
        ],
        [*make_reports("LONG", 300, 301), *make_reports("LONG", 302, unique_key="-6")],
    ]
    cumulative_rows = []
    for batch in batches:
        cumulative_rows += batch
        data_dir = write_data_dir(
            tmp_path / str(len(cumulative_rows)),
            request_lake=assign_arrival_ids(cumulative_rows),
        )
        expected = run_sql(data_dir, load_sql_definitions()["stream_address_episodes"])
        assert_same_table(stream.run(AddressEpisodes, *batch), expected)


def test_matches_close_event_that_arrives_before_open_event(stream):
    open_fetched_at = at("2025-03-05")
    week = timedelta(days=7)
    close_in_window = make_feed_row(
        2, "a", JANUARY, FEBRUARY, fetched_at=open_fetched_at + week
    )
    close_after_window = make_feed_row(
        3,
        "a",
        JANUARY,
        FEBRUARY,
        fetched_at=open_fetched_at + week + timedelta(microseconds=1),
    )
    assert stream.run(ClosureMatcher, close_in_window, close_after_window).isEmpty()

    open_events = make_feed_row(
        1, "a", JANUARY, fetched_at=open_fetched_at
    ), make_feed_row(4, "a", JANUARY, fetched_at=open_fetched_at)
    matches_df = stream.run(ClosureMatcher, close_in_window, *open_events, crash=True)
    pairs = values(matches_df, "open_delivery_id", "close_delivery_id", "wait_seconds")
    assert pairs == [(1, 2, 604_800), (4, None, None)]


def test_report_is_counted_once_in_each_of_four_sliding_windows(stream):
    stream.run(SlidingVolume, make_feed_row(1, "a", "2024-03-10T06:00:00"))
    counts_df = stream.run(
        SlidingVolume, make_feed_row(2, "a", "2024-03-10T06:00:00.000"), crash=True
    )
    window_starts = [
        at("2024-03-09T12:00") + timedelta(hours=6 * step) for step in range(4)
    ]
    assert values(counts_df, "window_start", "reports") == [
        (start, 1) for start in window_starts
    ]


def test_late_invalid_row_updates_daily_quality_status(stream):
    assert values(
        stream.run(QualityMonitor, make_feed_row(1, "a", JANUARY)), "verdict"
    ) == ["pass"]
    daily_quality_df = stream.run(
        QualityMonitor, make_feed_row(2, None, JANUARY), crash=True
    )
    assert values(daily_quality_df, "n_rows", "verdict") == [(2, "error")]


def test_slow_closure_alerts_are_deduplicated(spark, stream):
    history_rows = [
        make_lake_row(str(n), "2024-01-01", f"2024-01-01T00:{n:02}:00")
        for n in range(1, 21)
    ]
    stream.job(SlowClosureAlerts).seed(make_requests_df(spark, *history_rows))
    above_threshold, at_threshold = (
        make_feed_row(n, str(n), JANUARY, f"2025-01-10T10:{n}:00") for n in (19, 18)
    )
    stream.run(SlowClosureAlerts, above_threshold, at_threshold)
    alerts_df = stream.run(SlowClosureAlerts, {**above_threshold, "delivery_id": 99})
    assert values(alerts_df, "unique_key", "response_time", "threshold_minutes") == [
        ("19", 19, 18)
    ]


def test_results_are_independent_of_batch_boundaries_order_and_duplicates(
    spark, awkward_dir, tmp_path
):
    jobs = {
        "stream_ingest": (PageIngest, "api_pages"),
        "stream_address_episodes": (AddressEpisodes, "request_lake"),
        "stream_monthly_mart": (MonthlyMart, "request_feed"),
        "stream_sliding_volume": (SlidingVolume, "request_feed"),
        "stream_closure_match": (ClosureMatcher, "request_feed"),
        "stream_open_requests": (OpenRequests, "request_feed"),
        "stream_slow_closure_alerts": (SlowClosureAlerts, "request_feed"),
    }
    tables = generate_edge_case_tables()

    def assert_job_matches_sql(name):
        job_class, table_name = jobs[name]
        rows = tables[table_name] + tables[table_name][::3]
        random.Random(name).shuffle(rows)
        for file_index in range(4):
            write_parquet(
                tmp_path / name / "inbox" / f"{file_index}.parquet",
                rows[file_index::4],
                job_class.input_schema,
            )
        job = job_class(spark, str(tmp_path / name / "job"))
        if hasattr(job, "seed"):
            job.seed(read_requests(spark, awkward_dir))
        job.catch_up(
            str(tmp_path / name / "inbox"), state_partitions=3, files_per_batch=1
        )
        result_df = job.result()
        assert_same_table(
            result_df,
            run_sql(awkward_dir, load_sql_definitions()[name]).select(
                result_df.columns
            ),
        )

    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    run_concurrently(spark, assert_job_matches_sql, jobs)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions
