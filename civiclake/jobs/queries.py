"""Entry points that run each job end to end on the tables in a data directory.

The input is read-only: each call uses an isolated lake and warehouse in the shared directory and returns the
output that the job wrote there.
"""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, when

from civiclake.functions.clock import start_of_day, month_start, wall_clock
from civiclake.jobs import ingest as load
from civiclake.jobs.build import build_warehouse, plan_marts
from civiclake.jobs.compaction import compact_lake
from civiclake.jobs.export import export_warehouse
from civiclake.jobs.mart_refresh import refresh_monthly_mart
from civiclake.jobs.migration import migrate
from civiclake.jobs.page_load import PageLoader
from civiclake.jobs.publish import build_and_publish, build_release_overview
from civiclake.jobs.refresh import refresh
from civiclake.plans.marts import MONTHLY_MART, monthly_volume
from civiclake.plans.staging import (
    ENRICHED_NAME,
    STAGING_NAME,
    enrich_requests,
    read_requests,
    stage_requests,
)
from civiclake.sources.csv_files import read_csv, write_csv
from civiclake.sources.lake import Lake
from civiclake.sources.progress import Progress
from civiclake.sources.records import feed_to_lake_rows, feed_source
from civiclake.sources.tables import (
    read_feed,
    read_lake,
    read_log,
    read_watermark,
    read_legacy_files,
    read_pages,
)
from civiclake.storage import materialize, new_temp_path
from civiclake.workspace import (
    RUN_DATE,
    RUN_TIME,
    create_empty_lake,
    create_empty_progress,
    create_empty_warehouse,
    create_partitioned_lake,
    create_checkpointed_progress,
)

AUDIT_COLUMNS = ("batch_start", "batch_end", "records", "status", "mark")
_CALENDAR_LABELS = ("month_name", "month_number", "year")


def _run_initial_load(
    spark: SparkSession, data_dir: str, since: datetime, until: datetime
) -> tuple[Lake, Progress]:
    lake = create_empty_lake(spark)
    progress = create_empty_progress(spark)
    source = feed_source(read_feed(spark, data_dir))
    load.ingest(
        source,
        lake,
        progress,
        since=since,
        until=until,
        options=load.SINGLE_COMMIT_OPTIONS,
    )
    return lake, progress


def backfill_ingest(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2022, 6, 15),
    until: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill an empty lake from a time range of the feed and return the lake's records."""
    lake, _ = _run_initial_load(spark, data_dir, since, until)
    return lake.records()


def ingest_audit(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2021, 10, 15),
    until: datetime = RUN_TIME,
) -> DataFrame:
    """Return the audit log of an initial load: every monthly window, even if empty, with its resulting watermark."""
    _, progress = _run_initial_load(spark, data_dir, since, until)
    return progress.log().select(*AUDIT_COLUMNS).orderBy("batch_start")


def incremental_ingest(
    spark: SparkSession, data_dir: str, until: date = RUN_DATE
) -> DataFrame:
    """Run the daily load, upserting feed records since the checkpoint. Returns all records in the lake."""
    lake = create_partitioned_lake(spark, data_dir)
    source = feed_source(read_feed(spark, data_dir))
    load.ingest(
        source,
        lake,
        create_checkpointed_progress(spark, data_dir),
        until=start_of_day(until),
        options=load.SINGLE_COMMIT_OPTIONS,
    )
    return lake.records()


def paged_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed pages into an empty lake by month. Returns each fetch's outcome and stored record count."""
    loader = PageLoader(create_empty_lake(spark), new_temp_path(spark, "progress"))
    pages = read_pages(spark, data_dir)
    loader.run(pages)
    return loader.log(pages)


def migrate_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy monthly files into an empty lake. Returns its rows with their source file and row index."""
    return migrate(read_legacy_files(spark, data_dir), create_empty_lake(spark))


def capped_extract(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2023, 1, 1),
    until: date = date(2024, 12, 29),
    max_records: int = 5_000,
) -> DataFrame:
    """Preview an extract from the lake table: the oldest records in the date range, up to `max_records` in total."""
    return load.preview_extract(
        lambda *_: read_lake(spark, data_dir), since, until, max_records
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's row count and watermark for each monthly window, for recovering a lost checkpoint."""
    return load.compute_window_stats(read_lake(spark, data_dir)).orderBy("month")


def overlap_replay(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Upsert a lookback window twice. Returns monthly counts of lake rows per step and refetched/missed records."""
    lake = create_partitioned_lake(spark, data_dir)
    feed_rows = feed_to_lake_rows(read_feed(spark, data_dir))
    period = month_start("created_date").alias("period")
    in_lookback = col("created_date") > wall_clock(
        read_watermark(spark, data_dir) - timedelta(days=lookback_days)
    )

    def count_lake_rows(measure: str) -> DataFrame:
        return materialize(
            lake.read().groupBy(period, lit(measure).alias("measure")).count()
        )

    counts = [count_lake_rows("rows_before")]
    for measure in ("rows_after", "rows_after_replay"):
        lake.upsert(feed_rows.where(in_lookback))
        counts.append(count_lake_rows(measure))
    refetch_status = when(in_lookback, "refetched").otherwise("missed").alias("measure")
    counts.append(
        feed_rows.groupBy(period, refetch_status).agg(
            count_distinct("arrival_id").alias("count")
        )
    )

    measures = ["rows_before", "refetched", "missed", "rows_after", "rows_after_replay"]
    return (
        reduce(DataFrame.union, counts)
        .groupBy("period")
        .pivot("measure", measures)
        .sum("count")
        .fillna(0)
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake by removing superseded rows. Returns the kept and dropped row counts per month."""
    return compact_lake(create_partitioned_lake(spark, data_dir))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality checks on the lake and write the five marts. Returns each mart's size or skipped status."""
    return build_warehouse(
        read_lake(spark, data_dir), create_empty_warehouse(spark)
    ).summary(spark)


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart from the lake, then refresh the cells affected by the feed. Returns the updated mart."""
    warehouse = create_empty_warehouse(spark)
    warehouse.replace_table(
        MONTHLY_MART, monthly_volume(read_requests(spark, data_dir))
    )
    batch = feed_to_lake_rows(read_feed(spark, data_dir))
    return refresh_monthly_mart(warehouse, read_lake(spark, data_dir), batch).drop(
        *_CALENDAR_LABELS
    )


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the five dashboard datasets. Returns their rows, flagged as unpublished if the build failed."""
    warehouse = create_empty_warehouse(spark)
    dashboard = create_empty_warehouse(spark, "dashboard")
    build_result, datasets = build_and_publish(
        read_lake(spark, data_dir), warehouse, dashboard
    )
    return build_release_overview(datasets).withColumn(
        "published", lit(build_result.passed)
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, until: date = RUN_DATE
) -> DataFrame:
    """Run the full daily pipeline and return the rebuilt monthly mart with a `published` flag."""
    build_result = refresh(
        feed_source(read_feed(spark, data_dir)),
        create_partitioned_lake(spark, data_dir),
        create_checkpointed_progress(spark, data_dir),
        create_empty_warehouse(spark),
        create_empty_warehouse(spark, "dashboard"),
        until=start_of_day(until),
        options=load.SINGLE_COMMIT_OPTIONS,
    )
    return (
        build_result.marts[MONTHLY_MART]
        .drop(*_CALENDAR_LABELS)
        .withColumn("published", lit(build_result.passed))
    )


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export the marts, enriched requests and ingest log, skipping quality checks. Returns the manifest."""
    warehouse = create_empty_warehouse(spark)
    staged = warehouse.replace_view(
        STAGING_NAME, stage_requests(read_lake(spark, data_dir))
    )
    requests = warehouse.replace_table(ENRICHED_NAME, enrich_requests(staged))
    warehouse.replace_tables(
        {**plan_marts(requests), "ingest_log": read_log(spark, data_dir)}
    )
    return export_warehouse(
        warehouse, new_temp_path(spark, "export"), include_enriched=True
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched requests as CSV. Returns the rows as read back from the files."""
    requests = read_requests(spark, data_dir)
    export_dir = new_temp_path(spark, "export")
    write_csv(requests, export_dir)
    return read_csv(spark, export_dir, requests.schema)
