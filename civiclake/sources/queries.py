"""Raw ingestion queries over the tables in a data directory. Lakes are written to the shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.clock import calendar_date, month_start
from civiclake.operators.joins import join_null_safe, split_by_keys
from civiclake.sources import pages, records
from civiclake.sources.lake import (
    UPSERT_KEYS,
    find_affected_keys,
    deduplicate_by_arrival,
    read_with_merged_schema,
    classify_upsert_actions,
)
from civiclake.sources.monthly import (
    MONTH_COLUMNS,
    checkpoint_with_small_splits,
    collect_months,
    with_month_columns,
)
from civiclake.sources.tables import (
    read_feed,
    read_lake,
    read_watermark,
    read_pages,
    table_path,
)
from civiclake.workspace import RUN_DATE, create_partitioned_lake

_UPSERT_DETAILS = ("created_date", "closed_date", "complaint_type", "borough", "status")


def json_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from landed pages that fall within their page's time window."""
    return pages.extract_window_records(read_pages(spark, data_dir))


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and record statistics of each paginated fetch."""
    return pages.fetch_outcomes(read_pages(spark, data_dir))


def window_filter(
    spark: SparkSession, data_dir: str, until: date = RUN_DATE
) -> DataFrame:
    """Return the deliveries that an incremental load from the watermark would fetch, in the lake schema."""
    since = read_watermark(spark, data_dir)
    fetched = records.feed_source(read_feed(spark, data_dir))(since, until)
    return records.to_lake_rows(fetched).where(records.created_within(since, until))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive and conform its legacy schema to the current request columns."""
    return records.conform(spark.read.parquet(table_path(data_dir, "request_archive")))


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake and its archive as one table, aligning columns by name."""
    paths = [
        table_path(data_dir, table) for table in ("request_lake", "request_archive")
    ]
    return read_with_merged_schema(spark, paths, extra_columns=["intake_desk"])


def keep_last_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake to the latest arrival per month and key, as if a load had rewritten every partition."""
    return with_month_columns(deduplicate_by_arrival(read_lake(spark, data_dir)))


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake table partitioned by month and read it back."""
    return create_partitioned_lake(spark, data_dir).records()


def partition_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into the lake and return the affected month partitions with each key's upsert action."""
    lake = create_partitioned_lake(spark, data_dir)
    batch = records.feed_to_lake_rows(read_feed(spark, data_dir))
    months = collect_months(batch)
    existing = read_lake(spark, data_dir).where(
        month_start("created_date").isin([calendar_date(month) for month in months])
    )
    keys = checkpoint_with_small_splits(find_affected_keys(existing, batch))
    upserted = lake.read(lake.upsert(batch, months=months, keys=keys))
    actions = classify_upsert_actions(existing, batch, keys=keys)
    matched, unmatched = split_by_keys(upserted, UPSERT_KEYS, of=actions)
    return (
        join_null_safe(matched, actions, UPSERT_KEYS, "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .fillna("kept", ["action"])
        .select(*MONTH_COLUMNS, "unique_key", "action", *_UPSERT_DETAILS)
    )
