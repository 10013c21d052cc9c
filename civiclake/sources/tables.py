"""Readers for the input tables in a data directory, each a Parquet file or directory named `<table>.parquet`.

Explicit schemas avoid reading file footers for schema inference.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import schema


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored versions of every request. `arrival_id` gives the write order."""
    return spark.read.schema(schema.LAKE_SCHEMA).parquet(
        table_path(data_dir, "request_lake")
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the versions delivered since the last load, as strings. Rows sharing a `delivery_id` are duplicates."""
    return spark.read.schema(schema.FEED_SCHEMA).parquet(
        table_path(data_dir, "request_feed")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses from the paginated API, one row per attempt."""
    return spark.read.schema(schema.PAGE_SCHEMA).parquet(
        table_path(data_dir, "api_pages")
    )


def read_legacy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly files of legacy single-node lakes, one row per file with its binary content."""
    return spark.read.schema(schema.FILE_SCHEMA).parquet(
        table_path(data_dir, "lake_files")
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingest log, one row per window attempted by previous loads."""
    return (
        spark.read.schema(schema.LOG_SCHEMA)
        .parquet(table_path(data_dir, "ingest_log"))
        .drop("mark")
    )


def read_watermark(spark: SparkSession, data_dir: str) -> date:
    """Read the high-water mark saved by previous loads."""
    path = table_path(data_dir, "ingest_checkpoint")
    watermark = (
        spark.read.schema(schema.CHECKPOINT_SCHEMA)
        .parquet(path)
        .agg(F.max("last_created_date"))
        .first()[0]
    )
    if watermark is None:
        raise LookupError(f"No checkpoint is saved in {path}.")
    return watermark
