"""Parquet tables filed by month of creation, in folders `created_year=YYYY/created_month=MM`."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    lpad,
    make_date,
    spark_partition_id,
    year,
)
from pyspark.sql.types import StructType

from civiclake import storage
from civiclake.functions.clock import month_start
from civiclake.schema import INT, make_schema

MONTH_COLUMNS = ("created_year", "created_month")

# Enough shuffle partitions that months rarely collide. AQE then coalesces small partitions and splits large ones.
_SHUFFLE_BUCKETS = 1_024

# Rows take about ten times their on-disk size during a sort, so much larger input splits would spill.
_MAX_SPLIT_BYTES = 32 * 2**20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Each task writes one file per month it holds. Above this average, reducing the file count is worth a shuffle.
_MAX_MONTHS_PER_TASK = 12


def with_month_columns(rows: DataFrame) -> DataFrame:
    """Add the calendar year and month of `created_date`."""
    return rows.withColumns(
        {"created_year": year("created_date"), "created_month": F.month("created_date")}
    )


def partition_month(rows: DataFrame) -> Column:
    """Return the first day of the creation month, using partition columns if present to allow partition pruning."""
    has_partition_columns = set(MONTH_COLUMNS) <= set(rows.columns)
    return (
        make_date(*MONTH_COLUMNS, lit(1))
        if has_partition_columns
        else month_start("created_date")
    )


def collect_months(rows: DataFrame) -> set[date]:
    """Collect the first day of each creation month in `rows`. The result is small: one value per calendar month."""
    return {
        row[0] for row in rows.select(month_start("created_date")).distinct().collect()
    }


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance on the month columns, so a small month goes to one task and a large month is split across many."""
    return df.hint("rebalance", _SHUFFLE_BUCKETS, *MONTH_COLUMNS)


def needs_rebalance(rows: DataFrame) -> bool:
    """Return whether writing `rows` without rebalancing would produce many small files. Scans `created_date`."""
    task_months_df = rows.select(
        spark_partition_id().alias("task"), month_start("created_date")
    ).distinct()
    with _limit_split_size(rows.sparkSession):
        n_files, n_tasks = task_months_df.agg(
            count("*"), count_distinct("task")
        ).first()
    return n_files > _MAX_MONTHS_PER_TASK * n_tasks


def checkpoint_with_small_splits(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` with the input split size used for writes, so tasks hold no more data than in a write."""
    with _limit_split_size(rows.sparkSession):
        return storage.checkpoint_rows(rows)


@contextmanager
def _limit_split_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so each task can sort in memory. A smaller setting is left unchanged."""
    original_split_size = spark.conf.get(_SPLIT_SETTING)
    if (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_split_size
        )
        <= _MAX_SPLIT_BYTES
    ):
        yield
        return
    spark.conf.set(_SPLIT_SETTING, _MAX_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_split_size)


class MonthlyTable:
    """A table whose monthly partitions can be read and overwritten independently.

    Tasks write to a staging directory and the partitions are swapped in once all tasks succeed, so a partition can be
    rewritten from its own rows and a failed job leaves the table unchanged. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only `months` without listing other partitions. A missing table reads as empty."""
        schema = StructType(
            [*self.schema, *make_schema(created_year=INT, created_month=INT)]
        )
        requested_paths = (
            [self.root] if months is None else map(self._folder, sorted(months))
        )
        existing_paths = [
            path for path in requested_paths if storage.exists(self.spark, path)
        ]
        if not existing_paths:
            return storage.create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*existing_paths)
        )

    def write(self, rows: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite each monthly partition present in `rows`.

        Rebalancing writes a small month as one file and splits a large month across many tasks. Disable it if the rows
        are already in evenly sized partitions, each with few months.
        """
        output_df = rows.select(
            *self.schema.names,
            lpad(year("created_date").cast("string"), 4, "0").alias("created_year"),
            lpad(F.month("created_date").cast("string"), 2, "0").alias("created_month"),
        )
        if rebalance:
            output_df = rebalance_by_month(output_df)
        with _limit_split_size(self.spark):
            (
                output_df.sortWithinPartitions(*MONTH_COLUMNS, "created_date")
                .write.partitionBy(*MONTH_COLUMNS)
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.root, mode="overwrite")
            )

    def write_empty(self, months: Collection[date]) -> None:
        """Truncate the partitions for `months`, which the dynamic partition overwrite in `write` cannot do."""
        for month in sorted(months):
            storage.create_small_dataframe(self.spark, [], self.schema).write.parquet(
                self._folder(month), mode="overwrite"
            )

    def _folder(self, month: date) -> str:
        return (
            f"{self.root}/created_year={month.year:04d}/created_month={month.month:02d}"
        )
