"""Compaction job: drop superseded rows, including cross-partition duplicates left by monthly upserts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from civiclake.functions.clock import month_start
from civiclake.plans.staging import VERSION_ORDER
from civiclake.sources.lake import Lake
from civiclake.sources.monthly import MONTH_COLUMNS
from civiclake.storage import materialize


def compact_lake(lake: Lake) -> DataFrame:
    """Rewrite month partitions to drop superseded rows. Staging output is unchanged, and null-key rows are kept.

    Returns per-month counts of rows kept and rows superseded within the same month or by a later month. The full-lake
    scans read only three narrow columns; complete rows are read only for the affected partitions.
    """
    version = struct(*VERSION_ORDER)
    latest_version = col("current")
    duplicate_keys = materialize(
        lake.read()
        .dropna(subset="unique_key")
        .groupBy("unique_key")
        .agg(F.max(version).alias("current"), count("*").alias("versions"))
        .where(col("versions") > 1)
    )
    is_latest = latest_version.isNull() | (version == latest_version)
    in_same_month = month_start("created_date") == month_start("current.created_date")
    report = materialize(
        lake.read()
        .join(duplicate_keys, "unique_key", "left")
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("rows_before"),
            count_if(is_latest).alias("rows_after"),
            count_if(~is_latest & in_same_month).alias("dropped_same_month"),
            count_if(~is_latest & ~in_same_month).alias("dropped_other_month"),
        )
    )
    retained_counts = {
        date(row.created_year, row.created_month, 1): row.rows_after
        for row in report.where(col("rows_after") < col("rows_before")).collect()
    }
    if retained_counts:
        lake.write(
            lake.read(retained_counts)
            .join(duplicate_keys, "unique_key", "left")
            .where(is_latest)
        )
        lake.write_empty(
            [month for month, row_count in retained_counts.items() if row_count == 0]
        )
    return report
