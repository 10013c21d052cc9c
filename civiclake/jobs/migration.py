"""Migrate the monthly files of a legacy single-node lake into the typed lake and reconcile row counts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, shiftright

from civiclake.operators.ranking import with_position
from civiclake.schema import REQUEST_COLUMNS
from civiclake.sources.lake import Lake
from civiclake.sources.legacy import decode_files
from civiclake.sources.monthly import MONTH_COLUMNS
from civiclake.storage import held, materialize

logger = logging.getLogger(__name__)

# An arrival ID packs the file position into the high bits and the row index into this many low bits.
_ROW_BITS = 32


class MigrationError(RuntimeError):
    """Raised when the lake's row counts do not match those of the legacy files."""


def migrate(files: DataFrame, lake: Lake) -> DataFrame:
    """Load the rows of `files` (`file_id`, `path`, `content`) into an empty lake, ordered by file ID and row index.

    Returns the stored rows with their source `file_id` and `row_index`. Rows without a creation time cannot be
    partitioned and are dropped. Invalid files are skipped and logged with the reason. The legacy files are never
    modified, and rerunning the migration overwrites the same month partitions.
    """
    with held(lake.spark, decode_files(files)) as decoded:
        file_reports = decoded.where(col("row_index").isNull()).select(
            "file_id", "path", "rows", "undated", "problem"
        )
        file_reports = materialize(with_position(file_reports, ["file_id"]))
        valid_files = file_reports.where(col("problem").isNull())
        records = decoded.dropna(subset="created_date").join(
            valid_files.select("file_id", "position"), "file_id"
        )
        lake.write(
            records.withColumn(
                "arrival_id", col("position") * 2**_ROW_BITS + col("row_index")
            )
        )
    for report in file_reports.dropna(subset="problem").toLocalIterator():
        logger.warning("%s is unusable: %s", report.path, report.problem)

    migrated = lake.read().withColumn("position", shiftright("arrival_id", _ROW_BITS))
    _verify_row_counts(migrated, valid_files)
    return migrated.join(valid_files, "position").select(
        "file_id",
        pmod("arrival_id", 2**_ROW_BITS).alias("row_index"),
        "arrival_id",
        *MONTH_COLUMNS,
        *REQUEST_COLUMNS,
    )


def _verify_row_counts(migrated: DataFrame, file_reports: DataFrame) -> None:
    row_counts = file_reports.join(
        migrated.groupBy("position").count(), "position", "full"
    ).fillna(0)
    if mismatch := row_counts.where(
        col("count") + col("undated") != col("rows")
    ).first():
        raise MigrationError(
            f"{mismatch.path or 'No file'} has {mismatch.rows} rows, but {mismatch['count']} are stored and {mismatch.undated} undated."
        )
