"""The raw lake: requests as delivered, partitioned by creation month."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, some, when
from pyspark.sql.types import StructType

from civiclake.functions.clock import month_start, next_month_start
from civiclake.operators.joins import split_by_keys
from civiclake.operators.ranking import latest_per_key
from civiclake.schema import (
    LAKE_SCHEMA,
    REQUEST_COLUMNS,
    STORED_RECORD_SCHEMA,
    TEXT,
    make_schema,
)
from civiclake.sources.monthly import (
    MONTH_COLUMNS,
    MonthlyTable,
    collect_months,
    rebalance_by_month,
    with_month_columns,
)
from civiclake.sources.records import arrival_order, created_within

UPSERT_KEYS = ("unique_key", *MONTH_COLUMNS)

# Maximum number of months a daily load touches. Its merged rows are written without a second shuffle.
_MONTHS_PER_DAILY_LOAD = 2

# Files below this size are compacted when their partition is rewritten; otherwise every upsert would add small files.
_SMALL_FILE_BYTES = 4 * 2**20


class Lake(MonthlyTable):
    """The raw lake table. Keys are unique within each month that a load has touched, but not across months."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, LAKE_SCHEMA)

    def records(self) -> DataFrame:
        """Return the partition and request columns of all stored rows, without `arrival_id`."""
        return self.read().select(*MONTH_COLUMNS, *REQUEST_COLUMNS)

    def fetch(
        self, since: date, until: date, max_records: int | None = None
    ) -> DataFrame:
        """Serve as a load source. Reads only the partitions in range, stopping once they cover `max_records`."""
        months = [since.replace(day=1)]
        remaining = max_records
        while next_month_start(months[-1]) <= until:
            if remaining is not None:
                remaining -= (
                    self.read(months[-1:]).where(created_within(since, until)).count()
                )
                if remaining <= 0:
                    break
            months.append(next_month_start(months[-1]))
        return self.read(months)

    def upsert(
        self,
        batch_df: DataFrame,
        *,
        out_of_order: bool = False,
        months: Collection[date] | None = None,
        keys: DataFrame | None = None,
    ) -> Collection[date]:
        """Upsert rows with the lake schema, keeping the latest arrival per key and month. Return the affected months.

        The batch takes precedence over existing rows. With `out_of_order`, `arrival_id` also resolves conflicts
        between existing and incoming rows, so all ids must come from one sequence. The upsert is idempotent.
        Pass all of the batch's `months`, if known, to avoid a scan of the batch. Pass the result of
        `find_affected_keys` for the batch and those months as `keys` to avoid a scan of both.

        A batch spanning many months usually changes few of their rows. In that case the affected rows are identified
        from the keys alone, and the rest are copied from file to file without a shuffle.
        """
        months = collect_months(batch_df) if months is None else months
        if not months:
            return months
        existing_df = self.read(months)
        is_daily = len(months) <= _MONTHS_PER_DAILY_LOAD
        if is_daily or not existing_df.inputFiles():
            self.write(
                _merge_rows(existing_df, batch_df, out_of_order), rebalance=not is_daily
            )
            return months

        keys = find_affected_keys(existing_df, batch_df) if keys is None else keys
        with_file_size_df = with_month_columns(
            existing_df.withColumn("_file_bytes", col("_metadata.file_size"))
        )
        conflicting_df, unchanged_df = split_by_keys(
            with_file_size_df, UPSERT_KEYS, of=_conflicting_keys(keys)
        )
        is_small_file = col("_file_bytes") < _SMALL_FILE_BYTES
        small_files_df, large_files_df = (
            unchanged_df.where(condition).select(*LAKE_SCHEMA.names)
            for condition in (is_small_file, ~is_small_file)
        )
        compacted_df = rebalance_by_month(
            with_month_columns(
                small_files_df.union(
                    _merge_rows(conflicting_df, batch_df, out_of_order)
                )
            )
        )
        self.write(
            large_files_df.union(compacted_df.drop(*MONTH_COLUMNS)), rebalance=False
        )
        return months


def deduplicate_by_arrival(
    df: DataFrame, order_by: Sequence[str] = ("arrival_id",)
) -> DataFrame:
    """Keep the last row to arrive for each key and creation month, regardless of its timestamps."""
    return latest_per_key(df, ["unique_key", month_start("created_date")], order_by)


def find_affected_keys(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each month and key in `batch_df` or duplicated in `existing_df`, with `stored_rows` and `is_delivered`."""
    return (
        _union_keys(existing_df, batch_df)
        .groupBy(*UPSERT_KEYS)
        .agg(
            count_if(~col("is_new")).alias("stored_rows"),
            some("is_new").alias("is_delivered"),
        )
        .where(col("is_delivered") | (col("stored_rows") > 1))
    )


def classify_upsert_actions(
    existing_df: DataFrame, batch_df: DataFrame, *, keys: DataFrame | None = None
) -> DataFrame:
    """Classify each month and key in `batch_df` as `inserted` or `updated` by an upsert into `existing_df`.

    Neither input is scanned if their `find_affected_keys` result is passed as `keys`.
    """
    if keys is None:
        matched_df, _ = split_by_keys(
            with_month_columns(existing_df),
            UPSERT_KEYS,
            of=with_month_columns(batch_df),
        )
        keys = find_affected_keys(matched_df, batch_df)
    action = when(col("stored_rows") > 0, "updated").otherwise("inserted")
    return keys.where("is_delivered").select(
        *MONTH_COLUMNS, "unique_key", action.alias("action")
    )


def _union_keys(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Union the upsert keys of both inputs, flagging batch rows with `is_new`."""
    existing_keys_df, batch_keys_df = (
        with_month_columns(df).select(*UPSERT_KEYS, lit(is_new).alias("is_new"))
        for df, is_new in ((existing_df, False), (batch_df, True))
    )
    return existing_keys_df.union(batch_keys_df)


def _conflicting_keys(keys: DataFrame) -> DataFrame:
    """Filter `find_affected_keys` output to keys where an existing row conflicts with another existing or new row."""
    return keys.where(col("stored_rows") > 0)


def _merge_rows(
    existing_df: DataFrame, batch_df: DataFrame, out_of_order: bool
) -> DataFrame:
    """Union and deduplicate existing and incoming rows, returning the result in the lake schema."""
    flagged_existing_df = existing_df.select(*LAKE_SCHEMA.names).withColumn(
        "_is_new", lit(False)
    )
    combined_df = flagged_existing_df.unionByName(
        batch_df.withColumn("_is_new", lit(True)), allowMissingColumns=True
    )
    order_by = (
        [*arrival_order(batch_df), "_is_new"]
        if out_of_order
        else ["_is_new", *arrival_order(batch_df)]
    )
    return deduplicate_by_arrival(combined_df, order_by).select(*LAKE_SCHEMA.names)


def read_with_merged_schema(
    spark: SparkSession,
    paths: Sequence[str],
    extra_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read lake files with different schemas as one table of request, extra and month columns.

    Columns are matched by name, and are null for files that lack them. Pass the additional string columns as
    `extra_columns` if they are known; inferring them requires reading every file's footer.
    """
    if extra_columns is None:
        merged_schema = spark.read.parquet(
            *paths, recursiveFileLookup=True, mergeSchema=True
        ).schema
        extra_fields = [
            field for field in merged_schema if field.name not in LAKE_SCHEMA.names
        ]
    else:
        extra_fields = make_schema(**dict.fromkeys(extra_columns, TEXT))
    reader = spark.read.schema(StructType([*STORED_RECORD_SCHEMA, *extra_fields]))
    return with_month_columns(reader.parquet(*paths, recursiveFileLookup=True))
