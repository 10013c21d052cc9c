"""Quarantine deliveries that would fail strict casting or block a build."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from civiclake.functions.parsing import typed_field
from civiclake.plans.staging import cast_columns
from civiclake.schema import NUMBER_COLUMNS, REQUIRED_COLUMNS, TIME_COLUMNS
from civiclake.sources.records import FeedSource, RecordSource, arrival_order, conform
from civiclake.sources.warehouse import Warehouse
from civiclake.storage import read_or_empty

ACCEPTED_TABLE = "accepted_deliveries"
QUARANTINE_TABLE = "quarantined_deliveries"

# Spark's directory name for a null partition value.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _validation_errors() -> list[Column]:
    """Return one error struct per rule and column, which is null when the delivery passes the rule."""
    missing_checks = [
        (name, "missing", col(name).isNull()) for name in REQUIRED_COLUMNS
    ]
    parse_checks = [
        (name, "unreadable", col(name).isNotNull() & typed_field(name).isNull())
        for name in (*TIME_COLUMNS, *NUMBER_COLUMNS)
    ]
    return [
        when(condition, struct(lit(name), lit(problem), name)).cast(
            "struct<column_name: string, problem: string, raw_value: string>"
        )
        for name, problem, condition in (*missing_checks, *parse_checks)
    ]


def split_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid records and deduplicated invalid records with a `problems` array. Values are not cast."""
    errors = _validation_errors()
    is_valid = coalesce(*errors).isNull()
    invalid_df = (
        df.where(~is_valid)
        .distinct()
        .withColumn("problems", array_compact(array(*errors)))
    )
    return df.where(is_valid), invalid_df


def quarantine(feed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate and store deliveries, casting only the valid ones. Return the errors by delivery and column."""
    valid_df, invalid_df = split_records(feed_df)
    tables = warehouse.replace_tables(
        {
            ACCEPTED_TABLE: cast_columns(valid_df.distinct()),
            QUARANTINE_TABLE: invalid_df,
        }
    )
    return tables[QUARANTINE_TABLE].select(
        "delivery_id", inline("problems"), "unique_key"
    )


def with_quarantine(source: RecordSource, quarantine_dir: str) -> RecordSource:
    """Wrap `source` to quarantine invalid records, so that one missing key does not block every later build.

    Each date range has its own quarantine partition, which is overwritten on a repeated fetch. Feed deliveries with no
    parseable creation time match no range; any not yet quarantined are appended to the null-date partition immediately.
    """
    if isinstance(source, FeedSource):
        source, undated_df = source.split_undatable()
        _, invalid_df = _split_conformed(undated_df)
        path = f"{quarantine_dir}/since={_NULL_DATE_PARTITION}/until={_NULL_DATE_PARTITION}"
        existing_df = read_or_empty(invalid_df.sparkSession, path, invalid_df.schema)
        invalid_df.join(existing_df, "arrival_id", "left_anti").write.parquet(
            path, mode="append"
        )

    def fetch(since: date, until: date, max_records: int | None = None) -> DataFrame:
        valid_df, invalid_df = _split_conformed(source(since, until, max_records))
        invalid_df.write.parquet(
            f"{quarantine_dir}/since={since}/until={until}", mode="overwrite"
        )
        return valid_df

    return fetch


def _split_conformed(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_records(conform(df, keep=arrival_order(df)))
