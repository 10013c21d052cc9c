"""Data quality rules. Each rule returns the violating rows or values, so an empty result is a pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from civiclake.functions.clock import month_start
from civiclake.operators.joins import prefilter_by_keys
from civiclake.operators.ranking import latest_per_key
from civiclake.plans.staging import closed_before_created, stage_requests, cast_columns
from civiclake.schema import REQUEST_COLUMNS, REQUIRED_COLUMNS
from civiclake.storage import materialize
from civiclake.vocabulary import BOROUGHS, DAY_PARTS, STATUSES, WEEKDAYS

Domains = Mapping[str, Sequence[str]]

SOURCE_DOMAINS: Domains = {"borough": BOROUGHS, "status": STATUSES}
DERIVED_DOMAINS: Domains = {"day_of_week": WEEKDAYS, "time_of_day": DAY_PARTS}


def find_null_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per null value in `columns`, with the null column's name in `column_name`."""
    null_columns = array_compact(
        array(*(when(col(name).isNull(), name) for name in columns))
    )
    # The simple predicate is pushed down to Parquet, which skips row groups whose statistics show no nulls.
    return df.where(" OR ".join(f"`{name}` IS NULL" for name in columns)).withColumn(
        "column_name", explode(null_columns)
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of `column`, with their counts in `n_records`."""
    counts_df = (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_records"))
    )
    return counts_df.where(col("n_records") > 1)


def count_observed_values(df: DataFrame, domains: Domains) -> DataFrame:
    """Count each value in the columns of `domains` and flag whether it is accepted for its column."""
    value = col("observed_value")
    domain_checks = (
        when(col("column_name") == name, value.isin(*accepted))
        for name, accepted in domains.items()
    )
    return (
        df.unpivot([], list(domains), "column_name", "observed_value")
        .groupBy("column_name", "observed_value")
        .agg(count("*").alias("n_records"))
        .withColumn("is_accepted", coalesce(*domain_checks, lit(False)))
    )


def find_unaccepted_values(df: DataFrame, domains: Domains) -> DataFrame:
    """Return the distinct non-null values outside their column's domain."""
    return (
        count_observed_values(df, domains)
        .where(col("observed_value").isNotNull() & ~col("is_accepted"))
        .select("column_name", col("observed_value").alias("bad_value"), "n_records")
    )


def find_closed_before_created(staged_df: DataFrame) -> DataFrame:
    """Return requests recorded as closed before they were created."""
    return staged_df.where(closed_before_created())


def find_current_closed_before_created(raw_df: DataFrame) -> DataFrame:
    """Run `find_closed_before_created` from raw rows, staging only the few keys with any violating version."""
    candidate_keys_df = materialize(
        find_closed_before_created(cast_columns(raw_df)).select("unique_key")
    )
    return find_closed_before_created(
        stage_requests(prefilter_by_keys(raw_df, "unique_key", to=candidate_keys_df))
    )


def is_wrongly_valid() -> Column:
    """True if a request is flagged valid although its response time is negative."""
    return col("is_response_time_valid") & (col("response_time") < 0)


def validity_breakdown(enriched_df: DataFrame) -> DataFrame:
    """Summarize requests by validity flag and response time sign to show what the flag excludes."""
    minutes = col("response_time")
    sign = (
        when(minutes < 0, "negative")
        .when(minutes == 0, "zero")
        .when(minutes > 0, "positive")
        .otherwise("missing")
    )
    return enriched_df.groupBy(
        "is_response_time_valid", sign.alias("response_sign")
    ).agg(
        count("*").alias("n_records"),
        F.min(minutes).alias("min_response_time"),
        F.max(minutes).alias("max_response_time"),
        (count_if(is_wrongly_valid()) > 0).alias("is_failure"),
    )


def find_duplicate_key_rows(raw_df: DataFrame) -> DataFrame:
    """Return all raw rows with a duplicate key. Only keys are shuffled to find them."""
    duplicate_keys_df = materialize(find_duplicate_values(raw_df, "unique_key"))
    return prefilter_by_keys(raw_df, "unique_key", to=duplicate_keys_df).join(
        duplicate_keys_df, "unique_key", "left_semi"
    )


def summarize_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Count the raw rows, distinct months and distinct versions of each duplicate key.

    Rows are pre-aggregated by version, so even a heavily skewed key reaches a single task only as partial counts.
    """
    versions_df = raw_df.dropna(subset="unique_key").groupBy(*REQUEST_COLUMNS).count()
    return (
        versions_df.groupBy("unique_key")
        .agg(
            F.sum("count").alias("n_records"),
            count_distinct(month_start("created_date")).alias("n_months"),
            count("*").alias("n_versions"),
        )
        .where(col("n_records") > 1)
    )


def find_blocking_rows(lake_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return raw and staging rows that would have a null key or creation time after appending the feed to the lake."""
    existing_df = lake_df.select(
        lit("request_lake").alias("source_table"),
        col("arrival_id").alias("row_id"),
        *REQUIRED_COLUMNS,
    )
    incoming_df = feed_df.select(
        lit("request_feed").alias("source_table"),
        col("delivery_id").alias("row_id"),
        *REQUIRED_COLUMNS,
    )
    raw_df = existing_df.unionByName(cast_columns(incoming_df))
    staged_df = latest_per_key(
        raw_df,
        ["unique_key"],
        ["created_date", col("source_table") == "request_feed", "row_id"],
    )
    return (
        find_null_values(raw_df, *REQUIRED_COLUMNS)
        .distinct()
        .withColumn("layer", lit("raw"))
        .unionByName(
            find_null_values(staged_df, *REQUIRED_COLUMNS).withColumn(
                "layer", lit("staging")
            )
        )
        .select("layer", "column_name", *raw_df.columns)
    )
