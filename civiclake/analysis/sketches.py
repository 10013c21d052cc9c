"""Approximate aggregations using fixed-size sketches, which merge map-side and can be stored and rolled up later."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    percentile_approx,
    pmod,
    spark_partition_id,
    trunc,
    xxhash64,
    year,
)

from civiclake.functions.clock import month_start
from civiclake.plans.staging import valid_requests

SUMMARY_TABLE = "response_time_summaries"

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 500
# A KLL sketch of this size takes about 20 kB and has a rank error under 0.4% with 99% confidence.
_KLL_SIZE = 800
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# With this many counters, a frequent-items sketch has a maximum error of 0.035% of the row count.
_MAX_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 512
# Halfway between the share of rows that must be reported (0.2%) and the share that must not (0.1%).
_MIN_REPORTED_SHARE = 0.0015


def estimate_response_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate response time percentiles per district and complaint type in a single aggregation."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "response_time",
        [percent / 100 for percent in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return (
        valid_requests(requests)
        .groupBy("community_board", "complaint_type")
        .agg(
            count("*").alias("valid_requests"),
            *(
                estimates[index].cast("double").alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def build_monthly_sketches(requests: DataFrame) -> DataFrame:
    """Build a mergeable KLL `sketch` of valid response times per borough and month."""
    return (
        valid_requests(requests)
        .groupBy("borough", month_start("created_date").alias("month"))
        .agg(
            count("*").alias("valid_requests"),
            kll_sketch_agg_bigint("response_time", _KLL_SIZE).alias("sketch"),
        )
    )


def roll_up_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time percentiles per borough using only `build_monthly_sketches` output."""
    with_periods = monthly_sketches.withColumns(
        {"year": trunc("month", "year"), "all": lit(None).cast("date")}
    )
    merged_sketch = kll_merge_agg_bigint("sketch", _KLL_SIZE)
    estimates = (
        kll_sketch_get_quantile_bigint(merged_sketch, lit(percent / 100))
        .cast("double")
        .alias(f"p{percent}")
        for percent in (50, 90)
    )
    return (
        with_periods.unpivot(
            ["borough", "valid_requests", "sketch"],
            ["month", "year", "all"],
            "grain",
            "period",
        )
        .groupBy("borough", "grain", "period")
        .agg(F.sum("valid_requests").alias("valid_requests"), *estimates)
    )


def estimate_distinct_addresses(requests: DataFrame) -> DataFrame:
    """Estimate distinct address counts per borough for each month and its trailing 12 months."""
    month_index = year("period") * 12 + month("period")
    trailing_window = (
        Window.partitionBy("borough").orderBy(month_index).rangeBetween(-11, 0)
    )
    # Hash the address first, because the HLL sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("incident_address"), _HLL_BITS)
    return (
        requests.dropna(subset="incident_address")
        .groupBy("borough", month_start("created_date").alias("period"))
        .agg(count("*").alias("requests"), sketch.alias("sketch"))
        .withColumns(
            {
                "month_addresses": hll_sketch_estimate("sketch"),
                "year_addresses": hll_sketch_estimate(
                    hll_union_agg("sketch").over(trailing_window)
                ),
            }
        )
        .drop("sketch")
    )


def estimate_frequent_addresses(raw_requests: DataFrame) -> DataFrame:
    """Find heavy-hitter addresses: all with at least 0.2% of a year's raw rows, and none with under 0.1%.

    Only one sketch per year and input partition is shuffled, regardless of address cardinality. The sketches are
    merged in two stages, so no single task receives all of a year's partial sketches.
    """
    merge_group = pmod(spark_partition_id(), _MERGE_GROUPS).alias("merger")
    sketch = call_function(
        "approx_top_k_accumulate", col("incident_address"), lit(_MAX_TRACKED_ITEMS)
    )
    top_k = call_function(
        "approx_top_k_estimate",
        call_function("approx_top_k_combine", "sketch"),
        lit(1_000),
    )
    return (
        raw_requests.where(col("incident_address").isNotNull())
        .select(
            "incident_address", year("created_date").alias("created_year"), merge_group
        )
        .groupBy("created_year", "merger")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("created_year")
        .agg(top_k.alias("leaders"), F.sum("rows").alias("year_rows"))
        .select(
            "created_year",
            inline("leaders").alias("incident_address", "estimated_rows"),
            "year_rows",
        )
        .where(col("estimated_rows") >= _MIN_REPORTED_SHARE * col("year_rows"))
    )
