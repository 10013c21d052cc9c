"""Response time comparisons that control for complaint type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    first,
    hour,
    log1p,
    month,
    rank,
    sqrt,
    struct,
    try_divide,
    var_pop,
    weekday,
    when,
)

from civiclake.functions.clock import month_start
from civiclake.functions.numbers import zero_below
from civiclake.functions.places import is_known_borough, is_residential_board
from civiclake.operators import distribution
from civiclake.operators.joins import join_null_safe
from civiclake.operators.ranking import best_by
from civiclake.plans.staging import valid_response_minutes, valid_requests
from civiclake.schema import TEXT, make_schema
from civiclake.storage import materialize, create_small_dataframe

SERVICE_LEVEL_MINUTES = {
    "within_day": 1_440,
    "within_week": 10_080,
    "within_month": 43_200,
}

LABEL_FACTORS = (
    "complaint_type",
    "agency",
    "borough",
    "community_board",
    "location_type",
    "open_data_channel_type",
)
CALENDAR_FACTORS = {"weekday": weekday, "hour": hour, "month": month}

_Z_95 = 1.96


def compute_service_levels(requests: DataFrame) -> DataFrame:
    """Compute exact percentiles, on-time closure counts and rank by median response time per agency and month."""
    keys = ["agency", "period"]
    rank_window = Window.partitionBy("period").orderBy(asc_nulls_last("p50"))
    return (
        distribution.histogram(
            requests.withColumn("period", month_start("created_date")),
            keys,
            valid_response_minutes(),
        )
        .groupBy(*keys)
        .agg(
            distribution.count_all().alias("requests"),
            distribution.count().alias("valid_requests"),
            *(
                distribution.count_where(col("value") <= minutes).alias(name)
                for name, minutes in SERVICE_LEVEL_MINUTES.items()
            ),
            *(
                distribution.percentile(percent / 100).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
        )
        .withColumn(
            "speed_rank", when(col("p50").isNotNull(), rank().over(rank_window))
        )
    )


def compute_median_intervals(requests: DataFrame, min_requests: int = 30) -> DataFrame:
    """Compute each residential district's median response time with a 95% confidence interval.

    The bounds are null for districts with fewer than `min_requests` valid requests.

    The number of values below the true median is binomial, so two order statistics give a distribution-free
    interval. Unlike a bootstrap, this needs no resampling and is deterministic.
    """
    residential_requests = valid_requests(requests).where(is_residential_board())
    sample_size = col("size")
    lower_rank = F.round((sample_size + 1 - _Z_95 * sqrt(sample_size)) / 2)
    has_min_requests = distribution.count() >= min_requests
    return (
        distribution.histogram(
            residential_requests, ["community_board"], "response_time"
        )
        .groupBy("community_board")
        .agg(
            distribution.count().alias("valid_requests"),
            distribution.median().alias("median_response_time"),
            when(has_min_requests, distribution.value_at_rank(lower_rank))
            .cast("double")
            .alias("lower_bound"),
            when(
                has_min_requests,
                distribution.value_at_rank(sample_size + 1 - lower_rank),
            )
            .cast("double")
            .alias("upper_bound"),
        )
    )


def compute_mix_adjusted_response(requests: DataFrame) -> DataFrame:
    """Compute each known borough's response time, reweighted to the citywide mix of complaint types.

    `coverage` is the share of that mix for which the borough has requests of its own.
    """
    keys = ["borough", "complaint_type"]
    weight = col("citywide")
    return (
        distribution.histogram(
            valid_requests(requests).where(is_known_borough()), keys, "response_time"
        )
        .groupBy(*keys)
        .agg(
            distribution.count().alias("requests"),
            distribution.total().alias("minutes"),
            distribution.mean().alias("mean"),
            distribution.median().alias("median"),
        )
        .withColumn(
            "citywide", F.sum("requests").over(Window.partitionBy("complaint_type"))
        )
        .groupBy("borough")
        .agg(
            F.sum("requests").alias("valid_requests"),
            (F.sum("minutes") / F.sum("requests")).alias("raw_mean"),
            (F.sum(weight * col("mean")) / F.sum(weight)).alias("adjusted_mean"),
            (F.sum(weight * col("median")) / F.sum(weight)).alias("adjusted_median"),
            F.sum(weight).alias("coverage"),
        )
        .withColumn(
            "coverage",
            col("coverage") / F.sum("valid_requests").over(Window.partitionBy()),
        )
    )


def summarize_misrouting(requests: DataFrame) -> DataFrame:
    """Summarize volume and response time for requests not routed to their complaint type's most common agency."""
    keys = ["complaint_type", "agency"]
    volume_window = Window.partitionBy("complaint_type").orderBy(
        desc("requests"), "agency"
    )
    return (
        distribution.histogram(
            requests.dropna(subset=keys), keys, valid_response_minutes()
        )
        .groupBy(*keys)
        .agg(
            distribution.count_all().alias("requests"),
            distribution.median().alias("median_response_time"),
        )
        .withColumns(
            {
                "type_share": col("requests")
                / F.sum("requests").over(Window.partitionBy("complaint_type")),
                "usual_agency": first("agency").over(volume_window),
                "usual_median_response_time": first("median_response_time").over(
                    volume_window
                ),
            }
        )
        .where(col("agency") != col("usual_agency"))
    )


def _rank_within_type(valid_df: DataFrame, area_col: str) -> DataFrame:
    """Count `requests` per complaint type, area and response time (`value`), and rank them within their type.

    `lead` is the number of faster requests of the same type minus the number of slower ones, which equals twice the
    centred midrank. It is integer-valued, so ties and signs are exact.
    """
    counts = materialize(
        valid_df.groupBy(
            "complaint_type", area_col, col("response_time").alias("value")
        ).agg(F.count("*").alias("requests"))
    )
    peer_stats = distribution.histogram(
        counts, ["complaint_type"], "value", weight="requests"
    ).select(
        "complaint_type",
        "value",
        col("size").alias("peers"),
        (2 * col("below") + col("weight") - col("size")).cast("double").alias("lead"),
        (
            distribution.total().over(Window.partitionBy("complaint_type"))
            / col("size")
        ).alias("peer_mean"),
    )
    return join_null_safe(counts, peer_stats, ["complaint_type", "value"])


def compute_response_index(requests: DataFrame) -> DataFrame:
    """Compare each residential district's response times with the citywide baseline for the same complaint types."""
    count = col("requests")
    centred_rank = col("lead")
    return (
        _rank_within_type(valid_requests(requests), "community_board")
        .where(is_residential_board())
        .groupBy("community_board")
        .agg(
            F.sum(count).alias("valid_requests"),
            try_divide(
                F.sum(count * col("value")), F.sum(count * col("peer_mean"))
            ).alias("observed_over_expected"),
            (0.5 + F.sum(count * centred_rank / col("peers")) / F.sum(count) / 2).alias(
                "mean_percentile"
            ),
            F.sum(when(centred_rank > 0, count).otherwise(0)).alias(
                "slower_than_median"
            ),
        )
    )


def compute_kruskal_wallis(requests: DataFrame) -> DataFrame:
    """Run a Kruskal-Wallis test of response time across known boroughs for each complaint type.

    The tie-corrected H statistic is (n - 1) times the between-borough share of the rank variance.
    """
    count = col("requests")
    centred_rank = col("lead")
    borough_stats = (
        _rank_within_type(valid_requests(requests).where(is_known_borough()), "borough")
        .groupBy("complaint_type", "borough")
        .agg(
            F.sum(count).alias("requests"),
            (F.sum(count * centred_rank) / F.sum(count)).alias("lead"),
            F.sum(count * centred_rank * centred_rank).alias("squares"),
        )
    )
    between_group_share = try_divide(
        F.sum(count * centred_rank * centred_rank), F.sum("squares")
    )
    h_statistic = when(
        F.count("*") > 1, zero_below((F.sum(count) - 1) * between_group_share, 1e-9)
    )
    return borough_stats.groupBy("complaint_type").agg(
        F.sum(count).alias("valid_requests"),
        F.count("*").alias("boroughs"),
        h_statistic.alias("h_statistic"),
        try_divide(h_statistic, F.sum(count) - 1).alias("epsilon_squared"),
        best_by("borough", centred_rank).alias("slowest_borough"),
    )


def compute_explained_variance(requests: DataFrame) -> DataFrame:
    """Compute the share of log response time variance that each attribute explains, overall and within complaint type.

    A single pass aggregates count, mean and variance per attribute value and type; all sums of squares are derived
    from these.
    """
    factors = [*LABEL_FACTORS, *CALENDAR_FACTORS]
    count, mean = col("requests"), col("mean")
    group_stats = (
        valid_requests(requests)
        .withColumns(
            {
                name: date_part("created_date").cast("string")
                for name, date_part in CALENDAR_FACTORS.items()
            }
        )
        .withColumns({"type": col("complaint_type"), "y": log1p("response_time")})
        .unpivot(["type", "y"], factors, "factor", "level")
        .groupBy("factor", "level", "type")
        .agg(
            F.count("*").alias("requests"),
            avg("y").alias("mean"),
            var_pop("y").alias("variance"),
        )
    )
    baseline_windows = {
        "explained_share": Window.partitionBy("factor"),
        "explained_within_type": Window.partitionBy("factor", "type"),
    }
    deviations = {
        name: mean - F.sum(count * mean).over(window) / F.sum(count).over(window)
        for name, window in baseline_windows.items()
    }

    def compute_sums_of_squares(deviation: Column) -> Column:
        ss_between = F.sum(count * deviation) ** 2 / F.sum(count)
        return struct(
            ss_between.alias("between"),
            F.sum(count * (deviation**2 + col("variance"))).alias("total"),
        )

    def compute_explained_share(sums_of_squares: Column) -> Column:
        ss_total = F.sum(sums_of_squares["total"])
        return when(
            ss_total >= 1e-12,
            zero_below(try_divide(F.sum(sums_of_squares["between"]), ss_total), 1e-12),
        )

    explained_shares = (
        group_stats.withColumns(deviations)
        .groupBy("factor", "level")
        .agg(
            *(
                compute_sums_of_squares(col(name)).alias(name)
                for name in baseline_windows
            )
        )
        .groupBy("factor")
        .agg(
            F.count("*").alias("levels"),
            *(
                compute_explained_share(col(name)).alias(name)
                for name in baseline_windows
            ),
        )
    )
    all_factors = create_small_dataframe(
        requests.sparkSession, zip(factors), make_schema(factor=TEXT)
    )
    return all_factors.join(explained_shares, "factor", "left").fillna(0, ["levels"])
