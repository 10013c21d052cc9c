"""Compare feed deliveries with existing records in the lake."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    lit,
    min_by,
    struct,
    when,
)

from civiclake.functions.clock import TICK, day_of, month_start, wall_clock
from civiclake.operators import distribution
from civiclake.operators.joins import prefilter_by_keys
from civiclake.operators.ranking import latest_per_key
from civiclake.plans.staging import (
    select_current_versions,
    enrich_requests,
    stage_requests,
    cast_columns,
    valid_requests,
)
from civiclake.schema import REQUEST_COLUMNS
from civiclake.sources.records import (
    feed_to_lake_rows,
    with_creation_time,
    deduplicate_deliveries,
)


def capture_changes(lake: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each key's latest feed record as an insert, update or unchanged, and list the changed columns."""
    non_key_columns = [name for name in REQUEST_COLUMNS if name != "unique_key"]
    has_key = col("unique_key").isNotNull()
    incoming = latest_per_key(
        feed_to_lake_rows(feed).where(has_key), ["unique_key"], ["arrival_id"]
    )
    existing = select_current_versions(
        prefilter_by_keys(lake.where(has_key), "unique_key", to=feed)
    )

    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in non_key_columns)
    )
    change_type = (
        when(old.isNull(), "insert").when(old == new, "unchanged").otherwise("update")
    )
    return (
        incoming.select("unique_key", struct(*non_key_columns).alias("new"))
        .join(
            existing.select("unique_key", struct(*non_key_columns).alias("old")),
            "unique_key",
            "left",
        )
        .withColumn("changed_columns", when(old != new, changed_columns))
        .select(
            "unique_key",
            change_type.alias("change_type"),
            "changed_columns",
            old["status"].alias("old_status"),
            new["status"].alias("new_status"),
            (
                old.isNotNull()
                & (month_start(old["created_date"]) != month_start(new["created_date"]))
            ).alias("moved_month"),
        )
    )


def compute_arrival_lags(lake: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the distribution of days from creation to arrival for new requests and updates.

    The cumulative share helps choose a lookback window.

    A key's first delivery is `new` unless the key is already in the lake. Update counts are total deliveries minus new
    ones, which avoids joining each key's first delivery back to its other deliveries.
    """
    lag_days = datediff(day_of("fetched_at"), day_of("created_date")).alias("lag_days")
    deliveries = with_creation_time(feed.dropna(subset="unique_key")).select(
        "delivery_id", "unique_key", lag_days
    )
    total_counts = (
        deduplicate_deliveries(deliveries, "lag_days").groupBy("lag_days").count()
    )
    new_counts = (
        deliveries.groupBy("unique_key")
        .agg(min_by("lag_days", "delivery_id").alias("lag_days"))
        .join(
            prefilter_by_keys(
                lake.select("unique_key"), "unique_key", to=feed
            ).distinct(),
            "unique_key",
            "left_anti",
        )
        .groupBy("lag_days")
        .agg(count("*").alias("new"))
    )
    kind_window = Window.partitionBy("kind")
    cumulative_share = F.sum("deliveries").over(
        kind_window.orderBy("lag_days")
    ) / F.sum("deliveries").over(kind_window)
    return (
        total_counts.join(new_counts, "lag_days", "left")
        .fillna(0, ["new"])
        .withColumn("update", col("count") - col("new"))
        .unpivot("lag_days", ["new", "update"], "kind", "deliveries")
        .where(col("deliveries") > 0)
        .select(
            "kind", "lag_days", "deliveries", cumulative_share.alias("cumulative_share")
        )
    )


def missed_closures(lake: DataFrame, feed: DataFrame, watermark: date) -> DataFrame:
    """Summarize, per agency, the requests that are open in the lake but closed in their latest feed record.

    Only requests created at or before the checkpoint's `watermark` are included: incremental loads fetch later
    creation dates, so these would stay open indefinitely. They are the slow requests, so omitting them biases the
    marts' response times downwards.
    """
    has_key = col("unique_key").isNotNull()
    existing = stage_requests(
        prefilter_by_keys(lake.where(has_key), "unique_key", to=feed)
    )
    incoming = latest_per_key(
        cast_columns(feed_to_lake_rows(feed.where(has_key))),
        ["unique_key"],
        ["arrival_id"],
    )
    missed_closures = (
        valid_requests(enrich_requests(incoming))
        .where(col("created_date") <= wall_clock(watermark))
        .join(existing.where(col("closed_date").isNull()), "unique_key", "left_semi")
    )
    return (
        distribution.histogram(
            missed_closures,
            ["agency"],
            "response_time",
            tallies={"oldest": F.min("created_date")},
        )
        .groupBy("agency")
        .agg(
            distribution.count().alias("missed_closures"),
            distribution.median().alias("median_response_time"),
            datediff(lit(watermark), day_of(F.min("oldest") - lit(TICK))).alias(
                "lookback_days_needed"
            ),
        )
    )
