"""Suggested label corrections. Stored rows are never modified."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    when,
)

from civiclake.functions.parsing import normalize_text
from civiclake.functions.places import is_known_borough, is_unresolved_board
from civiclake.operators.ranking import best_by
from civiclake.storage import materialize
from civiclake.vocabulary import UNSPECIFIED

_POSTAL_CODE_PATTERN = r"\A(?!00000)\d{5}\z"


def map_label_variants(requests_df: DataFrame) -> DataFrame:
    """Map each complaint type to the most frequent spelling among its case and whitespace variants."""
    label_window = Window.partitionBy("normal_form")
    return (
        requests_df.where(col("complaint_type").isNotNull())
        .groupBy("complaint_type")
        .agg(count("*").alias("requests"))
        .withColumn("normal_form", normalize_text("complaint_type"))
        .select(
            "complaint_type",
            "normal_form",
            first("complaint_type")
            .over(label_window.orderBy(desc("requests"), "complaint_type"))
            .alias("canonical_type"),
            "requests",
            F.sum("requests").over(label_window).alias("group_requests"),
            count("*").over(label_window).alias("spellings"),
        )
    )


def impute_boards_by_postal_code(requests_df: DataFrame) -> DataFrame:
    """Impute each missing district as the most frequent one among resolved requests with the same postal code.

    If a request's borough is known, only requests in that borough are counted.
    """
    locations_df = materialize(
        requests_df.select(
            when(is_unresolved_board(), col("unique_key")).alias("unique_key"),
            "incident_zip",
            when(is_known_borough(), col("borough"))
            .otherwise(UNSPECIFIED)
            .alias("borough"),
            "community_board",
        )
    )
    # Count each resolved request under its own borough and under UNSPECIFIED, so unknown boroughs also match.
    top_boards_df = (
        locations_df.where(
            ~is_unresolved_board() & col("incident_zip").rlike(_POSTAL_CODE_PATTERN)
        )
        .withColumn(
            "borough", explode(array_distinct(array("borough", lit(UNSPECIFIED))))
        )
        .groupBy("incident_zip", "borough", "community_board")
        .count()
        .groupBy("incident_zip", "borough")
        .agg(
            best_by("community_board", "count").alias("proposed_board"),
            F.max("count").alias("votes"),
            (F.max("count") / F.sum("count")).alias("vote_share"),
        )
    )
    return (
        locations_df.where(is_unresolved_board())
        .join(top_boards_df, ["incident_zip", "borough"], "left")
        .select("unique_key", "incident_zip", "proposed_board", "votes", "vote_share")
        .fillna(0, ["votes"])
    )
