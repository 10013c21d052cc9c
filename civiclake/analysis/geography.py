"""Geographic analysis of requests by district, address and grid cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    dense_rank,
    desc,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    try_divide,
    when,
    year,
)

from civiclake.functions.clock import day_of
from civiclake.functions.parsing import normalize_text
from civiclake.functions.places import is_residential_board
from civiclake.operators import distribution
from civiclake.operators.graphs import connected_components
from civiclake.operators.grids import explode_to_neighbour_cells
from civiclake.operators.joins import join_null_safe
from civiclake.operators.ranking import best_by, top_per_group
from civiclake.plans.marts import aggregate_measures
from civiclake.plans.staging import valid_response_minutes
from civiclake.storage import materialize

CELL = ("cell_row", "cell_col")


def aggregate_by_geo_level(requests: DataFrame) -> DataFrame:
    """Aggregate the mart measures per year at city, borough and district level, with an exact median at each level."""
    level = col("geo_level")
    exploded = requests.withColumn(
        "geo_level", explode(lit(["city", "borough", "board"]))
    ).withColumns(
        {
            "created_year": year("created_date"),
            "borough": when(level != "city", col("borough")),
            "community_board": when(level == "board", col("community_board")),
        }
    )
    return aggregate_measures(
        exploded, "created_year", "geo_level", "borough", "community_board"
    )


def rank_top_complaints(requests: DataFrame, size: int = 5) -> DataFrame:
    """Rank the most frequent complaint types in each residential district.

    A location quotient above 1 means the type has a larger share in the district than citywide.
    """
    request_count = col("requests")
    counts = materialize(
        requests.where(is_residential_board() & col("complaint_type").isNotNull())
        .groupBy("community_board", "complaint_type")
        .agg(count("*").alias("requests"))
    )
    total = counts.agg(F.sum(request_count)).scalar()
    city_counts = counts.groupBy("complaint_type").agg(
        F.sum(request_count).alias("in_city")
    )
    board_share = request_count / F.sum(request_count).over(
        Window.partitionBy("community_board")
    )
    shares = counts.join(city_counts, "complaint_type").withColumns(
        {
            "board_share": board_share,
            "location_quotient": board_share / (col("in_city") / total),
        }
    )
    return top_per_group(
        shares, ["community_board"], [request_count.desc(), "complaint_type"], size
    ).select(
        "community_board",
        "position",
        "complaint_type",
        "requests",
        "board_share",
        "location_quotient",
    )


def rank_top_addresses(requests: DataFrame, size: int = 20) -> DataFrame:
    """Rank each borough's top addresses by volume, with their active days, longest streak and top complaint type."""
    address_keys = ["address", "borough"]
    address = normalize_text("incident_address").alias("address")
    day = day_of("created_date").alias("day")
    counts = materialize(
        requests.groupBy(address, "borough", day, "complaint_type").count()
    )
    activity = counts.where(col("address") != "")
    address_totals = activity.groupBy(*address_keys).agg(
        F.sum("count").alias("requests")
    )
    borough_totals = activity.groupBy("borough").agg(
        F.sum("count").alias("borough_requests")
    )
    top_addresses = top_per_group(
        address_totals, ["borough"], [desc("requests"), "address"], size
    )

    # Each address now has at most one row per day and complaint type.
    # Gaps and islands: the date minus its dense rank is constant within a run of consecutive days.
    address_window = Window.partitionBy(*address_keys).orderBy("day")
    streak_window = Window.partitionBy(
        *address_keys, date_sub("day", col("day_number"))
    )
    return (
        join_null_safe(
            activity,
            join_null_safe(top_addresses, borough_totals, ["borough"]),
            address_keys,
        )
        .withColumn("day_number", dense_rank().over(address_window))
        .withColumn("streak", datediff("day", F.min("day").over(streak_window)) + 1)
        .withColumn(
            "type_requests",
            F.sum("count").over(Window.partitionBy(*address_keys, "complaint_type")),
        )
        .withColumn("borough_share", col("requests") / col("borough_requests"))
        .groupBy("borough", "position", "address", "requests", "borough_share")
        .agg(
            F.max("day_number").cast("long").alias("active_days"),
            F.max("streak").cast("long").alias("longest_streak"),
            best_by("complaint_type", "type_requests").alias("top_type"),
        )
    )


def build_density_grid(
    located_requests: DataFrame, hotspot_factor: int = 2
) -> DataFrame:
    """Compute request volume and median response time per grid cell.

    A cell is a hotspot if its 3x3 neighbourhood has at least `hotspot_factor` times the volume of nine average
    non-empty cells.
    """
    cells = materialize(
        distribution.histogram(located_requests, CELL, valid_response_minutes())
        .groupBy(*CELL)
        .agg(
            distribution.count_all().alias("requests"),
            distribution.median().alias("median_response_time"),
        )
    )
    threshold = cells.agg(
        try_divide(9 * hotspot_factor * F.sum("requests"), count("*"))
    ).scalar()
    neighbourhoods = (
        explode_to_neighbour_cells(cells, *CELL)
        .groupBy(*CELL)
        .agg(F.sum("requests").alias("neighborhood_requests"))
    )
    return cells.join(neighbourhoods, list(CELL)).withColumn(
        "is_hotspot", col("neighborhood_requests") >= threshold
    )


def find_dense_regions(located_requests: DataFrame) -> DataFrame:
    """Group each agency's grid cells with above-average volume into connected regions, including diagonal adjacency."""
    cells = materialize(
        located_requests.groupBy("agency", *CELL).agg(count("*").alias("requests"))
    )
    agency_means = cells.groupBy("agency").agg(avg("requests").alias("mean"))
    dense_cells = materialize(
        join_null_safe(cells, agency_means, ["agency"])
        .where(col("requests") > col("mean"))
        .orderBy("agency", *CELL)
        .select(
            "agency", *CELL, "requests", monotonically_increasing_id().alias("node")
        )
    )
    neighbours = explode_to_neighbour_cells(dense_cells, *CELL).select(
        "agency", *CELL, col("node").alias("neighbour")
    )
    edges = join_null_safe(dense_cells, neighbours, [*CELL, "agency"]).where(
        col("node") < col("neighbour")
    )
    components = connected_components(edges.select("node", "neighbour"))

    labelled_cells = dense_cells.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    regions = labelled_cells.groupBy("root").agg(
        min_by("cell_row", "node").alias("region_row"),
        min_by("cell_col", "node").alias("region_col"),
        count("*").alias("region_cells"),
        F.sum("requests").alias("region_requests"),
    )
    return labelled_cells.join(regions, "root").drop("root", "node")
