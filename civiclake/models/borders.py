"""District boundaries: infer the current ones from geocoded requests, and derive new ones by clustering demand."""

from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    lit,
    min_by,
    when,
)

from civiclake.functions.clock import wall_clock
from civiclake.functions.places import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
    is_residential_board,
    is_unresolved_board,
    metres,
)
from civiclake.operators.grids import explode_to_neighbour_cells
from civiclake.operators.ranking import best_by
from civiclake.schema import DOUBLE, LONG, TEXT, make_schema
from civiclake.storage import materialize, create_small_dataframe, stored

# Maximum number of centres to send to every task. Above this, they stay in a DataFrame and are joined by grid cell.
MAX_BROADCAST_CENTRES = 5_000

# Small enough for a block to fit in the CPU cache.
_DISTANCES_PER_BLOCK = 12_000

_FINEST_CELL_METRES = 25
# Number of times the finest cell size is doubled at each level. At the last level, neighbouring cells span the globe.
_GRID_LEVELS = [0, 2, 3, 4, 5, 6, 8, 20]
_ZONES_SCHEMA = make_schema(
    zone_name=TEXT,
    centre_latitude=DOUBLE,
    centre_longitude=DOUBLE,
    requests=LONG,
    from_own_board=LONG,
)


def predict_boards(located: DataFrame, cutoff: date) -> DataFrame:
    """Predict the district from coordinates, for requests that lack one and for a test set from `cutoff` onwards.

    Takes a weighted vote of the training requests in a cell and its neighbours, at the finest grid level that has any.
    This approximates a nearest-neighbour search using only aggregations and equi-joins on tables bounded by the number
    of grid cells.
    """
    is_before_cutoff = col("created_date") < wall_clock(cutoff)
    row_kind = (
        when(is_unresolved_board(), "unresolved")
        .when(is_before_cutoff, "training")
        .otherwise("test")
    )
    requests = materialize(
        located.where(is_unresolved_board() | is_residential_board()).select(
            "unique_key",
            row_kind.alias("row_kind"),
            "community_board",
            floor(
                col("latitude") * (METRES_PER_DEGREE_LATITUDE / _FINEST_CELL_METRES)
            ).alias("y"),
            floor(
                col("longitude") * (METRES_PER_DEGREE_LONGITUDE / _FINEST_CELL_METRES)
            ).alias("x"),
        )
    )
    training = requests.where(col("row_kind") == "training")
    to_predict = requests.where(col("row_kind") != "training")

    group_keys = ["grid", "row", "column", "community_board"]
    cells = _explode_grid_levels(training.groupBy("y", "x", "community_board").count())
    proximity_weight = (3 - 2 * F.abs("north")) * (3 - 2 * F.abs("east"))
    top_board_per_cell = (
        explode_to_neighbour_cells(
            cells.groupBy(*group_keys).agg(F.sum("count").alias("count")),
            "row",
            "column",
        )
        .groupBy(*group_keys)
        .agg(F.sum(col("count") * proximity_weight).alias("votes"))
        .groupBy("row", "column", "grid")
        .agg(best_by("community_board", "votes").alias("winner"))
    )
    predictions = (
        _explode_grid_levels(to_predict.select("y", "x").distinct())
        .join(top_board_per_cell, ["row", "column", "grid"])
        .groupBy("y", "x")
        .agg(min_by("winner", "grid").alias("predicted_board"))
    )
    return to_predict.join(predictions, ["y", "x"], "left").drop("y", "x")


def _explode_grid_levels(cells: DataFrame) -> DataFrame:
    return cells.withColumn("grid", explode(lit(_GRID_LEVELS))).withColumns(
        {"row": expr("shiftright(y, grid)"), "column": expr("shiftright(x, grid)")}
    )


@stored
def demand_zones(
    located: DataFrame,
    iterations: int = 10,
    min_requests: int = 5,
    max_shipped: int = MAX_BROADCAST_CENTRES,
) -> DataFrame:
    """Redraw the residential districts with k-means, initialized from their current centres of demand.

    Requests are pre-aggregated by position. `max_shipped` only selects the nearest-centre strategy: broadcast for up
    to that many centres, otherwise a grid join.
    """
    positions = materialize(
        located.groupBy("latitude", "longitude", "community_board").count()
    )
    initial_assignments = positions.where(is_residential_board()).withColumn(
        "zone_name", col("community_board")
    )
    zones = materialize(
        _aggregate_zones(initial_assignments).where(col("requests") >= min_requests)
    )
    run_kmeans = (
        _run_kmeans_broadcast if zones.count() <= max_shipped else _run_kmeans_on_grids
    )
    return run_kmeans(positions, zones, iterations)


def _aggregate_zones(assignments: DataFrame) -> DataFrame:
    """Compute the request-weighted centre and the request counts of each non-empty zone."""
    count = col("count")
    # Round to well below a millimetre so that floating-point summation order cannot break ties between centres.
    centre = (
        F.round(F.sum(col(axis) * count) / F.sum(count), 12)
        for axis in ("latitude", "longitude")
    )
    own_board_count = F.sum(
        when(col("community_board") == col("zone_name"), count).otherwise(0)
    )
    return (
        assignments.groupBy("zone_name")
        .agg(*centre, F.sum(count), own_board_count)
        .toDF(*_ZONES_SCHEMA.names)
    )


def _run_kmeans_broadcast(
    positions: DataFrame, zones: DataFrame, iterations: int
) -> DataFrame:
    """Run k-means with the centres sent to every task. Each iteration scans once and shuffles a row per zone and task."""
    rows = sorted(zones.collect())
    for _ in range(iterations if rows else 0):
        previous_centres = [row[:3] for row in rows]
        nearest = _nearest_centre(
            pa.array([row[0] for row in rows]), np.array([row[1:3] for row in rows])
        )
        zone_stats = {
            row.zone_name: row
            for row in _aggregate_zones(
                positions.withColumn("zone_name", nearest)
            ).collect()
        }
        rows = [
            zone_stats.get(centre[0], (*centre, 0, 0)) for centre in previous_centres
        ]
        if [row[:3] for row in rows] == previous_centres:
            break
    return create_small_dataframe(positions.sparkSession, rows, _ZONES_SCHEMA)


def _run_kmeans_on_grids(
    positions: DataFrame, zones: DataFrame, iterations: int
) -> DataFrame:
    for _ in range(iterations):
        assignments = _assign_on_grids(positions, zones)
        zone_stats = materialize(_aggregate_zones(assignments), replacing=assignments)
        empty_zones = zones.join(zone_stats, "zone_name", "left_anti").select(
            *zones.columns[:3], lit(0), lit(0)
        )
        zones = materialize(zone_stats.union(empty_zones), replacing=zones)
    return zones


@stored
def _assign_on_grids(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign each position to its nearest zone by searching neighbouring cells on progressively coarser grids.

    Those cells contain every centre within one cell width, so the closest match in that range is the nearest overall.
    """
    distance = metres(
        col("latitude") - col("centre_latitude"),
        col("longitude") - col("centre_longitude"),
    )
    assignments_by_level, cell_width = [], 4 * _FINEST_CELL_METRES

    def build_cell_columns(prefix: str) -> dict[str, Column]:
        return {
            "row": floor(
                col(f"{prefix}latitude") * METRES_PER_DEGREE_LATITUDE / cell_width
            ),
            "column": floor(
                col(f"{prefix}longitude") * METRES_PER_DEGREE_LONGITUDE / cell_width
            ),
        }

    while not positions.isEmpty():
        centres = explode_to_neighbour_cells(
            zones.withColumns(build_cell_columns("centre_")), "row", "column"
        )
        nearest_zones = materialize(
            positions.withColumns(build_cell_columns(""))
            .join(centres, ["row", "column"], "left")
            .groupBy(*positions.columns)
            .agg(
                best_by(when(distance < cell_width, col("zone_name")), -distance).alias(
                    "zone_name"
                )
            )
        )
        assignments_by_level.append(nearest_zones.dropna(subset="zone_name"))
        positions, cell_width = (
            nearest_zones.where(col("zone_name").isNull()).drop("zone_name"),
            4 * cell_width,
        )
    return reduce(DataFrame.union, assignments_by_level)


def _nearest_centre(names: pa.Array, centres: np.ndarray) -> Column:
    """Return the name of the centre nearest to each row. Ties resolve to the first centre."""

    @arrow_udf(TEXT)
    def find_nearest(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        positions = np.column_stack([latitude, longitude])
        indices = []
        for block in np.array_split(
            positions, 1 + len(positions) * len(centres) // _DISTANCES_PER_BLOCK
        ):
            dy = (block[:, :1] - centres[:, 0]) * METRES_PER_DEGREE_LATITUDE
            dx = (block[:, 1:] - centres[:, 1]) * METRES_PER_DEGREE_LONGITUDE
            indices.append((dy * dy + dx * dx).argmin(axis=1))
        return names.take(np.concatenate(indices))

    return find_nearest("latitude", "longitude")
