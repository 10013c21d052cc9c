"""Exact spatiotemporal search for each point's latest earlier neighbour. Cost scales with points, not pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    last,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from civiclake.functions.clock import time_slot
from civiclake.functions.places import metres_between
from civiclake.operators.ordered import MAX_UNSPLIT_GROUP_ROWS, split_large_groups
from civiclake.operators.proximity import (
    METRES_PER_DEGREE_BY_AXIS,
    POINT_FIELDS,
    TILE_BITS,
    ProximityThreshold,
    each,
)
from civiclake.operators.ranking import top_per_group
from civiclake.storage import materialize

_TILE_CELLS = 2**TILE_BITS
# The hash comes first because Spark sorts by a prefix of the first column.
_TILE_KEYS = ["tile_hash", "group", "span", "latitude_tile", "longitude_tile"]


def find_latest_neighbours(
    points: DataFrame,
    threshold: ProximityThreshold,
    max_unsplit_rows: int = MAX_UNSPLIT_GROUP_ROWS,
) -> DataFrame:
    """Return `group`, `point` and its latest earlier neighbour, `earlier`, for each point that has one.

    Points are bucketed into overlapping tiles covering several city blocks and a few hours, then sorted within each
    tile. Tiles with more than `max_unsplit_rows` points are range-partitioned to handle skew.
    """
    unsplit, partitioned = split_large_groups(
        _replicate_to_tiles(materialize(points), threshold),
        ["tile_hash"],
        ["time", "id"],
        max_unsplit_rows,
    )
    replicas = unsplit.withColumn("_slab", lit(0))
    if partitioned is not None:
        replicas = replicas.unionByName(partitioned).unionByName(
            _next_points_per_cell(partitioned)
        )
    return (
        _find_candidate_pairs(replicas, threshold)
        .groupBy(col("point.id"), "group", "point")
        .agg(F.max("earlier").alias("earlier"))
        .drop("id")
    )


def _replicate_to_tiles(points: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Replicate each point to every tile that could contain a later neighbour.

    `home` is the point's cell index in its own tile, and null in all other tiles.
    """
    span_length = 6 * threshold.time
    home_span = time_slot("time", span_length)
    replicas = points.withColumn(
        "span",
        each(home_span, time_slot(col("time") + lit(threshold.time), span_length)),
    )
    is_home_tile = col("span") == home_span
    for axis in METRES_PER_DEGREE_BY_AXIS:
        replicas = replicas.withColumn(
            f"{axis}_tile",
            each(threshold.first_cell(axis), threshold.last_cell(axis), TILE_BITS),
        )
        is_home_tile &= col(f"{axis}_tile") == shiftright(
            threshold.cell(axis), TILE_BITS
        )
    home_cell = when(
        is_home_tile,
        _cell_index_in_tile(*map(threshold.cell, METRES_PER_DEGREE_BY_AXIS)),
    )
    return replicas.withColumns(
        {"tile_hash": xxhash64(*_TILE_KEYS[1:]), "home": home_cell}
    )


def _next_points_per_cell(partitioned: DataFrame) -> DataFrame:
    """Return each partition's lookahead rows: a copy of the next point in each cell from the later partitions."""
    first_points = top_per_group(
        partitioned, [*_TILE_KEYS, "_slab", "home"], ["time", "id"], 1
    )
    previous_partition = lag("_slab").over(
        Window.partitionBy(*_TILE_KEYS, "home").orderBy("_slab")
    )
    return (
        first_points.withColumn(
            "back_to",
            coalesce(
                previous_partition, F.min("_slab").over(Window.partitionBy(*_TILE_KEYS))
            ),
        )
        .where(col("home").isNotNull() & (col("back_to") < col("_slab")))
        .withColumn("_slab", each(col("back_to"), col("_slab") - 1))
        .select(*partitioned.columns)
    )


def _find_candidate_pairs(
    replicas: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return neighbour pairs (`earlier`, `point`) that include every point's latest earlier neighbour.

    A point can only be the latest neighbour of the next point in each surrounding cell: any subsequent point in that
    cell has a more recent neighbour within the cell itself. Each replica is therefore compared with at most 16 points.
    """
    time = col("time")
    cell = col("cell")
    home_cell = col("home")
    max_time = time + lit(threshold.time)
    later_window = Window.orderBy(desc("time"), desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_in_partition = later_window.partitionBy(*_TILE_KEYS, "_slab")
    later_in_cell = later_window.partitionBy(*_TILE_KEYS, "_slab", "cell")

    # A point always probes its own cell. It probes other cells only if the bitmask shows a later point in them.
    has_later_point = (
        F.min(when(home_cell.isNotNull(), time)).over(later_in_partition) <= max_time
    )
    later_cells_mask = when(
        has_later_point, bit_or(expr("shiftleft(1L, home)")).over(later_in_partition)
    )
    probes = replicas.withColumn("later_homes", later_cells_mask).dropna(
        how="all", subset=["home", "later_homes"]
    )
    for axis in METRES_PER_DEGREE_BY_AXIS:
        tile_start = col(f"{axis}_tile") * _TILE_CELLS
        first_cell = greatest(threshold.first_cell(axis), tile_start)
        last_cell = least(threshold.last_cell(axis), tile_start + _TILE_CELLS - 1)
        probes = probes.withColumn(f"{axis}_cell", each(first_cell, last_cell))

    earlier = struct(*POINT_FIELDS)
    point = col("point")
    return (
        probes.withColumn(
            "cell", _cell_index_in_tile(col("latitude_cell"), col("longitude_cell"))
        )
        .where((cell == home_cell) | (bit_get("later_homes", cell) == 1))
        .withColumn(
            "point",
            last(when(cell == home_cell, earlier), ignorenulls=True).over(
                later_in_cell
            ),
        )
        .where(
            (point["time"] <= max_time)
            & (metres_between(point, earlier) <= threshold.metres)
        )
        .select("group", "point", earlier.alias("earlier"))
    )


def _cell_index_in_tile(cell_row: Column, cell_col: Column) -> Column:
    return (
        pmod(cell_row, _TILE_CELLS) * _TILE_CELLS + pmod(cell_col, _TILE_CELLS)
    ).cast("int")
