"""Exact single-linkage clustering in space and time, without all-pairs comparisons in dense areas."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from civiclake.functions.clock import time_slot
from civiclake.functions.places import metres, metres_between
from civiclake.operators.graphs import connected_components
from civiclake.operators.proximity import (
    METRES_PER_DEGREE_BY_AXIS,
    POINT_FIELDS,
    TILE_BITS,
    ProximityThreshold,
    each,
)
from civiclake.storage import materialize, stored

# A box is one grid cell in one time slot of length `reach.time`; a patch is a box or a subdivision of one.
_BOX_KEYS = ["slot", "row", "column", "group"]
_PATCH_KEYS = [*_BOX_KEYS, "north", "east"]
# A patch is split into a 4x4 grid. After six splits it is under 2 cm wide and is split by distinct position instead.
_SPLIT_FACTOR = 4
_MAX_SPLITS = 6


def cluster_points(points: DataFrame, reach: ProximityThreshold) -> DataFrame:
    """Return each point's `label` with the `size`, `first` point and `last_time` of its cluster.

    All points in the same box are neighbours, so the graph has one node per box rather than per point, and a bounded
    number of edges per node.
    """
    members = materialize(
        points.withColumns(
            {
                "slot": time_slot("time", reach.time),
                "row": reach.cell("latitude"),
                "column": reach.cell("longitude"),
                "north": lit(0.0),
                "east": lit(0.0),
            }
        )
    )
    boxes = materialize(_summarize_patches(members).withColumn("box", col("patch")))
    roots = connected_components(
        _find_linked_boxes(members, boxes, reach)
    ).withColumnRenamed("node", "box")

    boxes_with_root = boxes.join(roots, "box", "left").withColumn(
        "root", coalesce("root", "box")
    )
    clusters = boxes_with_root.groupBy("root").agg(
        F.sum("size").alias("size"),
        F.min("first").alias("first"),
        F.max("last.time").alias("last_time"),
    )
    box_clusters = boxes_with_root.select(*_BOX_KEYS, "root").join(clusters, "root")
    return members.join(box_clusters, _BOX_KEYS).select(
        "label", "size", "first", "last_time"
    )


def _summarize_patches(members: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each patch's id, point count, first and last points, and bounding rectangle."""
    return members.groupBy(*_PATCH_KEYS, *passthrough_cols).agg(
        F.min("id").alias("patch"),
        F.count("*").alias("size"),
        F.min(struct(*POINT_FIELDS)).alias("first"),
        F.max(struct("time", *METRES_PER_DEGREE_BY_AXIS)).alias("last"),
        *(F.min(axis).alias(f"min_{axis}") for axis in METRES_PER_DEGREE_BY_AXIS),
        *(F.max(axis).alias(f"max_{axis}") for axis in METRES_PER_DEGREE_BY_AXIS),
    )


def _comparison_struct(side: str) -> Column:
    """Build a struct of the patch summary fields needed for one side of a comparison.

    The `other` side is never in an earlier slot than the `one` side, so its first point and the last point of the
    `one` side determine whether any pair of points is within the time threshold.
    """
    point_col = "last" if side == "one" else "first"
    bounds_cols = (
        f"{bound}_{axis}"
        for bound in ("min", "max")
        for axis in METRES_PER_DEGREE_BY_AXIS
    )
    return struct(
        "box",
        "patch",
        *(f"{point_col}.{field}" for field in ("time", *METRES_PER_DEGREE_BY_AXIS)),
        *bounds_cols,
    ).alias(side)


@stored
def _find_linked_boxes(
    members: DataFrame, boxes: DataFrame, reach: ProximityThreshold
) -> DataFrame:
    """Return the pairs of boxes linked by at least one pair of neighbouring points.

    Most pairs are resolved from their summaries. The rest are repeatedly split into at most 16 patches each, until
    neighbours are found or no two patches are within range. Pairs of single-position patches always resolve.
    """
    edge_cols = ["one_box", "other_box"]
    patches = boxes
    pairs = _compare_patches(_pair_adjacent_boxes(boxes, reach), reach)
    edge_dfs = []
    for depth in count(1):
        edge_dfs.append(pairs.where("is_linked").select(*edge_cols))
        unresolved = pairs.where(~col("is_linked"))
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        if depth > 1:
            unresolved = unresolved.join(edge_dfs[-1], edge_cols, "left_anti")

        patches_to_split = unresolved.select(
            explode(array("one_patch", "other_patch")).alias("patch")
        )
        parents = patches.join(patches_to_split, "patch", "left_semi").select(
            *_PATCH_KEYS, "box", "patch", "size"
        )
        members = materialize(
            _subdivide_patches(
                members.select(*_PATCH_KEYS, *POINT_FIELDS).join(parents, _PATCH_KEYS),
                depth,
                reach,
            )
        )
        patches = _summarize_patches(members, "box", "parent")
        for side in ("one", "other"):
            parent_col = f"{side}_patch"
            unresolved = unresolved.join(
                patches.select(
                    col("parent").alias(parent_col), _comparison_struct(side)
                ),
                parent_col,
            )
        pairs = _compare_patches(unresolved, reach)


def _subdivide_patches(
    members: DataFrame, depth: int, reach: ProximityThreshold
) -> DataFrame:
    """Assign points to finer patches, keeping the previous `patch` as `parent`.

    Patches with few points, or beyond the maximum depth, are split by exact position.
    """
    split_by_position = (col("size") <= _SPLIT_FACTOR**2) | lit(depth > _MAX_SPLITS)
    north, east = (
        when(split_by_position, col(axis)).otherwise(
            floor(reach.in_cells(axis) * _SPLIT_FACTOR**depth)
        )
        for axis in METRES_PER_DEGREE_BY_AXIS
    )
    return members.withColumns({"north": north, "east": east}).withColumnRenamed(
        "patch", "parent"
    )


def _pair_adjacent_boxes(boxes: DataFrame, reach: ProximityThreshold) -> DataFrame:
    """Pair each box (`one`) with nearby later boxes (`other`) by joining on tiles of at most 64 boxes per slot."""
    candidates = boxes.select(
        "slot",
        shiftright("row", TILE_BITS).alias("latitude_tile"),
        shiftright("column", TILE_BITS).alias("longitude_tile"),
        "group",
        _comparison_struct("other"),
    )
    probes = boxes.withColumn("ahead", explode(lit([0, 1]))).withColumn(
        "slot", col("slot") + col("ahead")
    )
    for axis in METRES_PER_DEGREE_BY_AXIS:
        first_cell = reach.first_cell(axis, col(f"min_{axis}"))
        last_cell = reach.last_cell(axis, col(f"max_{axis}"))
        probes = probes.withColumn(
            f"{axis}_tile", each(first_cell, last_cell, TILE_BITS)
        )
    join_keys = candidates.columns[:-1]
    return (
        probes.select(*join_keys, "ahead", _comparison_struct("one"))
        .join(candidates, join_keys)
        .where((col("ahead") > 0) | (col("one.box") < col("other.box")))
    )


def _compare_patches(pairs: DataFrame, reach: ProximityThreshold) -> DataFrame:
    """Materialize the patch pairs that may contain neighbouring points; `is_linked` marks the confirmed ones."""
    left, right = col("one"), col("other")
    gaps = (
        greatest(
            lit(0.0),
            left[f"min_{axis}"] - right[f"max_{axis}"],
            right[f"min_{axis}"] - left[f"max_{axis}"],
        )
        for axis in METRES_PER_DEGREE_BY_AXIS
    )
    candidates = pairs.where(
        (right["time"] <= left["time"] + lit(reach.time))
        & (metres(*gaps) <= reach.metres)
    )
    id_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("one", "other")
        for name in ("box", "patch")
    )
    return materialize(
        candidates.select(
            *id_cols, (metres_between(left, right) <= reach.metres).alias("is_linked")
        )
    )
