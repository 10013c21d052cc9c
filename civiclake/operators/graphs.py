"""Graph algorithms that traverse paths of any length in a logarithmic number of joins.

Each iteration is materialized to shared storage, so plans stay short and a lost executor costs at most one iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from civiclake.schema import LONG, make_schema
from civiclake.storage import materialize


def connected_components(
    edges: DataFrame, edges_per_task: int = 2_000_000
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots themselves have no row.

    `edges` has two non-null bigint columns; direction, self-loops and duplicates are ignored. Each task first contracts
    its own node range in batches of `edges_per_task`, which resolves most components if adjacent nodes have similar
    ids. Components that span partitions use the alternating algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). It never increases the edge count, and aggregates a node's neighbours instead of
    collecting them.
    """
    src_col, dst_col = edges.columns
    links = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.column_stack(batch.columns))
            if sum(map(len, buffer)) >= edges_per_task:
                yield _contract_to_stars(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.concatenate(buffer))

    links = materialize(
        links.repartitionByRange("node", "root").mapInArrow(
            contract_partition, make_schema(node=LONG, root=LONG)
        )
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), replacing=links)
    return links


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Replace the edges with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    shortcuts = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        edges.join(shortcuts, "root", "left")
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    larger_endpoint = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        edges.join(_min_neighbours(edges), "node")
        .select(larger_endpoint.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("links")
    )
    return degrees.where((col("is_upper") == 1) & (col("links") > 1)).isEmpty()


def traverse_chains(
    nodes: DataFrame, keys: list[str], position_col: str, successor_col: str, start: int
) -> DataFrame:
    """Return the rows in each group that are reachable from `start` by following `successor_col`.

    Positions must be unique within a group, keys must be non-null, and a successor must be null or greater than its
    position. A chain ends when there is no successor row.

    Every row before a group's first orphan (a row with no predecessor) must be on the chain. This resolves a group of
    any length without iterating, unless the chain skips past the orphan.
    """
    nodes = nodes.where(col(position_col) >= start)
    first_orphans = (
        nodes.where(col(position_col) > start)
        .join(
            nodes.select(*keys, col(successor_col).alias(position_col)),
            [*keys, position_col],
            "left_anti",
        )
        .groupBy(*keys)
        .agg(F.min(position_col).alias("_orphan"))
    )
    orphan = col("_orphan")
    prefix_rows = materialize(
        nodes.join(first_orphans, keys, "left").where(
            orphan.isNull() | (col(position_col) < orphan)
        )
    )
    unresolved = prefix_rows.where(col(successor_col) > orphan)
    if unresolved.isEmpty():
        return prefix_rows.select(*nodes.columns)
    traversed = _traverse_by_pointer_doubling(
        nodes.join(unresolved, keys, "left_semi"),
        keys,
        position_col,
        successor_col,
        start,
    )
    return (
        prefix_rows.join(unresolved, keys, "left_anti")
        .select(*nodes.columns)
        .union(traversed)
    )


def _traverse_by_pointer_doubling(
    nodes: DataFrame, keys: list[str], position_col: str, successor_col: str, start: int
) -> DataFrame:
    """Return the reachable rows. Each iteration jumps from all rows reached so far, then doubles the jump length."""
    node_keys = [*keys, position_col]
    jump = col("_jump")
    is_reached = col("_reached")
    is_start = col(position_col) == start
    state = nodes.withColumns({"_jump": col(successor_col), "_reached": is_start})
    while not state.where(is_start & jump.isNotNull()).isEmpty():
        jump_targets = state.where(is_reached).select(
            *keys, jump.alias(position_col), lit(True).alias("_landed")
        )
        next_jumps = state.select(
            *keys, col(position_col).alias("_jump"), jump.alias("_onward")
        )
        state = materialize(
            state.join(jump_targets, node_keys, "left")
            .join(next_jumps, [*keys, "_jump"], "left")
            .select(
                *nodes.columns,
                col("_onward").alias("_jump"),
                coalesce("_landed", is_reached).alias("_reached"),
            ),
            replacing=state,
        )
    return state.where(is_reached).select(*nodes.columns)
