"""Shared utilities for set similarity search: size bands, deduplication, exact verification and clustering.

Candidates are defined by inverted index keys rather than explicit pairs: each set looks up its `probes` keys and is
indexed under its `posted` keys. Likely matches are grouped into blocks of bounded size, and each pair of blocks
connected by a key forms a tile. A task verifies one tile and emits one row per set, so a large near-duplicate cluster
is distributed across many tasks without materializing its pairs as rows. Counting links (similar pairs) still takes
time linear in their number. When only the groups are needed, `components` merges each cluster first and skips the
pairs within it.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from civiclake.llm.spread import salted_join, with_exclusive_prefix_sum
from civiclake.llm.words import to_list_array, to_struct_array, text_udf
from civiclake.operators.graphs import connected_components
from civiclake.operators.joins import prefilter_by_keys
from civiclake.storage import materialize, stored

SetExtractor = Callable[[pa.Array], list[np.ndarray]]

# Approximate number of elements per block. Each set adds a fixed overhead of 100 elements.
BLOCK_ELEMENTS = 200_000
_ELEMENTS_PER_SET = 100

# On average, one in this many sets is promoted to the next level.
_SETS_PER_PROMOTION = 4


class SizeBands:
    """Geometrically growing ranges of set sizes. Two similar sets are matched in the band of the smaller set."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        growth_factor = max(Fraction(3, 2), 1 / self.threshold)
        self.tops = [1]
        while self.tops[-1] < 2**31:
            self.tops.append(ceil(self.tops[-1] * growth_factor))

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of elements that a set of this size shares with any similar set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def of(self, size: int) -> range:
        """Return the one or two bands in which a set of this size can match. An empty set has no bands."""
        return range(
            bisect_left(self.tops, self.least_overlap(size)),
            bisect_left(self.tops, size) + bool(size),
        )

    def most_differences(self, size: int, band: int) -> int:
        """Return the maximum size of the symmetric difference with a similar set matched in `band`."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return min(size, self.tops[band]) * (denominator - numerator) // numerator

    def least_overlap_column(self, size: Column) -> Column:
        """Return `least_overlap` as a Column expression."""
        return F.ceil(size * self.threshold.numerator / self.threshold.denominator)

    def of_column(self, size: Column) -> Column:
        """Return `of` as a Column expression. Sizes must be positive."""

        def find_band(set_size: Column) -> Column:
            return F.size(
                F.filter(lit(self.tops), lambda upper_bound: upper_bound < set_size)
            )

        return sequence(find_band(self.least_overlap_column(size)), find_band(size))

    def most_differences_column(self, size: Column, band: Column) -> Column:
        """Return `most_differences` as a Column expression."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return floor(
            least(size, lit(self.tops)[band]) * (denominator - numerator) / numerator
        )


def describe_set(
    extract_sets: SetExtractor, text: Column, *, with_elements: bool
) -> Column:
    """Return the `size`, 128-bit `digest` and, optionally, the `elements` of the set extracted from each text."""

    def describe(texts: pa.Array) -> pa.StructArray:
        sets = extract_sets(texts)
        return to_struct_array(
            {
                "size": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "elements": to_list_array(
                    [elements if with_elements else elements[:0] for elements in sets]
                ),
            }
        )

    return text_udf(
        describe, "struct<size: bigint, digest: binary, elements: array<bigint>>"
    )(text)


def deduplicate_sets(members: DataFrame) -> DataFrame:
    """Return one row per `digest` with its `size`, minimum `id` and number of `copies`.

    Empty sets and null ids are excluded because they cannot be linked.
    """
    return materialize(
        members.where((col("size") > 0) & col("id").isNotNull())
        .groupBy("digest", "size")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )


def assign_tiles(sets: DataFrame, keys: DataFrame, block_elements: int) -> DataFrame:
    """Replicate each set that has `keys` to every tile (`low_block`, `high_block`) in which it has candidates.

    Both inputs must be materialized and have one row per `set` number. `sets` has `id`, `digest`, `copies` and
    `elements`. `keys` has `size`, the `probes` and `posted` arrays, and an `anchor` shared by likely matches. For any
    two similar sets, each must probe a key under which the other is indexed.
    """
    keys = materialize(
        keys.select("set", "probes", "posted").join(
            _assign_blocks(keys, block_elements), "set"
        )
    )
    block_postings = materialize(
        keys.select(explode("posted").alias("key"), "block")
        .groupBy("key", "block")
        .count()
    )
    return _replicate_to_tiles(
        sets, keys, keys.select("set", explode("probes").alias("key")), block_postings
    )


@stored
def components(
    sets: DataFrame, keys: DataFrame, threshold: Fraction, block_elements: int
) -> DataFrame:
    """Map each non-root id (`node`) to the minimum id in its connected component (`root`).

    The inputs are as for `assign_tiles`. The result is exact: a pair is skipped only if verified links already
    connect its sets.
    """
    clusters = joined_crowds(sets, keys, threshold, block_elements)
    cross_cluster_links = _find_spanning_links(
        assign_cross_cluster_tiles(sets, keys, clusters), threshold, "crowd"
    )
    return connected_components(
        clusters.where(col("id") != col("crowd"))
        .select("id", "crowd")
        .union(cross_cluster_links)
    )


@stored
def joined_crowds(
    sets: DataFrame, keys: DataFrame, threshold: Fraction, block_elements: int
) -> DataFrame:
    """Return each `set` with its `id`, `block` and cluster id (`crowd`): the minimum id reachable by intra-block links.

    As in a skip list, each level above the first holds a sample of the level below, in its own blocks. A cluster
    spanning many blocks is connected through its members on higher levels, at the cost of little more than one pass.
    """
    uniform_hash = (pmod(xxhash64("set"), lit(2**52)) + 1) / 2**52
    max_level = floor(-log(float(_SETS_PER_PROMOTION), uniform_hash))
    keys_by_level = keys.withColumn(
        "level", explode(sequence(lit(0).cast("long"), max_level))
    )
    blocks = materialize(_assign_blocks(keys_by_level, block_elements, "level"))
    tiled = (
        blocks.join(keys.select("set", "probes", "posted"), "set")
        .join(sets.select("set", "id", "elements"), "set")
        .withColumns({"low_block": col("block"), "high_block": col("block")})
    )
    roots = connected_components(
        materialize(_find_spanning_links(tiled, threshold, "id", "level"))
    )
    return (
        blocks.where(col("level") == 0)
        .join(sets.select("set", "id"), "set")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("set", "id", "block", coalesce("root", "id").alias("crowd"))
    )


def assign_cross_cluster_tiles(
    sets: DataFrame, keys: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Assign tiles like `assign_tiles`, but prune intra-cluster candidates for each key's dominant cluster.

    The cluster with the most postings for a key probes only the blocks where other clusters have postings for it. To
    achieve this, the other clusters are also indexed under a secondary key, which the dominant cluster probes instead.
    """
    key, count = col("key"), col("count")
    keys = materialize(
        keys.select("set", "probes", "posted").join(clusters.drop("id"), "set")
    )
    postings = keys.select(explode("posted").alias("key"), "crowd", "block")
    postings = materialize(postings.groupBy("key", "crowd", "block").count())
    key_stats = materialize(
        postings.groupBy("key", "crowd")
        .agg(F.sum(count).alias("count"))
        .groupBy("key")
        .agg(
            max_by("crowd", count).alias("leader"),
            F.sum(count).alias("count"),
            F.count("*").alias("crowds"),
        )
    )

    is_dominant = col("crowd") == col("leader")
    secondary_key = xxhash64(key)
    probes = keys.select("set", "crowd", explode("probes").alias("key"))
    active_probes = materialize(
        salted_join(probes, key_stats, "key", frequency="count", by=["set"])
        .where(~is_dominant | (col("crowds") > 1))
        .select(
            "set", "key", when(is_dominant, secondary_key).otherwise(key).alias("probe")
        )
    )
    probed_postings = prefilter_by_keys(
        postings.drop("count"), "key", to=active_probes.select("key").distinct()
    )
    index_keys = when(is_dominant, array(key)).otherwise(array(key, secondary_key))
    block_postings = materialize(
        salted_join(
            probed_postings, key_stats, "key", frequency="count", by=["crowd", "block"]
        )
        .select(explode(index_keys).alias("key"), "block", "count")
        .distinct()
    )
    return _replicate_to_tiles(
        sets,
        keys,
        active_probes.select("set", col("probe").alias("key")),
        block_postings,
    )


def _assign_blocks(keys: DataFrame, block_elements: int, *group_cols: str) -> DataFrame:
    """Assign each `set` a `block` number in anchor order. Numbering restarts for each group of `group_cols`."""
    cost = col("size") + _ELEMENTS_PER_SET
    cumulative_costs = with_exclusive_prefix_sum(
        keys.select("set", "size", "anchor", *group_cols),
        group_cols,
        ["anchor", "set"],
        cost,
    )
    return cumulative_costs.select(
        "set", *group_cols, floor(col("sum_before") / block_elements).alias("block")
    )


def _replicate_to_tiles(
    sets: DataFrame, keys: DataFrame, probes: DataFrame, block_postings: DataFrame
) -> DataFrame:
    """Replicate each set once per block that its probe keys match in `block_postings`."""
    return (
        salted_join(probes, block_postings, "key", frequency="count", by=["set"])
        .select("set", col("block").alias("visited"))
        .distinct()
        .join(keys, "set")
        .join(sets.select("set", "id", "digest", "copies", "elements"), "set")
        .withColumns(
            {
                "low_block": least("block", "visited"),
                "high_block": greatest("block", "visited"),
            }
        )
    )


def _find_spanning_links(
    tiled: DataFrame, threshold: Fraction, node_col: str, *group_cols: str
) -> DataFrame:
    """Link each `node_col` value to the minimum value in its connected component within each tile."""

    def link_to_roots(tile: pa.Table) -> pa.Table:
        nodes = tile[node_col].to_numpy()
        roots = nodes.copy()
        for row, matches, _, _ in _iter_tile_links(tile, threshold, roots):
            _union_components(roots, row, matches)
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    return tiled.groupBy(*group_cols, "low_block", "high_block").applyInArrow(
        link_to_roots, "node bigint, root bigint"
    )


def _union_components(roots: np.ndarray, row: int, matches: np.ndarray) -> None:
    """Merge the components of `row` and `matches` under their minimum root, updating `roots` in place."""
    roots_to_merge = np.append(roots[matches], roots[row])
    if roots_to_merge.min() < roots_to_merge.max():
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()


def find_similar_pairs(tiled: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ids of every pair of distinct similar sets, with their `intersection` and `union` sizes."""

    def list_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        pair_batches = [
            np.stack(
                [
                    np.minimum(ids[row], ids[matches]),
                    np.maximum(ids[row], ids[matches]),
                    intersection_sizes,
                    union_sizes,
                ]
            )
            for row, matches, intersection_sizes, union_sizes in _iter_tile_links(
                tile, threshold
            )
        ]
        columns = np.concatenate([np.empty((4, 0), np.int64), *pair_batches], axis=1)
        return pa.table(
            list(columns), ["first_id", "second_id", "intersection", "union"]
        )

    schema = "first_id bigint, second_id bigint, intersection bigint, union bigint"
    return tiled.groupBy("low_block", "high_block").applyInArrow(list_pairs, schema)


def find_linked_components(
    members: DataFrame, sets: DataFrame, tiled: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each member's `id`, `size`, `component_id` (the minimum id in its connected component) and `n_links`."""
    digest_components = _resolve_digest_components(sets, tiled, threshold)
    can_link = (col("size") > 0) & col("id").isNotNull()
    joined = salted_join(
        members.where(can_link),
        digest_components,
        "digest",
        frequency="copies",
        by=["id"],
    )
    singletons = members.where(~can_link).withColumns(
        {"component_id": col("id"), "n_links": lit(0).cast("long")}
    )
    columns = ["id", "size", "component_id", "n_links"]
    return joined.select(*columns).union(singletons.select(*columns))


@stored
def _resolve_digest_components(
    sets: DataFrame, tiled: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute the `component_id` and `n_links` shared by the documents with each `digest`."""

    def summarise_tile(tile: pa.Table) -> pa.Table:
        copies = tile["copies"].to_numpy()
        roots = tile["id"].to_numpy().copy()
        link_counts = np.zeros(len(copies), np.int64)
        for row, matches, _, _ in _iter_tile_links(tile, threshold):
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            _union_components(roots, row, matches)
        return pa.table(
            {
                "digest": tile["digest"],
                "id": tile["id"],
                "root": roots,
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    schema = "digest binary, id bigint, root bigint, links bigint"
    tile_summaries = materialize(
        tiled.groupBy("low_block", "high_block").applyInArrow(summarise_tile, schema)
    )
    roots = connected_components(tile_summaries.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    return (
        sets.join(
            tile_summaries.groupBy("digest").agg(F.sum("links").alias("links")),
            "digest",
            "left",
        )
        .join(roots, "id", "left")
        .select(
            "digest",
            "copies",
            coalesce("root", "id").alias("component_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )


def _iter_tile_links(
    tile: pa.Table, threshold: Fraction, roots: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row index, indices of later similar rows, intersection sizes, union sizes) for each row with matches.

    Rows with equal `roots` are not compared. The caller may update `roots` between iterations.
    """
    elements, probes, posted = (
        tile[name].combine_chunks() for name in ("elements", "probes", "posted")
    )
    sizes = elements.value_lengths().to_numpy().astype(np.int64)
    deltas = _DeltaEncodedSets(elements)
    keys = posted.flatten().to_numpy()
    order = np.argsort(keys)
    keys, posting_rows = keys[order], posted.value_parent_indices().to_numpy()[order]
    blocks = tile["block"].to_numpy()
    is_single_block = tile["low_block"][0] == tile["high_block"][0]
    numerator, denominator = threshold.as_integer_ratio()

    def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that match the row's probes, or all if the index lookup costs more than comparing."""
        probe_keys = probes[row].values.to_numpy()
        starts = np.searchsorted(keys, probe_keys)
        lengths = np.searchsorted(keys, probe_keys, "right") - starts
        if lengths.sum() > deltas.lengths[candidates].sum():
            return candidates
        is_hit = np.zeros(len(sizes), bool)
        is_hit[posting_rows[_concat_ranges(starts, lengths)]] = True
        return candidates[is_hit[candidates]]

    for row, size in enumerate(sizes):
        is_candidate = denominator * np.minimum(size, sizes) >= numerator * np.maximum(
            size, sizes
        )
        is_candidate &= is_single_block | (blocks != blocks[row])
        if roots is not None:
            is_candidate &= roots != roots[row]
        candidates = filter_candidates(
            row, row + 1 + np.flatnonzero(is_candidate[row + 1 :])
        )
        if not len(candidates):
            continue
        intersection_sizes = (
            size + sizes[candidates] - deltas.differences(row, candidates)
        ) // 2
        union_sizes = size + sizes[candidates] - intersection_sizes
        is_similar = denominator * intersection_sizes >= numerator * union_sizes
        if is_similar.any():
            yield row, candidates[is_similar], intersection_sizes[
                is_similar
            ], union_sizes[is_similar]


class _DeltaEncodedSets:
    """Sets encoded as additions to and removals from a consensus set: the elements present in a majority of them.

    The symmetric difference of two sets equals that of their deltas, so the cost of comparing near-duplicates scales
    with their edits rather than their sizes. The total size of the deltas never exceeds that of the sets.
    """

    def __init__(self, sets: pa.ListArray):
        parent_rows = sets.value_parent_indices().to_numpy()
        _, codes, counts = np.unique(
            sets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        in_consensus = 2 * counts > len(sets)
        consensus = np.flatnonzero(in_consensus)
        is_added = ~in_consensus[codes]
        is_missing = np.ones((len(sets), len(consensus)), bool)
        is_missing[
            parent_rows[~is_added], np.searchsorted(consensus, codes[~is_added])
        ] = False
        missing_rows, missing_positions = np.nonzero(is_missing)

        parent_rows = np.append(parent_rows[is_added], missing_rows)
        self.lengths = np.bincount(parent_rows, minlength=len(sets))
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._codes = np.append(codes[is_added], consensus[missing_positions])[
            np.argsort(parent_rows, kind="stable")
        ]
        self._is_own = np.zeros(len(counts), bool)

    def differences(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the size of the symmetric difference between the set at `row` and each set at `other_rows`."""
        row_delta = self._codes[self._starts[row] :][: self.lengths[row]]
        lengths = self.lengths[other_rows]
        self._is_own[row_delta] = True
        shared_positions = np.flatnonzero(
            self._is_own[self._codes[_concat_ranges(self._starts[other_rows], lengths)]]
        )
        self._is_own[row_delta] = False
        return (
            len(row_delta)
            + lengths
            - 2
            * np.diff(np.searchsorted(shared_positions, np.cumsum(lengths)), prepend=0)
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
