"""Exact Jaccard similarity self-join on word shingles, using partition-based candidate filtering.

Implements Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). Each size band
hash-partitions the shingles into its own number of segments. If two similar sets differ in at most d shingles,
allocate a budget of d + 1 units, with 0, 1 or 2 per segment. By the pigeonhole principle, some segment then has fewer
differences than units. The first unit therefore probes for equal subsets, and the second for subsets one deletion
apart. Each set allocates its units to the shortest posting lists, which avoids probing on boilerplate.

Deletion neighbourhoods are as large as the corpus, so subset frequencies are computed first to prune sets whose whole
budget can go to unique subsets. Only the remaining candidates, usually few, are fully indexed.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
)

from civiclake.llm import set_matching
from civiclake.llm.columns import with_struct_fields
from civiclake.llm.set_matching import BLOCK_ELEMENTS, SetExtractor, SizeBands
from civiclake.llm.spread import salted_join
from civiclake.llm.words import (
    Words,
    to_list_array,
    iter_chunk_slices,
    mix_bits,
    distinct_hashes_per_text,
)
from civiclake.operators.joins import prefilter_by_keys
from civiclake.storage import materialize, stored

# Segments per budget unit. Extra segments let a set skip empty and frequent subsets without allocating a second unit.
_SEGMENTS_PER_UNIT = 1.1
_ENTRIES_PER_BATCH = 200_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return one row per document with its integer `key`, `n_shingles`, `component_id` and `n_links`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`. The component ID
    is the smallest key in the connected component. Text is split on ASCII whitespace and A-Z is lowercased. A text
    with fewer than `shingle_words` words is treated as a single shingle.

    A null or blank text has no shingles and forms a singleton component. A row with a null key has no links and a
    null component. Duplicate rows are preserved and linked to each other. Empty input returns an empty result.
    """
    groups = _cluster_texts(
        _select_texts(docs, key, text),
        shingle_words,
        SizeBands(threshold),
        block_elements,
    )
    return groups.toDF(key, "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest key in each group as defined by `find_near_duplicate_groups`.

    Rows that share a key are kept or dropped together. Link counts are not needed, so comparisons are skipped between
    near-duplicates already known to be in the same group.
    """
    drop_key = f"{key}_to_drop"
    duplicate_ids = _find_duplicate_ids(
        _select_texts(docs, key, text),
        shingle_words,
        SizeBands(threshold),
        block_elements,
    ).toDF(drop_key)
    return docs.join(duplicate_ids, docs[key] == duplicate_ids[drop_key], "left_anti")


@stored
def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return the pairs of distinct sets linked by `find_near_duplicate_groups`, identifying each set by its smallest key."""
    bands = SizeBands(threshold)
    index = _build_index(_select_texts(docs, key, text), shingle_words, bands)
    return set_matching.find_similar_pairs(
        set_matching.assign_tiles(index.suspects, index.keys, block_elements),
        bands.threshold,
    )


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's `size`-word shingles in ascending order."""
    words = Words.split(pc.ascii_lower(texts))
    is_start = words.words_left() >= np.minimum(words.count(), size)[words.texts]
    return distinct_hashes_per_text(
        words.window_hashes(words.hashes(), size)[is_start],
        words.texts[is_start],
        words.n_texts,
    )


def _select_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))


@stored
def _cluster_texts(
    texts: DataFrame, shingle_words: int, bands: SizeBands, block_elements: int
) -> DataFrame:
    index = _build_index(texts, shingle_words, bands)
    tiled_sets = set_matching.assign_tiles(index.suspects, index.keys, block_elements)
    return set_matching.find_linked_components(
        index.members, index.sets, tiled_sets, bands.threshold
    )


@stored
def _find_duplicate_ids(
    texts: DataFrame, shingle_words: int, bands: SizeBands, block_elements: int
) -> DataFrame:
    """Return the IDs that share a shingle set or a connected component with a smaller ID."""
    index = _build_index(texts, shingle_words, bands)
    exact_duplicates = (
        index.members.where(col("size") > 0)
        .dropna(subset="id")
        .join(index.sets, ["id", "digest"], "left_anti")
    )
    near_duplicates = set_matching.components(
        index.suspects, index.keys, bands.threshold, block_elements
    )
    return exact_duplicates.select("id").union(near_duplicates.select("node"))


class _SimilarityIndex(NamedTuple):
    """Document digests, distinct shingle sets, candidate sets that may have a match, and the candidates' index keys."""

    members: DataFrame
    sets: DataFrame
    suspects: DataFrame
    keys: DataFrame


def _build_index(
    texts: DataFrame, shingle_words: int, bands: SizeBands
) -> _SimilarityIndex:
    extract_sets = partial(shingle_sets, size=shingle_words)
    summary = set_matching.describe_set(extract_sets, col("text"), with_elements=False)
    members = materialize(
        with_struct_fields(texts, summary).select("id", "size", "digest")
    )
    sets = set_matching.deduplicate_sets(members)

    keyed_texts = texts.where(col("id").isNotNull())
    unpruned_sets = materialize(
        sets.join(
            _find_isolated_sets(keyed_texts, sets, extract_sets, bands),
            "id",
            "left_anti",
        )
    )
    candidates = materialize(_with_elements(unpruned_sets, keyed_texts, extract_sets))
    _clean_up_shuffle_files(texts.sparkSession)
    keys = _allocate_index_keys(candidates, bands)
    _clean_up_shuffle_files(texts.sparkSession)
    return _SimilarityIndex(members, sets, candidates, keys)


def _clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a driver JVM garbage collection to release the shuffle files of materialized steps.

    Executors keep these files until their plans are garbage collected. Spark only forces a collection every 30
    minutes, so large shuffles from successive steps would otherwise accumulate on disk.
    """
    spark._jvm.System.gc()


def _n_segments(bands: SizeBands, band: int) -> int:
    return ceil(
        _SEGMENTS_PER_UNIT * (bands.most_differences(bands.tops[band], band) + 1)
    )


def _partition_elements(
    elements: np.ndarray, bands: SizeBands, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment and each segment's signature.

    Signatures are additive, so an element can be deleted by subtracting its hash.
    """
    n_segments = _n_segments(bands, band)
    segments = (elements % np.uint64(n_segments)).astype(np.int64)
    signatures = mix_bits(np.arange(n_segments) + (band << 32))
    np.add.at(signatures, segments, elements)
    return segments, signatures


def _find_isolated_sets(
    texts: DataFrame, sets: DataFrame, extract_sets: SetExtractor, bands: SizeBands
) -> DataFrame:
    """Return the IDs of sets whose unique subsets outnumber the allowed differences in each of their bands."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                row_sets = enumerate(extract_sets(batch["text"][chunk].fill_null("")))
                rows = [
                    (row, band, elements)
                    for row, elements in row_sets
                    for band in bands.of(len(elements))
                ]
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk].take(
                            pa.array([row for row, _, _ in rows], pa.int64())
                        ),
                        "band": pa.array([band for _, band, _ in rows], pa.int32()),
                        "subsets": to_list_array(
                            [
                                _partition_elements(elements, bands, band)[1]
                                for _, band, elements in rows
                            ]
                        ),
                    }
                )

    # A subset is unique to a set if its frequency equals the number of copies of that set.
    subset_counts = (
        texts.mapInArrow(
            compute_signatures, "id bigint, band int, subsets array<bigint>"
        )
        .select(explode("subsets").alias("subset"), "band", "id")
        .groupBy("subset", "band")
        .agg(count("*").alias("copies"), F.min("id").alias("id"))
        .groupBy("id", "copies", "band")
        .agg(count("*").alias("own_subsets"))
    )
    # Counts are ambiguous when distinct sets share an ID, so those sets fall back to the full index.
    unambiguous_sets = (
        sets.groupBy("id")
        .agg(
            count("*").alias("sets"),
            F.max("copies").alias("copies"),
            F.max("size").alias("size"),
        )
        .where(col("sets") == 1)
    )
    size = col("size")
    return (
        subset_counts.join(unambiguous_sets, ["id", "copies"])
        .where(col("own_subsets") > bands.most_differences_column(size, col("band")))
        .groupBy("id", "copies", "size")
        .count()
        .where(col("count") == F.size(bands.of_column(size)))
        .select("id")
    )


def _with_elements(
    sets: DataFrame, texts: DataFrame, extract_sets: SetExtractor
) -> DataFrame:
    """Add a surrogate `set` ID and the `elements` to `sets`. Elements are cheaper to recompute than to store."""
    return (
        prefilter_by_keys(texts, "id", to=sets)
        .join(sets, "id")
        .distinct()
        .withColumn(
            "derived",
            set_matching.describe_set(extract_sets, col("text"), with_elements=True),
        )
        .where(col("derived.digest") == col("digest"))
        .select(
            monotonically_increasing_id().alias("set"),
            *sets.columns,
            "derived.elements",
        )
    )


def _build_index_entries(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Return the `signature` of the subset and of each single-element deletion, per set, band and segment."""
    arrow_fields = {
        "set": pa.int64(),
        "size": pa.int64(),
        "band": pa.int32(),
        "segment": pa.int32(),
        "signature": pa.int64(),
        "is_deletion": pa.bool_(),
    }

    def build_set_entries(set_id: int, elements: np.ndarray, band: int) -> np.ndarray:
        segments, subset_signatures = _partition_elements(elements, bands, band)
        signatures = np.append(
            subset_signatures, subset_signatures[segments] - elements
        ).view(np.int64)
        is_deletion = np.arange(len(signatures)) >= len(subset_signatures)
        entry_segments = np.append(np.arange(len(subset_signatures)), segments)
        return np.stack(
            np.broadcast_arrays(
                set_id, len(elements), band, entry_segments, signatures, is_deletion
            )
        )

    def generate_entry_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, n_elements = [], 0
            for row, set_id in enumerate(batch["set"].to_pylist()):
                elements = batch["elements"][row].values.to_numpy().view(np.uint64)
                buffer += [
                    build_set_entries(set_id, elements, band)
                    for band in bands.of(len(elements))
                ]
                n_elements += len(elements)
                if n_elements >= _ENTRIES_PER_BATCH or row == len(batch) - 1:
                    yield pa.record_batch(
                        list(np.hstack(buffer)), list(arrow_fields)
                    ).cast(pa.schema(arrow_fields))
                    buffer, n_elements = [], 0

    schema = "set bigint, size bigint, band int, segment int, signature bigint, is_deletion boolean"
    return sets.select("set", "elements").mapInArrow(generate_entry_batches, schema)


@stored
def _allocate_index_keys(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Return the keys of the posting lists that each set `probes` and is `posted` in.

    Sets whose probes match no other set are omitted. Exact subsets are keyed by their signature, and deletions by its
    bitwise complement. A budget unit costs the total length of the posting lists it adds, and the most expensive units
    are dropped first.
    """
    signature = col("signature")
    is_deletion = col("is_deletion")
    unit = col("unit")
    n_subsets = col("subsets")
    n_deletions = col("deletions")
    entries = _build_index_entries(sets, bands)
    posting_stats = materialize(
        entries.groupBy("signature")
        .agg(
            count("*").alias("entries"),
            count_if(is_deletion).alias("deletions"),
            F.min("set").alias("first"),
        )
        .withColumn("subsets", col("entries") - n_deletions)
        .where((n_subsets > 0) & (col("entries") > 1))
    )
    lookups = (
        salted_join(
            entries, posting_stats, "signature", frequency="entries", by=["set"]
        )
        .repartition("set")
        .withColumn("unit", explode(when(is_deletion, lit([2])).otherwise(lit([1, 2]))))
        .withColumns(
            {
                "probe": when(is_deletion | (unit == 1), signature).otherwise(
                    bitwise_not(signature)
                ),
                "hits": when(is_deletion, n_subsets)
                .when(unit == 1, n_subsets - 1)
                .otherwise(n_deletions),
            }
        )
    )

    # A segment's second unit costs at least as much as its first, so it is never selected without the first.
    segment_window = Window.partitionBy("set", "band", "segment")
    first_cost, second_cost = (
        F.sum(when(unit == unit_number, col("hits"))).over(segment_window)
        for unit_number in (1, 2)
    )
    unit_cost = when(unit == 1, first_cost).otherwise(greatest(first_cost, second_cost))
    cost_desc_window = Window.partitionBy("set", "band").orderBy(
        desc("price"), desc("unit"), "segment"
    )
    n_segments = lit([_n_segments(bands, band) for band in range(len(bands.tops))])[
        col("band")
    ]
    excess_units = (
        2 * n_segments - bands.most_differences_column(col("size"), col("band")) - 1
    )
    is_probed = col("is_probed")
    return (
        lookups.withColumn("price", unit_cost)
        .withColumn(
            "is_probed",
            (dense_rank().over(cost_desc_window) > excess_units) & (col("hits") > 0),
        )
        .groupBy("set", "size")
        .agg(
            collect_set(when(is_probed, col("probe"))).alias("probes"),
            collect_set(
                when(is_deletion, bitwise_not(signature)).otherwise(signature)
            ).alias("posted"),
            F.min(when(is_probed, col("first"))).alias("anchor"),
        )
        .where(F.size("probes") > 0)
    )
