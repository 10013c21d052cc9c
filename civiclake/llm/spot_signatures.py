"""Document fingerprints based on Theobald et al., "SpotSigs: Robust and Efficient Near Duplicate Detection" (2008).

A spot signature is a common word (the anchor) plus a chain of the content words that follow it. A fingerprint is the
set of a text's signatures. Anchors are frequent in prose and rare in menus and ads, so it mostly reflects the prose.

Fingerprints are partitioned by size, since sets of very different sizes cannot be similar. Within a partition, prefix
filtering looks up only each set's rarest signatures, enough that any similar set must share at least one.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    split,
    transform,
    when,
    xxhash64,
)

from civiclake.functions import ColumnOrName, as_column, bind
from civiclake.llm import set_matching
from civiclake.llm.columns import with_struct_fields
from civiclake.llm.set_matching import BLOCK_ELEMENTS, SizeBands
from civiclake.llm.spread import salted_join
from civiclake.llm.stop_words import STOP_WORDS
from civiclake.llm.words import (
    Words,
    extend_hash,
    mix_bits,
    distinct_hashes_per_text,
    text_udf,
)
from civiclake.storage import materialize, stored

# Each signature in a fingerprint takes 11 Base64 characters plus a space separator.
_SIGNATURE_WIDTH = 12


@dataclass(frozen=True)
class SpotSignatureExtractor:
    """Builds a signature from each anchor and the `chain_length` content words that follow at a stride of `distance`.

    Anchors are skipped within a chain, and case and punctuation are ignored. A chain is truncated at the end of the
    text but needs at least one word. If a text has no valid chain, every word is treated as an anchor, so only texts
    without words have an empty fingerprint.
    """

    anchors: frozenset[str] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1

    def signatures(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit signature hashes of each text in ascending order."""
        words = Words.plain(texts)
        hashes = words.hashes()
        is_anchor = words.among(self.anchors)
        content_hashes = np.append(hashes[~is_anchor], np.uint64(0))
        content_offsets = np.cumsum(~is_anchor)
        content_ends = np.cumsum(words.count(~is_anchor))[words.texts]

        is_chain_start = is_anchor & (content_offsets + self.distance <= content_ends)
        chain_starts = np.flatnonzero(
            is_chain_start | (words.count(is_chain_start) == 0)[words.texts]
        )
        chain_hashes = hashes[chain_starts]
        for step in range(1, self.chain_length + 1):
            positions = content_offsets[chain_starts] + step * self.distance - 1
            chain_hashes = extend_hash(
                chain_hashes,
                content_hashes[
                    np.where(positions < content_ends[chain_starts], positions, -1)
                ],
            )
        return distinct_hashes_per_text(
            mix_bits(chain_hashes), words.texts[chain_starts], words.n_texts
        )


def fingerprint(
    text: ColumnOrName, spotter: SpotSignatureExtractor = SpotSignatureExtractor()
) -> Column:
    """Return the space-separated signatures of each full text, independent of other rows. Null is treated as empty."""

    def serialize_signatures(signatures: np.ndarray) -> bytes:
        padded_bytes = np.zeros((len(signatures), 9), np.uint8)
        padded_bytes[:, :8] = signatures.astype(">u8").view(np.uint8).reshape(-1, 8)
        encoded = bytearray(base64.b64encode(padded_bytes.tobytes()))
        encoded[_SIGNATURE_WIDTH - 1 :: _SIGNATURE_WIDTH] = b" " * len(signatures)
        return bytes(encoded[:-1])

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(serialize_signatures, spotter.signatures(texts)), pa.string()
        )

    return text_udf(encode, "string")(as_column(text))


def jaccard_similarity(
    left: ColumnOrName, right: ColumnOrName, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below `threshold`.

    Two empty or null fingerprints have similarity 1. The comparison is skipped if the sizes alone rule out `threshold`.
    """

    def compare(pair: Column) -> Column:
        first, second = pair[0], pair[1]
        sizes = [ceil(octet_length(col) / _SIGNATURE_WIDTH) for col in (first, second)]

        def compute_jaccard(intersection_size: Column) -> Column:
            similarity = intersection_size / (sum(sizes) - intersection_size)
            return when(similarity >= threshold, similarity).otherwise(0.0)

        fails_size_filter = least(*sizes) / greatest(*sizes) < threshold
        score = bind(
            F.size(array_intersect(split(first, " "), split(second, " "))),
            compute_jaccard,
        )
        return when(first == second, 1.0).when(fails_size_filter, 0.0).otherwise(score)

    return bind(
        array(*(coalesce(as_column(col), lit("")) for col in (left, right))), compare
    )


def matching_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    spotter: SpotSignatureExtractor = SpotSignatureExtractor(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return one row per document with its integer `key`, `n_signatures`, `component_id` and `n_links`.

    Documents are linked if the Jaccard similarity of their fingerprints is at least `threshold`, with no false
    negatives. `component_id` is the minimum key in the connected component. Null texts, texts without words and null
    keys are never linked, and null keys get a null component. Duplicate rows are linked to each other. Empty input
    yields empty output.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    groups = _cluster_texts(texts, spotter, SizeBands(threshold), block_elements)
    return groups.toDF(key, "n_signatures", "component_id", "n_links")


@stored
def _cluster_texts(
    texts: DataFrame,
    spotter: SpotSignatureExtractor,
    partitions: SizeBands,
    block_elements: int,
) -> DataFrame:
    set_struct = set_matching.describe_set(
        spotter.signatures, F.col("text"), with_elements=True
    )
    members = materialize(with_struct_fields(texts, set_struct).drop("text"))
    sets = set_matching.deduplicate_sets(members)
    indexed_sets = materialize(
        sets.join(members.select("id", "digest", "elements"), ["id", "digest"])
        .dropDuplicates(["id", "digest"])
        .withColumn("set", monotonically_increasing_id())
    )
    tiled = set_matching.assign_tiles(
        indexed_sets,
        _build_prefix_filter_keys(indexed_sets, partitions),
        block_elements,
    )
    return set_matching.find_linked_components(
        members.drop("elements"), sets, tiled, partitions.threshold
    )


@stored
def _build_prefix_filter_keys(sets: DataFrame, partitions: SizeBands) -> DataFrame:
    """Build each set's candidate join keys by hashing a size band with a rare signature that other sets also contain.

    If similar sets must share at least k signatures, the rarest shared one cannot be among the k - 1 most frequent
    signatures of either set, so those are pruned.
    """
    size = F.col("size")
    postings = sets.select("set", "size", explode("elements").alias("signature"))
    shared_signatures = materialize(
        postings.groupBy("signature")
        .agg(count("*").alias("sets"), F.min("set").alias("first"))
        .where(F.col("sets") > 1)
    )
    frequency_window = Window.partitionBy("set").orderBy(desc("sets"), "signature")
    keys = transform(
        partitions.of_column(size),
        lambda band: transform("rare", lambda signature: xxhash64(band, signature)),
    )
    return (
        salted_join(
            postings, shared_signatures, "signature", frequency="sets", by=["set"]
        )
        .withColumn("rank", row_number().over(frequency_window))
        .where(F.col("rank") >= partitions.least_overlap_column(size))
        .groupBy("set", "size")
        .agg(collect_list("signature").alias("rare"), F.min("first").alias("anchor"))
        .select("set", "size", "anchor", flatten(keys).alias("probes"))
        .withColumn("posted", F.col("probes"))
    )
