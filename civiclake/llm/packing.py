"""Batch sequences of similar length, using bucket boundaries that minimise padding.

Spark computes a histogram of sequence lengths, which has at most `max_length` rows, and dynamic programming over it
selects the bucket boundaries. Each bucket is then split, in a seeded order, into batches that fill a token budget.
Planning shuffles only lengths, and row numbering within a large bucket is distributed across tasks. Filling shuffles
the token IDs twice: once to join with the plan and once to group by batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from civiclake.llm.spread import with_exclusive_prefix_sum
from civiclake.llm.tokens import Tokenizer
from civiclake.llm.words import configure_arrow_batch_size
from civiclake.storage import materialize

# Sentinel that is not a valid token ID in any vocabulary.
PAD_ID = -1


@dataclass(frozen=True)
class BatchShape:
    """Batching limits: `max_length` tokens per sequence and `batch_tokens` per batch, including padding."""

    max_length: int = 4096
    n_buckets: int = 16
    batch_tokens: int = 65_536

    def __post_init__(self):
        if not 0 < self.max_length <= self.batch_tokens or self.n_buckets < 1:
            raise ValueError(
                "There must be a bucket, and a batch must have room for the longest sequence."
            )


def pack_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    shape: BatchShape = BatchShape(),
    seed: int = 0,
    *,
    pad_id: int = PAD_ID,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each row once and pack the token IDs into padded batches. See `fill_batches` for the output schema.

    Every row is packed with its own text, even if keys are duplicated or null. Null and empty texts produce no
    sequences, and empty input returns an empty DataFrame.
    """
    row_id = struct(col(key).alias("key"), xxhash64(text).alias("text_hash"))
    id_type = tokenizer.id_type()
    tokenized = docs.select(
        row_id.alias("identity"), tokenizer.id_bytes(text).alias("token_ids")
    )
    n_tokens = (F.length("token_ids") / id_type.itemsize).cast("long")
    encoded = materialize(
        tokenized.withColumn("n_tokens", n_tokens), compression="zstd"
    )
    plan = plan_batches(encoded, shape, seed, key="identity")
    return fill_batches(
        plan, encoded, pad_id, key="identity", id_type=id_type
    ).withColumn("keys", col("keys.key"))


def plan_batches(
    docs: DataFrame,
    shape: BatchShape = BatchShape(),
    seed: int = 0,
    *,
    key: str = "doc_id",
    tokens: str = "n_tokens",
) -> DataFrame:
    """Split documents into sequences and assign each sequence to a batch.

    Returns one row per sequence with `key`, `token_start`, `length`, `bucket`, `padded_length`, `batch_id` and `slot`.
    Long documents are split into sequences of `max_length` plus a remainder, so every token belongs to exactly one
    sequence. Buckets, batches and slots are 0-based, and only the last batch in a bucket can be partial. Duplicate
    rows are each packed at independent positions, and null is a valid key. Rows with null or zero `tokens` produce no
    sequences, and empty input returns an empty DataFrame.
    """
    total, start, length, bucket = (
        col(name) for name in ("total", "token_start", "length", "bucket")
    )
    doc_sizes = materialize(
        docs.groupBy(
            col(key).alias("id"), col(tokens).cast("long").alias("total")
        ).count()
    )
    sequences = (
        doc_sizes.where(total > 0)
        .withColumn("use", explode(F.sequence(lit(1), "count")))
        .withColumn(
            "token_start", explode(F.sequence(lit(0), total - 1, lit(shape.max_length)))
        )
        .withColumn("length", least(total - start, lit(shape.max_length)).cast("int"))
    )

    histogram = sequences.groupBy("length").count().toArrow().sort_by("length")
    lengths = histogram["length"].to_numpy()
    counts = histogram["count"].to_numpy()
    boundaries = find_optimal_boundaries(lengths, counts, shape.n_buckets) or [
        shape.max_length
    ]
    batch_sizes = shape.batch_tokens // np.array(boundaries)
    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, lengths), counts, len(boundaries)
    ).astype(np.int64)
    batch_counts = -(-bucket_sizes // batch_sizes)

    bucketed = sequences.select(
        "id",
        start,
        length,
        size(F.filter(lit(boundaries), lambda boundary: boundary < length)).alias(
            "bucket"
        ),
        xxhash64(lit(seed), "id", total, start, "use").alias("draw"),
    )
    position = col("sum_before")
    batch_size = lit(batch_sizes.tolist())[bucket]
    first_batch_id = lit((np.cumsum(batch_counts) - batch_counts).tolist())[bucket]
    return with_exclusive_prefix_sum(
        bucketed, ["bucket"], ["draw", "id", "token_start"], lit(1)
    ).select(
        col("id").alias(key),
        start,
        length,
        bucket,
        lit(boundaries)[bucket].alias("padded_length"),
        (first_batch_id + floor(position / batch_size)).alias("batch_id"),
        (position % batch_size).cast("int").alias("slot"),
    )


def fill_batches(
    plan: DataFrame,
    docs: DataFrame,
    pad_id: int,
    *,
    key: str = "doc_id",
    token_ids: str = "token_ids",
    id_type: np.dtype | None = None,
) -> DataFrame:
    """Return one row per batch in `plan`, with its padded `input_ids` matrix.

    Each row has `batch_id`, `bucket` and `padded_length`, plus the arrays `keys`, `token_starts`, `lengths` and
    `input_ids`, ordered by slot. Rows in `docs` that share a key must have the same `token_ids`. Token IDs are arrays
    or, if `id_type` is given, packed binary values of that dtype, which reduces shuffle size.
    """
    start = col("token_start").cast("int")
    length = col("length")
    width = col("padded_length")
    if id_type is None:
        token_slice = F.slice("ids", start + 1, length)
        matrix = transform(
            "slots.ids",
            lambda ids: concat(ids, array_repeat(lit(pad_id), width - size(ids))),
        )
    else:
        token_slice = substring(
            "ids", start * id_type.itemsize + 1, length * id_type.itemsize
        )
        matrix = _matrix_from_bytes(col("slots.ids"), width, id_type, pad_id)

    # Wrap the key in a struct so that the join is null-safe and can reuse the deduplication shuffle.
    join_key = struct(col(key).alias("key")).alias("id")
    deduplicated_docs = docs.select(
        join_key, col(token_ids).alias("ids")
    ).dropDuplicates(["id"])
    batch_cols = ["batch_id", "bucket", "padded_length"]
    slot = struct(
        "slot",
        col("id.key").alias("key"),
        "token_start",
        "length",
        token_slice.alias("ids"),
    )
    return (
        plan.select(join_key, "token_start", "length", "slot", *batch_cols)
        .join(deduplicated_docs, "id")
        .select(*batch_cols, slot.alias("slot"))
        .repartition("batch_id")
        .groupBy(*batch_cols)
        .agg(sort_array(collect_list("slot")).alias("slots"))
        .select(*batch_cols, "slots.key", "slots.token_start", "slots.length", matrix)
        .toDF(*batch_cols, "keys", "token_starts", "lengths", "input_ids")
    )


def _matrix_from_bytes(
    sequences: Column, width: Column, id_type: np.dtype, pad_id: int
) -> Column:
    """Decode a batch's binary `sequences` into token ID arrays padded to `width`."""

    def decode_and_pad(batches: pa.Array, widths: pa.Array) -> pa.Array:
        n_slots = batches.value_lengths().to_numpy()
        offsets = np.append(0, np.cumsum(np.repeat(widths.to_numpy(), n_slots)))
        padded = np.full(offsets[-1], pad_id, np.int32)
        for offset, sequence in zip(
            offsets[:-1].tolist(), batches.flatten().to_pylist(), strict=True
        ):
            ids = np.frombuffer(sequence, id_type)
            padded[offset : offset + len(ids)] = ids
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_slots)), pa.ListArray.from_arrays(offsets, padded)
        )

    configure_arrow_batch_size()
    return arrow_udf(decode_and_pad, "array<array<int>>")(sequences, width)


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return the upper bounds of up to `n_buckets` buckets that minimise padding for a length histogram.

    `lengths` must be sorted in ascending order. Ties are broken in favour of the lowest boundaries.
    """
    upper_bounds = np.append(0, lengths).astype(np.int64)
    cumulative_counts = np.append(0, np.cumsum(counts, dtype=np.int64))
    padded_tokens = upper_bounds * cumulative_counts
    backpointers = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        padded_tokens, splits = _add_bucket(
            padded_tokens, upper_bounds, cumulative_counts
        )
        backpointers.append(splits)

    bucket_ends = [len(lengths)]
    for splits in reversed(backpointers):
        bucket_ends.append(splits[bucket_ends[-1]])
    return sorted({int(upper_bounds[end]) for end in bucket_ends if end})


def _add_bucket(
    prev_costs: np.ndarray, upper_bounds: np.ndarray, cumulative_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram prefix's minimum padded token count with one more bucket, and that bucket's start index.

    Uses divide-and-conquer optimisation: the optimal split never decreases as the prefix grows, so solving the middle
    prefix narrows the search range for those on either side.
    """
    min_costs = np.zeros_like(prev_costs)
    splits = np.zeros_like(prev_costs)
    stack = [(1, len(prev_costs) - 1, 0, len(prev_costs) - 1)]
    while stack:
        low, high, min_split, max_split = stack.pop()
        if low <= high:
            mid = (low + high) // 2
            starts = slice(min_split, min(max_split, mid - 1) + 1)
            costs = prev_costs[starts] + upper_bounds[mid] * (
                cumulative_counts[mid] - cumulative_counts[starts]
            )
            split = min_split + int(costs.argmin())
            min_costs[mid], splits[mid] = costs[split - min_split], split
            stack += [
                (low, mid - 1, min_split, split),
                (mid + 1, high, split, max_split),
            ]
    return min_costs, splits
