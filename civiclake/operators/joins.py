"""Null-safe joins, and cheap prefilters for large joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of key hashes that `prefilter_by_keys` broadcasts (16 MB).
MAX_BROADCAST_KEYS = 2_000_000

# The bitmap that `split_by_keys` broadcasts has at most 2**21 words (16 MB).
_WORD_INDEX_BITS = 21


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join on `keys`. Key columns appear once in the result.

    List the most selective key first, since Spark sorts by a prefix of it.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def prefilter_by_keys(
    df: DataFrame, key: str, *, to: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return a superset of the rows of `df` whose `key` occurs in `to`. A key's rows are kept or dropped together.

    If `to` has at most `max_keys` rows, most unmatched rows are dropped during the scan, before any shuffle. Otherwise
    `df` is returned unchanged. `to` is counted first, so it is read twice.
    """
    if to.count() > max_keys:
        return df
    key_hashes = to.select(xxhash64(key).alias("_key_hash"))
    return df.join(
        broadcast(key_hashes), xxhash64(key) == col("_key_hash"), "left_semi"
    )


def split_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    *,
    of: DataFrame,
    index_bits: int = _WORD_INDEX_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` may occur in `of` and rows whose keys do not. A key's rows stay together.

    Each part is a shuffle-free scan of `df` against a bitmap of key hashes. The bitmap's size is bounded, so more keys
    only raise the false positive rate, which is 7% at 10 million keys. Key types must match on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - index_bits)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    # If `_bits` were nullable, Spark would add a null filter for one of the joins and so build the bitmap twice.
    bitmap = broadcast(
        of.groupBy(word_index.alias("_word")).agg(
            coalesce(bit_or(bit_mask), lit(0)).alias("_bits")
        )
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bitmap, is_bit_set, "left_semi"), df.join(
        bitmap, is_bit_set, "left_anti"
    )
