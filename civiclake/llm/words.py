"""Vectorized word operations on batches of texts. Flat arrays avoid per-word Python overhead."""

import string
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate size of each chunk of texts. A text is never split across chunks, however long it is.
CHUNK_BYTES = 2_000_000

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "«»‹›“”„‘’‚…–—¡¿·\u00a0"


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to a few chunks of text, unless the session already sets a batch size.

    The default is 64 MB, and each running task holds several off-heap copies of a batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, 2 * CHUNK_BYTES)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive slices of `texts` that are small enough to split into words at once."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(
            np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES)
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `function` to chunks of texts, replacing nulls with empty strings."""
    configure_arrow_batch_size()

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk].fill_null("")) for chunk in iter_chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic, or Spark evaluates it twice: for a filter on its result and for the projection.
    return arrow_udf(apply, return_type).asNondeterministic()


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finalizer."""
    values = values.astype(np.uint64) + _MULTIPLIER
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hash(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Extend each polynomial hash in `hashes` with one more item."""
    return hashes * _MULTIPLIER + items


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct `values` in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert arrays of 64-bit hashes to a column of type array<bigint>."""
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), values
    )


def to_struct_array(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine named arrays into a struct column."""
    return pa.record_batch(fields).to_struct_array()


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `strings` and their start and end offsets."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def count_characters(strings: pa.Array, ascii_characters: str) -> np.ndarray:
    """Count the characters of each string that are in `ascii_characters`."""
    data, offsets = utf8_bytes(strings)
    is_target_byte = np.isin(np.arange(256), list(ascii_characters.encode()))
    return np.diff(np.searchsorted(np.flatnonzero(is_target_byte[data]), offsets))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of `n_texts` texts, in reading order.

    Word i is `vocabulary[codes[i]]` and belongs to the text at index `texts[i]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    n_texts: int

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping empty and whitespace-only strings."""
        encoded = lists.flatten().dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(lists)), lists.value_lengths().to_numpy()
        )
        words = cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(lists)
        )
        return words.where(
            words.each(pc.not_equal(pc.ascii_trim_whitespace(words.vocabulary), ""))
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalization."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase words with punctuation removed."""
        data, offsets = utf8_bytes(texts)
        cleaned_data = pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE))
        words = cls.split(
            pa.LargeStringArray.from_buffers(
                len(texts), pa.py_buffer(offsets), cleaned_data
            )
        )
        return words.rewritten(
            pc.utf8_trim(pc.utf8_lower(words.vocabulary), _TYPOGRAPHIC_MARKS)
        )

    def rewritten(self, vocabulary: pa.Array) -> "Words":
        """Map each word to the corresponding entry of `vocabulary`, dropping words that become empty."""
        encoded = vocabulary.cast(pa.string()).dictionary_encode()
        words = Words(
            encoded.dictionary, self.each(encoded.indices), self.texts, self.n_texts
        )
        return words.where(words.each(pc.not_equal(words.vocabulary, "")))

    def where(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean `mask`."""
        return (
            self
            if mask.all()
            else Words(
                self.vocabulary, self.codes[mask], self.texts[mask], self.n_texts
            )
        )

    def once_per_text(self) -> "Words":
        """Deduplicate the words within each text. Word order is not preserved."""
        pairs = distinct(self.texts << 32 | self.codes)
        return Words(self.vocabulary, pairs & 0xFFFFFFFF, pairs >> 32, self.n_texts)

    def each(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Look up each word's value in `vocab_values`, which has one value per vocabulary entry."""
        return np.asarray(vocab_values)[self.codes]

    def among(self, terms: Collection[str]) -> np.ndarray:
        """Return a boolean mask of the words that are in `terms`."""
        return self.each(
            pc.is_in(self.vocabulary, pa.array(list(terms), self.vocabulary.type))
        )

    def count(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, or sum their integer `weights` if given."""
        return np.bincount(self.texts, weights, self.n_texts).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return self.each(
            np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries))
        )

    def words_left(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.cumsum(self.count())[self.texts] - np.arange(len(self.texts))

    def window_hashes(self, word_hashes: np.ndarray, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word, truncated at the end of its text."""
        remaining = self.words_left()
        ngram_hashes = word_hashes
        for offset in range(1, size):
            ngram_hashes = extend_hash(
                ngram_hashes, np.roll(word_hashes, -offset) * (remaining > offset)
            )
        return mix_bits(ngram_hashes)


def distinct_hashes_per_text(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    """Return each text's sorted distinct `hashes`. `text_indices` maps each hash to its text and must be ascending."""
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1)).tolist()
    return [distinct(hashes[start:stop]) for start, stop in pairwise(offsets)]
