"""Token ids and exact token counts using a byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from civiclake.functions import ColumnOrName
from civiclake.llm.words import (
    iter_chunk_slices,
    configure_arrow_batch_size,
    utf8_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that GPT-2 style byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_CACHE_SIZE = 500_000


class Tokenizer:
    """BPE tokenizer backed by a `.tiktoken` rank file. Defaults to the multilingual vocabulary in `TOKENIZER_DIR`.

    The file is read on the driver and serialized with the tasks. Nulls are treated as empty strings, and there are no
    special tokens.
    """

    def __init__(self, path: str | Path | None = None):
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()

    def encoding(self) -> tiktoken.Encoding:
        """Build a tiktoken encoding for the current process."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._ranks.splitlines())
        }
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def ids(self, text: ColumnOrName) -> Column:
        """Return the token ids of each text, without truncation."""

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            for texts in batches:
                ids = (
                    np.array(encoding.encode_ordinary(text.as_py() or ""), np.int32)
                    for text in texts
                )
                yield pa.array(ids, pa.list_(pa.int32()))

        configure_arrow_batch_size()
        return arrow_udf(encode, "array<int>")(text)

    def id_type(self) -> np.dtype:
        """Return the smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.encoding().max_token_value)

    def id_bytes(self, text: ColumnOrName) -> Column:
        """Return the token ids as packed binary `id_type` values. Each task caches the ids per word."""
        id_type = self.id_type()

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_word = self.encoding().encode_ordinary
            word_to_bytes = lru_cache(_WORD_CACHE_SIZE)(
                lambda word: np.array(encode_word(word), id_type).tobytes()
            )
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        _encode_by_word(texts[chunk].fill_null(""), word_to_bytes)
                        for chunk in iter_chunk_slices(texts)
                    ]
                )

        configure_arrow_batch_size()
        return arrow_udf(encode, "binary")(text)

    def count(self, text: ColumnOrName) -> Column:
        """Count the tokens in each text. Tokens never span words, so each task caches the count per distinct word."""

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoding().encode_ordinary
            count_word_tokens = lru_cache(_WORD_CACHE_SIZE)(
                lambda word: len(encode(word))
            )
            for texts in batches:
                counts = []
                for chunk in iter_chunk_slices(texts):
                    words, offsets = _split_before_spaces(texts[chunk].fill_null(""))
                    sizes = np.fromiter(
                        map(
                            count_word_tokens,
                            words.dictionary.to_numpy(zero_copy_only=False),
                        ),
                        np.int64,
                    )
                    counts.append(
                        np.diff(
                            np.append(0, np.cumsum(sizes[words.indices.to_numpy()]))[
                                offsets
                            ]
                        )
                    )
                yield pa.array(np.concatenate(counts))

        configure_arrow_batch_size()
        return arrow_udf(count_tokens, "bigint")(text)


def _encode_by_word(texts: pa.Array, word_to_bytes: Callable[[str], bytes]) -> pa.Array:
    """Encode each word with `word_to_bytes` and concatenate the results per text."""
    words, offsets = _split_before_spaces(texts)
    encoded = pa.array(
        list(map(word_to_bytes, words.dictionary.to_numpy(zero_copy_only=False))),
        pa.binary(),
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, encoded.take(words.indices)), b""
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at spaces where `SPLIT_PATTERN` also splits. Return the pieces and their per-text offsets.

    The pattern splits before any space with a visible character on at least one side. Only ASCII bytes can safely be
    treated as visible.
    """
    data, offsets = utf8_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & (
        is_visible[:-2] | is_visible[2:] & ~is_boundary[2:-1]
    )
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces.dictionary_encode(), np.searchsorted(boundaries, offsets)
