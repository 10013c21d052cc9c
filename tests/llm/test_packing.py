from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import queries
from civiclake.llm.packing import (
    BatchShape,
    fill_batches,
    find_optimal_boundaries,
    plan_batches,
)
from civiclake.llm.tables import read_documents
from civiclake.llm.tokens import Tokenizer
from tests.builders import values
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    make_documents_df,
    make_keyed_documents_df,
    prose,
    table,
    add_conflicting_columns,
)

SCHEMA = "doc_id bigint, n_tokens bigint"
SMALL_BATCH_SHAPE = BatchShape(max_length=64, n_buckets=4, batch_tokens=200)


def count_expected_sequences(rows: list[tuple[int | None, str | None]]) -> Counter:
    encode = Tokenizer().encoding().encode_ordinary
    max_length = BatchShape().max_length
    encoded = [(key, tuple(encode(text or ""))) for key, text in rows]
    return Counter(
        (key, start, ids[start : start + max_length])
        for key, ids in encoded
        for start in range(0, len(ids), max_length)
    )


def count_packed_sequences(batches_df) -> Counter:
    sequence_counts = Counter()
    for batch in batches_df.collect():
        for ids, key, start, length in zip(
            batch.input_ids, batch.keys, batch.token_starts, batch.lengths, strict=True
        ):
            assert ids[length:] == [-1] * (batch.padded_length - length)
            sequence_counts[key, start, tuple(ids[:length])] += 1
    return sequence_counts


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    def compute_padding(boundaries) -> int:
        return sum(
            count * (min(b for b in boundaries if b >= length) - length)
            for length, count in histogram.items()
        )

    *shorter_lengths, max_length = lengths = sorted(histogram)
    actual = find_optimal_boundaries(
        np.array(lengths),
        np.array([histogram[length] for length in lengths]),
        n_buckets,
    )
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    assert len(actual) <= n_buckets and compute_padding(actual) == min(
        compute_padding([*splits, max_length]) for splits in candidates
    )


def test_breaks_ties_by_lower_boundary():
    assert find_optimal_boundaries(np.array([1, 2, 3]), np.array([1, 1, 1]), 2) == [
        1,
        3,
    ]


def test_batches_are_full_within_budget_and_independent_of_partitioning(
    spark, many_tasks
):
    rng = Random(0)
    docs_df = table(
        spark,
        [(doc_id, rng.choice([64, rng.randint(1, 150)])) for doc_id in range(900)],
        SCHEMA,
    )
    plan_df = plan_batches(docs_df, SMALL_BATCH_SHAPE)
    batches = defaultdict(list)
    for row in plan_df.collect():
        batches[row.batch_id].append(row)

    partial_batch_counts = Counter()
    for rows in batches.values():
        ((bucket, padded_length),) = {(row.bucket, row.padded_length) for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert (
            max(row.length for row in rows) <= padded_length
            and len(rows) * padded_length <= SMALL_BATCH_SHAPE.batch_tokens
        )
        partial_batch_counts[bucket] += (
            len(rows) < SMALL_BATCH_SHAPE.batch_tokens // padded_length
        )
    assert (
        sorted(batches) == list(range(len(batches)))
        and len(partial_batch_counts) == 4
        and max(partial_batch_counts.values()) <= 1
    )
    assert_same_table(plan_batches(docs_df.repartition(7), SMALL_BATCH_SHAPE), plan_df)
    assert values(
        plan_batches(docs_df, SMALL_BATCH_SHAPE, seed=1), "doc_id", "batch_id"
    ) != values(plan_df, "doc_id", "batch_id")


def test_filled_batches_decode_to_original_texts(spark):
    tokenizer = Tokenizer()
    texts = [
        *(prose(length, length) for length in range(1, 60, 3)),
        "Grüße 😀\n\n <|endoftext|>",
        prose(0, 20_000),
    ]
    token_columns = {
        "n_tokens": tokenizer.count("text"),
        "token_ids": tokenizer.ids("text"),
    }
    docs_df = make_documents_df(spark, texts).withColumns(token_columns)
    plan_df = plan_batches(docs_df, SMALL_BATCH_SHAPE)
    batches = {
        row.batch_id: row for row in fill_batches(plan_df, docs_df, pad_id=-1).collect()
    }

    token_ids_by_doc = defaultdict(list)
    for key, _, batch_id, slot, padded_length in values(
        plan_df, "doc_id", "token_start", "batch_id", "slot", "padded_length"
    ):
        batch = batches[batch_id]
        assert (batch.keys[slot], len(batch.input_ids[slot])) == (key, padded_length)
        assert set(batch.input_ids[slot][batch.lengths[slot] :]) <= {-1}
        token_ids_by_doc[key] += batch.input_ids[slot][: batch.lengths[slot]]
    assert tokenizer.encoding().decode_batch(list(token_ids_by_doc.values())) == texts


def test_length_batches_query_includes_token_ids_from_every_row(
    spark, many_tasks, tmp_path
):
    duplicate_key_rows = [
        (None, "the"),
        (None, "and"),
        (3, prose(3)),
        (3, prose(3)),
        (3, prose(4)),
    ]
    rows = [
        *duplicate_key_rows,
        (1, None),
        (2, ""),
        (4, prose(0, 5_000)),
        *((key, prose(key, key)) for key in range(5, 60)),
    ]
    make_keyed_documents_df(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert count_packed_sequences(
        queries.length_batches(spark, str(tmp_path))
    ) == count_expected_sequences(rows)


def test_per_word_tokenization_matches_full_text_encoding(spark, sample_dir):
    rng, tokenizer = Random(0), Tokenizer()
    fragments = [
        "a",
        "é",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "'s",
        "'",
        "12",
        "?!",
        " ",
        " ",
        "中文",
        "😀",
        "\x1c",
    ]
    edge_case_texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)),
    ]
    texts = [*edge_case_texts, *values(read_documents(spark, sample_dir), "text")]
    counts = [
        row[0]
        for row in make_documents_df(spark, texts)
        .select(tokenizer.count("text"))
        .collect()
    ]
    expected = tokenizer.encoding().encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert counts == list(map(len, expected))
    encoded = (
        make_documents_df(spark, texts).select(tokenizer.id_bytes("text")).collect()
    )
    id_type = tokenizer.id_type()
    assert [np.frombuffer(row[0], id_type).tolist() for row in encoded] == expected


def test_handles_null_empty_and_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, 70), (1, None), (2, 0), (3, 5), (3, 5), (3, 64)]
    plan_df = plan_batches(
        add_conflicting_columns(
            table(spark, rows, SCHEMA), "bucket", "length", "total"
        ),
        SMALL_BATCH_SHAPE,
    )
    assert values(plan_df, "doc_id", "token_start", "length", "padded_length") == [
        (None, 0, 64, 64),
        (None, 64, 6, 6),
        (3, 0, 5, 5),
        (3, 0, 5, 5),
        (3, 0, 64, 64),
    ]
    assert len(set(values(plan_df, "batch_id", "slot"))) == 5


def test_handles_empty_input_and_rejects_invalid_batch_shape(spark):
    assert plan_batches(table(spark, [], SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        BatchShape(max_length=100, batch_tokens=99)
