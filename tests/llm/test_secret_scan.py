"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from civiclake.llm import queries
from civiclake.llm.secret_scan import ENCODINGS, find_secrets, randomness, redact
from tests.builders import values
from tests.llm.corpora import (
    collect_by_key,
    make_documents_df,
    make_keyed_documents_df,
    prose,
    add_conflicting_columns,
)

NON_SECRET_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "internationalizations",
    "/usr/share/doc/python3/changelog",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "how-to-bake-bread-in-10-steps",
    "x1y2x1y2x1y2x1y2x1y2x1y2",
    "10000000000000000000000",
    "------------------------",
]
FAKE_SECRET_KEY = "q7ZtB0xKf3LwNc9RuH2mVe8YsD5aJp1G"


def find_spans_by_regex(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_tokens(encoding: str, length: int, n_tokens: int) -> list[str]:
    rng = Random(f"{encoding} {length}")
    return [
        "".join(rng.choices(ENCODINGS[encoding][0], k=length)) for _ in range(n_tokens)
    ]


def collect_secret_spans(spark, texts) -> list[list[tuple[str, int, int]]]:
    rows_by_id = collect_by_key(find_secrets(make_documents_df(spark, texts)))
    return [
        [tuple(span[:3]) for span in rows_by_id[doc_id].secrets]
        for doc_id in range(len(texts))
    ]


def test_pattern_spans_and_digest_match_reference_implementation(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "token",
        "API_KEY",
        "PassWord",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
        "Z9" * 4,
    ]
    fragments += ["0123456789ab", "token=", "secret='x"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)),
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for doc_id, row in collect_by_key(
        queries.secret_spans(spark, str(tmp_path))
    ).items():
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_spans_by_regex(
                texts[doc_id], whole_matches=True
            )
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected_spans
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(
    spark, tmp_path
):
    texts = [
        f"😀 token = '{'3f' * 12}'",
        f"ApiKey:AKIA{'Z' * 16}",
        "password = short, passwd=enough",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = [
        "assign:2:35,hex:11:35",
        "assign:0:27,access:7:27",
        "assign:18:31",
    ]
    assert values(
        queries.secret_spans(spark, str(tmp_path)),
        "doc_id",
        "n_assign",
        "spans",
        "base_sha256",
    ) == [
        (doc_id, 1, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected_spans)
    ]


@pytest.mark.parametrize(
    "encoding", ["decimal", "upper_hex", "base32", "base62", "base64url"]
)
def test_random_token_p_values_are_approximately_uniform(spark, encoding):
    results = (
        make_documents_df(spark, generate_random_tokens(encoding, 300, 600))
        .select(randomness(col("text")))
        .collect()
    )
    assert {row[0].encoding for row in results} == {encoding}
    quantiles = np.quantile(
        [row[0].p_value for row in results], [0.05, 0.25, 0.5, 0.75]
    )
    assert quantiles == pytest.approx([0.05, 0.25, 0.5, 0.75], abs=0.09)


def test_detects_random_tokens_and_ignores_non_secrets(spark):
    secret_keys = [
        token
        for encoding in ENCODINGS
        for length in (22, 40, 64)
        for token in generate_random_tokens(encoding, length, 20)
    ]
    detected_spans = collect_secret_spans(
        spark,
        [
            f"é {token}. {prose(token)}"
            for token in secret_keys + NON_SECRET_TOKENS * 20
        ],
    )
    is_detected = [
        [span[1:] for span in spans] == [(2, 2 + len(key))]
        for key, spans in zip(secret_keys, detected_spans, strict=False)
    ]
    assert np.mean(is_detected) >= 0.98
    assert [
        token
        for token, spans in zip(
            NON_SECRET_TOKENS, detected_spans[len(secret_keys) :], strict=False
        )
        if spans
    ] == []


def test_rejections_follow_benjamini_hochberg_per_length_bucket(spark):
    rng = Random(1)
    length_buckets = [
        [
            "".join(rng.choices("0123456789ABCDEF", [bias] * 4 + [1] * 12, k=length))
            for bias in biases
        ]
        for length, biases in [(40, [1] * 50 + [6] * 250), (100, [1] * 280 + [3] * 20)]
    ]
    docs_df = make_documents_df(spark, length_buckets[0] + length_buckets[1])
    p_values = np.array(
        [row[0].p_value for row in docs_df.select(randomness(col("text"))).collect()]
    ).reshape(2, -1)
    reported_ids = values(
        find_secrets(docs_df, 0.05).where("array_contains(secrets.kind, 'random')"),
        "doc_id",
    )

    rounded_p_values = 10 ** (-np.floor(-20 * np.log10(p_values)) / 20)
    sorted_p_values = np.sort(rounded_p_values)
    cutoffs = np.where(
        sorted_p_values <= 0.05 * np.arange(1, 301) / 300, sorted_p_values, 0
    ).max(axis=1, keepdims=True)
    assert (
        reported_ids == np.flatnonzero(rounded_p_values > cutoffs).tolist()
        and cutoffs[0] > 5 * cutoffs[1] > 0
    )


def test_handles_very_long_texts_and_tokens(spark):
    repeated_assignments = "😀 token=abcdef " * 5_000
    long_token = generate_random_tokens("base64", 200_000, 1)[0]
    detected_spans = collect_secret_spans(
        spark,
        [
            repeated_assignments,
            f"{'word ' * 400_000}{FAKE_SECRET_KEY}",
            long_token,
            "z" * 300_000,
        ],
    )
    assert detected_spans == [
        find_spans_by_regex(repeated_assignments),
        [("random", 2_000_000, 2_000_032)],
        [("random", 0, 200_000)],
        [],
    ]


def test_redaction_merges_overlapping_spans(spark):
    docs_df = make_documents_df(
        spark,
        [
            f"é token = '{'3f' * 15}', {FAKE_SECRET_KEY}!",
            FAKE_SECRET_KEY,
            "nothing here",
            "",
            None,
        ],
    )
    redacted_df = docs_df.join(find_secrets(docs_df), "doc_id").withColumn(
        "text", redact(col("text"), col("secrets"), "#")
    )
    texts = [text for _, text in values(redacted_df, "doc_id", "text")]
    assert texts == ["é token = '#', #!", "#", "nothing here", "", None]


def test_handles_null_keys_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        make_keyed_documents_df(
            spark,
            [
                (None, FAKE_SECRET_KEY),
                (1, FAKE_SECRET_KEY),
                (1, FAKE_SECRET_KEY),
                (1, None),
            ],
        ),
        "secrets",
        "matched",
        "span",
    )
    assert values(find_secrets(docs_df), "doc_id", "secrets.end") == [
        (None, [32]),
        (1, []),
        (1, [32]),
        (1, [32]),
    ]
    assert find_secrets(docs_df.limit(0)).isEmpty()
