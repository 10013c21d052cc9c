import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil
from random import Random

from civiclake.llm import queries
from civiclake.llm.line_templates import drop_template_lines
from civiclake.llm.tables import read_documents
from tests.builders import values
from tests.llm.corpora import (
    make_documents_df,
    make_keyed_documents_df,
    prose,
    add_conflicting_columns,
)

NOTICE = "All rights reserved by the publisher of this site"
NAMES = "Ada Ben Cleo Dov Edda Finn Gus Hana".split()


def collect_cleaned_texts(docs_df, **options) -> list[str | None]:
    return [
        text
        for _, text in values(drop_template_lines(docs_df, **options), "doc_id", "text")
    ]


def drop_template_lines_reference(
    texts: list[str], min_documents: int = 5
) -> list[str]:
    def tokenize_and_mask(line: str) -> tuple[str, ...]:
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = [
            "<*>" if re.search(r"[0-9@]|://", token) else token for token in tokens
        ]
        return tuple(masked if 2 * masked.count("<*>") <= len(masked) else tokens)

    def get_fields(tokens: tuple[str, ...]) -> list[tuple]:
        return [
            (len(tokens), tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    texts_by_pattern = defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            texts_by_pattern[tokenize_and_mask(line)].add(text)
    field_support = Counter()
    for tokens, matching_texts in texts_by_pattern.items():
        field_support.update(dict.fromkeys(get_fields(tokens), len(matching_texts)))

    def infer_template(tokens: tuple[str, ...]) -> tuple | frozenset:
        support_counts = sorted(
            (field_support[field] for field in get_fields(tokens)), reverse=True
        )
        min_constant_tokens = max(ceil(len(support_counts) * Fraction(7, 10)), 5)
        if (
            min_constant_tokens > len(support_counts)
            or support_counts[min_constant_tokens - 1] < min_documents
        ):
            return tokens
        min_support = max(support_counts[min_constant_tokens - 1] / 2, min_documents)
        return frozenset(
            field for field in get_fields(tokens) if field_support[field] >= min_support
        )

    texts_by_template = defaultdict(set)
    for tokens, matching_texts in texts_by_pattern.items():
        texts_by_template[infer_template(tokens)] |= matching_texts
    dropped_patterns = {
        tokens
        for tokens in texts_by_pattern
        if tokens and len(texts_by_template[infer_template(tokens)]) >= min_documents
    }
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if tokenize_and_mask(line) not in dropped_patterns
        )
        for text in texts
    ]


def test_drops_recurring_templates_regardless_of_variable_values(spark):
    bodies = [f"{prose(name, 40)}\n\n  {prose(name * 2, 7)}\r" for name in NAMES]
    texts = [
        f"Page {i} of 90\nThis story was written by {name} in {name}ville for our readers\n{body}\n {NOTICE}\t"
        for i, (name, body) in enumerate(zip(NAMES, bodies, strict=True))
    ]
    assert collect_cleaned_texts(make_documents_df(spark, texts)) == bodies


def test_keeps_similar_non_template_lines(spark):
    texts = [
        f"In the {prose(name, 8)}\nThank you {name}\n{i} {i + 1} total"
        for i, name in enumerate(NAMES)
    ]
    assert collect_cleaned_texts(make_documents_df(spark, texts)) == texts


def test_keeps_long_lines_with_short_common_prefix(spark):
    texts = [f"{prose('opening', 16)} {prose(seed, 32)}" for seed in range(40)]
    assert collect_cleaned_texts(make_documents_df(spark, texts)) == texts


def test_constant_ratio_of_long_lines_is_measured_in_tokens(spark):
    def make_variants(length: int, n_variables: int) -> list[str]:
        words = prose(f"{length} {n_variables}", length).split()
        variable_positions = {
            2 + n * (length - 2) // n_variables for n in range(n_variables)
        }
        return [
            " ".join(
                name if i in variable_positions else word
                for i, word in enumerate(words)
            )
            for name in NAMES
        ]

    template_lines = [
        *make_variants(96, 5),
        *make_variants(96, 12),
        *make_variants(100, 30),
        *make_variants(5_000, 1_500),
    ]
    non_template_lines = [*make_variants(100, 31), *make_variants(5_000, 1_501)]
    assert (
        collect_cleaned_texts(
            make_documents_df(spark, template_lines + non_template_lines)
        )
        == [""] * len(template_lines) + non_template_lines
    )


def test_template_requires_min_distinct_texts(spark):
    log = "\n".join(f"Job {i} has finished well" for i in range(50))
    below_threshold = [log] * 9 + [f"{prose(i)}\nSeen four times" for i in range(4)]
    at_threshold = [f"{prose(-i)}\nSeen in five" for i in range(1, 6)]
    assert collect_cleaned_texts(
        make_documents_df(spark, below_threshold + at_threshold)
    ) == below_threshold + [prose(-i) for i in range(1, 6)]


def test_matches_reference_implementation(spark, many_tasks):
    rng = Random(0)

    def generate_line() -> str:
        length = rng.choice([1, 3, 6, 10, 20, 37])
        noise_rate = rng.choice([0, 0.1, 0.3])
        variable_tokens = ["7", "a@b", "x", "y", prose(rng.random(), 1)]
        return " ".join(
            rng.choice(variable_tokens) if rng.random() < noise_rate else "ab"[n % 2]
            for n in range(length)
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 5))) for _ in range(150)
    ]
    expected = drop_template_lines_reference(texts)
    assert collect_cleaned_texts(make_documents_df(spark, texts)) == expected != texts


def test_template_free_texts_query_matches_reference_implementation(spark, sample_dir):
    texts = [
        text for _, text in values(read_documents(spark, sample_dir), "doc_id", "text")
    ]
    actual = values(
        queries.template_free_texts(spark, sample_dir), "doc_id", "text", "n_chars"
    )
    assert [row[1:] for row in actual] == [
        (text, len(text)) for text in drop_template_lines_reference(texts)
    ]


def test_keep_first_preserves_lines_in_first_document(spark):
    rows = [
        (key, f"{NOTICE}\n{name}")
        for key, name in zip([None, 2, 2, 3, 4], NAMES, strict=False)
    ]
    cleaned_df = drop_template_lines(
        make_keyed_documents_df(spark, rows), keep_first=True
    )
    assert values(cleaned_df, "doc_id", "dropped_lines") == [
        (None, [0]),
        (2, []),
        (2, []),
        (3, [0]),
        (4, [0]),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_line = prose("long", 200_000)
    many_lines = "\n".join(["own line", NOTICE] * 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, NOTICE),
        (3, NOTICE),
        (3, f"other\n{NOTICE}"),
        (None, f"{NOTICE}\n\n"),
    ]
    docs_df = make_keyed_documents_df(
        spark, [*rows, (4, f"{long_line}\n{NOTICE}"), (5, many_lines)]
    )
    cleaned_df = drop_template_lines(
        add_conflicting_columns(docs_df, "_row", "_dropped", "dropped_lines", "line")
    )
    assert values(cleaned_df, "doc_id", "text") == [
        (None, "\n"),
        (1, None),
        (2, ""),
        (3, ""),
        (3, ""),
        (3, "other"),
        (4, long_line),
        (5, "\n".join(["own line"] * 30_000)),
    ]
    assert set(values(cleaned_df, "_row", "_dropped")) == {("untouched", "untouched")}


def test_handles_empty_input(spark):
    assert drop_template_lines(make_documents_df(spark, [])).isEmpty()
