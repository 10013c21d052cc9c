import re
from collections import Counter
from random import Random

from civiclake.llm import queries
from civiclake.llm.quality_rules import score_quality, measure
from civiclake.llm.tables import read_documents, read_labels
from tests.builders import values
from tests.llm.corpora import (
    collect_by_key,
    make_documents_df,
    make_keyed_documents_df,
    prose,
    add_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_corrupted_texts(seed: int) -> list[str]:
    """Return four differently corrupted variants of a generated text."""
    words = prose(seed, 120).split()
    return [
        " ".join(f"{word}###" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:20] for _ in range(5)),
    ]


def test_counts_match_reference_implementation(spark, sample_dir):
    rng = Random(0)
    fragments = [
        "a",
        "b",
        "a b",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b\x0c",
        " ",
        "\x1c",
        "😀",
        "<#>",
        "\0",
        "a " * 9,
    ]
    edge_case_texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)),
    ]
    texts = [
        *edge_case_texts,
        prose(1, 300_000) * 2,
        *values(read_documents(spark, sample_dir), "text"),
    ]
    actual = values(measure(make_documents_df(spark, texts)), "doc_id", *COUNT_COLUMNS)
    assert [row[1:] for row in actual] == list(map(counted, texts))


def test_base_rule_thresholds_are_exact(spark):
    def make_text_with_repeated_passage(n_unique_words: int) -> str:
        passage = " ".join(f"p{i}" for i in range(15))
        return " ".join([passage, *(f"w{i}" for i in range(n_unique_words)), passage])

    texts = [
        prose(1, 19),
        prose(1, 20),
        make_text_with_repeated_passage(70),
        make_text_with_repeated_passage(69),
    ]
    assert values(
        score_quality(measure(make_documents_df(spark, texts))), "doc_id", "base_failed"
    ) == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_rejects_corrupted_texts_but_keeps_text_flagged_by_one_rule(spark):
    without_function_words = " ".join(
        word for word in prose("foreign", 150).split() if len(word) > 4
    )
    clean_texts = [
        without_function_words,
        *(prose(seed, 25 + 3 * seed) for seed in range(200)),
    ]
    verdicts = collect_by_key(
        score_quality(
            measure(
                make_documents_df(
                    spark,
                    clean_texts
                    + [
                        text
                        for seed in range(8)
                        for text in generate_corrupted_texts(seed)
                    ],
                )
            )
        )
    )
    assert [doc_id for doc_id, row in sorted(verdicts.items()) if row.kept] == list(
        range(len(clean_texts))
    )
    assert verdicts[0].flagged_by == ["few function words"]


def test_all_clean_or_all_corrupted_corpus_gets_uniform_verdict(spark):
    clean_df = make_documents_df(spark, [prose(seed, 20 + seed) for seed in range(300)])
    assert set(values(score_quality(measure(clean_df)), "kept")) == {True}
    assert set(
        values(
            score_quality(
                measure(make_documents_df(spark, generate_corrupted_texts(1) * 50))
            ),
            "kept",
        )
    ) == {False}


def test_verdicts_match_held_out_labels(spark, sample_dir):
    labels_df = read_labels(spark, sample_dir).withColumnRenamed("quality", "is_good")
    rows = (
        queries.quality_verdicts(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.kept == row.is_good for row in rows) >= 0.99 * len(rows) > 0


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(None, prose(1)), (1, None), (2, ""), (3, prose(2)), (3, prose(2))]
    docs_df = add_conflicting_columns(
        make_keyed_documents_df(spark, rows), "votes", "KEPT", "n_words", "label"
    )
    assert values(score_quality(measure(docs_df)), "doc_id", "kept", "label") == [
        (doc_id, is_kept, "untouched")
        for doc_id, is_kept in [
            (None, True),
            (1, False),
            (2, False),
            (3, True),
            (3, True),
        ]
    ]
    assert score_quality(measure(docs_df.limit(0))).isEmpty()
