"""Classify document quality using weak supervision.

Each rule passes a document, flags it or abstains. A label model estimates each rule's accuracy from the full unlabelled
corpus, and its posterior is used instead of requiring every rule to pass: a single noisy rule cannot reject a
document, but several rules in agreement can. Text is never shuffled.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, when

from civiclake.llm.columns import with_struct_fields
from civiclake.llm.label_model import ABSTAIN, FLAG, PASS, LabelModel, fit_label_model
from civiclake.llm.stop_words import STOP_WORDS
from civiclake.llm.words import (
    Words,
    to_struct_array,
    count_characters,
    extend_hash,
    mix_bits,
    text_udf,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Hard limits that apply regardless of rule votes.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": f"words in windows of {REPEAT_WINDOW} that occur more than once",
    "n_lines": "lines with a word",
    "n_non_letters": "ASCII digits and punctuation marks",
    "n_symbol_words": "words with a symbol",
    "n_letterless_words": "words of digits and punctuation only",
    "n_upper_words": "words of two or more characters in capitals",
    "n_exclamations": "words with an exclamation mark",
    "n_stop_words": "function words, in any case",
    "n_distinct_words": "different words",
    "n_distinct_pairs": "different pairs of neighbouring words",
    "n_top_word": "occurrences of the most frequent word",
    "n_stutters": "words that equal the one before",
}


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule that compares a SQL expression over the signals with pass and flag thresholds.

    The rule abstains between the thresholds and on texts that are too short. High values are flagged if `flags_at` is
    greater than `passes_at`; otherwise low values are flagged.
    """

    name: str
    measure: str
    passes_at: float
    flags_at: float
    min_words: int = 10

    def vote(self) -> Column:
        """Return the rule's vote: PASS, FLAG or ABSTAIN."""
        severity = (expr(self.measure) - self.passes_at) / (
            self.flags_at - self.passes_at
        )
        too_short = col("n_words") < max(self.min_words, 1)
        return (
            when(too_short, ABSTAIN)
            .when(severity >= 1, FLAG)
            .when(severity <= 0, PASS)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols / word_chars", 0.02, 0.05),
    QualityRule("words with symbols", "n_symbol_words / n_words", 0.05, 0.15),
    QualityRule("few letters", "n_non_letters / word_chars", 0.1, 0.2),
    QualityRule("words without letters", "n_letterless_words / n_words", 0.1, 0.25),
    QualityRule("capitals", "n_upper_words / n_words", 0.1, 0.4),
    QualityRule("exclamations", "n_exclamations / n_words", 0.05, 0.25),
    QualityRule(
        "few function words", "n_stop_words / n_words", 0.12, 0.05, min_words=40
    ),
    QualityRule("odd word length", "abs(word_chars / n_words - 6.5)", 3, 3.75),
    QualityRule("small vocabulary", "n_distinct_words / pow(n_words, 0.75)", 1.5, 1.1),
    QualityRule("repeated pairs", "n_distinct_pairs / n_words", 0.6, 0.45),
    QualityRule("one dominant word", "n_top_word / n_words", 0.15, 0.3, min_words=30),
    QualityRule("stutter", "n_stutters / n_words", 0.08, 0.25),
    QualityRule("repeated passages", "n_repeat_words / n_words", 0.2, 0.5),
    QualityRule("repeated lines", "n_dup_lines / n_lines", 0.25, 0.5),
)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a column for each of the `SIGNALS`, computed over the full text. Null or empty text yields zeros."""
    signals_udf = text_udf(
        _compute_signals, f"struct<{', '.join(f'{name}: bigint' for name in SIGNALS)}>"
    )
    return with_struct_fields(docs, signals_udf(col(text)))


def fit_rules(
    signals_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Fit a label model that estimates each rule's accuracy from all documents in `signals_df`."""
    return fit_label_model(
        signals_df.select(_rule_votes(rules).alias("votes")), len(rules)
    )


def score_quality(
    signals_df: DataFrame,
    model: LabelModel | None = None,
    rules: Sequence[QualityRule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Score documents, adding `votes`, `flagged_by`, the posterior `quality`, `base_failed` and `kept`.

    A document always fails if it has fewer than 20 words (including null and empty texts) or if more than 30% of its
    words are in repeated passages. Other documents are kept if `quality` is at least `min_quality`. Duplicate rows
    are each counted and get the same result, and empty input returns an empty DataFrame. If `model` is not provided,
    one is fitted first, which requires an extra pass over `signals_df`.
    """
    model = model or fit_rules(signals_df, rules)
    votes, n_words = col("votes"), col("n_words")
    flags = (when(votes[index] == FLAG, rule.name) for index, rule in enumerate(rules))
    return (
        signals_df.withColumn("votes", _rule_votes(rules))
        .withColumns(
            {
                "flagged_by": array_compact(array(*flags)),
                "quality": 1 - model.posterior_column(votes),
                "base_failed": (n_words < MIN_WORDS)
                | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
            }
        )
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_quality))
    )


def _rule_votes(rules: Sequence[QualityRule]) -> Column:
    return array(*(rule.vote().cast("tinyint") for rule in rules))


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = Words.split(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    vocab = words.vocabulary
    lengths = pc.utf8_length(vocab).to_numpy()
    symbol_counts = count_characters(vocab, SYMBOLS)
    non_letter_counts = count_characters(vocab, string.digits + string.punctuation)
    is_stop_word = pc.is_in(
        pc.utf8_trim(pc.utf8_lower(vocab), ".,;:"),
        pa.array(list(STOP_WORDS), vocab.type),
    )

    # Include the text index in each hash so that a single sort finds the duplicates within every text.
    hashes = mix_bits(words.texts << 32 | words.codes)
    n_remaining = words.words_left()
    word_counts = _count_occurrences(hashes)
    bigram_counts = _count_occurrences(
        extend_hash(hashes, np.roll(hashes, -1) * (n_remaining > 1))
    )
    top_word_count = np.zeros(words.n_texts, np.int64)
    np.maximum.at(top_word_count, words.texts, word_counts)
    repeat_cumsum = np.cumsum(
        (_count_occurrences(words.window_hashes(hashes, REPEAT_WINDOW)) > 1)
        & (n_remaining >= REPEAT_WINDOW)
    )
    in_repeated_ngram = (
        repeat_cumsum > np.pad(repeat_cumsum, (REPEAT_WINDOW, 0))[:-REPEAT_WINDOW]
    )

    def sum_per_text(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return words.count(words.each(vocab_values))

    def count_distinct(frequencies: np.ndarray) -> np.ndarray:
        return np.rint(np.bincount(words.texts, 1 / frequencies, words.n_texts)).astype(
            np.int64
        )

    return to_struct_array(
        {
            "n_words": words.count(),
            "word_chars": sum_per_text(lengths),
            "n_symbols": sum_per_text(symbol_counts),
            "n_dup_lines": lines.count() - lines.once_per_text().count(),
            "n_repeat_words": words.count(in_repeated_ngram),
            "n_lines": lines.count(),
            "n_non_letters": sum_per_text(non_letter_counts),
            "n_symbol_words": sum_per_text(symbol_counts > 0),
            "n_letterless_words": sum_per_text(non_letter_counts == lengths),
            "n_upper_words": sum_per_text(
                np.asarray(pc.utf8_is_upper(vocab)) & (lengths > 1)
            ),
            "n_exclamations": sum_per_text(count_characters(vocab, "!") > 0),
            "n_stop_words": sum_per_text(is_stop_word),
            "n_distinct_words": count_distinct(word_counts),
            "n_distinct_pairs": count_distinct(bigram_counts) - (words.count() > 0),
            "n_top_word": top_word_count,
            "n_stutters": words.count(
                (hashes == np.roll(hashes, -1)) & (n_remaining > 1)
            ),
        }
    )


def _count_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return, for each element of `hashes`, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse]
