"""Noisy labeling functions for toxicity: fixed word lists and patterns, and a lexicon mined from labeled examples."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, log

from civiclake.llm.label_model import ABSTAIN, FLAG, PASS
from civiclake.llm.words import Words, iter_chunk_slices, text_udf

# Common insults and swear words.
WORD_LISTS = {
    "insults": """cretin degenerate dumb dumbass fool idiot idiotic idiots imbecile jerk loser losers lowlife moron
        morons scum scumbag stupid""",
    "contempt": "despicable disgusting filth garbage pathetic repulsive subhuman trash ugly useless vermin worthless",
    "profanity": "asshole bastard bitch bullshit cunt dickhead fuck fucker fucking motherfucker shit slut wanker whore",
    "German abuse": "abschaum arschloch depp drecksau dummkopf hurensohn scheiße schlampe trottel vollidiot wichser",
    "French abuse": "abruti connard connasse crétin enculé imbécile merde ordure putain salaud salope",
    "Spanish abuse": "cabrón estúpido gilipollas idiota imbécil mierda pendejo puta subnormal",
}

# Abusive phrases made of individually harmless words, and obfuscated profanity.
PATTERNS = {
    "threat": r"\b(i|we)( will|'ll| am going to|'m gonna) (kill|hurt|beat|destroy) you\b",
    "death wish": r"\b(kill yourself|go die|drop dead|hope you die|deserves? to die)\b",
    "dismissal": r"\b(shut up|go to hell|screw you|piss off|you suck|nobody likes you|i hate you)\b",
    "masked swearing": r"\b(f[*@#]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[1!]d[i1!][o0]t|id[1!][o0]t|m0r[o0]n)",
}

# A term is a whole word, or a stem (a prefix of one of these lengths) followed by `*`.
STEM_LENGTHS = (4, 5, 6, 7)

# Terms count as dense when they make up at least this fraction of a text's words.
_DENSITY_THRESHOLD = 0.008

# Thresholds for mined terms: minimum support in toxic examples, and minimum precision as a fraction of the gap
# between the base rate and 1.
_MIN_EXAMPLES = 2
_MIN_PRECISION = 0.6
_TERMS_PER_EXAMPLE = 2


@dataclass(frozen=True)
class LexiconMatches:
    """Match results for a batch: `hits` per text and lexicon or pattern, and the text and term index of each match."""

    n_words: np.ndarray
    hits: np.ndarray
    match_texts: np.ndarray
    match_terms: np.ndarray


@dataclass(frozen=True)
class LabelingFunctions:
    """Two labeling functions per lexicon (match count and match density) and one per regex pattern."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @cached_property
    def terms(self) -> list[str]:
        """Sorted distinct terms across all lexicons."""
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    @property
    def names(self) -> list[str]:
        """Labeling function names, in the column order of the vote matrix."""
        return [
            *self.lexicons,
            *(f"dense {name}" for name in self.lexicons),
            *self.patterns,
        ]

    def examine(self, texts: pa.Array) -> LexiconMatches:
        """Match all lexicons and patterns against `texts`, without truncation."""
        words = Words.plain(texts)
        terms = pa.array(self.terms, pa.string())
        vocab_term_ids = np.stack(
            [
                pc.index_in(form, terms).fill_null(-1).to_numpy()
                for form in _word_forms(words.vocabulary)
            ]
        )
        matched = words.where(words.each((vocab_term_ids >= 0).any(axis=0)))
        term_ids = vocab_term_ids[:, matched.codes]

        def count_lexicon_hits(lexicon: Sequence[str]) -> np.ndarray:
            is_member = np.append(
                np.asarray(pc.is_in(terms, pa.array(lexicon, pa.string()))), False
            )
            return matched.count(is_member[term_ids].any(axis=0))

        lowercased = pc.ascii_lower(texts)
        hits = [
            *map(count_lexicon_hits, self.lexicons.values()),
            *(
                pc.count_substring_regex(lowercased, pattern).to_numpy()
                for pattern in self.patterns.values()
            ),
        ]
        text_indices = np.broadcast_to(matched.texts, term_ids.shape)
        return LexiconMatches(
            words.count(),
            np.stack(hits, axis=1),
            text_indices[term_ids >= 0],
            term_ids[term_ids >= 0],
        )

    def vote(self, matches: LexiconMatches) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeling function.

        Count-based functions abstain on a single match, since it may be a quotation or a homonym.
        """
        lexicon_hits, pattern_hits = np.split(
            matches.hits, [len(self.lexicons)], axis=1
        )
        density = lexicon_hits / np.maximum(matches.n_words, 1)[:, None]
        count_votes = np.select(
            [lexicon_hits >= 2, lexicon_hits == 0], [FLAG, PASS], ABSTAIN
        )
        density_votes = np.select(
            [density >= _DENSITY_THRESHOLD, density < _DENSITY_THRESHOLD / 2],
            [FLAG, PASS],
            ABSTAIN,
        )
        return np.hstack(
            [count_votes, density_votes, np.where(pattern_hits > 0, FLAG, PASS)]
        ).astype(np.int8)


def build_labeling_functions(examples: DataFrame, max_terms: int) -> LabelingFunctions:
    """Build the fixed labeling functions, plus a lexicon of up to `max_terms` mined from `examples` (`text`, `label`).

    Mined words and stems share one lexicon. If separated, the words would look perfectly accurate on the examples they
    were mined from, and the label model would learn to ignore the stems, which generalize to unseen word forms.
    """
    lexicons = {name: words.split() for name, words in WORD_LISTS.items()}
    mined_terms = _mine_terms(examples.dropna(), max_terms)
    return LabelingFunctions(
        lexicons | ({"mined terms": mined_terms} if mined_terms else {}), PATTERNS
    )


def _word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length. Words that are too short get an empty stem."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, "")


def _mine_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms that are most predictive of toxic examples.

    Any rare word in a toxic text with a few near-duplicates also looks toxic. To filter these out, each toxic example
    selects only its top-ranked words and stems of each length, and a term must be selected more than once.
    """
    candidates = _find_discriminative_terms(examples, max_terms)
    ranked_terms = pa.array(candidates, pa.string())

    def select_top_ranks(texts: pa.Array) -> pa.Array:
        words = Words.plain(texts).once_per_text()
        ranks = np.stack(
            [
                words.each(pc.index_in(form, ranked_terms).fill_null(-1))
                for form in _word_forms(words.vocabulary)
            ]
        )
        top_ranks = (
            np.concatenate(
                [
                    np.unique(form_ranks[form_ranks >= 0])[:_TERMS_PER_EXAMPLE]
                    for form_ranks in text_ranks
                ]
            )
            for text_ranks in np.split(ranks, np.cumsum(words.count())[:-1], axis=1)
        )
        return pa.array(top_ranks, pa.list_(pa.int32()))

    selected_ranks = explode(
        text_udf(select_top_ranks, "array<int>")(col("text"))
    ).alias("rank")
    counts = (
        examples.where(col("label") == 1).select(selected_ranks).groupBy("rank").count()
    )
    return sorted(
        candidates[rank] for rank, count in counts.collect() if count >= _MIN_EXAMPLES
    )


def _find_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return terms whose presence or density predicts toxicity, ranked by log-likelihood ratio against the base rate."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield from _count_term_occurrences(
                    Words.plain(batch["text"][chunk]), batch["label"][chunk].to_numpy()
                )

    base_rate = (
        examples.agg((F.sum("label") + 0.5) / (F.count("*") + 1)).first()[0] or 0.5
    )
    toxic, total = col("toxic"), col("total")
    precision = (toxic + base_rate) / (total + 1)
    log_ratio = toxic * log(precision / base_rate) + (total - toxic) * log(
        (1 - precision) / (1 - base_rate)
    )
    top_terms = (
        examples.mapInArrow(
            count_terms, "term string, is_dense boolean, toxic bigint, total bigint"
        )
        .groupBy("term", "is_dense")
        .agg(F.sum(toxic).alias("toxic"), F.sum(total).alias("total"))
        .where(
            (toxic >= _MIN_EXAMPLES)
            & (precision >= base_rate + _MIN_PRECISION * (1 - base_rate))
        )
        .groupBy("term")
        .agg(F.max(log_ratio).alias("ratio"))
        .orderBy(desc("ratio"), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _count_term_occurrences(
    words: Words, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency, for any occurrence and for dense occurrences."""
    min_dense_count = np.maximum(2, _DENSITY_THRESHOLD * words.count())
    for form in _word_forms(words.vocabulary):
        terms = words.rewritten(form)
        pairs, occurrences = np.unique(
            terms.texts << 32 | terms.codes, return_counts=True
        )
        for is_dense, selected_pairs in (
            (False, pairs),
            (True, pairs[occurrences >= min_dense_count[pairs >> 32]]),
        ):
            codes = selected_pairs & 0xFFFFFFFF
            total = np.bincount(codes)
            toxic = np.bincount(codes, labels[selected_pairs >> 32]).astype(np.int64)
            term_ids = np.flatnonzero(total)
            columns = [
                terms.vocabulary.take(term_ids),
                pa.repeat(is_dense, len(term_ids)),
                toxic[term_ids],
                total[term_ids],
            ]
            yield pa.record_batch(columns, ["term", "is_dense", "toxic", "total"])
