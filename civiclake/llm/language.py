"""Web page language identification by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | host)

The text model is naive Bayes over byte trigrams. The other two terms are estimated by aggregating its predictions on
the input pages, so a `lang="en"` that templates set regardless of content carries little weight. Priors are smoothed
hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards the corpus.
Only a few numbers per page are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)

from civiclake.functions import bind
from civiclake.llm.columns import array_sum
from civiclake.llm.dom import DomForest, Hint
from civiclake.llm.spread import salted_join
from civiclake.llm.words import iter_chunk_slices, text_udf, utf8_bytes
from civiclake.storage import materialize

UNDETERMINED = "und"

# Country-code TLDs with a single dominant language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "zh": ("cn", "tw"),
}

_GRAM_BYTES = 3
_HASH_BITS = 16
_SMOOTHING = 0.01
# Prior strength as a page pseudocount, kept low because most sites are monolingual. It also caps the weight that a
# host or domain contributes to its parent level.
_PRIOR_PAGES = 2.0
# Prior probability that a language declaration or country-code TLD indicates the correct language.
_ASSUMED_RELIABILITY = 0.8

_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)],
    np.uint32,
)
_DECLARATION_PATTERNS = (
    r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\s(?=[^<>]*?(?:content-language|og:locale)["'\s])[^<>]*?content\s*=\s*["']?\s*([a-z]+)""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model holding the log-probability of each hashed trigram per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods by text and language, divided by three because each byte occurs in three trigrams."""
        trigrams, text_indices = _hash_trigrams(texts)
        sums = [
            np.bincount(text_indices, weights.take(trigrams), len(texts))
            for weights in self.log_probabilities
        ]
        return np.stack(sums, axis=1) / _GRAM_BYTES


def train_text_model(
    docs: DataFrame, *, text: str = "text", language: str = "lang"
) -> TextModel:
    """Train a trigram model on documents with a language code, collecting at most 65,536 counts per language.

    Null texts and null or malformed codes are ignored. If no trigrams are found, the model's only language is `und`.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**_HASH_BITS, np.int64))
        for batch in batches:
            for code in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], code))
                for chunk in iter_chunk_slices(texts):
                    totals[code.as_py()] += np.bincount(
                        _hash_trigrams(texts[chunk])[0], minlength=2**_HASH_BITS
                    )
        for code, counts in totals.items():
            trigrams = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(code, len(trigrams)),
                    "gram": trigrams,
                    "count": counts[trigrams],
                }
            )

    trigram_counts = (
        docs.select(
            _parse_language_code(col(language)).alias("language"),
            col(text).alias("text"),
        )
        .dropna()
        .mapInArrow(count_trigrams, "language string, gram bigint, count bigint")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(trigram_counts["language"].unique().to_pylist()) or [
        UNDETERMINED
    ]
    counts = np.zeros((len(languages), 2**_HASH_BITS))
    language_indices = pc.index_in(
        trigram_counts["language"], pa.array(languages)
    ).to_numpy()
    counts[language_indices, trigram_counts["gram"].to_numpy()] = trigram_counts[
        "count"
    ].to_numpy()
    trigram_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        tuple(languages),
        np.log(trigram_probs + _SMOOTHING / 2**_HASH_BITS).astype(np.float32),
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's `key`, `host`, `declared_language`, `text_language`, `language`, `confidence` and `posterior`.

    Missing signals are ignored. A page with no letters or null HTML has a null `text_language`. A null URL gets an
    empty host and the corpus prior. A declared language unknown to the model is treated as undeclared. Ties are broken
    alphabetically by language code. Duplicate rows are counted and preserved. Empty input returns an empty result.
    """
    codes = lit(list(model.languages))
    evidence = materialize(
        _evidence(pages.select(key, url, html).toDF("id", "url", "html"), model)
    )
    corpus_prior, declaration_matrix = _corpus_statistics(evidence, model)
    hosts = materialize(_compute_host_priors(evidence, model, corpus_prior))

    host_prior = _smooth_with_prior(
        _subtract_clipped(col("host_pages"), col("pages")), col("host_prior")
    )
    prior = when(col("host") == "", corpus_prior).otherwise(host_prior)
    declaration_likelihoods = declaration_matrix[
        coalesce(array_position(codes, col("declared")), lit(0)).cast("int")
    ]
    context_scores = zip_with(
        prior,
        declaration_likelihoods,
        lambda prior_prob, likelihood: log(prior_prob * likelihood),
    )
    posterior = col("posterior")
    text_probs = col("pages")

    def predict_language(probs: Column) -> Column:
        return element_at(codes, array_position(probs, array_max(probs)).cast("int"))

    return (
        salted_join(evidence, hosts, "host", frequency="host_rows", by=["id"])
        .withColumn(
            "posterior",
            _softmax(zip_with("log_likelihoods", context_scores, lambda x, y: x + y)),
        )
        .select(
            col("id").alias(key),
            "host",
            col("declared").alias("declared_language"),
            when(array_max(text_probs) > 0, predict_language(text_probs)).alias(
                "text_language"
            ),
            predict_language(posterior).alias("language"),
            array_max(posterior).alias("confidence"),
            arrays_zip(codes, posterior)
            .cast("array<struct<language: string, chance: double>>")
            .alias("posterior"),
        )
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the lowercased trigram centred on each letter byte, and the index of its source text."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    letters = _LETTERS_ONLY.take(data)
    trigrams = np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)
    positions = np.flatnonzero(letters != 32)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
    )
    return (
        trigrams.take(positions) * np.uint32(0x9E3779B1) >> np.uint32(32 - _HASH_BITS),
        text_indices,
    )


def _parse_language_code(tag: Column) -> Column:
    """Extract the primary subtag from a language tag such as `en-GB`, or return null if it is malformed."""
    return nullif(
        regexp_extract(lower(trim(tag)), r"^([a-z]{2,3})(?:[-_]|$)", 1), lit("")
    )


def _evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's host, declared language and text log-likelihoods.

    The `pages` column holds soft counts per language, which sum to 1, or to 0 if the page has no text.
    """

    def score_documents(documents: pa.Array) -> pa.Array:
        # Menus and footers often differ in language from the article, so use them only if there is no main content.
        forest = DomForest(documents.to_pylist())
        is_boilerplate = forest.under(Hint.BOILERPLATE)
        text_pairs = zip(
            forest.page_texts(~is_boilerplate),
            forest.page_texts(is_boilerplate),
            strict=True,
        )
        scores = model.log_likelihoods(
            pa.array(
                [content or boilerplate for content, boilerplate in text_pairs],
                pa.string(),
            )
        )
        return pa.array(list(scores), pa.list_(pa.float64()))

    scores = col("log_likelihoods")
    declarations = (
        bind(regexp_extract("html", pattern, 1), _parse_language_code)
        for pattern in _DECLARATION_PATTERNS
    )
    return pages.select(
        "id",
        coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias("host"),
        coalesce(*declarations).alias("declared"),
        text_udf(score_documents, "array<double>")(col("html")).alias(
            "log_likelihoods"
        ),
    ).withColumn(
        "pages", _scale_vector(_softmax(scores), (array_min(scores) < 0).cast("double"))
    )


def _corpus_statistics(evidence: DataFrame, model: TextModel) -> tuple[Column, Column]:
    """Return the corpus language prior and the matrix of P(declared language | language).

    Row 0 of the matrix covers missing or unknown declarations, followed by one row per declared language.
    """
    size = len(model.languages)
    declaration_index = coalesce(
        array_position(lit(list(model.languages)), col("declared")), lit(0)
    )
    page_counts = np.zeros((size + 1, size))
    for row_index, totals in (
        evidence.groupBy(declaration_index)
        .agg(_sum_vectors(col("pages"), size))
        .collect()
    ):
        page_counts[row_index] = totals

    declaration_prior = (
        _ASSUMED_RELIABILITY * np.eye(size) + (1 - _ASSUMED_RELIABILITY) / size
    )
    smoothed_counts = page_counts[1:] + _PRIOR_PAGES * declaration_prior
    likelihoods = np.vstack(
        [np.ones(size), smoothed_counts / smoothed_counts.sum(axis=0)]
    )
    return lit(
        ((page_counts.sum(axis=0) + 1) / (page_counts.sum() + size)).tolist()
    ), lit(likelihoods.tolist())


def _compute_host_priors(
    evidence: DataFrame, model: TextModel, corpus_prior: Column
) -> DataFrame:
    """Return each `host` with its `host_rows`, per-language `host_pages` and leave-one-out `host_prior`."""

    def aggregate_level(
        df: DataFrame, name: str, key: Column, page_counts: Column
    ) -> DataFrame:
        totals = _sum_vectors(col("part"), len(model.languages)).alias(f"{name}_pages")
        grouped = df.withColumn("part", page_counts).groupBy(key.alias(name))
        return materialize(grouped.agg(totals, F.count("*").alias(f"{name}_rows")))

    def dampen_counts(counts_col: str) -> Column:
        return _scale_vector(
            col(counts_col), _PRIOR_PAGES / (array_sum(col(counts_col)) + _PRIOR_PAGES)
        )

    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
    )
    tld = substring_index("domain", ".", -1)
    hosts = aggregate_level(evidence, "host", col("host"), col("pages")).withColumn(
        "domain", domain
    )
    domains = aggregate_level(
        hosts, "domain", col("domain"), dampen_counts("host_pages")
    ).withColumn("suffix", tld)
    tlds = aggregate_level(
        domains, "suffix", col("suffix"), dampen_counts("domain_pages")
    )

    is_tld_language = array(
        *(
            col("suffix").isin(*TLDS_BY_LANGUAGE.get(code, ())).cast("double")
            for code in model.languages
        )
    )
    tld_prior = _smooth_with_prior(
        _scale_vector(
            is_tld_language, lit(_PRIOR_PAGES / (1 / _ASSUMED_RELIABILITY - 1))
        ),
        corpus_prior,
    )
    domain_prior = _smooth_with_prior(
        _subtract_clipped(col("suffix_pages"), dampen_counts("domain_pages")), tld_prior
    )
    host_prior = _smooth_with_prior(
        _subtract_clipped(col("domain_pages"), dampen_counts("host_pages")),
        col("domain_prior"),
    )
    domains = salted_join(
        domains, tlds, "suffix", frequency="suffix_rows", by=["domain"]
    )
    domains = materialize(
        domains.select(
            "domain", "domain_rows", "domain_pages", domain_prior.alias("domain_prior")
        )
    )
    hosts = salted_join(hosts, domains, "domain", frequency="domain_rows", by=["host"])
    return hosts.select(
        "host", "host_rows", "host_pages", host_prior.alias("host_prior")
    )


def _sum_vectors(vector: Column, size: int) -> Column:
    return array(*(F.sum(vector[index]) for index in range(size)))


def _scale_vector(vector: Column, factor: Column) -> Column:
    return bind(
        factor,
        lambda bound_factor: transform(vector, lambda value: value * bound_factor),
    )


def _subtract_clipped(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: greatest(x - y, lit(0.0)))


def _normalise_vector(vector: Column) -> Column:
    return bind(vector, lambda values: _scale_vector(values, 1 / array_sum(values)))


def _smooth_with_prior(page_counts: Column, prior: Column) -> Column:
    return _normalise_vector(
        zip_with(
            page_counts,
            prior,
            lambda count, prior_prob: count + _PRIOR_PAGES * prior_prob,
        )
    )


def _softmax(scores: Column) -> Column:
    def exponentiate_shifted(values: Column) -> Column:
        return bind(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    return _normalise_vector(bind(scores, exponentiate_shifted))
