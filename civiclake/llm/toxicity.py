"""Toxicity scoring with weak supervision.

1. Labeling functions based on lexicons and patterns vote on every document.
2. A generative label model estimates their accuracies and correlations from all votes.
3. A logistic regression over terms is trained on the label model's posteriors. It needs only the text for scoring.

Labeled examples are optional. They are used to mine a lexicon and to anchor the label model. Only the classifier's
training sample is ever shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from civiclake.llm.label_model import LabelModel, fit_label_model, logistic
from civiclake.llm.spread import bounded_sample
from civiclake.llm.toxic_voters import (
    LexiconMatches,
    LabelingFunctions,
    build_labeling_functions,
)
from civiclake.llm.words import to_struct_array, text_udf
from civiclake.storage import materialize

# Priors that hold without training evidence: the weight of a lexicon or pattern, and the log-odds of a text with no
# matches.
_PRIOR_WEIGHT = 3.0
_PRIOR_BIAS = -3.0
_L2_PENALTY = 0.5
_NUM_ITERATIONS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Labeling functions, the fitted label model, and classifier `weights` for terms, lexicons, patterns and length."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_examples: int = 15_000,
    max_terms: int = 20_000,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit the label model to all `docs`, and the classifier to a sample of them.

    The sample takes up to `max_examples` keys from each of `labels` and `docs`, and is deduplicated by text.
    Null labels are ignored, and conflicting labels resolve to toxic. Rows with a null key contribute to the label model
    but are not sampled. If `docs` is empty, the fixed lexicons and patterns keep their prior weights.
    """
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    unlabeled = texts.select("id").dropna().withColumn("label", lit(None).cast("int"))
    sampled_keys = bounded_sample(unlabeled, "id", max_examples)
    if labels is not None:
        labeled = labels.select(
            col(key).alias("id"),
            (col(label).cast("int") > 0).cast("int").alias("label"),
        )
        sampled_keys = sampled_keys.union(
            bounded_sample(labeled.dropna(), "id", max_examples)
        )
    sampled_keys = broadcast(
        materialize(sampled_keys.groupBy("id").agg(F.max("label").alias("label")))
    )
    examples = materialize(
        texts.join(sampled_keys, "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )

    labeling_fns = build_labeling_functions(examples, max_terms)

    def compute_votes(batch: pa.Array) -> pa.Array:
        return _matrix_to_list_array(labeling_fns.vote(labeling_fns.examine(batch)))

    votes = text_udf(compute_votes, "array<tinyint>")(col("text")).alias("votes")
    doc_votes = texts.join(sampled_keys, "id", "left").select(votes, "label")
    label_model = fit_label_model(doc_votes, len(labeling_fns.names), correlated=True)
    return ToxicityModel(
        labeling_fns, label_model, *_fit_classifier(examples, labeling_fns, label_model)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add a toxicity `score` between 0 and 1 to `docs`, computed over the full text.

    Identical texts get the same score, and an empty input returns an empty DataFrame. A null or empty text gets a low
    score, like any other text with no matches.
    """

    def score(texts: pa.Array) -> pa.Array:
        rows, features, values = _extract_features(
            model.voters, model.voters.examine(texts)
        )
        return pa.array(
            logistic(
                model.bias
                + np.bincount(rows, model.weights[features] * values, len(texts))
            )
        )

    return docs.withColumn("score", text_udf(score, "double")(col(text)))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _extract_features(
    labeling_fns: LabelingFunctions, matches: LexiconMatches
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term, lexicon, pattern and word counts as a sparse matrix in COO format: (rows, features, values).

    Counts are normalized by the square root of the text length, so an isolated match weighs less in a long text than
    in a short one. The total word count lets the classifier discount matches that occur by chance.
    """
    totals = np.column_stack([matches.hits, matches.n_words / 500])
    text_indices, column_indices = np.nonzero(totals)
    rows = np.append(matches.match_texts, text_indices)
    features = np.append(matches.match_terms, len(labeling_fns.terms) + column_indices)
    counts = np.append(
        np.ones(len(matches.match_texts)), totals[text_indices, column_indices]
    )
    packed_keys, inverse = np.unique(rows << 32 | features, return_inverse=True)
    rows = packed_keys >> 32
    return (
        rows,
        packed_keys & 0xFFFFFFFF,
        np.bincount(inverse, counts) / np.sqrt(1 + matches.n_words[rows] / 50),
    )


def _fit_classifier(
    examples: DataFrame, labeling_fns: LabelingFunctions, label_model: LabelModel
) -> tuple[np.ndarray, float]:
    def featurize(texts: pa.Array) -> pa.StructArray:
        matches = labeling_fns.examine(texts)
        rows, features, values = _extract_features(labeling_fns, matches)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        return to_struct_array(
            {
                "posterior": label_model.posterior(labeling_fns.vote(matches)),
                "features": pa.ListArray.from_arrays(offsets, features),
                "values": pa.ListArray.from_arrays(offsets, values),
            }
        )

    featurize_udf = text_udf(
        featurize,
        "struct<posterior: double, features: array<bigint>, values: array<double>>",
    )
    table = (
        examples.select(
            xxhash64("text").alias("order"),
            "label",
            featurize_udf(col("text")).alias("text"),
        )
        .select(
            "order",
            coalesce("label", "text.posterior").alias("target"),
            "text.features",
            "text.values",
        )
        .toArrow()
        .sort_by("order")
    )
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    prior = np.repeat(
        [0, _PRIOR_WEIGHT, 0],
        [
            len(labeling_fns.terms),
            len(labeling_fns.lexicons) + len(labeling_fns.patterns),
            1,
        ],
    )
    return _logistic_regression(
        features.value_parent_indices().to_numpy(),
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
        table["target"].to_numpy(),
        prior,
    )


def _logistic_regression(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to soft `targets` using AdaGrad, with L2 regularization towards the priors."""
    prior = np.append(prior, _PRIOR_BIAS)
    weights = prior.copy()
    squared_grad_sum = np.full(len(prior), 1e-3)
    for _ in range(_NUM_ITERATIONS):
        errors = (
            logistic(
                weights[-1]
                + np.bincount(rows, weights[features] * values, len(targets))
            )
            - targets
        )
        gradient = np.append(
            np.bincount(features, errors[rows] * values, len(prior) - 1), errors.sum()
        )
        gradient += _L2_PENALTY * (weights - prior)
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum)
    return weights[:-1], float(weights[-1])
