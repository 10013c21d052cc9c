import numpy as np
import pytest
from pyspark.sql.functions import col

from civiclake.llm.label_model import (
    ABSTAIN,
    FLAG,
    PASS,
    fit_label_model,
    fit_vote_patterns,
)
from tests.llm.corpora import table

TRUE_POSITIVE_RATES = np.array([0.9, 0.8, 0.7, 0.6, 0.5])
FALSE_POSITIVE_RATES = np.array([0.02, 0.05, 0.01, 0.1, 0.4])


def simulate_votes(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    true_labels = rng.random(size) < 0.2
    flags = rng.random((size, 5)) < np.where(
        true_labels[:, None], TRUE_POSITIVE_RATES, FALSE_POSITIVE_RATES
    )
    return true_labels, np.where(
        rng.random((size, 5)) < 0.1, ABSTAIN, np.where(flags, FLAG, PASS)
    )


def test_recovers_accuracies_without_labels(spark):
    true_labels, votes = simulate_votes(30_000)
    votes_df = table(spark, [(row,) for row in votes.tolist()], "votes array<tinyint>")
    model = fit_label_model(votes_df, 5)
    assert model.flag_share == pytest.approx(0.2, abs=0.01)
    assert model.chances[:, 1, 0, FLAG] == pytest.approx(TRUE_POSITIVE_RATES, abs=0.03)
    assert model.chances[:, 0, 0, FLAG] == pytest.approx(FALSE_POSITIVE_RATES, abs=0.01)
    assert model.accuracies == pytest.approx(
        0.2 * TRUE_POSITIVE_RATES + 0.8 * (1 - FALSE_POSITIVE_RATES), abs=0.01
    )

    spark_posteriors = (
        votes_df.select(model.posterior_column(col("votes"))).toArrow()[0].to_numpy()
    )
    assert spark_posteriors == pytest.approx(model.posterior(votes))
    assert (
        ((spark_posteriors > 0.5) == true_labels).mean()
        > 0.96
        > ((votes == FLAG).any(axis=1) == true_labels).mean()
    )


def test_correlated_voters_are_detected_and_not_double_counted():
    true_labels, votes = simulate_votes(20_000)
    correlated_votes = np.column_stack([votes, votes[:, 3], votes[:, 3]])
    partial_labels = np.where(np.arange(len(true_labels)) < 4_000, true_labels, np.nan)
    independent_model, correlated_model = (
        fit_vote_patterns(
            correlated_votes,
            np.ones(len(true_labels)),
            partial_labels,
            correlated=correlated,
        )
        for correlated in (False, True)
    )
    assert [
        voter
        for voter, parent in enumerate(correlated_model.parents)
        if parent != voter
    ] == [5, 6]
    assert (
        correlated_model.correlations[3, 5] > 20 * correlated_model.correlations[0, 4]
    )
    brier_scores = [
        np.mean((model.posterior(correlated_votes) - true_labels) ** 2)
        for model in (independent_model, correlated_model)
    ]
    assert brier_scores[1] < 0.7 * brier_scores[0]


@pytest.mark.parametrize("scale", [1, 1_000_000])
def test_correlated_model_preserves_class_separation(scale):
    votes = np.array(
        [[PASS] * 16, [FLAG] * 4 + [PASS] * 12, [FLAG, FLAG] + [PASS] * 14]
    )
    model = fit_vote_patterns(
        votes, scale * np.array([400, 40, 20]), np.full(3, np.nan), correlated=True
    )
    assert model.posterior(votes[:2]) == pytest.approx([0, 1], abs=0.02)


def test_empty_input_falls_back_to_priors(spark):
    model = fit_label_model(
        table(spark, [], "votes array<tinyint>"), 3, correlated=True
    )
    pass_posterior, abstain_posterior, flag_posterior = model.posterior(
        np.array([[PASS] * 3, [ABSTAIN] * 3, [FLAG] * 3])
    )
    assert (
        pass_posterior < abstain_posterior == pytest.approx(0.1)
        and flag_posterior > 0.99
    )
