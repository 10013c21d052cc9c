from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, explode, lit

from civiclake.llm import queries
from civiclake.llm.mixing import MixtureConfig, sample_mixture, plan_leaves
from tests.builders import values
from tests.llm.corpora import table, add_conflicting_columns

SCHEMA = "doc_id bigint, domain string, lang string, source string, n_tokens bigint"


def compute_leaf_budgets(
    spark, available_tokens: dict[tuple, int], config: MixtureConfig
) -> dict[tuple, int]:
    docs_df = table(
        spark,
        [
            (doc_id, *path, n_tokens)
            for doc_id, (path, n_tokens) in enumerate(available_tokens.items())
        ],
        SCHEMA,
    )
    return {
        tuple(row.path): row.budget for row in plan_leaves(docs_df, config).collect()
    }


def test_redistributes_unused_budget_to_siblings_before_ancestors(spark):
    weights = {
        ("web",): 3,
        ("*", "en"): 2,
        ("books", "en"): 1,
        ("web", "en", "c"): 3,
        ("spam",): 0,
    }
    # The targets are 900 tokens for web and 300 for books, but books is capped at 240. English gets 640 of web's 960.
    # Its source "a" has a target of 128 but is capped at 40, so "b" and "c" split the remaining 600.
    available_and_budget = {
        ("web", "en", "a"): (20, 40),
        ("web", "en", "b"): (5_000, 150),
        ("web", "en", "c"): (5_000, 450),
        ("web", None, None): (5_000, 320),
        ("books", "en", "d"): (100, 200),
        ("books", "de", "e"): (20, 40),
        ("spam", "en", "f"): (5_000, 0),
    }
    available_tokens, expected = (
        {path: pair[i] for path, pair in available_and_budget.items()} for i in (0, 1)
    )
    assert (
        compute_leaf_budgets(
            spark, available_tokens, MixtureConfig(weights, tokens=1_200, max_epochs=2)
        )
        == expected
    )


def test_budgets_preserve_total_after_rounding_and_respect_capacity(spark):
    available_tokens = {("web", "en", source): 100 for source in "abc"}
    assert sorted(
        compute_leaf_budgets(
            spark, available_tokens, MixtureConfig(tokens=100)
        ).values()
    ) == [33, 33, 34]
    assert set(
        compute_leaf_budgets(
            spark, available_tokens, MixtureConfig(share=9, max_epochs=3)
        ).values()
    ) == {300}


@pytest.mark.parametrize(("seed", "max_broadcast_leaves"), [(0, 100), (7, 0)])
def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_reached(
    spark, many_tasks, seed, max_broadcast_leaves
):
    rng = Random(0)
    config = MixtureConfig(tokens=30_000, max_epochs=5, seed=seed)
    sources = ["hot"] * 600 + ["small"] * 70 + [None] * 150
    rows = [
        (doc_id, "web", "en", source, rng.randint(1, 100))
        for doc_id, source in enumerate(sources)
    ]
    docs_df = table(spark, rows, SCHEMA).repartition(5)

    epochs_df = docs_df.withColumn("epoch", explode(lit(list(range(5)))))
    ordered_rows = epochs_df.orderBy(
        "epoch", config.draw(col("doc_id"), col("epoch"))
    ).collect()
    expected = []
    for source in set(sources):
        source_rows = [row for row in ordered_rows if row.source == source]
        token_offsets = accumulate((row.n_tokens for row in source_rows), initial=0)
        expected += [
            (row.doc_id, row.epoch)
            for row, offset in zip(source_rows, token_offsets, strict=False)
            if offset < 10_000
        ]
    assert values(
        sample_mixture(docs_df, config, max_broadcast_leaves=max_broadcast_leaves),
        "doc_id",
        "epoch",
    ) == sorted(expected)
    assert max(epoch for _, epoch in expected) >= 2


def test_source_mixture_query_matches_configured_weights(spark, sample_dir):
    tokens_by_domain = Counter()
    for row in queries.source_mixture(spark, sample_dir).collect():
        tokens_by_domain[row.domain] += row.n_tokens
    assert tokens_by_domain["web"] / tokens_by_domain["books"] == pytest.approx(
        45 / 25, rel=0.05
    )
    assert tokens_by_domain["books"] / tokens_by_domain["news"] == pytest.approx(
        25 / 15, rel=0.1
    )


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        *[(1, "a", "en", "x", 10)] * 2,
        *[(None, None, None, None, 10)] * 2,
        (2, "b", "en", "x", None),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows, SCHEMA),
        "_path",
        "_plan",
        "path",
        "budget",
        "epoch",
        "documents",
    )
    sampled_df = sample_mixture(docs_df, MixtureConfig(tokens=10))
    assert (
        values(sampled_df, "doc_id", "epoch", "_path")
        == [(None, 0, "untouched")] * 2 + [(1, 0, "untouched")] * 2
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert sample_mixture(table(spark, [], SCHEMA), MixtureConfig()).isEmpty()
    with pytest.raises(ValueError):
        MixtureConfig({("web",): -1})
