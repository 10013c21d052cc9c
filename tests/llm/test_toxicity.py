"""Tests for toxicity scoring. The abusive texts here are synthetic test data."""

from random import Random

import pytest
from pyspark.sql.functions import col, crc32, when

from civiclake.llm import queries
from civiclake.llm.tables import read_documents, read_labels
from civiclake.llm.toxicity import score_toxicity, train_toxicity
from tests.builders import values
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    make_documents_df,
    make_keyed_documents_df,
    prose,
    table,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    rng = Random(seed)
    words = prose(seed, 100).split()
    for insult in rng.choices(insults, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def collect_toxicity_scores(spark, model, texts) -> list[float]:
    return [
        score
        for _, score in values(
            score_toxicity(make_documents_df(spark, texts), model), "doc_id", "score"
        )
    ]


def test_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.93 * sum(
        row.toxic for row in rows
    ) > 0 and true_positives >= 0.93 * sum(row.predicted for row in rows)


def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, sample_dir, tmp_path
):
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, 1 - col("toxic")
    ).otherwise(col("toxic"))
    read_labels(spark, sample_dir).withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = read_documents(spark, sample_dir).drop("lang", "source").repartition(5)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_table(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, sample_dir),
    )


def test_weak_supervision_trains_classifier_without_labels(spark):
    toxic_texts = [
        generate_toxic_text(
            seed, ["idiot", "MORON!", "pathetic", "«worthless»", "bastard"]
        )
        for seed in range(60)
    ]
    model = train_toxicity(
        make_documents_df(
            spark, [*toxic_texts, *(prose(-seed, 100) for seed in range(1, 400))]
        )
    )
    insult_score, threat_score, benign_score, clean_score = collect_toxicity_scores(
        spark,
        model,
        [
            "You stupid,ugly loser",
            "Shut up or I will hurt you",
            f"{prose(1, 300)} take out the trash",
            prose("new"),
        ],
    )
    assert (
        min(insult_score, threat_score) > 0.5 and max(benign_score, clean_score) < 0.3
    )

    names = model.voters.names
    parents = model.label_model.parents
    assert names[parents[names.index("dense insults")]] == "insults"


def test_learns_new_words_from_few_labels_and_generalizes_to_unseen_forms(spark):
    word_forms = [
        f"zorg{suffix}" for suffix in ("el", "um", "ish", "ard", "on", "ette")
    ]
    texts = [
        generate_toxic_text(seed, word_forms) if seed % 8 == 0 else prose(seed, 100)
        for seed in range(400)
    ]
    labels_df = table(
        spark, [(seed, int(seed % 8 == 0)) for seed in range(120)], LABEL_SCHEMA
    )
    model = train_toxicity(make_documents_df(spark, texts), labels_df, max_examples=100)
    unseen_score, clean_score = collect_toxicity_scores(
        spark,
        model,
        [generate_toxic_text(1_000, ["zorgling", "zorgy"]), prose(1_000, 100)],
    )
    assert clean_score < 0.1 and unseen_score > 0.5


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_toxic_text = f"{prose('long', 300_000)} {'you worthless idiot ' * 2_000}"
    rows = [
        (None, "idiot moron"),
        (1, None),
        (2, ""),
        (3, "stupid scum"),
        (3, "stupid scum"),
        (4, long_toxic_text),
    ]
    labels_df = table(
        spark, [(None, 1), (1, 0), (2, None), (3, 0), (3, 1), (99, 1)], LABEL_SCHEMA
    )
    docs_df = add_conflicting_columns(
        make_keyed_documents_df(spark, rows), "label", "toxic", "score", "votes"
    )
    scored_rows = values(
        score_toxicity(
            docs_df, train_toxicity(docs_df, add_conflicting_columns(labels_df, "text"))
        ),
        "doc_id",
        "score",
    )
    assert [(doc_id, round(score)) for doc_id, score in scored_rows] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 1),
    ]
    assert (
        scored_rows[1][1] == scored_rows[2][1] > 0 and scored_rows[3] == scored_rows[4]
    )


def test_empty_training_set_falls_back_to_builtin_labeling_functions(spark):
    model = train_toxicity(make_documents_df(spark, []), table(spark, [], LABEL_SCHEMA))
    assert collect_toxicity_scores(spark, model, []) == []
    assert collect_toxicity_scores(
        spark, model, ["stupid idiot", "good morning"]
    ) == pytest.approx([1, 0], abs=0.1)
