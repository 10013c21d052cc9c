import re
from itertools import product

import pytest

from civiclake.llm.spot_signatures import (
    SpotSignatureExtractor,
    fingerprint,
    jaccard_similarity,
    matching_groups,
)
from tests.builders import values
from tests.llm.corpora import (
    brute_force_groups,
    make_documents_df,
    apply_random_edits,
    make_keyed_documents_df,
    prose,
    table,
    add_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ?! ",
    "the",
    "of the",
    "single",
    "no anchors here",
    "ends with the",
    "The  «Cat», the cat.",
]


def spots(
    text: str | None, spotter: SpotSignatureExtractor = SpotSignatureExtractor()
) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())

    def build_chain(position: int) -> tuple:
        content_words = [
            word for word in words[position + 1 :] if word not in spotter.anchors
        ]
        return (
            words[position],
            *content_words[spotter.distance - 1 :: spotter.distance][
                : spotter.chain_length
            ],
        )

    chains = set(map(build_chain, range(len(words))))
    return {
        chain for chain in chains if chain[0] in spotter.anchors and len(chain) > 1
    } or chains


@pytest.mark.parametrize(
    ("spotter", "at_least"),
    [
        (SpotSignatureExtractor(), 0),
        (SpotSignatureExtractor(chain_length=3, distance=2), 0.5),
    ],
)
def test_fingerprint_similarity_matches_exact_jaccard_of_signatures(
    spark, spotter, at_least
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30),
        *(apply_random_edits(prose(1), n_edits, 0) for n_edits in (0, 2, 10, 40)),
    ]
    pairs = list(product(texts, repeat=2))
    pairs_df = table(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "number int, one string, other string",
    )
    similarity = jaccard_similarity(
        fingerprint("one", spotter), fingerprint("other", spotter), at_least
    )

    signature_pairs = [
        (spots(left, spotter), spots(right, spotter)) for left, right in pairs
    ]
    exact_scores = [
        len(left & right) / len(left | right) if left | right else 1
        for left, right in signature_pairs
    ]
    expected = [
        (pair_id, score if score >= at_least else 0)
        for pair_id, score in enumerate(exact_scores)
    ]
    assert (
        values(pairs_df.withColumn("likeness", similarity), "number", "likeness")
        == expected
    )


def test_fingerprint_covers_full_text_and_is_deterministic(spark):
    long_text = prose("long", 400_000)
    texts = [
        long_text,
        "in between",
        long_text,
        f"{long_text} the very end",
        f"Home | News | Contact\n{long_text}",
    ]
    fingerprints = [
        row[0]
        for row in make_documents_df(spark, texts).select(fingerprint("text")).collect()
    ]
    assert fingerprints[0] == fingerprints[2] == fingerprints[4] != fingerprints[3]


@pytest.mark.parametrize(("percent", "block_elements"), [(80, 200_000), (44, 1_000)])
def test_candidate_pruning_preserves_all_matches(
    spark, many_tasks, percent, block_elements
):
    near_duplicates = [
        apply_random_edits(prose(length, length), seed % 9, seed)
        for length in (4, 12, 40, 90, 300)
        for seed in range(25)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *near_duplicates]
    groups_df = matching_groups(
        make_documents_df(spark, texts), percent / 100, block_elements=block_elements
    )
    expected = brute_force_groups(
        list(map(spots, texts)),
        lambda intersection_size, union_size: 100 * intersection_size
        >= percent * union_size,
    )
    assert values(groups_df, *groups_df.columns) == expected


def test_handles_null_keys_duplicates_and_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        make_keyed_documents_df(
            spark, [(None, prose(1)), (1, prose(1)), (1, prose(1))]
        ),
        "elements",
        "n_links",
    )
    assert values(matching_groups(docs_df), "doc_id", "component_id", "n_links") == [
        (None, None, 0),
        *[(1, 1, 1)] * 2,
    ]


def test_handles_empty_input(spark):
    assert make_documents_df(spark, []).select(fingerprint("text")).isEmpty()
    assert matching_groups(make_documents_df(spark, [])).isEmpty()
