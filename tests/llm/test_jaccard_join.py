import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import queries
from civiclake.llm.definitions import JACCARD_GROUPS_SQL
from civiclake.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from civiclake.llm.set_matching import SizeBands
from tests.builders import values
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    brute_force_groups,
    make_documents_df,
    apply_random_edits,
    make_keyed_documents_df,
    prose,
    run_sql,
    add_conflicting_columns,
)


def get_shingles(text: str | None, size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


def generate_near_duplicates() -> list[str]:
    """Generate near-duplicate texts of varying lengths, half of which consist mostly of a shared passage."""
    rng, texts = Random(0), []
    for length in (1, 2, 5, 9, 14, 22, 30, 45, 66, 97, 145, 215, 600):
        for shared_suffix in ("", f" {prose('shared', 2 * length)}"):
            variants = [prose(f"{length}{len(shared_suffix)}", length) + shared_suffix]
            for seed in range(14):
                variants.append(
                    apply_random_edits(
                        rng.choice(variants), rng.randint(0, 1 + length // 25), seed
                    )
                )
            texts += variants
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "block_elements"),
    [(4, 85, 200_000), (5, 80, 900), (1, 50, 3_000)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, many_tasks, size, percent, block_elements
):
    texts = generate_near_duplicates()
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts),
        size,
        percent / 100,
        block_elements=block_elements,
    )
    shingle_sets = [get_shingles(text, size) for text in texts]
    expected = brute_force_groups(
        shingle_sets, lambda overlap, union_size: 100 * overlap >= percent * union_size
    )
    assert values(groups_df, *groups_df.columns) == expected


@pytest.mark.parametrize("block_elements", [300, 2_000])
def test_deduplication_keeps_min_doc_id_per_brute_force_group(
    spark, many_tasks, block_elements
):
    texts = generate_near_duplicates() + [
        apply_random_edits(prose("crowd", 120), 1 + seed % 4, seed)
        for seed in range(150)
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, texts), block_elements=block_elements
    )
    groups = brute_force_groups(
        [get_shingles(text, 5) for text in texts],
        lambda overlap, union_size: 5 * overlap >= 4 * union_size,
    )
    assert values(deduplicated_df, "doc_id") == sorted(
        {component for _, _, component, _ in groups}
    )


def test_finds_all_similar_pairs_at_and_near_threshold(spark):
    rng = Random(1)
    words = [f"w{i}" for i in range(46)]
    texts = list(
        dict.fromkeys(
            " ".join(sorted(rng.sample(words, rng.randint(34, 44)))) for _ in range(150)
        )
    )
    shingle_sets = enumerate(get_shingles(text, 1) for text in texts)
    pairs = [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    ]
    expected = [pair for pair in pairs if 5 * pair[2] >= 4 * pair[3]]
    assert (
        any(5 * overlap == 4 * union_size for *_, overlap, union_size in expected)
        and len(expected) < len(pairs) / 2
    )
    pairs_df = similar_pairs(
        make_documents_df(spark, texts), 1, 0.8, block_elements=5_000
    )
    assert values(pairs_df, *pairs_df.columns) == expected


def test_jaccard_groups_query_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        queries.jaccard_groups(spark, sample_dir),
        run_sql(sample_dir, JACCARD_GROUPS_SQL),
    )


@settings(database=None, deadline=None)
@given(st.integers(1, 100), st.integers(1, 10**6), st.floats(0, 1))
def test_size_compatible_sets_share_band_of_smaller_set(
    percent, larger_size, gap_fraction
):
    bands = SizeBands(percent / 100)
    smaller_size = larger_size - int(
        gap_fraction * larger_size * (1 - Fraction(percent, 100)) * 0.999999
    )
    assert (
        bands.of(smaller_size)[-1] in bands.of(larger_size)
        and len(bands.of(larger_size)) <= 2
    )


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 200_000)
    duplicate_text = prose("other")
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two\x0bWORDS"),
        (-(2**63), "two words"),
        (5, "É"),
        (6, "é"),
        (7, "two words"),
        (8, long_text),
        (9, f"{long_text} and more"),
        *[(10, duplicate_text)] * 2,
        (10, "the same key with another text"),
        (11, f"{duplicate_text} more"),
        (None, duplicate_text),
    ]
    groups_df = find_near_duplicate_groups(
        add_conflicting_columns(
            make_keyed_documents_df(spark, rows), "component_id", "digest", "set"
        )
    )
    assert values(groups_df, "doc_id", "component_id", "n_links") == [
        (None, None, 0),
        (-(2**63), -(2**63), 1),
        *((key, key, 0) for key in (1, 2, 3)),
        (4, -(2**63), 1),
        *((key, key, 0) for key in (5, 6, 7)),
        (8, 8, 1),
        (9, 8, 1),
        (10, 10, 0),
        *[(10, 10, 2)] * 2,
        (11, 10, 2),
    ]
    assert values(groups_df.where("doc_id BETWEEN 1 AND 4"), "n_shingles") == [
        0,
        0,
        0,
        1,
    ]


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, prose(1)),
        (2, f"{prose(1)} more"),
        (None, prose(1)),
        (4, None),
        (5, None),
    ]
    docs_df = add_conflicting_columns(
        make_keyed_documents_df(spark, rows), "doc_id_to_drop", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (values(deduplicated_df, "doc_id"), deduplicated_df.columns) == (
        [None, 2, 4, 5],
        docs_df.columns,
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
