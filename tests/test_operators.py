"""Test the generic operators against brute-force references, forcing code paths normally reached only at scale."""

import math
import random
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.operators import distribution
from civiclake.operators.clusters import cluster_points
from civiclake.operators.graphs import connected_components, traverse_chains
from civiclake.operators.joins import prefilter_by_keys, split_by_keys
from civiclake.operators.neighbours import find_latest_neighbours
from civiclake.operators.ordered import collapse_consecutive_runs, cumulative_aggregate
from civiclake.operators.proximity import ProximityThreshold
from civiclake.schema import DOUBLE, LONG, TEXT, TIME, make_schema
from civiclake.storage import create_small_dataframe
from tests.builders import values

pytestmark = pytest.mark.usefixtures("many_tasks")

START = datetime(2024, 3, 9, 22)
POINT_SCHEMA = make_schema(
    time=TIME, id=LONG, group=TEXT, latitude=DOUBLE, longitude=DOUBLE, label=LONG
)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_histogram_percentiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "one": [5],
        "even": [1, 2, 4, 10],
        None: [rng.randrange(-5, 40) for _ in range(333)],
    }
    rows = [
        (key, value) for key, samples in groups.items() for value in [*samples, None]
    ] + [("open", None)]
    stats_df = (
        distribution.histogram(
            create_small_dataframe(spark, rows, make_schema(key=TEXT, minutes=LONG)),
            ["key"],
            "minutes",
        )
        .groupBy("key")
        .agg(
            *map(distribution.percentile, (0, 0.5, 0.9, 1)),
            distribution.mean(),
            distribution.count(),
        )
    )
    result = {key: stats for key, *stats in stats_df.collect()}
    assert result.pop("open") == [None, None, None, None, None, 0]
    for key, samples in groups.items():
        assert result[key] == pytest.approx(
            [*np.quantile(samples, (0, 0.5, 0.9, 1)), np.mean(samples), len(samples)]
        )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_totals_accumulate_across_days(spark, backwards):
    rng = random.Random(2)
    timestamps = [START + timedelta(hours=5 * rng.randrange(60)) for _ in range(200)]
    events = [
        (rng.choice(["a", "a", None]), timestamp, rng.randrange(-9, 9))
        for timestamp in timestamps
    ]
    df = create_small_dataframe(
        spark, [*events, ("a", None, 100)], make_schema(key=TEXT, at=TIME, amount=LONG)
    )

    def compute_total(key, timestamp):
        return sum(
            n
            for k, t, n in events
            if k == key and (t >= timestamp if backwards else t <= timestamp)
        )

    result = cumulative_aggregate(
        df, ["key"], "at", {"amount": F.sum}, backwards=backwards
    ).collect()
    assert sorted(map(tuple, result), key=str) == sorted(
        {(k, t, compute_total(k, t)) for k, t, _ in events}, key=str
    )


@pytest.mark.parametrize("max_plain", [10, 10_000])
def test_consecutive_runs_match_with_and_without_group_splitting(spark, max_plain):
    rng = random.Random(3)
    states = {
        "restless": [rng.choice(["a", "b", None]) for _ in range(150)],
        None: ["a"] * 300 + [None] * 200 + ["a"],
        "small": ["a", "a", "b"],
    }
    rows = [
        (key, position, state)
        for key, sequence in states.items()
        for position, state in enumerate(sequence)
    ]
    expected = set()
    for key, sequence in states.items():
        start = 0
        for run_number, (state, run) in enumerate(groupby(sequence), 1):
            end = start + len(list(run))
            expected.add(
                (
                    key,
                    run_number,
                    end - start,
                    state,
                    start,
                    end if end < len(sequence) else None,
                )
            )
            start = end

    df = create_small_dataframe(
        spark,
        rng.sample(rows, len(rows)),
        make_schema(key=TEXT, place=LONG, state=TEXT),
    )
    runs_df = collapse_consecutive_runs(df, ["key"], ["place"], ["state"], max_plain)
    result = values(
        runs_df,
        "key",
        "run_number",
        "run_length",
        "start.state",
        "start.place",
        "next_start.place",
    )
    assert len(result) == len(expected) and set(result) == expected


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(4)
    chain_edges = list(pairwise(rng.sample(range(-50, 50), 60)))
    star_edges = [(999, leaf) for leaf in range(100, 130)]
    edges = [
        *chain_edges,
        *star_edges,
        *star_edges[:3],
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = connected_components(
        create_small_dataframe(spark, edges, make_schema(one=LONG, other=LONG)),
        edges_per_task=1,
    )
    assert values(roots_df, "node", "root") == sorted(
        (n, min(component))
        for n, component in components.items()
        if n != min(component)
    )


def test_chain_traversal_skips_unreachable_nodes_and_stops_at_gaps(spark):
    long_chain = [(1, position, position + 2) for position in range(0, 41)]
    chain_with_gap = [(2, 0, 5), (2, 5, 9), (2, 10, None)]
    chain_without_start = [(3, 4, 8), (3, 8, None)]
    links_df = create_small_dataframe(
        spark,
        [*long_chain, *chain_with_gap, *chain_without_start],
        make_schema(key=LONG, place=LONG, next=LONG),
    )
    reachable_df = traverse_chains(links_df, ["key"], "place", "next", start=0)
    assert values(reachable_df, "key", "place") == [
        *((1, position) for position in range(0, 41, 2)),
        (2, 0),
        (2, 5),
    ]


def test_prefilter_broadcasts_only_small_key_sets(spark):
    df = create_small_dataframe(
        spark, zip(["a", "a", "b", None]), make_schema(key=TEXT)
    )
    keys_df = create_small_dataframe(
        spark, zip(["a", "a", None]), make_schema(key=TEXT)
    )
    assert values(prefilter_by_keys(df, "key", to=keys_df), "key") == [None, "a", "a"]
    assert prefilter_by_keys(df, "key", to=keys_df, max_keys=2) is df


def test_split_by_keys_preserves_rows_and_has_no_false_negatives_with_bitmap_collisions(
    spark,
):
    keys = [None, *sorted(map(str, range(300)))]
    df, keys_df = (
        create_small_dataframe(spark, zip(key_values), make_schema(key=TEXT))
        for key_values in (keys * 2, keys[:50])
    )
    assert (
        values(split_by_keys(df, ["key"], of=keys_df)[0].distinct(), "key") == keys[:50]
    )

    matched_df, unmatched_df = split_by_keys(df, ["key"], of=keys_df, index_bits=1)
    assert values(matched_df.union(unmatched_df), "key") == values(df, "key")
    assert (
        set(keys[:50])
        < set(values(matched_df, "key"))
        == set(keys) - set(values(unmatched_df, "key"))
    )


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Generate random points, a hotspot, a same-timestamp burst, and pairs of dense clusters about one distance threshold apart."""
    rng = random.Random(5)
    locations = [
        ("scattered", rng.uniform(-700, 700), rng.uniform(-700, 700), 900)
        for _ in range(700)
    ]
    locations += [("scattered", 30.0, 30.0, 3_000)] * 150
    locations += [
        ("storm", rng.uniform(0, 550), rng.uniform(0, 550), 1) for _ in range(100)
    ]
    locations += [("storm", 30.0, 30.0, 1)] * 500
    for pair_index, gap in enumerate([99.9, 99.99, 100.0001, 100.01, 100.1]):
        for jitter in (rng.uniform(0, 3) for _ in range(120)):
            offset = rng.choice([0, gap]) / math.sqrt(2)
            locations.append(
                (f"crowd {pair_index}", 10 + offset + jitter, 10 + offset - jitter, 100)
            )
    return [
        (
            START + timedelta(minutes=rng.randrange(minutes)),
            point_id,
            group,
            north / 111_000,
            east / 84_000,
            point_id,
        )
        for point_id, (group, north, east, minutes) in enumerate(locations)
    ]


@pytest.fixture(scope="module")
def neighbour_pairs(points) -> list[tuple[int, int]]:
    """Return (earlier id, later id) for every pair of neighbours, ordered by the earlier point."""
    return [
        (earlier[1], later[1])
        for earlier, later in combinations(sorted(points), 2)
        if earlier[2] == later[2]
        and later[0] - earlier[0] <= timedelta(minutes=60)
        and math.hypot(
            (earlier[3] - later[3]) * 111_000, (earlier[4] - later[4]) * 84_000
        )
        <= 100
    ]


@pytest.mark.parametrize("max_plain", [100, 10_000])
def test_latest_neighbours_match_brute_force(spark, points, neighbour_pairs, max_plain):
    expected = {later: earlier for earlier, later in neighbour_pairs}
    result = find_latest_neighbours(
        create_small_dataframe(spark, points, POINT_SCHEMA),
        ProximityThreshold(),
        max_plain,
    )
    assert values(result, "point.label", "earlier.label") == sorted(expected.items())


def test_clusters_match_brute_force(spark, points, neighbour_pairs):
    components = find_connected_components(range(len(points)), neighbour_pairs)
    expected = [
        (label, len(component), min(points[member] for member in component)[1])
        for label, component in components.items()
    ]
    result = cluster_points(
        create_small_dataframe(spark, points, POINT_SCHEMA), ProximityThreshold()
    )
    assert values(result, "label", "size", "first.label") == expected
