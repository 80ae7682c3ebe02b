"""Tests for graph, similarity and retry operators against brute-force reference implementations."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from coursemill.operators import graphs, retries
from coursemill.operators.retries import (
    HOUR,
    MINUTE,
    SECOND,
    find_first_successful_retries,
)
from coursemill.operators.similarity import find_similar_sets
from tests.support import assert_rows_equal, create_df


def random_pairs(
    seed: int, count: int, left_bound: int, right_bound: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(left_bound), rng.randrange(right_bound)) for _ in range(count)
    ]


def shuffled_chain(length: int) -> list[tuple[int, int]]:
    return list(pairwise(random.Random(0).sample(range(length), length)))


def group_by_key(pairs) -> dict[int, set[int]]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def distances_from(source: int, edges) -> dict[int, int]:
    adjacency = group_by_key(edges)
    distances = {source: 0}
    queue = [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


GRAPHS = {
    "empty": [],
    "loops and repeats": [(1, 1), (1, 2), (1, 2), (2, 3), (3, 1), (4, 4)],
    "sparse": random_pairs(1, 60, 70, 70),
    "long chain": shuffled_chain(70),
    "hub": [(500, n) for n in range(60)] + [(n + 100, 500) for n in range(10)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_shortest_paths(spark, edges):
    expected = [
        (source, target, distance)
        for source in group_by_key(edges)
        for target, distance in distances_from(source, edges).items()
        if distance
    ]
    assert_rows_equal(
        graphs.shortest_paths(create_df(spark, edges, "source int, target int")),
        expected,
    )


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(spark, edges):
    undirected_edges = edges + [(b, a) for a, b in edges]
    component_ids = {
        node: min(distances_from(node, undirected_edges))
        for node in group_by_key(undirected_edges)
    }
    expected = [pair for pair in component_ids.items() if pair[0] != pair[1]]
    assert_rows_equal(
        graphs.connected_components(create_df(spark, edges, "a int, b int")), expected
    )


def test_earliest_stages(spark):
    tasks = {
        "free": (None, [1], 1, 0),
        "needs what nobody gives": ([99], [2], 1, 1),
        "needs two": ([1, 2, 98], [3], 2, 1),
        "waits for the later need": ([1, 3], [1, 4], 3, 0),
        "gives its own need, as does another": ([4], [4], 4, 0),
        "gives its own need alone": ([5], [5], None, 0),
        "in a circle": ([6, 1], [7], None, 0),
        "also in it": ([7], [6], None, 0),
        "behind it": ([7, 97], [], None, 1),
    }
    rows = [(name, inputs, outputs) for name, (inputs, outputs, _, _) in tasks.items()]
    schema = "id string, needs array<int>, gives array<int>"
    stages_df = graphs.earliest_stages(create_df(spark, rows, schema))
    assert_rows_equal(stages_df, [(name, *task[2:]) for name, task in tasks.items()])


@pytest.mark.parametrize("hub_size", [0, 5, 1000])
def test_two_hop_counts_are_independent_of_hub_threshold(spark, hub_size):
    first_hop = set(random_pairs(2, 80, 30, 15))
    second_hop = set(random_pairs(3, 40, 18, 25))
    targets_by_via = group_by_key(second_hop)
    reachable = {
        s: set().union(*(targets_by_via[v] for v in vias))
        for s, vias in group_by_key(first_hop).items()
    }
    counts_df = graphs.count_two_hop_targets(
        create_df(spark, first_hop, "source int, via int"),
        create_df(spark, second_hop, "via int, target int"),
        hub_size,
    )
    assert_rows_equal(
        counts_df,
        [(source, len(targets)) for source, targets in reachable.items() if targets],
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1.0"])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    pairs = random_pairs(4, 700, 60, 10) + [(n, 0) for n in range(70)]
    sets = group_by_key(pairs)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        >= Fraction(threshold)
    ]
    memberships_df = create_df(
        spark, [*pairs, (None, 1), (1, None)], "id int, element int"
    )
    assert_rows_equal(find_similar_sets(memberships_df, float(threshold)), expected)


@pytest.mark.parametrize("crowded", [0, 15, 1000])
def test_first_successful_retries_with_out_of_order_fetch_ids(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(retries, "CROWDED", crowded)
    rng = random.Random(5)

    def random_timestamp() -> int:
        units = (HOUR, 30 * MINUTE, MINUTE, SECOND, 1)
        return sum(rng.choice((-1, 0, 0, 1)) * unit for unit in units)

    attempts = [
        (rng.choice([0] * 20 + list(range(60))), n, random_timestamp())
        for n in range(900)
    ]
    failures = attempts[::2]
    successes = attempts[1::2]
    expected = []
    for key, failed_id, failed_at in failures:
        successful_retries = [
            (t, n) for k, n, t in successes if k == key and n > failed_id
        ]
        if in_window := [
            (t, n) for t, n in successful_retries if 0 <= t - failed_at <= HOUR
        ]:
            expected.append(
                (
                    failed_id,
                    min(in_window)[1],
                    (min(in_window)[0] - failed_at) // SECOND,
                )
            )

    schema = "request int, fetch_id bigint, micros bigint"
    input_dfs = create_df(spark, failures, schema), create_df(spark, successes, schema)
    result_df = find_first_successful_retries(*input_dfs, ["request"])
    assert_rows_equal(result_df, expected)
