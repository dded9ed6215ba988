"""Test graph and similarity algorithms against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from playtally.operators import graphs, skew
from playtally.operators.audience import compute_genre_overlap
from playtally.operators.graphs import connected_components, page_rank, propagate_labels
from tests.support import to_multiset, records, table

EDGE_SCHEMA = "source string, target string, weight long"


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *[(1999, leaf) for leaf in range(1000, 1300)],
        *[(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)],
        (3000, 3000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(table(spark, "node long, other long", edges))
    ) == to_multiset(expected)


def exact_page_rank(nodes: list[str], edges: list[tuple]) -> dict[str, float]:
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[index[target], index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damped_transitions,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def test_page_rank_converges_on_slowly_mixing_graphs(spark):
    nodes = [str(number) for number in range(90)]
    edges = [
        *[(str(n), str(n + 1), 1) for n in range(30)],
        *[(str(n), "40", n) for n in range(41, 80)],
        ("40", "39", 1),
        ("39", "40", 1),
        ("80", "81", 1000),
        ("80", "0", 1),
    ]
    scores = page_rank(
        table(spark, "node string", [(node,) for node in nodes]),
        table(spark, EDGE_SCHEMA, edges),
    )
    assert dict(scores.collect()) == pytest.approx(
        exact_page_rank(nodes, edges), rel=0.01
    )


def test_label_propagation_does_not_merge_communities_through_hub(spark):
    clique_edges = [
        (f"{community}{a}", f"{community}{b}", 5)
        for community in "xy"
        for a, b in combinations(range(5), 2)
    ]
    hub_edges = [("hub", f"{community}{a}", 2) for community in "xy" for a in range(5)]
    labels = dict(
        propagate_labels(table(spark, EDGE_SCHEMA, clique_edges + hub_edges)).collect()
    )
    assert [
        len({labels[f"{community}{a}"] for a in range(5)}) for community in "xy"
    ] == [1, 1]
    assert labels["x0"] != labels["y0"]


def test_genre_overlap_sums_across_blocks(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(150), rng.choice("abcdefghij")) for _ in range(400)]
    users_by_genre = defaultdict(set)
    for user, genre in rows:
        users_by_genre[genre].add(user)
    overlap_df = compute_genre_overlap(
        table(spark, "user_id long, track_genre string", rows), rows_per_block=7
    )
    assert to_multiset(
        overlap_df.select("genre_a", "genre_b", "shared_listeners")
    ) == to_multiset(
        (a, b, len(users_by_genre[a] & users_by_genre[b]))
        for a, b in combinations(sorted(users_by_genre), 2)
    )


def test_page_rank_avoids_shuffling_edges_with_long_node_names(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    rng = random.Random(2)
    nodes = [f"{number:040}" for number in range(600)]
    edges = [
        (source, target, rng.randrange(1, 9))
        for source in nodes[9:]
        for target in rng.sample(nodes, 100)
    ]
    graph_dfs = (
        table(spark, "node string", [(node,) for node in nodes]),
        table(spark, EDGE_SCHEMA, edges),
    )
    scores = {}
    with mock.patch.object(graphs, "join_lookup", side_effect=AssertionError):
        scores |= page_rank(*graph_dfs).collect()
    assert scores == pytest.approx(exact_page_rank(nodes, edges), rel=0.01)

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    assert dict(page_rank(*graph_dfs).collect()) == pytest.approx(scores, rel=1e-9)
