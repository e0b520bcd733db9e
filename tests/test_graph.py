"""Tests comparing graph algorithms with brute-force reference implementations."""

import itertools
import random

import numpy as np
import pytest

from farehouse.operators.frames import create_small_df
from farehouse.operators.graph import (
    page_rank,
    shortest_paths,
    find_successor_components,
)
from farehouse.queries.business.routes import route_counts, zone_flow_rank
from farehouse.queries.expected import load_expected_sql
from tests.builders import values
from tests.comparing import connect


def table(spark, rows, *columns):
    return create_small_df(spark, rows, dict.fromkeys(columns, "bigint"))


def compute_stationary_distribution(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum(), strict=True))


@pytest.mark.usefixtures("either_join")
def test_page_rank_handles_dangling_nodes_self_loops_and_disconnected_components(spark):
    edges = [
        (1, 2, 3),
        (2, 1, 1),
        (2, 3, 1),
        (4, 4, 5),
        (5, 6, 1),
        (6, 5, 1),
        (0, 5, 2),
    ]
    scores = page_rank(table(spark, edges, "source", "target", "weight"), damping=0.6)
    assert dict(scores.collect()) == pytest.approx(
        compute_stationary_distribution(edges, 0.6), abs=1e-8
    )


def test_zone_scores_match_stationary_distribution_of_route_graph(spark, any_folder):
    edges = (
        connect(any_folder)
        .sql(load_expected_sql(route_counts))
        .filter("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
        .select("PULocationID, DOLocationID, trip_count")
        .fetchall()
    )
    ranked_zones = zone_flow_rank(spark, any_folder).collect()
    scores = {zone.LocationID: zone.score for zone in ranked_zones}
    assert scores == pytest.approx(compute_stationary_distribution(edges), abs=1e-8)
    for zone in ranked_zones:
        outgoing_counts = [
            count for source, _, count in edges if source == zone.LocationID
        ]
        assert zone.trips_out == sum(outgoing_counts)


@pytest.mark.usefixtures("either_join")
def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(7)
    pairs = rng.sample(list(itertools.permutations(range(9), 2)), 16)
    edges = [(*pair, rng.randint(1, 4)) for pair in pairs]
    edges += [(20, 21, 1), (21, 22, 1), (20, 22, 2)]
    dist = {(source, target): (cost, 1) for source, target, cost in edges}
    nodes = {node for pair in dist for node in pair}
    for via, source, target in itertools.product(nodes, repeat=3):
        if source != target and (source, via) in dist and (via, target) in dist:
            candidate = tuple(
                map(sum, zip(dist[source, via], dist[via, target], strict=True))
            )
            dist[source, target] = min(candidate, dist.get((source, target), candidate))

    paths_df = shortest_paths(table(spark, edges, "source", "target", "cost"))
    assert values(paths_df, *paths_df.columns) == sorted(
        pair + dist[pair] for pair in dist
    )


@pytest.mark.usefixtures("either_join")
def test_components_span_long_chains_and_cycles(spark):
    chain = [(node, min(node + 1, 32)) for node in range(33)]
    cycle_with_tail = [(100 + node, 100 + (node + 1) % 17) for node in range(17)] + [
        (50, 108)
    ]
    edges = chain + cycle_with_tail + [(70, 70)]
    members = {}
    for node, component in find_successor_components(
        table(spark, edges, "node", "successor")
    ).collect():
        members.setdefault(component, set()).add(node)
    assert sorted(members.values(), key=len) == [
        {70},
        {50, *range(100, 117)},
        set(range(33)),
    ]


def test_empty_graph_returns_empty_results(spark):
    assert page_rank(table(spark, [], "source", "target", "weight")).collect() == []
    assert shortest_paths(table(spark, [], "source", "target", "cost")).collect() == []
    assert (
        find_successor_components(table(spark, [], "node", "successor")).collect() == []
    )
