"""Tests for connected components, shortest paths and PageRank against brute-force references."""

from itertools import pairwise, product
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from eventmart.operators.components import connected_components
from eventmart.operators.network import shortest_path_lengths, page_rank
from eventmart.reports.airports import airport_hub_rank
from eventmart.session import IterationState, overridden
from tests.builders import make_event, make_events_df, make_df, collect_tuples

WEIGHTED_EDGES = [
    ("a", "b", 3),
    ("a", "c", 1),
    ("b", "c", 2),
    ("c", "a", 5),
    ("c", "d", 1),
    ("e", "a", 9),
]


def reference_components(edges):
    components = []
    for a, b in edges:
        if None not in (a, b) and a != b:
            overlapping = [component for component in components if component & {a, b}]
            components = [
                component for component in components if component not in overlapping
            ] + [{a, b}.union(*overlapping)]
    return sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def reference_pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0], strict=True)
    )


@pytest.mark.parametrize("edges_per_block", [25, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_block):
    rng = Random(11)
    chain_edges = list(pairwise(f"c{i}" for i in rng.sample(range(200), 200)))
    star_edges = [("hub", f"é{i}") for i in range(60)]
    random_edges = [
        (f"s{rng.randrange(90)}", f"s{rng.randrange(90)}") for _ in range(45)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *star_edges,
        *random_edges,
        ("loop", "loop"),
        ("alone", None),
        ("", "hub"),
    ]

    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_block)}
    ):
        components_df = connected_components(
            make_df(spark, "a string, b string", *edges), block_bytes=1
        )
    assert collect_tuples(components_df) == reference_components(edges)


def test_shortest_path_lengths_match_floyd_warshall(spark):
    edges = [edge[:2] for edge in WEIGHTED_EDGES] + [("a", "b"), ("d", "d"), ("x", "y")]
    nodes = sorted({node for edge in edges for node in edge})
    hops = dict.fromkeys(edges, 1)
    for via, source, target in product(nodes, repeat=3):
        if (source, via) in hops and (via, target) in hops:
            candidate_hops = hops[source, via] + hops[via, target]
            hops[source, target] = min(
                candidate_hops, hops.get((source, target), candidate_hops)
            )

    path_lengths_df = shortest_path_lengths(
        make_df(spark, "a string, b string", *edges)
    )
    assert collect_tuples(path_lengths_df) == sorted(
        (a, b, n) for (a, b), n in hops.items() if a != b
    )


def test_page_rank_matches_stationary_distribution(spark):
    edges_df = make_df(spark, "a string, b string, weight int", *WEIGHTED_EDGES)
    scores_df = page_rank(edges_df, damping=0.2, tolerance=1e-8)
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        reference_pagerank(WEIGHTED_EDGES, 0.2), abs=1e-8
    )


def test_page_rank_stops_on_convergence(spark):
    cycle_df = make_df(
        spark, "a string, b string, weight int", ("a", "b", 1), ("b", "a", 7)
    )
    with patch.object(
        IterationState, "advance", autospec=True, side_effect=IterationState.advance
    ) as advance_spy:
        assert dict(collect_tuples(page_rank(cycle_df))) == pytest.approx(
            {"a": 0.5, "b": 0.5}
        )
    assert advance_spy.call_count == 2


def test_page_rank_converges_quickly_with_loosely_linked_hubs(spark):
    undirected_edges = [("a", "b", 90), ("a", "c", 40), ("x", "y", 500), ("a", "x", 1)]
    edges = [*undirected_edges, *((b, a, weight) for a, b, weight in undirected_edges)]
    with patch.object(
        IterationState, "advance", autospec=True, side_effect=IterationState.advance
    ) as advance_spy:
        scores_df = page_rank(make_df(spark, "a string, b string, weight int", *edges))
        assert dict(collect_tuples(scores_df)) == pytest.approx(
            reference_pagerank(edges), abs=1e-12
        )
    assert advance_spy.call_count <= 8


def test_hub_rank_uses_only_current_active_bookings(spark):
    edges = [
        (source.upper() * 3, target.upper() * 3, weight)
        for source, target, weight in WEIGHTED_EDGES
    ]
    active_events = [
        make_event(
            f"E{n}",
            f"B{n}",
            departure_airport=a,
            arrival_airport=b,
            passenger_count=weight,
        )
        for n, (a, b, weight) in enumerate(edges)
    ]
    superseded_event = make_event("E8", "B0", hour=-1, departure_airport="XXX")
    cancelled_event = make_event("E9", "B9", kind="CANCELLED", departure_airport="YYY")
    ranked_df = airport_hub_rank(
        make_events_df(spark, *active_events, superseded_event, cancelled_event)
    )

    assert dict(collect_tuples(ranked_df, "airport", "score")) == pytest.approx(
        reference_pagerank(edges), 1e-11
    )
    assert collect_tuples(ranked_df.drop("score")) == [
        ("AAA", 4, 14),
        ("BBB", 2, 3),
        ("CCC", 6, 3),
        ("DDD", 0, 1),
        ("EEE", 9, 0),
    ]
