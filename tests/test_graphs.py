"""Tests comparing graph algorithms with pure Python and NumPy reference implementations."""

import random

import numpy as np
import pytest

from logkiln.operators import graphs
from tests.support import collect_rows


def make_edges_df(spark, edges):
    return spark.createDataFrame(list(edges), "source string, target string")


def make_chain_edges(prefix, length):
    return [(f"{prefix}{n:03}", f"{prefix}{n + 1:03}") for n in range(length)]


@pytest.mark.parametrize("block_links", [1, 40, 1000])
def test_connected_components_handles_long_chains_stars_and_cycles(spark, block_links):
    subgraphs = [
        make_chain_edges("c", 200),
        [("hub", f"leaf{n}") for n in range(100)],
        [("x", "y"), ("z", "y"), ("z", "x")],
    ]
    edges = [edge for subgraph in subgraphs for edge in subgraph] + [
        ("x", "y"),
        ("alone", "alone"),
    ]
    nodes_by_component = {}
    for node, component in collect_rows(
        graphs.connected_components(make_edges_df(spark, edges), block_links)
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    )


@pytest.mark.parametrize(("block_links", "length"), [(0, 7), (1000, 500)])
def test_shortest_hops_match_reference_bfs(spark, block_links, length):
    rng = random.Random(2)
    edges = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(90)]
    edges += [
        ("n0", "c000"),
        ("island", "n0"),
        *make_chain_edges("c", length),
        *[edge[::-1] for edge in make_chain_edges("c", length)],
    ]

    expected, depth = {"n0": (0, None)}, 0
    while frontier_edges := [
        (source, target)
        for source, target in edges
        if source in expected and target not in expected
    ]:
        depth += 1
        expected |= {
            target: (depth, source)
            for source, target in sorted(frontier_edges, reverse=True)
        }

    actual = collect_rows(
        graphs.shortest_hops_from(make_edges_df(spark, edges), "n0", block_links)
    )
    assert actual == sorted(
        (node, *depth_and_parent) for node, depth_and_parent in expected.items()
    )


@pytest.mark.parametrize(("block_links", "damping"), [(1000, 0.85), (25, 0.5)])
def test_page_rank_matches_exact_solution_within_tolerance(spark, block_links, damping):
    rng = random.Random(4)
    weights = {
        (f"n{rng.randrange(20)}", f"n{rng.randrange(30)}"): rng.randint(1, 9)
        for _ in range(60)
    }
    weights |= dict.fromkeys(
        [("n0", "c000"), ("n1", "hub"), *make_chain_edges("c", 15)], 1
    )
    weights |= {("hub", f"n{n}"): 1 for n in range(40)}
    nodes = sorted({"isolated", *(node for edge in weights for node in edge)})

    transitions = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )

    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node string")
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        ["source", "target", "weight"],
    )
    scores = dict(
        collect_rows(
            graphs.page_rank(nodes_df, edges_df, damping, block_links=block_links)
        )
    )
    assert scores == pytest.approx(dict(zip(nodes, exact_scores)), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)
