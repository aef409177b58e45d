from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest

from footfall.operators import graphs
from tests.support import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_edges_df(spark, edges):
    return make_df(spark, "source int, target int", edges)


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 5), (4, 0, 1)]
    transition_matrix = np.zeros((5, 5))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.full(5, 1 / 5)
    for _ in range(4):
        expected = 0.15 / 5 + 0.85 * expected @ transition_matrix

    edges_df = make_df(spark, "source int, target int, weight bigint", edges)
    _, incoming_weights, scores = zip(
        *collect_sorted_rows(graphs.page_rank(edges_df, iterations=4, damping=0.85))
    )
    assert incoming_weights == (3, 3, 2, 5, 0)
    assert scores == pytest.approx(tuple(expected), rel=1e-12)


def test_shortest_paths_have_no_depth_limit_and_break_ties_by_smallest_predecessor(
    spark,
):
    edges = [(0, 2), (0, 1), (2, 3), (1, 3), *pairwise(range(3, 15)), (14, 0), (20, 0)]
    paths_df = graphs.shortest_paths(
        make_edges_df(spark, edges), make_df(spark, "node int", [(0,)])
    )
    assert collect_sorted_rows(paths_df, "node", "via", "depth") == [
        (0, None, 0),
        (1, 0, 1),
        (2, 0, 1),
        (3, 1, 2),
        *((node, node - 1, node - 1) for node in range(4, 15)),
    ]


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = list(pairwise(range(100)))
    cyclic_edges = [(200, 201), (201, 202), (202, 203), (203, 201), (300, 300)]
    resolved_df = graphs.resolve_chains(
        make_edges_df(spark, chain_edges + cyclic_edges)
    )
    assert collect_sorted_rows(resolved_df) == [
        *((source, target, 99, 99 - source) for source, target in chain_edges),
        *((source, target, None, None) for source, target in cyclic_edges),
    ]


def test_connected_components_match_naive_set_merging(spark):
    rng = Random(0)
    path_edges = pairwise(rng.sample(range(100), 100))
    star_edges = ((150, leaf) for leaf in range(100, 180))
    sparse_edges = (
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)
    )
    edges = [*path_edges, *star_edges, *sparse_edges, (500, 500), (100, 150)]

    component_by_node: dict[int, set[int]] = {}
    for source, target in edges:
        if source != target:
            merged = component_by_node.get(source, {source}) | component_by_node.get(
                target, {target}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )
    assert (
        collect_sorted_rows(graphs.connected_components(make_edges_df(spark, edges)))
        == expected
    )


def test_iterative_algorithms_keep_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    edges_df = make_edges_df(spark, pairwise(range(4)))
    existing_paths = set(checkpoint_dir.iterdir())
    graphs.page_rank(edges_df.selectExpr("*", "1L AS weight"), 3, 0.85)
    graphs.connected_components(edges_df)
    graphs.resolve_chains(edges_df)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 3
