"""Tests for graph operators, using graphs whose expected results are known by construction."""

import itertools
import random

import numpy as np
import pytest

from tallywick.operators.graph import components, markov
from tallywick.operators.graph.centrality import dominant_eigenvector, random_walk_rank
from tallywick.operators.graph.markov import markov_clusters
from tallywick.operators.graph.paths import max_in_degree_node, shortest_paths
from tallywick.operators.graph.triangles import triangle_counts
from tallywick.operators.matrix.solvers import NotConvergedError
from tallywick.sources import scratch
from tests.helpers import (
    CELL_SCHEMA,
    make_cells_df,
    frame,
    collect_sorted_rows,
    to_dense,
)


def make_edges_df(spark, pairs):
    return frame(spark, CELL_SCHEMA, [(i, j, 1.0) for i, j in pairs])


def test_long_chain_is_single_component(spark, short_batches, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    pairs = [(n + 1, n) for n in range(200)] + [(500, 500), (600, 601)]
    expected = [(n, 0, 201) for n in range(201)] + [
        (500, 500, 1),
        (600, 600, 2),
        (601, 600, 2),
    ]
    assert (
        collect_sorted_rows(
            components.connected_components(make_edges_df(spark, pairs))
        )
        == expected
    )


def test_wheel_graph_hub_is_in_every_triangle(spark):
    rim_edges = [(n, (n + 1) % 50) for n in range(50)]
    counts_df = triangle_counts(
        make_edges_df(
            spark, rim_edges + [(99, n) for n in range(50)] + [(0, 99), (99, 99)]
        )
    )
    assert collect_sorted_rows(counts_df) == [(n, 3, 2) for n in range(50)] + [
        (99, 50, 50)
    ]


def test_shortest_paths_minimize_cost_then_hop_count(spark):
    edges_df = frame(
        spark,
        CELL_SCHEMA,
        [(1, 0, 1.0), (2, 1, 1.0), (2, 0, 2.0), (3, 0, 9.0), (3, 2, 1.0), (0, 4, 1.0)],
    )
    paths_df = shortest_paths(edges_df, max_in_degree_node(edges_df))
    assert collect_sorted_rows(paths_df) == [
        (0, 0.0, 0),
        (1, 1.0, 1),
        (2, 2.0, 1),
        (3, 3.0, 2),
    ]


def test_shortest_paths_traverse_long_contracted_chains(spark):
    one_way_edges = [(n + 1, n) for n in range(150)]
    two_way_edges = [pair for n in range(150, 300) for pair in ((n, n + 1), (n + 1, n))]
    edges_df = make_edges_df(spark, one_way_edges + two_way_edges).union(
        frame(spark, CELL_SCHEMA, [(300, 100, 150.0)])
    )
    paths_df = shortest_paths(edges_df, frame(spark, "node bigint", [(0,)]))
    assert collect_sorted_rows(paths_df) == [
        (n, *min((n, n), (550 - n, 401 - n))) for n in range(301)
    ]


def test_max_in_degree_node_ignores_self_loops(spark):
    assert max_in_degree_node(make_edges_df(spark, [(1, 1)])).isEmpty()


def test_eigenvector_centrality_is_zero_for_acyclic_graph(spark):
    eigenvector_df = dominant_eigenvector(
        make_edges_df(spark, [(0, 1), (1, 2)]), iterations=4
    )
    assert collect_sorted_rows(eigenvector_df) == [
        (node, 0.0, 0.0) for node in range(3)
    ]


def test_markov_clusters_recover_loosely_connected_cliques(spark):
    cliques = [range(0, 6), range(10, 15), range(20, 27)]
    pairs = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    clusters_df = markov_clusters(
        make_edges_df(spark, [*pairs, (5, 10), (14, 20), (40, 41), (50, 50)])
    )
    groups = [*cliques, [40, 41], [50]]
    assert collect_sorted_rows(clusters_df) == [
        (node, group[0], len(group)) for group in groups for node in group
    ]


def test_markov_clusters_recover_large_communities_that_share_a_hub(spark):
    rng = random.Random(0)
    communities = [range(0, 30), range(100, 145), range(200, 260)]
    pairs = [
        pair
        for members in communities
        for pair in itertools.combinations(members, 2)
        if rng.random() < 0.5
    ]
    edges_df = make_edges_df(
        spark, pairs + [(999, node) for node in itertools.chain(*communities)][::3]
    )
    clusters_df = (
        markov_clusters(edges_df).filter("node != 999").select("node", "cluster")
    )
    assert collect_sorted_rows(clusters_df) == [
        (node, members[0]) for members in communities for node in members
    ]
    with pytest.raises(NotConvergedError):
        markov_clusters(edges_df, max_iterations=1)


def numpy_flows(adjacency, min_share):
    """Yield the transition matrix after each Markov clustering iteration, expanding every path in NumPy."""

    def normalize_rows(flows):
        return flows / flows.sum(axis=1, keepdims=True)

    weights = adjacency + adjacency.T
    np.fill_diagonal(weights, weights.max(axis=1))
    transition = normalize_rows(weights)
    while True:
        flows = transition @ transition
        is_protected = flows >= markov.MARGIN * flows.max(axis=1, keepdims=True) / 4
        inflated = normalize_rows(
            np.where(is_protected | (flows >= markov.MARGIN * min_share), flows**2, 0)
        )
        transition = normalize_rows(
            np.where(
                is_protected | (inflated >= markov.MARGIN * min_share), inflated, 0
            )
        )
        yield transition


def assert_flows_match_numpy(spark, monkeypatch, adjacency, min_share):
    """Assert that each iteration and the final clusters match NumPy, and return the per-iteration transition matrices."""
    original_advance = markov._advance
    expected = numpy_flows(adjacency, min_share)
    transitions = []

    def advance_and_compare(*args):
        state = original_advance(*args)
        transitions.append(next(expected))
        actual = to_dense(
            state.rows.selectExpr("i", "inline(targets)"), adjacency.shape
        )
        np.testing.assert_allclose(actual, transitions[-1], rtol=1e-7)
        return state

    monkeypatch.setattr(markov, "_advance", advance_and_compare)
    clusters_df = markov_clusters(make_cells_df(spark, adjacency), min_share=min_share)
    labels = (next(expected) > 0).argmax(axis=1).tolist()
    assert collect_sorted_rows(clusters_df) == [
        (node, labels.index(label), labels.count(label))
        for node, label in enumerate(labels)
    ]
    return transitions


def test_markov_pruning_keeps_all_tied_flows(spark, monkeypatch):
    """Node 0 reaches 600 leaves through 15 hubs, and each leaf has a high-weight edge to one of two attractors."""
    adjacency = np.zeros((618, 618))
    (
        adjacency[0, 1:16],
        adjacency[1:16, 18:],
        adjacency[16, 18:300],
        adjacency[17, 300:],
    ) = (1, 1, 1_000, 1_000)
    first_transition = assert_flows_match_numpy(spark, monkeypatch, adjacency, 0.002)[0]
    assert first_transition[0, 18] > 0 and first_transition[0, 18:] == pytest.approx(
        first_transition[0, 18]
    )


def test_markov_flows_include_low_weight_paths_with_significant_sums(
    spark, monkeypatch
):
    """The graph has sparse edges, a dense community whose rows stay long and near-uniform, and three hubs with skewed weights."""
    rng = np.random.default_rng(0)
    adjacency = rng.integers(1, 9, (90, 90)) * (rng.random((90, 90)) < 0.02) * 1.0
    adjacency[:30, :30], adjacency[87:] = rng.integers(20, 30, (30, 30)), rng.pareto(
        1.5, (3, 90)
    )
    transitions = assert_flows_match_numpy(spark, monkeypatch, adjacency, 0.05)
    assert (transitions[0] > 0).sum(axis=1).max() > 20


def test_markov_flows_match_numpy_with_broadcast_disabled(spark, monkeypatch):
    """The graph has overlapping communities, half of which are connected to a hub."""
    monkeypatch.setattr(markov, "BROADCAST_ROWS", -1)
    rng = np.random.default_rng(0)
    adjacency = np.zeros((62, 62))
    for start in range(0, 60, 6):
        adjacency[start : start + 7, start : start + 7] = rng.pareto(1.5, (7, 7))
    adjacency[61, :30] = rng.pareto(1.5, 30)
    assert_flows_match_numpy(spark, monkeypatch, adjacency, 0.05)


def test_markov_clusters_do_not_shuffle_row_per_incoming_edge(spark, shuffle_bytes):
    n_cliques, clique_size = 8, 50
    adjacency = np.kron(np.eye(n_cliques), np.ones((clique_size, clique_size)))
    with pytest.raises(NotConvergedError):
        markov_clusters(
            make_cells_df(
                spark, adjacency * np.random.default_rng(0).random(adjacency.shape)
            ),
            max_iterations=1,
        )
    n_paths = n_cliques * clique_size**3
    assert 0 < sum(shuffle_bytes) < 5 * n_paths


def test_markov_clusters_do_not_materialize_individual_non_hub_flows(
    spark, rows_written
):
    rng, n_nodes = random.Random(0), 1_000
    pairs = {
        (node, rng.randrange(n_nodes)) for node in range(n_nodes) for _ in range(4)
    }
    pairs |= {(-1, leaf) for leaf in range(n_nodes, n_nodes + 600)}
    with pytest.raises(NotConvergedError):
        markov_clusters(make_edges_df(spark, pairs), max_iterations=1)
    assert max(rows_written) < 3 * len(pairs)


def test_markov_clusters_do_not_expand_leaf_to_leaf_paths_in_star_graph(
    spark, rows_written
):
    clusters_df = markov_clusters(
        make_edges_df(spark, [(0, leaf) for leaf in range(1, 3_000)])
    )
    assert (
        collect_sorted_rows(clusters_df) == [(node, 0, 3_000) for node in range(3_000)]
        and max(rows_written) < 4 * 3_000
    )


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of every table written to scratch storage."""
    original_write = scratch.write_measured
    row_counts = []

    def write_and_record(*args, **kwargs):
        metrics = original_write(*args, **kwargs)
        row_counts.append(metrics["n_rows"])
        return metrics

    monkeypatch.setattr(scratch, "write_measured", write_and_record)
    return row_counts


def test_shortest_paths_on_grid_do_not_materialize_all_paths_per_hop(
    spark, rows_written
):
    coordinates = list(itertools.product(range(12), repeat=2))
    pairs = [
        (100 * x + y, 100 * a + b)
        for x, y in coordinates
        for a, b in coordinates
        if abs(x - a) + abs(y - b) == 1
    ]
    paths_df = shortest_paths(
        make_edges_df(spark, pairs), frame(spark, "node bigint", [(0,)])
    )
    assert collect_sorted_rows(paths_df) == [
        (100 * x + y, x + y, x + y) for x, y in coordinates
    ]
    assert len(rows_written) < 16 and sum(rows_written) < 4 * len(coordinates)


def test_random_walk_rank_runs_all_iterations_with_few_checkpoints(spark, rows_written):
    scores = [0.5, 0.5]
    for _ in range(22):
        teleport_score = (0.15 * scores[0] + scores[1]) / 2
        scores = [teleport_score, teleport_score + 0.85 * scores[0]]
    ranks = dict(
        random_walk_rank(make_edges_df(spark, [(-(2**63), 0)]), iterations=22).collect()
    )
    assert (
        ranks == pytest.approx({-(2**63): scores[0], 0: scores[1]}, rel=1e-13)
        and len(rows_written) < 10
    )


@pytest.mark.parametrize("weight", [1e100, 1e-100])
def test_extreme_weights_do_not_overflow_between_normalizations(spark, weight):
    eigenvector_df = dominant_eigenvector(
        frame(spark, CELL_SCHEMA, [(0, 0, weight)]), iterations=6
    )
    assert collect_sorted_rows(eigenvector_df) == [(0, 1.0, weight)]
