"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from tallywick.operators.graph.edges import (
    label_groups_by_min_node,
    distinct_nodes,
    to_undirected,
)
from tallywick.operators.joins import lookup, coalesce_for_work
from tallywick.sources.scratch import Snapshot, snapshot

# Number of Arrow batches of edges a task processes at once, which bounds its memory usage.
BATCHES_AT_ONCE = 100


def _min_connected_nodes(ends: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node in each node's component, given zero-based edges ``ends[0], ends[1]``."""
    roots = np.arange(n_nodes)
    while not np.array_equal(*(edge_roots := roots[ends])):
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node in a chunk of edges, propose the minimum-rank node it is connected to within that chunk."""
    for chunk in itertools.batched(batches, BATCHES_AT_ONCE):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.r_[edges["i"], edges["j"]]
        endpoint_ranks = np.r_[edges["rank_i"], edges["rank_j"]]
        ranks, first_indices, local_ids, degrees = np.unique(
            endpoint_ranks, return_index=True, return_inverse=True, return_counts=True
        )
        nodes = endpoints[first_indices]
        roots = _min_connected_nodes(local_ids.reshape(2, -1), len(ranks))
        yield pa.record_batch(
            {
                "i": nodes,
                "leader": nodes[roots],
                "rank": ranks[roots],
                "degree": degrees,
            }
        )


def _elect_leaders(edges: Snapshot, step: int) -> Snapshot:
    """Return ``(i, leader, degree)``. The leader is connected to i, with a rank at most that of i or any neighbour."""
    # Coalesce first: the more edges a task sees at once, the more nodes it can merge.
    coalesced = coalesce_for_work(edges.rows, edges.n_rows)
    ranked = coalesced.selectExpr(
        "i", "j", f"xxhash64({step}, i) AS rank_i", f"xxhash64({step}, j) AS rank_j"
    )
    proposals = ranked.mapInArrow(
        _propose_leaders, "i bigint, leader bigint, rank bigint, degree bigint"
    )
    leader = min_by("leader", "rank").alias("leader")
    return snapshot(
        coalesce_for_work(
            proposals.groupBy("i").agg(leader, F.sum("degree").alias("degree")),
            edges.n_rows,
        )
    )


def _replace_with_leaders(
    rows: DataFrame, column: str, leaders: Snapshot, frequency: str | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    frequency_cols = [frequency] if frequency else []
    mapping = leaders.select(
        col("i").alias(column), col("leader").alias("_leader"), *frequency_cols
    )
    joined = lookup(rows, mapping, [column], "left", frequency)
    return joined.withColumn(column, coalesce("_leader", column)).select(*rows.columns)


def component_leaders(edges: Snapshot) -> Snapshot:
    """Return ``(i, leader)`` for each endpoint, with one leader per component. ``edges`` must have no self-loops."""
    leaders_by_step = []
    while edges.n_rows or not leaders_by_step:
        leaders = _elect_leaders(edges, len(leaders_by_step))
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges.rows, "i", leaders, "degree"),
            "j",
            leaders,
            "degree",
        )
        remaining = coalesce_for_work(to_undirected(contracted), edges.n_rows)
        edges = edges.advance(remaining) if leaders_by_step else snapshot(remaining)
        leaders_by_step.append(leaders)
    # Resolve leaders in reverse order, so that each join is only as large as the graph was at that step.
    resolved = leaders_by_step.pop()
    for leaders in reversed(leaders_by_step):
        resolved = resolved.advance(
            _replace_with_leaders(leaders.rows, "leader", resolved)
        )
    return resolved.select("i", "leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size)``, labelling each component with its minimum node id.

    Each step assigns random ranks and contracts every node into the minimum-rank node it is known to be
    connected to. This removes a constant fraction of the nodes on average, so the number of steps is
    logarithmic in the graph size, even for a long chain.
    """
    with_leaders = distinct_nodes(edges).join(
        component_leaders(snapshot(to_undirected(edges))).rows, "i", "left"
    )
    return label_groups_by_min_node(
        with_leaders.selectExpr("i AS node", "nvl(leader, i) AS label"), "component"
    )
