"""Shortest paths, with edge weights as costs."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit, struct

from tallywick.operators.graph.edges import distinct_nodes
from tallywick.operators.joins import lookup
from tallywick.operators.matrix.linear_map import LinearMap
from tallywick.sources.scratch import Snapshot, snapshot

HOPS_PER_JOB = 4
# A search that has not converged after JOBS_PER_PHASE jobs has long paths, so the graph is contracted to shorten them.
JOBS_PER_PHASE = 6
CONTRACTIONS_PER_PHASE = 8


def max_in_degree_node(edges: DataFrame) -> DataFrame:
    """Return the ``node`` with the highest in-degree, if any, ignoring self-loops and breaking ties by lowest id."""
    in_degrees = edges.filter("i != j").groupBy(col("j").alias("node")).count()
    return in_degrees.orderBy(desc("count"), "node").limit(1).select("node")


def _min_route_per_node(routes: DataFrame) -> DataFrame:
    """Return the minimum row for each node ``i``, comparing the remaining columns in order."""
    return (
        routes.groupBy("i")
        .agg(F.min(struct(*routes.columns[1:])).alias("best"))
        .select("i", "best.*")
    )


def _relax_routes(routes: DataFrame, edges: DataFrame) -> tuple[DataFrame, bool]:
    """Run one phase of relaxation, on all routes and then on those that improved. Returns ``(routes, converged)``.

    A route is *open* until it has been extended. Each job materializes only the routes it improved, and compares them
    only with the existing routes of the nodes it reached.
    """
    # Zero-cost self-loops carry each node's current route through the hops of a job.
    self_loops = distinct_nodes(edges).selectExpr(
        "i", "i AS j", "0D AS v", "0 AS n_edges"
    )
    frontier = routes
    with LinearMap(edges.unionByName(self_loops)) as cost_matrix:
        for _ in range(JOBS_PER_PHASE):
            reached = frontier.withColumn("is_open", lit(True))
            for _ in range(HOPS_PER_JOB):
                extended = cost_matrix.meet(reached).filter("is_open OR n_edges = 0")
                route_exprs = (
                    "distance + v AS distance",
                    "hops + n_edges AS hops",
                    "n_edges > 0 AS is_open",
                )
                reached = _min_route_per_node(extended.selectExpr("i", *route_exprs))
            with snapshot(
                reached.selectExpr("i", "distance", "hops", "true AS is_new", "is_open")
            ) as candidates:
                existing = lookup(
                    routes, candidates.select("i"), ["i"], "semi"
                ).selectExpr("*", "false", "false")
                improved = snapshot(
                    _min_route_per_node(candidates.rows.union(existing)).filter(
                        "is_new"
                    ),
                    n_open=count_if("is_open"),
                )
            routes = routes.union(improved.rows.select(*routes.columns))
            if not improved.measures["n_open"]:
                return _min_route_per_node(routes), True
            frontier = improved.rows.filter("is_open").select(*routes.columns)
    return snapshot(_min_route_per_node(routes)).rows, False


def _select_contractible_nodes(
    edges: DataFrame, goals: DataFrame, seed: int
) -> Snapshot:
    """Select a random independent set of non-goal nodes whose in-degree and out-degree are both at most two."""
    endpoints = edges.selectExpr("stack(2, i, true, j, false) AS (node, leaves)")
    degrees = endpoints.groupBy("node").agg(
        expr("greatest(count_if(leaves), count_if(NOT leaves)) AS degree")
    )
    with snapshot(
        degrees.filter("degree <= 2").select("node").join(goals, "node", "anti")
    ) as candidates:
        induced_edges = _filter_edges_by_endpoint(
            _filter_edges_by_endpoint(edges, "i", candidates), "j", candidates
        )
        excluded = induced_edges.selectExpr(
            f"if(xxhash64({seed}, i) < xxhash64({seed}, j), i, j) AS node"
        ).distinct()
        return snapshot(candidates.rows.join(excluded, "node", "anti"))


def _filter_edges_by_endpoint(
    edges: DataFrame, endpoint: str, nodes: Snapshot, how: str = "semi"
) -> DataFrame:
    return lookup(edges, nodes.select(col("node").alias(endpoint)), [endpoint], how)


def _contract_nodes(edges: DataFrame, nodes: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Contract ``nodes`` by replacing each pair of incoming and outgoing edges with a shortcut.

    Returns the edges among the remaining nodes, whose count never increases, and the outgoing edges of the
    contracted nodes, which are still needed to compute their own routes.
    """
    out_edges = snapshot(_filter_edges_by_endpoint(edges, "i", nodes)).rows
    next_hops = out_edges.selectExpr(
        "i AS j", "j AS next", "v AS next_v", "n_edges AS next_edges"
    )
    joined = _filter_edges_by_endpoint(edges, "j", nodes).join(next_hops, "j")
    shortcuts = joined.selectExpr(
        "i", "next AS j", "v + next_v AS v", "n_edges + next_edges AS n_edges"
    )
    unaffected = _filter_edges_by_endpoint(
        _filter_edges_by_endpoint(edges, "i", nodes, "anti"), "j", nodes, "anti"
    )
    parallel_edges = unaffected.unionByName(shortcuts.filter("i != j")).groupBy(
        "i", "j"
    )
    return (
        parallel_edges.agg(expr("min(struct(v, n_edges)) AS best")).select(
            "i", "j", "best.*"
        ),
        out_edges,
    )


def shortest_paths(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return ``(node, distance, hops)`` for each node that can reach a ``node`` in ``goals``.

    ``hops`` is the minimum edge count among the shortest paths. The min-plus matrix-vector product is iterated
    until convergence. This costs one shuffle per edge of the longest route, so a search that converges slowly
    contracts chains of edges into shortcuts, which shortens every chain by about a third per round.
    """
    goals = snapshot(goals.select("node")).rows
    active_edges = edges.filter("i != j").withColumn("n_edges", lit(1))
    routes, converged = _relax_routes(
        goals.selectExpr("node AS i", "0D AS distance", "0 AS hops"), active_edges
    )
    removed_edges = active_edges.limit(0)
    seeds = itertools.count()
    while not converged:
        for seed in itertools.islice(seeds, CONTRACTIONS_PER_PHASE):
            nodes = _select_contractible_nodes(active_edges, goals, seed)
            if not nodes.n_rows:
                break
            contracted, out_edges = _contract_nodes(active_edges, nodes)
            active_edges = snapshot(contracted).rows
            removed_edges = removed_edges.unionByName(out_edges)
        routes, converged = _relax_routes(
            routes, snapshot(active_edges.unionByName(removed_edges)).rows
        )
    return routes.selectExpr("i AS node", "distance", "hops")
