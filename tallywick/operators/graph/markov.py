"""Markov clustering (van Dongen, "Graph Clustering by Flow Simulation", 2000).

Flows are pruned by value and only once fully summed, so tied flows are kept or dropped together and row length is
unbounded. Each short row is computed within a single task, unless it leads into a *long* row, such as a hub's. Long
rows are split across tasks. The number of weak paths through them is quadratic, so only the paths that can affect the
result are generated.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from tallywick.operators.graph.edges import symmetrize, label_groups_by_min_node
from tallywick.operators.joins import (
    BROADCAST_ROWS,
    MIN_TASK_ROWS,
    lookup,
    estimate_task_count,
)
from tallywick.operators.matrix.exact_sums import sum_native
from tallywick.operators.matrix.product import masked_products, partial_products
from tallywick.operators.matrix.solvers import NotConvergedError
from tallywick.sources.scratch import Snapshot, run_and_free_intermediates, snapshot

# Flows of at least this fraction of their row's maximum are never pruned.
PEAK_SHARE = 0.25
# Thresholds are scaled by this factor to tolerate floating-point rounding error.
MARGIN = 1 - 1e-9
# A row has converged when its transition probabilities are equal within this relative tolerance.
_SETTLED = 1e-3
# Cost of one path in rows of work, chosen so that a task's path aggregation fits in memory.
_PATH_COST = 4
# Number of hash buckets per task. Using several evens out differences in bucket size.
_LOTS_PER_TASK = 16


def _row_aggregates() -> dict[str, Column]:
    return {"mass": F.sum("v"), "peak": F.max("v"), "degree": count("*")}


def _with_short_row_stats(cells: DataFrame) -> DataFrame:
    """Add row statistics over a window of all columns but ``j, v``. No shuffle is needed if partitioned by one."""
    row_window = Window.partitionBy(*cells.drop("j", "v").columns)
    return cells.withColumns(
        {name: agg.over(row_window) for name, agg in _row_aggregates().items()}
    )


def _with_row_stats(cells: DataFrame) -> DataFrame:
    materialized = snapshot(cells).rows
    row_stats = materialized.groupBy("i").agg(
        *(agg.alias(name) for name, agg in _row_aggregates().items())
    )
    return lookup(materialized, row_stats, ["i"], frequency="degree")


def _pruning_threshold(peak: Column, min_share: float) -> Column:
    """Return the minimum flow to keep. Each row sums to 1, so this can be computed without the weak flows."""
    return least(lit(min_share), PEAK_SHARE * peak) * MARGIN


def _is_long_row(min_share: float) -> Column:
    return col("degree") > math.floor(1 / min_share)


def _normalize_rows(cells_with_stats: DataFrame, min_share: float) -> DataFrame:
    """Normalize rows to sum to 1, as ``(i, degree, targets, unevenness)``. Targets are sorted; long rows are split."""
    part = pmod(xxhash64("j"), ceil(col("degree") / math.floor(1 / min_share))).alias(
        "part"
    )
    rows = cells_with_stats.groupBy(
        *cells_with_stats.drop("j", "v", "mass", "peak").columns, part
    ).agg(
        expr("sort_array(collect_list(struct(j, v / mass AS v))) AS targets"),
        expr("1 - min(v / peak) AS unevenness"),
    )
    return rows.select("i", "degree", "targets", "unevenness")


def _snapshot_transitions(rows: DataFrame, min_share: float) -> Snapshot:
    return snapshot(
        rows,
        n_paths=expr("nvl(sum(pow(size(targets), 2)), 0)"),
        n_long=count_if(_is_long_row(min_share)),
        n_unsettled=count_if(col("unevenness") > _SETTLED),
        pattern=expr("bit_xor(xxhash64(i, targets.j))"),
    )


def _assign_tasks_by_minhash(rows: DataFrame, n_paths: float, tasks: int) -> DataFrame:
    """Add a ``task`` column from the MinHash of each row's targets, which tends to co-locate similar rows.

    Buckets with over a quarter of a task's paths are salted, so there are at most four skewed buckets per task.
    """
    minhash = expr("array_min(transform(targets.j, j -> xxhash64(j)))")
    bucketed = rows.withColumn("lot", pmod(minhash, lit(_LOTS_PER_TASK * tasks)))
    n_splits = ceil(
        expr("sum(bigint(size(targets)) * size(targets))") / max(n_paths / tasks / 4, 1)
    )
    skewed_buckets = (
        bucketed.groupBy("lot").agg(n_splits.alias("pieces")).filter("pieces > 1")
    )
    task = expr(f"int(pmod(lot + pmod(hash(i), nvl(pieces, 1)), {tasks})) AS task")
    return bucketed.join(broadcast(skewed_buckets), "lot", "left").select(
        task, *rows.columns
    )


def _expand_short_rows(rows: DataFrame, onward: DataFrame, n_paths: float) -> DataFrame:
    """Multiply ``rows`` by ``onward`` to get the two-step flows. Each output row is in a single partition.

    Each ``onward`` row is sent to a task once, however many of its rows reference it, and paths are never shuffled.
    """
    tasks = estimate_task_count(rows.sparkSession, _PATH_COST * n_paths)
    array_exprs = ["targets.j AS ends", "targets.v AS shares"]
    onward = onward.selectExpr("i AS k", *array_exprs)
    # The path count is an upper bound on the number of cells to broadcast.
    if n_paths <= BROADCAST_ROWS:
        assigned = rows.withColumn("task", pmod(F.hash("i"), lit(tasks)))
        right, join_keys = broadcast(onward), ["k"]
    else:
        assigned = _assign_tasks_by_minhash(rows, n_paths, tasks)
        replicated = (
            assigned.selectExpr("task", "explode(targets.j) AS k")
            .distinct()
            .join(onward.hint("merge"), "k")
        )
        right = replicated.repartitionById(tasks, "task").hint("merge")
        join_keys = ["k", "task"]
    row_keys = assigned.drop("targets").columns
    left = assigned.selectExpr(*row_keys, *array_exprs).repartitionById(tasks, "task")
    joined = left.selectExpr(
        *row_keys, "inline(arrays_zip(ends, shares)) AS (k, share)"
    ).join(right, join_keys)
    paths = joined.selectExpr(
        *row_keys, "share", "shares", "posexplode(ends) AS (place, j)"
    )
    return sum_native(paths.selectExpr(*row_keys, "j", "share * shares[place] AS v"))


def _expand_rows(
    transitions: Snapshot, min_share: float
) -> Iterator[tuple[DataFrame, Callable]]:
    """Yield the two-step flows in disjoint sets of rows, each with the function that adds its row statistics.

    Flows that reach :func:`_pruning_threshold` are fully summed; the others may be underestimated or missing.

    Long-row transitions below ``min_share`` are *weak*. Omitting them underestimates each flow by at most its row's
    ``slack``, so only flows within ``slack`` of the threshold are completed. If the slack alone could reach the
    threshold, all of the row's paths are computed.
    """
    entries = transitions.rows.selectExpr("i", "degree", "inline(targets)")
    is_long = _is_long_row(min_share)
    is_weak = is_long & (col("v") < min_share)
    cells, weak, strong = (
        df.drop("degree")
        for df in (entries, entries.filter(is_weak), entries.filter(~is_weak))
    )
    max_weak = weak.groupBy(col("i").alias("j")).agg(F.max("v").alias("ceiling"))
    into_long_rows = lookup(cells, max_weak, ["j"])
    row_slack = snapshot(
        into_long_rows.groupBy("i").agg(expr("sum(v * ceiling) AS slack"))
    ).rows

    short_rows = transitions.rows.filter(~is_long).select("i", "targets")
    pruned_long_rows = (
        entries.filter(is_long & ~is_weak)
        .groupBy("i")
        .agg(expr("collect_list(struct(j, v)) AS targets"))
    )
    expand = partial(
        _expand_short_rows,
        onward=short_rows.union(pruned_long_rows),
        n_paths=transitions.measures["n_paths"],
    )
    with_slack = snapshot(short_rows.join(row_slack, "i", "left")).rows
    yield expand(
        with_slack.filter("slack IS NULL").drop("slack")
    ), _with_short_row_stats

    cutoff = _pruning_threshold(expr("nvl(peak, 0)"), min_share) * MARGIN - expr(
        "nvl(slack, 0)"
    )
    short_flows = _with_short_row_stats(
        expand(with_slack.filter("slack IS NOT NULL"))
    ).filter(col("v") >= cutoff)
    long_flows = sum_native(partial_products(entries.filter(is_long), strong))
    partial_flows = snapshot(short_flows.select("i", "j", "v").union(long_flows)).rows
    peaks = partial_flows.groupBy("i").agg(F.max("v").alias("peak"))
    # Each row sums to 1, so only a row with a near-zero cutoff can have too many flows for one task.
    is_wide = col("needed") < 1 / MIN_TASK_ROWS
    bounds = snapshot(
        row_slack.join(peaks, "i", "full").select("i", cutoff.alias("needed")),
        n_wide=count_if(is_wide),
    )

    incoming = snapshot(
        lookup(into_long_rows, bounds, ["i"]), n_open=expr("count_if(needed <= 0)")
    )
    candidates = snapshot(
        lookup(partial_flows, bounds, ["i"]).filter("v >= needed")
    ).rows
    terms = candidates.select("i", "j", "v").union(
        masked_products(incoming.rows, weak, candidates.filter("needed > 0"))
    )
    if incoming.measures["n_open"]:
        terms = terms.union(partial_products(incoming.rows.filter("needed <= 0"), weak))
    if bounds.measures["n_wide"]:
        flows = snapshot(sum_native(terms)).rows
        wide_rows = snapshot(bounds.rows.filter(is_wide).select("i"))
        yield lookup(flows, wide_rows, ["i"], "semi"), _with_row_stats
        terms = lookup(flows, wide_rows, ["i"], "anti")
    yield sum_native(terms), _with_short_row_stats


def _inflate_and_prune(
    flows: DataFrame, add_stats: Callable, inflation: float, min_share: float
) -> DataFrame:
    v, peak = col("v"), col("peak")
    strong = add_stats(flows).filter(v >= _pruning_threshold(peak, min_share))
    inflated = add_stats(
        strong.withColumn("v", F.pow(v / peak, inflation)).select(*flows.columns)
    )
    pruned = inflated.filter(
        v >= least(min_share * col("mass"), lit(PEAK_SHARE**inflation)) * MARGIN
    )
    return _normalize_rows(add_stats(pruned.select(*flows.columns)), min_share)


def _advance(transitions: Snapshot, inflation: float, min_share: float) -> Snapshot:
    """Run one MCL iteration: expand, prune, inflate, and prune again."""
    if transitions.measures["n_long"]:
        expanded = _expand_rows(transitions, min_share)
    else:
        rows = transitions.rows.select("i", "targets")
        expanded = [
            (
                _expand_short_rows(rows, rows, transitions.measures["n_paths"]),
                _with_short_row_stats,
            )
        ]
    inflated = (
        _inflate_and_prune(flows, add_stats, inflation, min_share)
        for flows, add_stats in expanded
    )
    return _snapshot_transitions(reduce(DataFrame.union, inflated), min_share)


def _initial_transitions(edges: DataFrame, min_share: float) -> Snapshot:
    symmetric = sum_native(symmetrize(edges.select("i", "j", "v")))
    self_loops = (
        symmetric.groupBy("i").agg(F.max("v").alias("v")).selectExpr("i", "i AS j", "v")
    )
    return _snapshot_transitions(
        _normalize_rows(
            _with_row_stats(symmetric.filter("i != j").union(self_loops)), min_share
        ),
        min_share,
    )


def markov_clusters(
    edges: DataFrame,
    inflation: float = 2.0,
    min_share: float = 0.002,
    max_iterations: int = 200,
) -> DataFrame:
    """Cluster nodes with the Markov Cluster (MCL) algorithm. Returns ``(node, cluster, cluster_size)``.

    The graph is treated as undirected, with self-loops added. Each iteration squares the transition matrix and raises
    it element-wise to the power ``inflation`` (higher values give smaller clusters). Before and after inflation, flows
    below both ``PEAK_SHARE`` of the row maximum and ``min_share`` of the row total are pruned. Input edges are not
    pruned. Iteration stops once every node's flow has converged on attractors; ``NotConvergedError`` is raised if that
    exceeds ``max_iterations``. Nodes with the same minimum attractor form a cluster, labelled with its minimum node id.
    """
    if inflation <= 1 or not 0 < min_share < 1:
        raise ValueError(
            "the inflation must be above 1, and the least share between 0 and 1"
        )
    state = _initial_transitions(edges, min_share)
    for _ in range(max_iterations):
        with state as previous:
            state = run_and_free_intermediates(
                partial(_advance, previous, inflation, min_share)
            )
        if (
            state.measures["pattern"] == previous.measures["pattern"]
            and not state.measures["n_unsettled"]
        ):
            labels = state.rows.groupBy(col("i").alias("node")).agg(
                expr("min(targets[0].j) AS label")
            )
            return label_groups_by_min_node(labels, "cluster")
    raise NotConvergedError(
        f"the flow has not settled after {max_iterations} iterations"
    )
