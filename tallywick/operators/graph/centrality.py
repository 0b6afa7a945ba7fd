"""Node centrality by power iteration, with several matrix-vector products batched into each Spark job."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tallywick.operators.graph.edges import distinct_nodes
from tallywick.operators.joins import lookup
from tallywick.operators.matrix.cells import transpose
from tallywick.operators.matrix.linear_map import LinearMap
from tallywick.sources.scratch import Snapshot, snapshot

# Checkpoint the vector after this many products, which bounds the recomputation when an executor is lost.
PRODUCTS_PER_JOB = 5
# Vector entries can grow or shrink by this many orders of magnitude before their squares risk overflow or underflow.
_SAFE_ORDERS_OF_MAGNITUDE = 140


def _iterations_per_job(iterations: int, max_per_job: int) -> list[int]:
    return [
        min(max_per_job, iterations - completed)
        for completed in range(0, iterations, max_per_job)
    ]


def _apply_matrix_power(matrix: LinearMap, vector: DataFrame, power: int) -> DataFrame:
    for _ in range(power):
        vector = matrix.times(vector)
    return vector


def dominant_eigenvector(edges: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute eigenvector centrality by power iteration from the all-ones vector. Returns ``(node, x, eigenvalue)``.

    ``x`` has unit L2 norm, unless the iteration collapses to the zero vector. It is normalized at every checkpoint,
    and checkpoints are more frequent when the weights are extreme.
    """
    nodes = snapshot(distinct_nodes(edges)).rows
    orders_per_product = edges.selectExpr(
        "nvl(max(abs(log10(v))) + log10(count(*)), 0) + 1"
    ).first()[0]
    products_per_job = min(
        max(math.floor(_SAFE_ORDERS_OF_MAGNITUDE / orders_per_product), 1),
        PRODUCTS_PER_JOB,
    )
    norm = expr("nvl(sqrt(sum(x * x)), 0)")
    state = snapshot(nodes.selectExpr("i", "1D AS x"), length=norm)
    vector = state.rows
    # Zero-weight self-loops keep nodes with no incoming edges in the vector.
    with LinearMap(
        transpose(edges).unionByName(nodes.selectExpr("i", "i AS j", "0D AS v"))
    ) as matrix:
        # Run the last product in its own job, so that the norm of its result is the eigenvalue.
        for power in _iterations_per_job(iterations - 1, products_per_job) + [1] * (
            iterations > 0
        ):
            state = state.advance(
                _apply_matrix_power(matrix, vector, power), length=norm
            )
            vector = state.rows.withColumn(
                "x", col("x") / (state.measures["length"] or 1.0)
            )
    return vector.toDF("node", "x").withColumn(
        "eigenvalue", lit(state.measures["length"])
    )


def _find_unused_index(nodes: Snapshot) -> int:
    """Return an index that is not used by any node."""
    if (min_index := nodes.measures["least"] or 0) > -(2**63):
        return min_index - 1
    return (
        nodes.rows.sparkSession.range(nodes.n_rows)
        .toDF("i")
        .join(nodes.rows, "i", "anti")
        .first()[0]
    )


def random_walk_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank. Returns ``(node, score)``, with scores summing to 1.

    The walk teleports to a random node with probability ``1 - damping``, and always from a dangling node.

    The teleport mass each node receives in the next iteration is a linear function of the scores. It is carried as
    an extra vector entry with its own matrix row and column, so no iteration has to wait for a global aggregate.
    """
    by_node = edges.selectExpr("stack(2, i, v, j, NULL) AS (i, v)").groupBy("i")
    stats = by_node.agg(
        F.sum("v").alias("total"),
        count("v").alias("n_out"),
        expr("count_if(v IS NULL) AS n_in"),
    )
    with_teleport = stats.withColumn(
        "jumps", when(col("n_out") > 0, 1 - damping).otherwise(1.0)
    )
    nodes = snapshot(
        with_teleport, least=F.min("i"), mean_jumps=expr("nvl(avg(jumps), 0)")
    )
    uniform_prob = 1 / max(nodes.n_rows, 1)
    teleport_index = f"{_find_unused_index(nodes)}L"
    mean_teleport = nodes.measures["mean_jumps"]

    out_edges = lookup(edges, nodes, ["i"], frequency="n_out")
    transitions = out_edges.selectExpr(
        "j AS i", "i AS j", f"{damping}D * v / total AS v"
    )
    next_teleport = (
        lookup(transitions, nodes, ["i"], frequency="n_in")
        .groupBy("j")
        .agg(expr("sum(v * jumps) AS v"))
    )
    one_row = edges.sparkSession.range(1, numPartitions=1)
    cells = (
        transitions.union(nodes.rows.selectExpr("i", teleport_index, "1D"))
        .union(next_teleport.selectExpr(teleport_index, "j", f"v * {uniform_prob}D"))
        .union(one_row.selectExpr(teleport_index, teleport_index, f"{mean_teleport}D"))
    )
    initial = nodes.rows.selectExpr("i", "1D AS x").union(
        one_row.selectExpr(teleport_index, f"{mean_teleport}D")
    )
    state = snapshot(initial.withColumn("x", col("x") * uniform_prob))
    with snapshot(cells) as materialized, LinearMap(materialized.rows) as matrix:
        for power in _iterations_per_job(iterations, PRODUCTS_PER_JOB):
            state = state.advance(_apply_matrix_power(matrix, state.rows, power))
    return state.rows.filter(f"i != {teleport_index}").toDF("node", "score")
