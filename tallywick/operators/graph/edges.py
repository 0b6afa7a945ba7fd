"""Helpers for transforming edge lists and labelling groups of nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from tallywick.operators.joins import lookup


def cells_to_edges(cells: DataFrame) -> DataFrame:
    """Return the matrix cells with positive weight as edges."""
    return cells.filter("v > 0")


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as column ``i``."""
    return edges.selectExpr("explode(array(i, j)) AS i").distinct()


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as pairs with ``i < j``, dropping self-loops."""
    return (
        edges.filter("i != j")
        .select(least("i", "j").alias("i"), greatest("i", "j").alias("j"))
        .distinct()
    )


def symmetrize(edges: DataFrame) -> DataFrame:
    """Emit each edge twice: once unchanged and once with ``i`` and ``j`` swapped."""
    return edges.selectExpr(
        "stack(2, i, j, j, i) AS (i, j)", *edges.drop("i", "j").columns
    )


def label_groups_by_min_node(members: DataFrame, name: str) -> DataFrame:
    """Convert ``(node, label)`` to ``(node, <name>, <name>_size)``, labelling each group with its minimum node id."""
    groups = members.groupBy("label").agg(
        F.min("node").alias(name), count("*").alias(f"{name}_size")
    )
    return lookup(members, groups, ["label"], frequency=f"{name}_size").drop("label")
