"""Triangle counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode

from tallywick.operators.graph.edges import symmetrize, to_undirected
from tallywick.operators.joins import lookup
from tallywick.sources.scratch import snapshot


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, triangles)`` for every node with a neighbour, ignoring self-loops, weights and direction.

    Each edge is oriented towards its higher-degree endpoint, so each triangle is found once, as a common out-neighbour
    of an edge's endpoints. With m edges, out-degree is then at most ``sqrt(2 * m)`` and is very small for hubs
    (Suri and Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer", 2011).
    """
    undirected = snapshot(to_undirected(edges)).rows
    degrees = snapshot(
        symmetrize(undirected).groupBy("i").agg(count("*").alias("degree"))
    )
    for endpoint in ("i", "j"):
        endpoint_degrees = degrees.select(
            col("i").alias(endpoint), col("degree").alias(f"degree_{endpoint}")
        )
        undirected = lookup(
            undirected, endpoint_degrees, [endpoint], frequency=f"degree_{endpoint}"
        )
    oriented = undirected.selectExpr(
        "if(degree_i <= degree_j, i, j) AS source",
        "if(degree_i <= degree_j, j, i) AS target",
    )
    adjacency = snapshot(
        oriented.groupBy("source").agg(collect_list("target").alias("targets"))
    )

    candidate_edges = adjacency.rows.filter("size(targets) > 1").withColumn(
        "target", explode("targets")
    )
    target_adjacency = adjacency.select(
        col("source").alias("target"), col("targets").alias("onward")
    )
    triangles = lookup(candidate_edges, target_adjacency, ["target"]).selectExpr(
        "source", "target", "explode(array_intersect(targets, onward)) AS tip"
    )
    counts = (
        triangles.selectExpr("explode(array(source, target, tip)) AS i")
        .groupBy("i")
        .count()
    )
    return degrees.rows.join(counts, "i", "left").selectExpr(
        "i AS node", "degree", "nvl(count, 0) AS triangles"
    )
