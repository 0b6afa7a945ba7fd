"""Reports on the ``links`` matrix, whose positive cells are the edges of a directed graph."""

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators.graph import centrality, components, markov, paths, triangles
from tallywick.operators.graph.edges import cells_to_edges
from tallywick.operators.matrix.cells import select_matrix
from tallywick.sources.scratch import snapshot
from tallywick.sources.tables import read_table


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells_to_edges(
        select_matrix(read_table(spark, data_dir, "matrix_cells"), "links")
    )


def _materialize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the edges so that operators that read them repeatedly deduplicate them only once."""
    return snapshot(_read_edges(spark, data_dir)).rows


def dominant_eigenvector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's eigenvector centrality and the largest eigenvalue after 20 iterations."""
    return centrality.dominant_eigenvector(
        _materialize_edges(spark, data_dir), iterations=20
    )


def random_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's PageRank (its visit probability under a damped random walk) after 20 iterations."""
    return centrality.random_walk_rank(
        _materialize_edges(spark, data_dir), iterations=20, damping=0.85
    )


def matrix_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components, which correspond to the matrix's independent blocks."""
    return components.connected_components(_materialize_edges(spark, data_dir))


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's minimum-cost path to the node with the highest in-degree."""
    edges = _materialize_edges(spark, data_dir)
    return paths.shortest_paths(edges, paths.max_in_degree_node(edges))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's neighbour count and triangle count."""
    return triangles.triangle_counts(_read_edges(spark, data_dir))


def markov_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group densely connected nodes using Markov clustering (MCL)."""
    return markov.markov_clusters(_read_edges(spark, data_dir))
