"""Graph algorithms on adjacency matrices: cell ``(i, j, v)`` is an edge from i to j with weight v."""
