"""Linear algebra on sparse matrices in coordinate (COO) format ``(i, j, v)``, where missing cells are 0."""
