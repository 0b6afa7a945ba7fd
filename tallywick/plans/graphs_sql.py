"""DuckDB SQL reference queries for the graph reports, run against the same input tables."""

_GRAPH_CTES = """
    edges AS MATERIALIZED (
        SELECT DISTINCT i, j, v FROM matrix_cells WHERE matrix = 'links' AND isfinite(v) AND v > 0
    ),
    nodes AS MATERIALIZED (SELECT i AS node FROM edges UNION SELECT j FROM edges),
    neighbours AS MATERIALIZED (
        SELECT * FROM (SELECT i, j FROM edges UNION SELECT j, i FROM edges) WHERE i != j
    )"""

DOMINANT_EIGENVECTOR = f"""
    WITH RECURSIVE {_GRAPH_CTES}, vectors(step, node, x, eigenvalue) AS (
        SELECT 0, node, 1::DOUBLE, 0::DOUBLE FROM nodes
        UNION ALL
        SELECT step + 1, node, coalesce(y / nullif(sqrt(sum(y * y) OVER ()), 0), 0), sqrt(sum(y * y) OVER ())
        FROM (
            SELECT target.step, target.node, coalesce(sum(v * source.x), 0) AS y
            FROM vectors target LEFT JOIN edges ON j = target.node LEFT JOIN vectors source ON i = source.node
            WHERE target.step < 20 GROUP BY 1, 2
        )
    )
    SELECT node, x, eigenvalue FROM vectors WHERE step = 20"""

RANDOM_WALK_RANK = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    chances AS MATERIALIZED (SELECT i, j, v / sum(v) OVER (PARTITION BY i) AS chance FROM edges),
    scores(step, node, score) AS (
        SELECT 0, node, 1 / count(*) OVER () FROM nodes
        UNION ALL
        SELECT step + 1, node, 0.85 * received + (0.15 + 0.85 * sum(stranded) OVER ()) / count(*) OVER ()
        FROM (
            SELECT target.step, target.node, coalesce(sum(chance * source.score), 0) AS received,
                any_value(if(target.node IN (SELECT i FROM edges), 0, target.score)) AS stranded
            FROM scores target LEFT JOIN chances ON j = target.node LEFT JOIN scores source ON i = source.node
            WHERE target.step < 20 GROUP BY 1, 2
        )
    )
    SELECT node, score FROM scores WHERE step = 20"""

MATRIX_COMPONENTS = f"""
    WITH RECURSIVE {_GRAPH_CTES}, labels(node, component) USING KEY (node) AS (
        SELECT node, node FROM nodes
        UNION ALL
        SELECT j, min(changed.component)
        FROM labels changed JOIN neighbours ON i = changed.node JOIN recurring.labels known ON j = known.node
        WHERE changed.component < known.component GROUP BY j
    )
    SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels"""

SHORTEST_PATHS = f"""
    WITH RECURSIVE {_GRAPH_CTES}, routes(node, route) USING KEY (node) AS (
        (SELECT j, {{distance: 0::DOUBLE, hops: 0}} FROM edges WHERE i != j
        GROUP BY j ORDER BY count(*) DESC, j LIMIT 1)
        UNION ALL
        SELECT i, best
        FROM (
            SELECT i, min({{distance: route.distance + v, hops: route.hops + 1}}) AS best
            FROM routes JOIN edges ON j = node GROUP BY i
        )
        LEFT JOIN recurring.routes known ON i = known.node WHERE known.node IS NULL OR best < known.route
    )
    SELECT node, route.distance, route.hops FROM routes"""

TRIANGLE_COUNTS = f"""
    WITH {_GRAPH_CTES}, closed AS (
        SELECT a.i, count(*) AS triangles
        FROM neighbours a JOIN neighbours b ON a.i = b.i AND a.j < b.j
        JOIN neighbours c ON c.i = a.j AND c.j = b.j GROUP BY a.i
    )
    SELECT i AS node, count(*) AS degree, coalesce(any_value(triangles), 0) AS triangles
    FROM neighbours LEFT JOIN closed USING (i) GROUP BY i"""
