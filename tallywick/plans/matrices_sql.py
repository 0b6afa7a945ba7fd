"""DuckDB SQL reference queries for the matrix reports, run against the same input tables."""

from functools import reduce

STORED_CELLS = "SELECT DISTINCT * FROM matrix_cells WHERE isfinite(v) AND v != 0"

_DELTAS = """
    SELECT matrix, i, j, dv AS v FROM (SELECT DISTINCT * FROM cell_deltas)
    WHERE matrix IN ('a', 'b') AND isfinite(dv)"""
_INSIDE = "coalesce(i >= 0 AND j >= 0 AND i < n_rows AND j < n_cols, false)"


def build_cells_sql(name: str, cells: str = STORED_CELLS) -> str:
    """Build a query that selects the cells of the named matrix."""
    return f"SELECT i, j, v FROM ({cells}) WHERE matrix = '{name}'"


def _exact_sum_sql(cells: str) -> str:
    """Build a query that sums ``v`` as arbitrary-precision integers, exact for terms from about 1e-100 to 1e180."""
    sum_expr = "sum((v * pow(2, 400))::BIGNUM)::VARCHAR::DOUBLE / pow(2, 400)"
    return f"SELECT * FROM (SELECT * EXCLUDE (v), {sum_expr} AS v FROM ({cells}) GROUP BY ALL) WHERE v != 0"


def build_product_sql(*factors: str) -> str:
    """Build a query that multiplies the matrices selected by ``factors`` from left to right."""
    *left_factors, right = factors
    if not left_factors:
        return right
    return _exact_sum_sql(
        f"SELECT x.i, y.j, x.v * y.v AS v FROM ({build_product_sql(*left_factors)}) x JOIN ({right}) y ON x.j = y.i"
    )


def _limbs_sql(cells: str) -> str:
    """Build a query that splits each value into 16-bit integer limbs, each representing ``limb * 65536 ** place``."""
    positions_sql = f"SELECT *, floor(log2(abs(v)) / 16)::INT + unnest(range(-5, 2)) AS place FROM ({cells})"
    limb_expr = (
        "trunc(v / pow(65536, place)) - 65536 * trunc(v / pow(65536, place + 1))"
    )
    return f"SELECT i, j, place, ({limb_expr})::HUGEINT AS limb FROM ({positions_sql}) WHERE limb != 0"


def _limb_product_sql(left: str, right: str) -> str:
    return f"""
        SELECT x.i, y.j, x.place + y.place AS place, sum(x.limb * y.limb) AS limb
        FROM ({left}) x JOIN ({right}) y ON x.j = y.i GROUP BY 1, 2, 3"""


def build_exact_product_sql(*factors: str) -> str:
    """Build a query that multiplies up to five matrices, rounding only the final result.

    Uses long multiplication on 128-bit integers without carry propagation.
    """
    low_48_bits = f"limb % {2**48}"
    low_96_bits = f"limb % {2**96}"
    chunks_expr = f"unnest([{low_48_bits}, {low_96_bits} - {low_48_bits}, limb - {low_96_bits}])::VARCHAR::DOUBLE"
    return _exact_sum_sql(
        f"SELECT i, j, {chunks_expr} * pow(65536, place) AS v FROM ({reduce(_limb_product_sql, map(_limbs_sql, factors))})"
    )


def _format_decimal_sql(places: int) -> str:
    return f"if(v < 0, '-', '') || round(abs(v)::VARCHAR::DECIMAL(38, 18), {places})"


NET_CELL_DELTAS = _exact_sum_sql(_DELTAS)

CHANGED_MATRICES = _exact_sum_sql(
    f"{STORED_CELLS} AND matrix IN ('a', 'b') UNION ALL {_DELTAS}"
)

CELL_LINES = f"SELECT matrix, i, j, concat_ws(chr(9), 'A', i, j, {_format_decimal_sql(2)}) AS line FROM ({STORED_CELLS})"

MATRIX_ADD = _exact_sum_sql(f"{build_cells_sql('a')} UNION ALL {build_cells_sql('b')}")

SPARSE_MATRIX_PRODUCT = build_product_sql(build_cells_sql("a"), build_cells_sql("b"))

DENSE_MATRIX_PRODUCT = build_product_sql(build_cells_sql("p"), build_cells_sql("q"))

MASKED_MATRIX_PRODUCT = f"SELECT * FROM ({SPARSE_MATRIX_PRODUCT}) SEMI JOIN ({build_cells_sql('a')}) USING (i, j)"

_VECTOR = _exact_sum_sql(f"SELECT i, 0 AS j, v FROM ({build_cells_sql('vec')})")

MATRIX_VECTOR_PRODUCT = (
    f"SELECT i, v FROM ({build_product_sql(build_cells_sql('a'), _VECTOR)})"
)

MATRIX_CHAIN_PRODUCT = build_exact_product_sql(
    f"SELECT j AS i, i AS j, v FROM ({build_cells_sql('b')})",
    build_cells_sql("mesh"),
    build_cells_sql("b"),
)

GRAM_MATRIX = (
    build_product_sql(
        f"SELECT j AS i, i AS j, v FROM ({build_cells_sql('a')})", build_cells_sql("a")
    )
    + " AND i <= j"
)

MATRIX_POWER = build_exact_product_sql(*[build_cells_sql("mesh")] * 5)

MATRIX_PRODUCT_REFRESH = build_product_sql(
    build_cells_sql("a", CHANGED_MATRICES), build_cells_sql("b", CHANGED_MATRICES)
)

MATRIX_TRANSPOSE_EXPORT = f"""
    SELECT matrix, c.j AS i, c.i AS j, concat_ws(chr(9), 'B', c.j, c.i, {_format_decimal_sql(3)}) AS line,
        n_cols || chr(9) || n_rows AS size_line
    FROM ({STORED_CELLS}) c JOIN matrix_shapes USING (matrix) WHERE {_INSIDE}"""

MATRIX_PROFILE = f"""
    WITH placed AS (
        SELECT *, {_INSIDE} AS inside,
            count(*) OVER (PARTITION BY matrix, inside, i) AS in_row,
            count(*) OVER (PARTITION BY matrix, inside, j) AS in_col
        FROM matrix_shapes LEFT JOIN ({STORED_CELLS}) USING (matrix)
    )
    SELECT matrix, count(v) FILTER (inside) AS n_cells, count(v) FILTER (NOT inside) AS n_outside,
        count(DISTINCT i) FILTER (inside) AS rows_used, count(DISTINCT j) FILTER (inside) AS cols_used,
        max(if(inside, in_row, 0)) AS longest_row, max(if(inside, in_col, 0)) AS longest_col,
        sqrt(sum(if(inside, v * v, 0))) AS frobenius,
        min(v) FILTER (inside) AS min_v, max(v) FILTER (inside) AS max_v,
        if(n_rows > 0 AND n_cols > 0, 1 - n_cells / (n_rows::DOUBLE * n_cols), NULL) AS sparsity
    FROM placed GROUP BY matrix, n_rows, n_cols"""

PARSED_MATRIX_LINES = rf"""
    SELECT *, if(f[1] = 'A', 'left', 'right') AS operand,
        if(f[2] SIMILAR TO '[+-]?\d+', try_cast(f[2] AS BIGINT), NULL) AS i,
        if(f[3] SIMILAR TO '[+-]?\d+', try_cast(f[3] AS BIGINT), NULL) AS j,
        if(f[4] SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(f[4] AS DOUBLE), NULL) AS v,
        CASE WHEN len(f) < 4 THEN 'few_fields' WHEN i IS NULL OR j IS NULL THEN 'bad_index'
            WHEN v IS NULL OR NOT isfinite(v) THEN 'bad_value'
            WHEN NOT {_INSIDE} THEN 'outside_shape' END AS fault
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM matrix_lines)
    LEFT JOIN matrix_shapes USING (matrix)"""

FILE_OPERANDS = f"""
    SELECT operand, i, j, max(v) AS v FROM ({PARSED_MATRIX_LINES}) WHERE fault IS NULL
    GROUP BY ALL HAVING max(v) != 0"""

MATRIX_FILE_AUDIT = f"""
    SELECT file_id, line_no, matrix,
        CASE WHEN fault IS NOT NULL THEN fault WHEN min(v) OVER cell < max(v) OVER cell THEN 'conflict'
            WHEN row_number() OVER (cell ORDER BY file_id, line_no) > 1 THEN 'repeat'
            WHEN v = 0 THEN 'stored_zero' END AS reason
    FROM ({PARSED_MATRIX_LINES}) WINDOW cell AS (PARTITION BY matrix, i, j, fault)
    QUALIFY reason IS NOT NULL"""

SIMILAR_COLUMNS = f"""
    WITH cells AS (SELECT *, sum(v * v) OVER (PARTITION BY j) AS squares FROM ({build_cells_sql("a")})), pairs AS (
        SELECT x.j AS col_a, y.j AS col_b, x.squares * y.squares AS squares,
            sum(x.v * y.v) AS dot, count(*) AS n_shared
        FROM cells x JOIN cells y ON x.i = y.i AND x.j < y.j GROUP BY 1, 2, 3
    )
    SELECT col_a, col_b, dot / sqrt(squares) AS cosine, n_shared
    FROM pairs WHERE dot > 0 AND 4 * dot * dot >= squares"""

COLUMN_COVARIANCE = f"""
    WITH cells AS ({build_cells_sql("tall")}), grid AS (
        SELECT i, unnest((SELECT list(DISTINCT j) FROM cells)) AS j FROM (SELECT DISTINCT i FROM cells)
    ), filled AS (SELECT i, j, coalesce(v, 0) AS v FROM grid LEFT JOIN cells USING (i, j))
    SELECT x.j AS i, y.j AS j, covar_samp(x.v, y.v) AS covariance
    FROM filled x JOIN filled y ON x.i = y.i AND x.j <= y.j GROUP BY 1, 2"""
