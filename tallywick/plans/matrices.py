"""Reports on the stored matrices. Cells are deduplicated; null, non-finite and zero values are treated as absent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, isnull, split

from tallywick.jobs import matrices as jobs
from tallywick.jobs import matrix_power as powers
from tallywick.jobs.stored_product import StoredProduct
from tallywick.operators.joins import lookup
from tallywick.operators.matrix import (
    audit,
    cells,
    generate,
    product,
    regression,
    similarity,
    sketches,
    svd,
)
from tallywick.operators.matrix.blocked import multiply_blocked
from tallywick.operators.matrix.exact_sums import snapshot_with_span
from tallywick.operators.matrix.factorization import LowRankModel
from tallywick.operators.matrix.pseudoinverse import pseudoinverse
from tallywick.operators.matrix.qr import qr_factors
from tallywick.operators.matrix.sampled_product import approximate_product
from tallywick.operators.matrix.solvers import solve_diagonally_dominant
from tallywick.sources.matrix_files import (
    format_cells,
    parse_matrix_lines,
    read_matrix_lines,
)
from tallywick.sources.quarantine import write_quarantine
from tallywick.sources.scratch import create_scratch_path, snapshot
from tallywick.sources.tables import read_parquet, read_table


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_cells")


def _read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_shapes")


def _read_matrix(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return cells.select_matrix(_cells(spark, data_dir), name)


def _materialize_matrix(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Materialize a matrix so that deduplication runs only once when an operator reads it several times."""
    return snapshot(_read_matrix(spark, data_dir, name)).rows


def stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all matrices with duplicates, zeros and invalid values removed."""
    return cells.clean_cells(_cells(spark, data_dir))


def net_cell_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the deltas for each cell of ``a`` and ``b``, dropping cells whose net change is zero."""
    deltas_df = cells.deduplicate_deltas(
        read_table(spark, data_dir, "cell_deltas"), "a", "b"
    )
    deltas_snapshot, span = snapshot_with_span(deltas_df.drop("delta_id"))
    return cells.sum_cells(deltas_snapshot.rows, span=span)


def file_operands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw matrix lines into the left and right operands used by the product job."""
    lines_df = lookup(
        read_table(spark, data_dir, "matrix_lines"),
        _read_shapes(spark, data_dir),
        ["matrix"],
    )
    parsed_df = snapshot(
        parse_matrix_lines(lines_df).select("tag", "i", "j", "v", "reason")
    ).rows
    left_df, right_df = cells.split_operands(parsed_df.filter(isnull("reason")))
    return left_df.selectExpr("'left' AS operand", "*").union(
        right_df.selectExpr("'right'", "*")
    )


def cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every matrix as left-operand lines with two decimal places."""
    return format_cells(stored_cells(spark, data_dir), cells.LEFT_TAG, "%.2f").drop("v")


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``a + b``."""
    return cells.add_matrices(
        _read_matrix(spark, data_dir, "a"), _read_matrix(spark, data_dir, "b")
    )


def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``a @ b``, where both operands are sparse with heavily skewed rows and columns."""
    return product.multiply(
        _materialize_matrix(spark, data_dir, "a"),
        _materialize_matrix(spark, data_dir, "b"),
    )


def dense_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``p @ q``, where both operands consist of dense blocks."""
    return multiply_blocked(
        _read_matrix(spark, data_dir, "p"), _read_matrix(spark, data_dir, "q")
    )


def approx_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``p @ q`` to within 20% overall relative error."""
    left_df = _materialize_matrix(spark, data_dir, "p")
    right_df = _materialize_matrix(spark, data_dir, "q")
    return approximate_product(left_df, right_df, tolerance=0.2)


def masked_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``a @ b`` masked to the sparsity pattern of ``a``, so the result is never denser than ``a``."""
    left_df = _materialize_matrix(spark, data_dir, "a")
    return product.multiply_masked(
        left_df, _materialize_matrix(spark, data_dir, "b"), wanted=left_df
    )


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``a @ vec``."""
    vector_df = cells.exact_row_sums(_read_matrix(spark, data_dir, "vec"))
    return product.multiply_vector(_materialize_matrix(spark, data_dir, "a"), vector_df)


def matrix_chain_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express ``mesh`` in the basis ``b`` as ``b.T @ mesh @ b``, rounding only the final result."""
    basis_df = _materialize_matrix(spark, data_dir, "b")
    return product.multiply_chain(
        cells.transpose(basis_df),
        _materialize_matrix(spark, data_dir, "mesh"),
        basis_df,
        exact=True,
    )


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper triangle of the Gram matrix ``a.T @ a``."""
    return product.gram(_materialize_matrix(spark, data_dir, "a"))


def matrix_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise ``mesh`` to the fifth power, rounding only the final result."""
    return powers.matrix_power(
        _read_matrix(spark, data_dir, "mesh"),
        5,
        create_scratch_path(spark, "powers"),
        exact=True,
    )


def matrix_product_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deltas to both operands of the stored product ``a @ b`` and return the refreshed product."""
    stored_product = StoredProduct(
        spark, create_scratch_path(spark, "product"), "a", "b"
    )
    stored_product.initialize(stored_cells(spark, data_dir))
    stored_product.refresh("all", read_table(spark, data_dir, "cell_deltas"))
    return stored_product.read()


def matrix_transpose_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each matrix's transpose to a matrix directory and return the exported data and size lines."""
    output_dir = create_scratch_path(spark, "transposes")
    matrix_dirs = jobs.export_transposes(
        _cells(spark, data_dir), _read_shapes(spark, data_dir), output_dir
    )
    lines_df = read_matrix_lines(spark, matrix_dirs).withColumn(
        "fields", split("line", "\t")
    )
    return lines_df.select(
        "matrix",
        expr("bigint(fields[1]) AS i"),
        expr("bigint(fields[2]) AS j"),
        "line",
        concat_ws("\t", "n_rows", "n_cols").alias("size_line"),
    )


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each matrix's actual sparsity, value range, norm and out-of-bounds cells."""
    return audit.profile_matrices(
        _cells(spark, data_dir), _read_shapes(spark, data_dir)
    )


def matrix_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed, out-of-bounds, duplicate or zero-valued matrix lines and return the quarantine table."""
    findings_df = audit.audit_matrix_lines(
        read_table(spark, data_dir, "matrix_lines"), _read_shapes(spark, data_dir)
    )
    path = create_scratch_path(spark, "doubtful-matrix-lines")
    write_quarantine(findings_df, path, "matrix lines")
    return read_parquet(spark, findings_df.schema, path)


def random_matrices_by_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random matrix for each spec. Invalid specs are quarantined with their rejection reasons."""
    specs_df = read_table(spark, data_dir, "matrix_specs")
    write_quarantine(
        generate.refused_specs(specs_df),
        create_scratch_path(spark, "refused-specs"),
        "matrix specs",
    )
    return generate.random_matrices(specs_df)


def random_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the rows of ``a`` to 128 dimensions by random projection."""
    return sketches.project_rows(_read_matrix(spark, data_dir, "a"), dimensions=128)


def similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column pairs of ``a`` with a cosine similarity of at least 0.5."""
    return similarity.similar_columns(
        _materialize_matrix(spark, data_dir, "a"), threshold=0.5
    )


def column_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariances between the columns of ``tall``."""
    return regression.covariance(_read_matrix(spark, data_dir, "tall"))


def tall_matrix_qr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the QR decomposition of ``tall``: an orthonormal basis Q and an upper triangular R."""
    return qr_factors(_read_matrix(spark, data_dir, "tall"))


def matrix_pseudoinverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pseudoinverse of ``p``, which may be non-square or rank-deficient."""
    return pseudoinverse(_read_matrix(spark, data_dir, "p"))


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear regression of ``target`` on ``tall``, with an intercept."""
    labels_df = cells.row_sums(_read_matrix(spark, data_dir, "target"))
    return regression.least_squares(_read_matrix(spark, data_dir, "tall"), labels_df)


def linear_system_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve ``mesh @ x = vec``. Rows that are not diagonally dominant are quarantined."""
    rhs_df = cells.row_sums(_read_matrix(spark, data_dir, "vec"))
    solution = solve_diagonally_dominant(
        _materialize_matrix(spark, data_dir, "mesh"), rhs_df, tolerance=1e-6
    )
    write_quarantine(
        solution.left_out,
        create_scratch_path(spark, "left-out-rows"),
        "rows without a dominant diagonal",
    )
    return solution.x


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three largest singular values of ``a`` and their right singular vectors."""
    return svd.truncated_svd(_read_matrix(spark, data_dir, "a"), rank=3)


def matrix_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a 10% holdout of the cells of ``scores`` with a low-rank model fitted to the rest."""
    scores_df = _read_matrix(spark, data_dir, "scores")
    is_held_out = expr("(i % 10 + j % 10) % 10 = 0")
    model = LowRankModel.fit(scores_df.filter(~is_held_out))
    return model.predict(scores_df.filter(is_held_out).withColumnRenamed("v", "actual"))
