"""Batch jobs on matrix folders. Each overwrites its previous output, including that of an interrupted run."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, isnotnull, when

from tallywick.operators.joins import lookup
from tallywick.operators.matrix.blocked import (
    multiply_matrices,
    validate_product_shapes,
)
from tallywick.operators.matrix.cells import (
    LEFT_TAG,
    PRODUCT_TAG,
    RIGHT_TAG,
    Matrix,
    drop_zeros,
    is_within_shape,
    is_left_operand,
    clean_cells,
    deduplicate_by_max_value,
    split_operands,
    transpose,
)
from tallywick.operators.matrix.exact_sums import TermSpan
from tallywick.operators.matrix.generate import random_matrix
from tallywick.operators.matrix.verification import find_mismatched_rows
from tallywick.sources.filesystem import require_no_input_overlap
from tallywick.sources.matrix_files import (
    quarantine_matrix_lines,
    read_shape,
    read_tagged_cells,
    require_matrix_folder,
    scan_matrix_folders,
    filter_valid_cells,
    write_matrices,
    write_matrix,
)
from tallywick.sources.properties import PropertyNames
from tallywick.sources.quarantine import write_quarantine
from tallywick.sources.scratch import Snapshot, scratch_scope, snapshot

logger = logging.getLogger(__name__)

THREE_DECIMALS = "%.3f"

# Config keys of the generate and multiply jobs, mapped to parameter names and types.
GENERATE_PROPERTIES: PropertyNames = {
    "mgen.row-count": ("n_rows", int),
    "mgen.column-count": ("n_cols", int),
    "mgen.min": ("low", float),
    "mgen.max": ("high", float),
    "mgen.sparsity": ("sparsity", float),
    "mgen.num-mappers": ("bands", int),
    "mgen.tag": ("tag", str),
    "mgen.float-format": ("float_format", str),
    "mgen.seed": ("seed", int),
}
MULTIPLY_PROPERTIES: PropertyNames = {
    "mm.groups": ("groups", int),
    "mm.num-reducers": ("num_partitions", int),
}
_OPERAND_FILTERS = ("is_left", "NOT is_left")


def generate_matrix(
    spark: SparkSession,
    output: str,
    tag: str = "",
    float_format: str = THREE_DECIMALS,
    **spec: Any,
) -> None:
    """Write a random matrix. ``spec`` (shape, value range, sparsity, bands, seed) is passed to ``random_matrix``."""
    write_matrix(
        random_matrix(spark, **spec),
        output,
        tag,
        float_format,
        ordered=False,
        overwrite=True,
    )


def _aggregate_matrix_lines(parsed_df: DataFrame) -> Snapshot:
    """Deduplicate both operands and count invalid lines in one aggregation, with a group per distinct invalid line."""
    grouped = parsed_df.groupBy(
        "i",
        "j",
        is_left_operand().alias("is_left"),
        when(isnotnull("reason"), col("matrix")).alias("matrix"),
        "file",
        "reason",
        "line",
    )
    aggregated_df = grouped.agg(F.max("v").alias("v"), count("*").alias("copies"))
    spans = (
        TermSpan.measure(expr(f"if(reason IS NULL AND {predicate}, v, NULL)"))
        for predicate in _OPERAND_FILTERS
    )
    return snapshot(
        aggregated_df,
        is_one_sided=F.min("is_left") == F.max("is_left"),
        spans=array(*spans),
    )


@scratch_scope()
def multiply_folders(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    groups: int = 10,
    num_partitions: int | None = None,
) -> None:
    """Write the product of two matrix folders, tagged C and at full precision.

    Operands are assigned by tag, regardless of source folder: lines tagged A form the left operand and all others
    the right. Invalid lines are written to ``<output>/quarantine``.
    """
    require_no_input_overlap(spark, output, left, right)
    left_shape = read_shape(spark, left)
    right_shape = read_shape(spark, right)
    validate_product_shapes(left_shape, right_shape)
    require_matrix_folder(spark, output)
    aggregated = _aggregate_matrix_lines(
        scan_matrix_folders(spark, {"first": left, "second": right})
    )
    if aggregated.measures["is_one_sided"]:
        logger.warning(
            "the product is empty: one operand must be tagged %s and the other must not",
            LEFT_TAG,
        )
    cells = drop_zeros(aggregated.rows.filter("reason IS NULL"))
    left_cells, right_cells = (
        cells.filter(predicate).select("i", "j", "v") for predicate in _OPERAND_FILTERS
    )
    spans = list(map(TermSpan.from_measure, aggregated.measures["spans"]))
    product = multiply_matrices(
        Matrix(left_cells, *left_shape),
        Matrix(right_cells, *right_shape),
        groups,
        spans,
    )
    write_matrix(
        product, output, PRODUCT_TAG, num_partitions=num_partitions, overwrite=True
    )
    quarantine_matrix_lines(
        aggregated.rows.selectExpr("*", "explode(sequence(1, copies))"),
        f"{output}/quarantine",
    )


@scratch_scope()
def check_product_folder(
    spark: SparkSession, left: str, right: str, product: str
) -> None:
    """Raise ``ValueError`` unless the ``product`` folder matches what :func:`multiply_folders` would write."""
    expected_shape = (read_shape(spark, left)[0], read_shape(spark, right)[1])
    actual_shape = read_shape(spark, product)
    if actual_shape != expected_shape:
        raise ValueError(
            f"{product} has the shape {actual_shape} instead of {expected_shape}"
        )
    mismatched_df = find_mismatched_rows(
        *split_operands(read_tagged_cells(spark, left, right)),
        read_tagged_cells(spark, product),
    )
    mismatch_count, first_mismatch = mismatched_df.agg(count("*"), F.min("i")).first()
    if mismatch_count:
        raise ValueError(
            f"{product} is wrong in {mismatch_count} of its rows, first in row {first_mismatch}"
        )


def generate_and_multiply(
    spark: SparkSession,
    output: str,
    left_spec: dict[str, Any],
    right_spec: dict[str, Any],
    groups: int = 10,
) -> None:
    """Write two random operands to ``<output>/A`` and ``B``, then read them back and write their product to ``C``."""
    left, right, product = (
        f"{output}/{tag}" for tag in (LEFT_TAG, RIGHT_TAG, PRODUCT_TAG)
    )
    generate_matrix(spark, left, LEFT_TAG, **left_spec)
    generate_matrix(spark, right, RIGHT_TAG, **right_spec)
    multiply_folders(spark, left, right, product, groups)


def load_matrix_folders(
    spark: SparkSession, folders: dict[str, str], path: str
) -> DataFrame:
    """Load matrix folders, keyed by matrix name, into the Parquet table ``<path>/cells`` and read it back.

    The schema is ``(matrix, operand, i, j, v, n_rows, n_cols)``, where ``operand`` is ``left`` or ``right`` based on
    the line's tag. Invalid lines, and all lines from a folder with no size file, are written to ``<path>/quarantine``.
    """
    require_no_input_overlap(spark, path, *folders.values())
    with snapshot(scan_matrix_folders(spark, folders, need_shapes=False)) as parsed:
        valid_df = filter_valid_cells(parsed.rows).withColumn(
            "operand", when(is_left_operand(), "left").otherwise("right")
        )
        deduplicated_df = deduplicate_by_max_value(
            valid_df, "matrix", "operand", "n_rows", "n_cols"
        )
        cells = deduplicated_df.select(
            "matrix", "operand", "i", "j", "v", "n_rows", "n_cols"
        )
        cells.write.parquet(f"{path}/cells", mode="overwrite")
        quarantine_matrix_lines(parsed.rows, f"{path}/quarantine")
    return spark.read.schema(cells.schema).parquet(f"{path}/cells")


def export_transposes(
    cells: DataFrame, shapes: DataFrame, output: str
) -> dict[str, str]:
    """Write the transpose of every matrix in ``shapes`` as a right operand, and return the folders by matrix name.

    Out-of-bounds cells, and cells of a matrix with no declared shape, are written to ``<output>/quarantine``.
    """
    shapes_snapshot = snapshot(shapes)
    # Safe to collect on the driver: each matrix becomes a folder, so this is no larger than a directory listing.
    transposed_shapes = {
        row["matrix"]: (row["n_cols"], row["n_rows"])
        for row in shapes_snapshot.rows.toLocalIterator()
    }
    joined_df = lookup(cells, shapes_snapshot, ["matrix"], "left")
    in_bounds_df = clean_cells(
        joined_df.filter(is_within_shape()).select("matrix", "i", "j", "v")
    )
    folders = write_matrices(
        transpose(in_bounds_df), transposed_shapes, output, RIGHT_TAG, THREE_DECIMALS
    )
    write_quarantine(
        clean_cells(joined_df.filter(~is_within_shape())),
        f"{output}/quarantine",
        "cells outside their shape",
    )
    return folders
