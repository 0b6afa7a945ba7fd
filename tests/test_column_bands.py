"""Test exact column-band products, which multiply and sum in the same task, against a join on the inner index."""

import math

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallywick.operators import joins
from tallywick.operators.matrix import column_bands, product
from tallywick.operators.matrix.column_bands import ColumnBands
from tallywick.sources.scratch import snapshot
from tests.helpers import CELL_SCHEMA, frame, collect_sorted_rows


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(column_bands, "BAND_COLUMNS", 2)


def make_operands(spark, n, cells_per_column=10, value="double(id % 5) - 2"):
    """Return sparse operands with ``cells_per_column`` cells in each of ``n`` left columns and four per right row."""
    left = spark.range(n * cells_per_column).selectExpr(
        f"xxhash64(id) % {n} AS i", f"id % {n} AS j", f"{value} AS v"
    )
    right = spark.range(n * 4).selectExpr(
        f"id % {n} AS i", f"xxhash64(-id) % {n} AS j", f"{value} AS v"
    )
    return left, right


def measure_bands(left, right):
    return ColumnBands.measure(
        *product._alias_operands(left, right), product.measure_terms(left, right)
    )


def multiply_via_join(monkeypatch, *factors):
    with monkeypatch.context() as patch:
        patch.setattr(ColumnBands, "measure", lambda *_: None)
        return product.multiply_chain(*factors, exact=True)


def test_banded_sparse_product_shuffles_fewer_bytes_than_join(
    spark, monkeypatch, shuffle_bytes
):
    left, right = (
        snapshot(df).rows
        for df in make_operands(spark, 2_000, 30, "double(id % 7 + 1)")
    )
    right = right.union(right.withColumn("j", col("j") + 10_000))
    bytes_before_join = sum(shuffle_bytes)
    joined_df = snapshot(multiply_via_join(monkeypatch, left, right)).rows
    bytes_after_join = sum(shuffle_bytes)
    banded_df = snapshot(product.multiply_exactly(left, right)).rows
    assert sum(shuffle_bytes) - bytes_after_join < 0.8 * (
        bytes_after_join - bytes_before_join
    )
    assert (
        banded_df.exceptAll(joined_df).union(joined_df.exceptAll(banded_df)).isEmpty()
    )


@pytest.mark.parametrize(
    "value",
    ["double(id % 3) - 1", "(id % 7 - 3) / 10D", "pow(-10, id % 7 * 33 - 99)"],
    ids=["whole", "tenths", "wild"],
)
def test_chain_with_nulls_duplicates_and_skew_matches_join_exactly(
    spark, small_tasks, monkeypatch, value
):
    edge_case_cells = [
        (None, 1, 0.5),
        (1, None, 0.5),
        (2, 2, None),
        (3, 3, 0.5),
        (3, 3, 0.5),
        (2**62, 4, 1.0),
        (4, -(2**63), 1.0),
    ]
    skewed_cells = [
        cell for index in range(100) for cell in [(0, index, 1.0), (index, 0, -1.0)]
    ]
    extra_df = frame(spark, CELL_SCHEMA, edge_case_cells + skewed_cells)
    left, right = (
        snapshot(df.union(extra_df).coalesce(2)).rows
        for df in make_operands(spark, 200, value=value)
    )
    bands = measure_bands(left, right)
    assert bands.overloaded and bands.terms.hot is not None
    actual_df = product.multiply_chain(left, right, right, exact=True)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        multiply_via_join(monkeypatch, left, right, right)
    )


def test_overflow_affects_same_cells_as_join(spark, small_tasks, monkeypatch):
    left, right = (
        df.union(frame(spark, CELL_SCHEMA, [(1, 1, 1e200)]))
        for df in make_operands(spark, 200)
    )
    assert measure_bands(left, right)
    actual = collect_sorted_rows(product.multiply_exactly(left, right))
    assert (1, 1, math.inf) in actual and actual == collect_sorted_rows(
        multiply_via_join(monkeypatch, left, right)
    )


def test_skewed_column_is_excluded_from_band_partitions(spark, small_tasks):
    left, right = make_operands(spark, 500)
    right = right.union(spark.range(500).selectExpr("id", "7L", "1D"))
    bands = measure_bands(left, right)
    pairs_df = bands.pair(*product._alias_operands(left, right))
    partition_sizes = [
        size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        pairs_df.filter("j = 7").isEmpty()
        and sum(partition_sizes) > bands.terms.work / 2
    )
    assert max(partition_sizes) <= bands.terms.work / bands.terms.tasks / 2


def test_unsuitable_products_fall_back_to_join(spark, small_tasks, monkeypatch):
    left, right = make_operands(spark, 500)
    narrow_df = right.withColumn("j", col("j") % 50)
    disjoint_df = right.withColumn("i", -1 - col("i"))
    assert [measure_bands(left, df) for df in (narrow_df, right.limit(0))] == [
        None,
        None,
    ]
    assert collect_sorted_rows(product.multiply_exactly(left, disjoint_df)) == []
    monkeypatch.setattr(column_bands, "MAX_LIST_CELLS", 9)
    assert measure_bands(left, right) is None
