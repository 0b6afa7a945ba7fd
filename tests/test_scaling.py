"""Test the query plan and partitioning properties that the operators rely on at scale."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tallywick.functions.sizes import estimate_value_bytes
from tallywick.operators.joins import BROADCAST_BYTES, balanced_join, lookup
from tallywick.operators.matrix.blocked import multiply_matrices
from tallywick.operators.matrix.cells import Matrix
from tallywick.operators.matrix.generate import random_matrix
from tallywick.operators.matrix.linear_map import LinearMap
from tallywick.operators.matrix.product import multiply
from tallywick.operators.ordering import with_row_number
from tallywick.plans import market, matrices, text
from tallywick.sources.scratch import get_checkpoint_root, scratch_scope, snapshot
from tests.helpers import get_query_plan, collect_sorted_rows


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_operator_tree(plan):
    return plan.split("\n\n")[0]


def test_hourly_candles_shuffle_once_and_prune_columns(spark, tiny_tables, capsys):
    plan = get_query_plan(market.hourly_candles(spark, tiny_tables), capsys)
    assert get_operator_tree(plan).count("Exchange") == 1 and "partial_" in plan
    assert (
        "ReadSchema: struct<deal_id:bigint,symbol:string,ts:timestamp_ntz,price:double>"
        in plan
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_filters_are_pushed_down_to_scan(spark, tiny_tables, capsys, monkeypatch):
    assert "GreaterThanOrEqual(ts,2019-10-21T00:00)" in get_query_plan(
        market.trade_extract(spark, tiny_tables), capsys
    )

    operands = []
    monkeypatch.setattr(
        matrices, "snapshot", lambda df: operands.append(df) or snapshot(df)
    )
    matrices.sparse_matrix_product(spark, tiny_tables)
    for name, operand in zip("ab", operands, strict=True):
        assert f"EqualTo(matrix,{name})" in get_query_plan(operand, capsys)


def test_top_words_limit_is_applied_before_shuffle(spark, tiny_tables, capsys):
    plan = get_query_plan(text.top_words_by_folder(spark, tiny_tables), capsys)
    assert "WindowGroupLimit" in plan and "100, Partial" in plan


@pytest.mark.parametrize("sparsity", [0.0, 0.999])
def test_random_matrix_does_not_shuffle(spark, capsys, sparsity):
    assert "Exchange" not in get_query_plan(
        random_matrix(spark, 10**6, 10**6, sparsity=sparsity).cells, capsys
    )


@pytest.mark.parametrize(("n_left", "n_right"), [(600, 5), (5, 600), (100, 100)])
def test_balanced_join_spreads_hot_key_across_partitions(
    spark, as_if_huge, n_left, n_right
):
    left = spark.range(n_left + 50).selectExpr("if(id < 50, id + 1, 0) AS k", "id AS x")
    right = spark.range(n_right + 50).selectExpr(
        "if(id < 50, id + 1, 0) AS k", "id AS y"
    )
    joined = balanced_join(left, right, ["k"])
    assert collect_sorted_rows(joined) == collect_sorted_rows(left.join(right, "k"))
    assert largest_partition_share(joined) < 2.5 / spark.sparkContext.defaultParallelism


def test_size_estimates_include_nested_and_null_values(spark):
    expected = {
        "1": 8,
        "'é'": 10,
        "string(NULL)": 8,
        "array(1, 2, 3)": 32,
        "cast(NULL AS array<string>)": 8,
        "array(array('ab', NULL))": 34,
        "map('abc', 1)": 27,
        "named_struct('a', 1, 'b', x'0102')": 26,
    }
    df = spark.range(1).selectExpr(
        *(f"{value} AS c{n}" for n, value in enumerate(expected))
    )
    sizes = df.select(
        *(estimate_value_bytes(col(field.name), field.dataType) for field in df.schema)
    ).first()
    assert list(sizes) == list(expected.values())


@pytest.mark.parametrize("value", ["repeat('abcdefgh', {})", "array_repeat(0L, {})"])
@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_decision_uses_uncompressed_size(
    spark, capsys, value, length, is_broadcast
):
    table = snapshot(
        spark.range(1_000).selectExpr("id", f"{value.format(length)} AS value")
    )
    assert table.folder.size_in_bytes() < BROADCAST_BYTES
    joined = lookup(spark.range(2_000), table, ["id"])
    assert ("BroadcastExchange" in get_query_plan(joined, capsys)) == is_broadcast
    assert joined.count() == 1_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_huge, set_conf, how):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3_000).selectExpr(
        "array(0, 1, NULL, id % 50)[id % 4] AS k", "id"
    )
    lookup_df = spark.range(0, 50, 3).selectExpr("id AS k", "id * 2 AS twice")
    joined = lookup(skewed_df, lookup_df, ["k"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed_df.join(lookup_df, "k", how)
    )
    assert largest_partition_share(joined) < 3.5 / spark.sparkContext.defaultParallelism


def test_salted_lookup_spreads_duplicate_rows_across_partitions(spark, as_if_huge):
    duplicates = spark.range(6_400, numPartitions=64).selectExpr("id div 10000 AS k")
    joined = lookup(duplicates, spark.range(3).toDF("k"), ["k"])
    assert (
        joined.count() == 6_400
        and largest_partition_share(joined)
        < 2.5 / spark.sparkContext.defaultParallelism
    )


def test_multiply_with_small_operand_avoids_sort_merge_join(spark, capsys):
    large = spark.range(1_000).selectExpr("id AS i", "id + 1 AS j", "2D AS v")
    small = spark.range(1).selectExpr("7L AS i", "5L AS j", "3D AS v")
    for product, cell in [
        (multiply(small, large), (7, 6, 6.0)),
        (multiply(large, small), (6, 5, 6.0)),
    ]:
        assert "SortMergeJoin" not in get_query_plan(
            product, capsys
        ) and collect_sorted_rows(product) == [cell]


@pytest.mark.parametrize(
    "column", ["id", "if(id % 3 = 0, 0, id)"], ids=["even", "one-long-column"]
)
def test_linear_map_shuffles_vector_but_not_matrix(
    spark, as_if_huge, set_conf, capsys, column
):
    set_conf("spark.sql.shuffle.partitions", "200")
    cells = spark.range(3_000).selectExpr("id AS i", f"{column} AS j", "2D AS v")
    vector = (
        spark.range(9_000).groupBy(expr("id % 3000 AS i")).agg(expr("sum(1D) AS x"))
    )
    with LinearMap(cells) as matrix:
        assert collect_sorted_rows(matrix.times(vector)) == [
            (i, 6.0) for i in range(3_000)
        ]
        joined = matrix.meet(vector)
        plan_above_scan, _ = get_operator_tree(get_query_plan(joined, capsys)).split(
            "InMemoryTableScan", 1
        )
        assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan
        assert (
            largest_partition_share(joined)
            < 2.5 / spark.sparkContext.defaultParallelism
        )


def test_dense_blocks_in_large_sparse_matrix_use_tiled_multiplication(spark, capsys):
    block = Matrix(
        spark.range(120**2).selectExpr("id div 120 AS i", "id % 120 AS j", "1D AS v"),
        10**9,
        10**9,
    )
    product = multiply_matrices(block, block).cells
    assert "FlatMapGroupsInArrow" in get_query_plan(product, capsys)
    assert collect_sorted_rows(product) == [
        (i, j, 120.0) for i in range(120) for j in range(120)
    ]

    scattered = Matrix(
        block.cells.selectExpr("i * 5000 AS i", "j * 5000 AS j", "v"), *block.shape
    )
    assert "FlatMapGroupsInArrow" not in get_query_plan(
        multiply_matrices(scattered, scattered).cells, capsys
    )


def test_word_count_shuffles_only_partial_aggregates_at_scale(spark, capsys):
    plan = get_query_plan(
        text.word_count(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")),
        capsys,
    )
    assert get_operator_tree(plan).count("Exchange") == 1 and "partial_count" in plan


def test_row_numbers_are_consecutive_across_partitions(spark, set_conf, capsys):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = with_row_number(spark.range(500), [desc("id")], "place", first=1)
    assert collect_sorted_rows(numbered) == [(n, 500 - n) for n in range(500)]
    assert "SinglePartition" not in get_query_plan(numbered, capsys)


def test_snapshot_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, shared_folder
):
    (shared_folder / "foreign").touch()
    with snapshot(spark.range(5), total=F.sum("id")) as stored:
        assert Path(stored.folder.path).is_relative_to(shared_folder)
        assert (stored.n_rows, stored.measures["total"]) == (5, 10)
    assert (
        not Path(stored.folder.path).exists() and (shared_folder / "foreign").exists()
    )


def test_scratch_scope_deletes_only_snapshots_created_inside_it(spark):
    outer = snapshot(spark.range(1))
    with scratch_scope():
        inner = snapshot(outer.rows)
    assert outer.folder.exists() and not inner.folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_uses_scratch_dir_or_falls_back_to_warehouse(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "warehouse"}
    )
    monkeypatch.setenv("TALLYWICK_SCRATCH_DIR", "given")
    assert get_checkpoint_root(session) == "given"
    monkeypatch.delenv("TALLYWICK_SCRATCH_DIR")
    assert get_checkpoint_root(session) == "warehouse"
