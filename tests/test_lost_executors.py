"""Tests that multi-step jobs return the same results when all executor state is lost after each step."""

import pytest

from tallywick.plans import (
    graphs,
    graphs_sql,
    market,
    market_sql,
    matrices,
    matrices_sql,
)
from tallywick.sources import scratch
from tests.comparison import assert_same_rows, run_sql


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached partitions, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (graphs.shortest_paths, graphs_sql.SHORTEST_PATHS),
        (graphs.matrix_components, graphs_sql.MATRIX_COMPONENTS),
        (market.range_candles, market_sql.RANGE_CANDLES),
        (matrices.dense_matrix_product, matrices_sql.DENSE_MATRIX_PRODUCT),
    ],
    ids=["routes", "components", "range-candles", "dense-product"],
)
def test_results_are_unchanged_after_executor_loss(
    spark, tiny_tables, monkeypatch, report, statement
):
    original_write = scratch.write_measured
    written_paths = []

    def write_then_simulate_loss(df, path, mode, **kwargs):
        metrics = original_write(df, path, mode, **kwargs)
        simulate_executor_loss(spark)
        written_paths.append(path)
        return metrics

    monkeypatch.setattr(scratch, "write_measured", write_then_simulate_loss)
    assert_same_rows(
        report(spark, tiny_tables).toArrow(), run_sql(statement, tiny_tables)
    )
    assert len(written_paths) > 1
