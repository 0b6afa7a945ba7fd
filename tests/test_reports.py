"""Test the built-in reports against their reference SQL on typical, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywick.commands import reports
from tests.comparison import assert_same_rows, run_sql

REPORTS = reports()
SQL_STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{report.__module__}_sql"), name.upper(), None
        )
    )
}

# Reports that switch join strategy when a table exceeds the broadcast threshold or a join key is skewed.
REPORTS_WITH_JOINS = [
    "candle_restatement",
    "continuous_futures_candles",
    "dense_matrix_product",
    "file_keywords",
    "gram_matrix",
    "market_index_candles",
    "masked_matrix_product",
    "matrix_components",
    "matrix_file_audit",
    "matrix_product_refresh",
    "matrix_profile",
    "matrix_transpose_export",
    "matrix_vector_product",
    "price_spike_trades",
    "random_walk_rank",
    "range_candles",
    "shortest_paths",
    "similar_columns",
    "sparse_matrix_product",
    "term_file_matrix",
    "top_words_by_folder",
    "trade_file_audit",
    "triangle_counts",
    "volume_candles",
    "volume_profile",
    "word_count_merge",
]


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def result_on(request, spark, outcomes, name):
    """Return a function that gets the named report's result for a data directory.

    Small reports leave most cores idle, so a test's first case runs the reports for all its cases concurrently.
    """

    def run_report(report_name, data_dir):
        return REPORTS[report_name](spark, data_dir).toArrow()

    def get_result(data_dir):
        if request.function not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            report_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                outcomes[request.function] = {
                    report: pool.submit(run_report, report, data_dir)
                    for report in report_names
                }
        return outcomes[request.function][name].result()

    return get_result


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_typical_tables(result_on, tiny_tables, name):
    assert_same_rows(result_on(tiny_tables), run_sql(SQL_STATEMENTS[name], tiny_tables))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(
    result_on, awkward_tables, short_batches, name
):
    assert_same_rows(
        result_on(awkward_tables), run_sql(SQL_STATEMENTS[name], awkward_tables)
    )


@pytest.mark.parametrize("name", REPORTS_WITH_JOINS)
def test_matches_sql_with_large_data_join_strategies(
    result_on, awkward_tables, as_if_huge, name
):
    assert_same_rows(
        result_on(awkward_tables), run_sql(SQL_STATEMENTS[name], awkward_tables)
    )


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - {"matrix_profile"}))
def test_returns_no_rows_for_empty_tables(result_on, empty_tables, name):
    assert result_on(empty_tables).num_rows == 0
