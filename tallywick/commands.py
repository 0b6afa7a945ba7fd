"""CLI command implementations. Each command's docstring is used as its help text."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallywick.jobs import candle_tables, matrices, text, trade_table
from tallywick.jobs.candles import build_candle_report_from_properties
from tallywick.jobs.matrix_power import matrix_power
from tallywick.jobs.stored_product import StoredProduct
from tallywick.operators.matrix.cells import clean_cells, row_sums, select_matrix
from tallywick.operators.matrix.generate import random_matrices, refused_specs
from tallywick.operators.matrix.solvers import solve_diagonally_dominant
from tallywick.plans import graphs as graph_plans
from tallywick.plans import market as market_plans
from tallywick.plans import matrices as matrix_plans
from tallywick.plans import text as text_plans
from tallywick.sources.filesystem import (
    Location,
    require_output_absent,
    require_no_input_overlap,
)
from tallywick.sources.properties import properties_to_kwargs
from tallywick.sources.quarantine import write_quarantine
from tallywick.sources.tables import read_table
from tallywick.streaming import market as live_market
from tallywick.streaming import matrices as live_matrices
from tallywick.streaming.cutoff import CutoffPublisher
from tallywick.streaming.runner import read_feed, create_file_stream_reader
from tallywick.streaming.text import (
    stream_daily_word_lengths,
    stream_word_count,
    word_count_table,
)

type Properties = Mapping[str, str]

# Maps each command that maintains running totals to the function that opens its table.
INCREMENTAL_TABLES = {
    "update-vocabulary": text.vocabulary_table,
    "watch-words": word_count_table,
    "stream-cells": live_matrices.cell_sum_table,
    "stream-product": live_matrices.product_table,
}


def word_count(spark: SparkSession, source: str, output: str) -> None:
    """Count every token in text files."""
    text.count_words(spark, source, output)


def word_lengths(spark: SparkSession, source: str, output: str) -> None:
    """Count the words of each length in text files."""
    text.count_word_lengths(spark, source, output)


def generate(spark: SparkSession, output: str, *, properties: Properties) -> None:
    """Write a random matrix folder."""
    matrices.generate_matrix(
        spark, output, **properties_to_kwargs(properties, matrices.GENERATE_PROPERTIES)
    )


def multiply(
    spark: SparkSession, left: str, right: str, output: str, *, properties: Properties
) -> None:
    """Multiply two matrix folders."""
    kwargs = properties_to_kwargs(properties, matrices.MULTIPLY_PROPERTIES)
    matrices.multiply_folders(spark, left, right, output, **kwargs)


def check_product(spark: SparkSession, left: str, right: str, product: str) -> None:
    """Check that a matrix folder holds the product of two others, without multiplying them."""
    matrices.check_product_folder(spark, left, right, product)


def candles(
    spark: SparkSession, source: str, output: str, *, properties: Properties
) -> None:
    """Aggregate raw trade files into one candle report per symbol."""
    build_candle_report_from_properties(spark, source, output, properties)


def load_trades(spark: SparkSession, source: str, table: str) -> None:
    """Merge new raw trade files into a stored trade table."""
    trade_table.load_trade_files(spark, source, table)


def update_candles(spark: SparkSession, data_dir: str, table: str) -> None:
    """Merge newly reported trades into a stored table of hourly candles."""
    candle_tables.update_candle_table(read_table(spark, data_dir, "trades"), table)


def restate_candles(spark: SparkSession, data_dir: str, table: str) -> None:
    """Apply the exchange's corrections to a stored table of hourly candles."""
    corrections = read_table(spark, data_dir, "trade_corrections")
    candle_tables.restate_candle_table(
        read_table(spark, data_dir, "trades"), corrections, table
    )


def zoom_candles(spark: SparkSession, data_dir: str, table: str) -> None:
    """Write candles for every chart zoom level to one table, partitioned by width."""
    candle_tables.write_multi_resolution_candles(
        read_table(spark, data_dir, "trades"), table
    )


def update_vocabulary(spark: SparkSession, data_dir: str, table: str) -> None:
    """Merge the words of newly added files into a stored vocabulary."""
    files = read_table(spark, data_dir, "text_files")
    text.update_vocabulary(read_table(spark, data_dir, "text_lines"), files, table)


def export_terms(spark: SparkSession, data_dir: str, output: str) -> None:
    """Export the text corpus as a document-term matrix folder."""
    text.export_term_matrix(read_table(spark, data_dir, "text_lines"), output)


def export_transposes(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the transpose of every stored matrix as a matrix folder."""
    require_no_input_overlap(spark, output, data_dir)
    shapes = read_table(spark, data_dir, "matrix_shapes")
    matrices.export_transposes(
        read_table(spark, data_dir, "matrix_cells"), shapes, output
    )


def load_matrices(spark: SparkSession, source: str, table: str) -> None:
    """Load all matrix folders under a directory into one typed cell table."""
    names = (
        name
        for name in Location(spark, source).names()
        if Location(spark, f"{source}/{name}/data").exists()
    )
    matrices.load_matrix_folders(
        spark, {name: f"{source}/{name}" for name in names}, table
    )


def refresh_product(
    spark: SparkSession, data_dir: str, left: str, right: str, batch: str, table: str
) -> None:
    """Apply new cell deltas, as a named batch, to the stored product of two named matrices."""
    product = StoredProduct(spark, table, left, right)
    product.initialize(clean_cells(read_table(spark, data_dir, "matrix_cells")))
    product.refresh(batch, read_table(spark, data_dir, "cell_deltas"))


def generate_batch(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write a random matrix for each spec to <output>/cells, and quarantine invalid specs in <output>/refused."""
    require_output_absent(spark, output)
    specs = read_table(spark, data_dir, "matrix_specs")
    random_matrices(specs).write.parquet(f"{output}/cells")
    write_quarantine(refused_specs(specs), f"{output}/refused", "matrix specs")


def solve(
    spark: SparkSession, data_dir: str, matrix: str, vector: str, output: str
) -> None:
    """Solve a linear system into <output>/x. Rows that are not diagonally dominant go to <output>/left_out."""
    require_output_absent(spark, output)
    cells = read_table(spark, data_dir, "matrix_cells")
    solution = solve_diagonally_dominant(
        select_matrix(cells, matrix), row_sums(select_matrix(cells, vector))
    )
    solution.x.write.parquet(f"{output}/x")
    write_quarantine(
        solution.left_out, f"{output}/left_out", "rows without a dominant diagonal"
    )


def power(
    spark: SparkSession, data_dir: str, matrix: str, exponent: str, output: str
) -> None:
    """Write a power of a named matrix to <output>/cells. An interrupted run resumes from its last completed step."""
    cells = select_matrix(read_table(spark, data_dir, "matrix_cells"), matrix)
    matrix_power(cells, int(exponent), f"{output}/steps").write.parquet(
        f"{output}/cells", mode="overwrite"
    )


def watch_trades(
    spark: SparkSession, source: str, table: str, *, interval: str | None
) -> None:
    """Incrementally update 15-minute candles as raw trade files arrive in a directory."""
    live_market.watch_trade_files(
        spark, source, table, interval=interval
    ).awaitTermination()


def watch_words(
    spark: SparkSession, source: str, table: str, *, interval: str | None
) -> None:
    """Incrementally update word counts as text files arrive in a directory."""
    stream_word_count(
        create_file_stream_reader(spark).text(source).toDF("line"), table, interval
    ).awaitTermination()


def stream_candles(
    spark: SparkSession, feed: str, table: str, *, interval: str | None
) -> None:
    """Incrementally update one-minute candles from a Parquet feed of trades."""
    live_market.stream_candles(
        read_feed(spark, feed, "trades"), table, interval=interval
    ).awaitTermination()


def publish_candles(
    spark: SparkSession, feed: str, output: str, *, interval: str | None, final: bool
) -> None:
    """Publish each 5-minute candle from a Parquet feed once, ten minutes after its window closes."""
    publisher = CutoffPublisher(spark, output)
    publisher.start(read_feed(spark, feed, "trades"), interval).awaitTermination()
    if final:
        publisher.finish()


def price_board(
    spark: SparkSession, feed: str, table: str, *, interval: str | None
) -> None:
    """Incrementally update each symbol's latest price and daily candle from a Parquet feed of trades."""
    live_market.stream_price_board(
        read_feed(spark, feed, "trades"), table, interval
    ).awaitTermination()


def stream_word_lengths(
    spark: SparkSession, feed: str, data_dir: str, table: str, *, interval: str | None
) -> None:
    """Incrementally update a word-length histogram of each day's new files from a Parquet feed of their lines."""
    files = read_table(spark, data_dir, "text_files")
    stream_daily_word_lengths(
        read_feed(spark, feed, "text_lines"), files, table, interval
    ).awaitTermination()


def stream_cells(
    spark: SparkSession,
    feed: str,
    data_dir: str,
    names: str,
    table: str,
    *,
    interval: str | None,
) -> None:
    """Incrementally update the named matrices (comma-separated) from a Parquet feed of cell deltas."""
    deltas = read_feed(spark, feed, "cell_deltas")
    cells = read_table(spark, data_dir, "matrix_cells")
    live_matrices.stream_cell_sums(
        deltas, cells, names.split(","), table, interval
    ).awaitTermination()


def stream_product(
    spark: SparkSession,
    feed: str,
    data_dir: str,
    left: str,
    right: str,
    table: str,
    *,
    interval: str | None,
) -> None:
    """Incrementally update the product of a matrix streamed from a Parquet feed and a static matrix."""
    stream_df = read_feed(spark, feed, "matrix_cells")
    static_df = select_matrix(read_table(spark, data_dir, "matrix_cells"), right)
    query = live_matrices.stream_matrix_product(
        stream_df.filter(stream_df.matrix == left), static_df, table, interval
    )
    query.awaitTermination()


def export_totals(spark: SparkSession, job: str, table: str, output: str) -> None:
    """Write as plain Parquet the totals that update-vocabulary, watch-words, stream-cells or stream-product keeps."""
    if job not in INCREMENTAL_TABLES:
        raise ValueError(
            f"{job!r} keeps no running totals; choose from {', '.join(INCREMENTAL_TABLES)}"
        )
    totals = INCREMENTAL_TABLES[job](spark, table)
    if not totals.exists():
        raise FileNotFoundError(f"{table} holds no running totals")
    require_output_absent(spark, output)
    totals.read().write.parquet(output)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in reports (the public functions of the plan modules), keyed by name."""
    return {
        name: function
        for module in (market_plans, text_plans, matrix_plans, graph_plans)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def report(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Write a built-in report as Parquet."""
    available_reports = reports()
    if name not in available_reports:
        raise ValueError(
            f"there is no report {name!r}; choose from {', '.join(sorted(available_reports))}"
        )
    require_output_absent(spark, output)
    available_reports[name](spark, data_dir).write.parquet(output)
