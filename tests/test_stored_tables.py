"""Test incremental writes, idempotency and crash recovery for stored tables."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallywick.jobs import matrix_power
from tallywick.jobs.candle_tables import (
    read_candle_table,
    restate_candle_table,
    update_candle_table,
)
from tallywick.jobs.stored_product import NAMED_CELL_SCHEMA, StoredProduct
from tallywick.jobs.text import update_vocabulary, vocabulary_table
from tallywick.jobs.trade_table import load_trade_files, read_trade_table
from tallywick.operators.matrix.cells import sum_cells
from tallywick.sources import running_totals
from tallywick.sources.filesystem import Location
from tallywick.sources.running_totals import RunningTotals
from tallywick.sources.stored_table import StoredTable, make_aggregate_merge
from tallywick.sources.tables import SCHEMAS
from tests.helpers import (
    CELL_SCHEMA,
    at,
    make_cells_df,
    frame,
    collect_sorted_rows,
    to_dense,
    trade,
    make_trades_df,
    write_file,
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


def crash_on_nth_call(patch, target, attr_name, call_number):
    """Patch a function to raise ``SimulatedCrash`` on call ``call_number`` and run normally on other calls."""
    original, calls = getattr(target, attr_name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    patch.setattr(target, attr_name, wrapper)


def list_part_files(directory):
    return sorted(directory.rglob("part-*"))


@pytest.fixture
def add(spark, tmp_path):
    def apply_batch(batch_id, *cells):
        table = StoredTable(spark, str(tmp_path), CELL_SCHEMA, "row", col("i"))
        table.apply(
            batch_id, frame(spark, CELL_SCHEMA, cells), make_aggregate_merge(sum_cells)
        )
        return collect_sorted_rows(table.read())

    return apply_batch


def test_batch_rewrites_only_affected_partitions_and_is_idempotent(
    spark, add, tmp_path
):
    add("first", (0, 0, 1.0), (1, 0, 1.0), (2, 0, 1.0))
    untouched_files = list_part_files(tmp_path / "data" / "row=0")
    expected = [(0, 0, 1.0), (1, 0, 3.0), (3, 0, 1.0)]
    for _ in range(2):
        assert add("second", (1, 0, 2.0), (2, 0, -1.0), (3, 0, 1.0)) == expected
    assert add("nothing") == expected
    assert list_part_files(tmp_path / "data" / "row=0") == untouched_files
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "data")).drop("row"))
        == expected
    )


@pytest.mark.parametrize("moves_before_the_stop", [1, 2, 3, 4])
def test_batches_apply_exactly_once_after_crash_at_any_commit_step(
    add, monkeypatch, moves_before_the_stop
):
    def apply_both_batches():
        add("first", (0, 0, 1.0), (0, 1, 5.0))
        return add("second", (0, 0, 1.0))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_nth_call(patch, Location, "move_to", moves_before_the_stop)
        apply_both_batches()
    assert apply_both_batches() == [(0, 0, 2.0), (0, 1, 5.0)]


def test_recovery_moves_staged_files_without_rewriting_them(add, tmp_path, monkeypatch):
    add("first", (0, 0, 1.0))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_nth_call(patch, StoredTable, "_move_in", 1)
        add("second", (0, 0, 1.0))
    staged_names = {file.name for file in list_part_files(tmp_path / "staged")}
    assert add("second", (0, 0, 1.0)) == [(0, 0, 2.0)]
    assert staged_names and staged_names <= {
        file.name for file in list_part_files(tmp_path / "data")
    }


def test_running_totals_write_size_is_independent_of_table_size(spark, tmp_path):
    bytes_written = []
    for n_rows in (10, 200_000):
        totals = RunningTotals(
            spark, str(tmp_path / str(n_rows)), CELL_SCHEMA, sum_cells
        )
        totals.apply(
            "first", spark.range(n_rows).selectExpr("id AS i", "0L AS j", "1D AS v")
        )
        files_before = set(list_part_files(tmp_path))
        totals.apply("second", frame(spark, CELL_SCHEMA, [(3, 0, 1.0), (4, 0, -1.0)]))
        bytes_written.append(
            sum(
                file.stat().st_size
                for file in set(list_part_files(tmp_path)) - files_before
            )
        )
        assert tuple(totals.read().selectExpr("count(*)", "max(v)").first()) == (
            n_rows - 1,
            2.0,
        )
    assert bytes_written[0] == bytes_written[1]


def test_running_totals_compact_new_segments_and_recover_from_crashes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(running_totals, "MAX_SEGMENTS", 3)
    totals = RunningTotals(spark, str(tmp_path), CELL_SCHEMA, sum_cells)
    totals.apply("first", spark.range(100).selectExpr("id AS i", "0L AS j", "1D AS v"))
    large_segment = list_part_files(tmp_path)
    for batch_number in range(6):
        batch = (
            str(batch_number),
            frame(spark, CELL_SCHEMA, [(0, 0, 1.0)]),
            {f"item {batch_number}": batch_number},
        )
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_on_nth_call(patch, Location, "move_to", 1)
            totals.apply(*batch)
        assert totals.read().filter("i = 0").first().v == batch_number + 1
        for _ in range(1 + batch_number % 2):
            totals.apply(*batch)
    assert (
        totals.read().filter("i = 0").first().v == 7
        and len(totals.applied_items()) == 6
    )
    assert (
        len(list((tmp_path / "segments").iterdir())) <= 4
        and list_part_files(tmp_path / "segments" / "0") == large_segment
    )


def test_rejects_new_rows_for_already_processed_date(spark, tmp_path):
    trades = [trade(1, at("10:00"), 5.0), trade(2, at("15:00"), 6.0)]
    update_candle_table(make_trades_df(spark, trades[:1]), str(tmp_path / "candles"))
    for batch in (trades, trades[1:]):
        with pytest.raises(ValueError, match="2019-10-21 have changed"):
            update_candle_table(make_trades_df(spark, batch), str(tmp_path / "candles"))

    files = [(1, "a", None, at("10:00"), None), (2, "b", None, at("15:00"), None)]
    lines = frame(spark, SCHEMAS["text_lines"], [(1, 1, "x"), (2, 1, "y")])
    update_vocabulary(
        lines, frame(spark, SCHEMAS["text_files"], files[:1]), str(tmp_path / "words")
    )
    with pytest.raises(ValueError, match="2019-10-21 have changed"):
        update_vocabulary(
            lines, frame(spark, SCHEMAS["text_files"], files), str(tmp_path / "words")
        )


def test_loads_dated_trade_files_and_rejects_changed_files(spark, tmp_path):
    # The trades are synthetic test data.
    trade_lines = [f"AAA,F,20191219100000000,{deal_id},2.5" for deal_id in range(3)]
    table_path = str(tmp_path / "table")
    load_trade_files(
        spark,
        write_file(
            tmp_path / "mon" / "trades-2019-12-19.csv", "header", trade_lines[0]
        ),
        table_path,
    )
    load_trade_files(
        spark,
        write_file(
            tmp_path / "tue" / "trades-2019-12-20.csv", "header", trade_lines[1]
        ),
        table_path,
    )
    for name, lines in [
        ("trades-2019-12-20.csv", trade_lines[1:]),
        ("late-2019-12-20.csv", trade_lines[2:]),
    ]:
        with pytest.raises(ValueError, match="not the file that was loaded"):
            load_trade_files(
                spark, write_file(tmp_path / "wed" / name, "header", *lines), table_path
            )
    assert collect_sorted_rows(
        read_trade_table(spark, table_path).select("deal_id", "first_file_id")
    ) == [(0, 20191219), (1, 20191220)]


def test_late_arriving_trades_update_existing_candles_exactly_once(spark, tmp_path):
    tuesday = at("10:00", "2019-10-22")
    thursday = at("09:00", "2019-10-24")
    on_time_trades = [trade(2, at("10:30"), 5.0), trade(3, tuesday, 7.0)]
    update_candle_table(make_trades_df(spark, on_time_trades), str(tmp_path))
    untouched_files = list_part_files(tmp_path / "data" / "trade_date=2019-10-22")
    for _ in range(2):
        late_trades = [trade(1, at("10:10"), 9.0, reported_at=thursday)] * 2
        update_candle_table(
            make_trades_df(spark, on_time_trades + late_trades),
            str(tmp_path),
            n_batches=2,
        )
    assert collect_sorted_rows(read_candle_table(spark, str(tmp_path))) == [
        (
            "AAA",
            at("10:00"),
            9.0,
            9.0,
            5.0,
            5.0,
            2,
            date(2019, 10, 21),
            thursday.date(),
        ),
        ("AAA", tuesday, 7.0, 7.0, 7.0, 7.0, 1, tuesday.date(), tuesday.date()),
    ]
    assert (
        untouched_files
        and list_part_files(tmp_path / "data" / "trade_date=2019-10-22")
        == untouched_files
    )


def test_restatement_deletes_candles_and_later_amendment_restores_them(spark, tmp_path):
    trades = make_trades_df(
        spark, [trade(1, at("10:00"), 5.0), trade(2, at("11:00"), 6.0)]
    )
    cancellations = [
        (1, 1, "cancel", None, at("19:00")),
        (2, 77, "cancel", None, at("19:00")),
    ]

    def restate(corrections):
        report = restate_candle_table(
            trades,
            frame(spark, SCHEMAS["trade_corrections"], corrections),
            str(tmp_path),
        )
        return collect_sorted_rows(report.select("close", "status"))

    for _ in range(2):
        assert restate(cancellations) == [(6.0, "same"), (None, "removed")]
    assert spark.read.parquet(str(tmp_path / "data")).count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unmatched")).select("deal_id")
    ) == [(77,)]
    assert restate([*cancellations, (3, 1, "amend", 4.0, at("20:00"))]) == [
        (4.0, "changed"),
        (6.0, "same"),
    ]


def test_vocabulary_update_processes_only_new_dates(spark, tmp_path):
    files = [
        (1, "a", None, at("10:00"), None),
        (2, "b", None, at("10:00", "2019-10-22"), None),
    ]
    lines = frame(
        spark, SCHEMAS["text_lines"], [(1, 1, "x x"), (2, 1, "x"), (3, 1, "x")]
    )
    for n_files in (1, 2, 2):
        update_vocabulary(
            lines, frame(spark, SCHEMAS["text_files"], files[:n_files]), str(tmp_path)
        )
    vocabulary_df = vocabulary_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(vocabulary_df) == [
        ("x", 3, 2, date(2019, 10, 21), date(2019, 10, 22))
    ]


def test_trade_file_is_loaded_once_regardless_of_directory(spark, tmp_path):
    # The trade and the malformed line are synthetic test data.
    trade_line = "AAA,F,20191021100000000,1,2.50"
    table_path = str(tmp_path / "table")
    write_file(
        tmp_path / "monday" / "trades 7 [a+b].csv",
        "header",
        trade_line,
        trade_line,
        "broken",
    )
    write_file(
        tmp_path / "tuesday" / "trades 7 [a+b].csv",
        "header",
        trade_line,
        trade_line,
        "broken",
    )
    write_file(
        tmp_path / "tuesday" / "trades 3.csv",
        "header",
        trade_line.replace("2.50", "2.5"),
    )
    for input_dir in ("monday", "tuesday", "monday"):
        load_trade_files(spark, str(tmp_path / input_dir), table_path)
    assert collect_sorted_rows(read_trade_table(spark, table_path)) == [
        ("AAA", at("10:00"), 1, 2.5, date(2019, 10, 21), 3, 3)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{table_path}/quarantine").select("line")
    ) == [("broken",)]


def test_product_refresh_applies_each_delta_once_and_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    def make_deltas_df(*rows):
        return frame(
            spark, SCHEMAS["cell_deltas"], [(*row, at("10:00")) for row in rows]
        )

    product = StoredProduct(spark, str(tmp_path), "a", "b")
    cells = [
        ("a", 0, 0, 0.1),
        ("a", 70_000, 1, 0.7),
        ("b", 0, 0, 0.3),
        ("b", 1, 1, 0.3),
    ]
    product.initialize(frame(spark, NAMED_CELL_SCHEMA, cells))
    cancelling_delta = (1, "b", 1, 1, -0.3)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_nth_call(patch, StoredTable, "apply", 2)
        product.refresh("monday", make_deltas_df(cancelling_delta))
    for _ in range(2):
        product.refresh(
            "tuesday", make_deltas_df(cancelling_delta, (2, "a", 5, 0, 2.0))
        )
    assert collect_sorted_rows(product.read()) == [(0, 0, 0.1 * 0.3), (5, 0, 0.6)]


def test_matrix_power_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    a = np.array([[1, 1], [1, 0]])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_nth_call(patch, matrix_power, "multiply", 3)
        matrix_power.matrix_power(make_cells_df(spark, a), 5, str(tmp_path))
    checkpoint_files = list_part_files(tmp_path)
    fifth_power = matrix_power.matrix_power(make_cells_df(spark, a), 5, str(tmp_path))
    np.testing.assert_array_equal(to_dense(fifth_power), np.linalg.matrix_power(a, 5))
    assert checkpoint_files and set(checkpoint_files) < set(list_part_files(tmp_path))
    scaled_square = matrix_power.matrix_power(
        make_cells_df(spark, 2 * a), 2, str(tmp_path)
    )
    np.testing.assert_array_equal(to_dense(scaled_square), 4 * a @ a)
