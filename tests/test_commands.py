"""Test that the batch and streaming CLI commands write the output described in their help text."""

import shutil

import pytest

from tallywick.cli import main
from tallywick.commands import INCREMENTAL_TABLES, reports
from tallywick.plans import market_sql, matrices_sql, text_sql
from tests.comparison import run_sql
from tests.helpers import collect_sorted_rows, write_file


def read_command_result(spark, command, table_path, subdir="data"):
    """Read a command's output table, exporting it first if it stores running totals."""
    if command in INCREMENTAL_TABLES:
        assert (
            main(["export-totals", command, str(table_path), str(table_path / subdir)])
            == 0
        )
    return spark.read.parquet(str(table_path / subdir))


@pytest.mark.parametrize(
    ("command", "part", "statement"),
    [
        (["update-candles"], "data", market_sql.HOURLY_CANDLES),
        (
            ["restate-candles"],
            "data",
            f"FROM ({market_sql.CANDLE_RESTATEMENT}) WHERE status != 'removed'",
        ),
        (["zoom-candles"], "", market_sql.CANDLES_MULTI_WIDTH),
        (["power", "mesh", "5"], "cells", matrices_sql.MATRIX_POWER),
        (["update-vocabulary"], "data", text_sql.WORD_COUNT_MERGE),
        (["export-terms"], "words", text_sql.WORD_COUNT),
        (
            ["refresh-product", "a", "b", "monday"],
            "product/data",
            matrices_sql.MATRIX_PRODUCT_REFRESH,
        ),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_batch_command_row_counts_match_reference_sql(
    spark, awkward_tables, tmp_path, command, part, statement
):
    assert main([command[0], awkward_tables, *command[1:], str(tmp_path)]) == 0
    assert read_command_result(spark, command[0], tmp_path, part).count() == len(
        run_sql(statement, awkward_tables)
    )


def test_exported_transposes_round_trip(spark, tiny_tables, tmp_path):
    assert main(["export-transposes", tiny_tables, str(tmp_path / "folders")]) == 0
    assert (
        main(["load-matrices", str(tmp_path / "folders"), str(tmp_path / "table")]) == 0
    )
    loaded_df = spark.read.parquet(str(tmp_path / "table" / "cells")).filter(
        "matrix = 'matrix-p'"
    )
    original = run_sql(
        f"{matrices_sql.build_cells_sql('p')} ORDER BY i, j", tiny_tables
    )
    assert collect_sorted_rows(loaded_df.select("j", "i", "v")) == [
        tuple(cell.values()) for cell in original.to_pylist()
    ]


@pytest.mark.parametrize(
    ("command", "part", "statement"),
    [
        (["stream-candles"], "data", market_sql.MINUTE_OPEN_CLOSE),
        (
            ["price-board"],
            "data",
            f"SELECT DISTINCT symbol FROM ({market_sql.VALID_DISTINCT_TRADES})",
        ),
        (
            ["publish-candles", "--final"],
            "late",
            f"{market_sql.SESSION_DISTINCT_TRADES} AND reported_at >= time_bucket(to_minutes(5), ts) + to_minutes(15)",
        ),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_streaming_command_row_counts_match_reference_sql(
    spark, awkward_tables, tmp_path, command, part, statement
):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{awkward_tables}/trades.parquet", tmp_path / "feed")
    assert main([*command, str(tmp_path / "feed"), str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out" / part)).count() == len(
        run_sql(statement, awkward_tables)
    )


def test_watch_words_accumulates_counts_across_runs(spark, tmp_path):
    for name in ("monday", "tuesday"):
        write_file(tmp_path / "in" / name, f"a {name}")
        assert main(["watch-words", str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    counts_df = read_command_result(spark, "watch-words", tmp_path / "out").select(
        "word", "n"
    )
    assert collect_sorted_rows(counts_df) == [("a", 2), ("monday", 1), ("tuesday", 1)]
    for job, table in [
        ("stream-cells", "out"),
        ("watch-words", "in"),
        ("candles", "out"),
    ]:
        assert (
            main(
                ["export-totals", job, str(tmp_path / table), str(tmp_path / "refused")]
            )
            == 1
        )


def test_check_product_validates_result_against_operands(spark, tmp_path, capsys):
    def write_matrix_dir(name, shape, *lines):
        write_file(tmp_path / name / "size", shape)
        write_file(tmp_path / name / "data" / "cells", *lines)
        return str(tmp_path / name)

    operands = write_matrix_dir(
        "a", "2\t1", "A\t0\t0\t2", "A\t1\t0\t3"
    ), write_matrix_dir("b", "1\t1", "B\t0\t0\t5")
    assert (
        main(
            [
                "check-product",
                *operands,
                write_matrix_dir("whole", "2\t1", "C\t0\t0\t10", "C\t1\t0\t15"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "check-product",
                *operands,
                write_matrix_dir("cut-short", "2\t1", "C\t0\t0\t10"),
            ]
        )
        == 1
    )
    assert "first in row 1" in capsys.readouterr().err
    assert (
        main(["check-product", *operands, write_matrix_dir("misshapen", "2\t2")]) == 1
    )
    assert "shape" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "feed", "names", "column", "statement"),
    [
        ("stream-word-lengths", "text_lines", [], "n", text_sql.WORD_LENGTH_HISTOGRAM),
        ("stream-cells", "cell_deltas", ["a,b"], "v", matrices_sql.CHANGED_MATRICES),
        (
            "stream-product",
            "matrix_cells",
            ["a", "b"],
            "v",
            matrices_sql.SPARSE_MATRIX_PRODUCT,
        ),
    ],
    ids=["word-lengths", "cells", "product"],
)
def test_stream_static_command_totals_match_reference_sql(
    spark, tiny_tables, tmp_path, command, feed, names, column, statement
):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{tiny_tables}/{feed}.parquet", tmp_path / "feed")
    assert (
        main(
            [
                command,
                str(tmp_path / "feed"),
                tiny_tables,
                *names,
                str(tmp_path / "table"),
            ]
        )
        == 0
    )
    actual = read_command_result(spark, command, tmp_path / "table").toArrow()
    assert sum(actual[column].to_pylist()) == pytest.approx(
        sum(run_sql(statement, tiny_tables)[column].to_pylist())
    )


@pytest.mark.parametrize(
    ("command", "result", "rest", "key"),
    [
        (["generate-batch"], "cells", "refused", "spec_id"),
        (["solve", "mesh", "vec"], "x", "left_out", "i"),
    ],
    ids=["generate-batch", "solve"],
)
def test_rejected_rows_are_written_alongside_result(
    spark, awkward_tables, tmp_path, command, result, rest, key
):
    arguments = [command[0], awkward_tables, *command[1:], str(tmp_path / "output")]
    assert main(arguments) == 0
    result_df, rejected_df = (
        spark.read.parquet(str(tmp_path / "output" / name)).select(key)
        for name in (result, rest)
    )
    assert (
        result_df.count()
        and rejected_df.count()
        and result_df.intersect(rejected_df).isEmpty()
    )
    assert main(arguments) == 1


@pytest.mark.parametrize("command", ["candles", "export-transposes", "zoom-candles"])
def test_does_not_overwrite_directory_with_unrelated_files(
    spark, tiny_tables, tmp_path, capsys, command
):
    write_file(tmp_path / "notes.txt", "keep")
    assert main([command, tiny_tables, str(tmp_path)]) == 1
    assert "notes.txt" in capsys.readouterr().err
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and report.__doc__ in help_text
        for name, report in reports().items()
    )
