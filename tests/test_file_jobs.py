"""Tests for the file-to-file jobs, run through the CLI. The trades and malformed lines are synthetic."""

from pathlib import Path

import numpy as np
import pytest

from tallywick.cli import main
from tallywick.jobs.matrices import (
    export_transposes,
    generate_and_multiply,
    load_matrix_folders,
)
from tallywick.sources.matrix_files import read_matrix, write_matrix
from tallywick.sources.tables import SCHEMAS
from tallywick.sources.trade_files import read_trades
from tests.helpers import (
    frame,
    read_output_lines,
    read_part_files,
    collect_sorted_rows,
    to_dense,
    write_file,
)

TEXT = [
    "Hello, hello world! (Hello)",
    "don't stop-me_now 3.14 a/b",
    "",
    'naïve привет [x]{y}*"z\\',
]

TRADES = [
    "SYMBOL,SYSTEM,DATE,ID,PRICE,EXTRA",
    "AAA,F,20110111095959999,1,99.0,x",
    "AAA,F,20110111100000000,3,101.0,x",
    "AAA,F,20110111100000000,2,100.25,x",
    "AAA,F,20110111100030500,4,105.0,x",
    "AAA,F,20110111100130000,5,98.0,x",
    "AAA,F,20110111105959999,7,102.35,x",
    "AAA,F,20110111105959999,6,103.0,x",
    "AAA,F,20110111110000000,8,104.0,x",
    "AAA,F,20110111180000000,9,200.0,x",
    "XAAAX,F,20110111175959999,10,7.0,x",
    "BBB,F,20110112100500000,11,50.0,x",
    "BBB,F,20200101100000000,12,60.0,x",
    "BBB,F,20110230100000000,13,70.0,x",
]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def make_matrix_folder(folder, size, *lines):
    write_file(folder / "data" / "cells", *(line.replace(" ", "\t") for line in lines))
    (folder / "size").write_text(size.replace(" ", "\t"))
    return str(folder)


def test_word_count_writes_unescaped_text_in_byte_order(run, tmp_path):
    assert (
        run("word-count", write_file(tmp_path / "in.txt", *TEXT), tmp_path / "out") == 0
    )
    words = [
        '"z\\',
        "14",
        "3",
        "Hello",
        "a/b",
        "don't",
        "hello",
        "naïve",
        "stop-me_now",
        "world",
        "x",
        "y",
        "привет",
    ]
    assert read_output_lines(tmp_path / "out") == [
        f"{word}\t{2 if word == 'Hello' else 1}" for word in words
    ]


def test_word_lengths_are_sorted_numerically(run, tmp_path):
    assert (
        run(
            "word-lengths",
            write_file(tmp_path / "in.txt", *TEXT, "w" * 10),
            tmp_path / "out",
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == [
        "1\t7",
        "2\t3",
        "3\t1",
        "4\t1",
        "5\t4",
        "6\t1",
        "10\t1",
    ]


@pytest.mark.parametrize("command", ["word-count", "word-lengths"])
def test_text_jobs_do_not_overwrite_existing_output(run, tmp_path, command):
    write_file(tmp_path / "out" / "earlier", "kept")
    assert run(command, write_file(tmp_path / "in.txt", *TEXT), tmp_path / "out") == 1
    assert [file.name for file in (tmp_path / "out").iterdir()] == ["earlier"]


def test_candle_report_overwrites_output_and_quarantines_invalid_lines(
    spark, run, tmp_path, set_conf
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_file(tmp_path / "out" / "symbol=OLD" / "part-0.txt", "stale")
    assert (
        run("candles", write_file(tmp_path / "in.csv", *TRADES), tmp_path / "out") == 0
    )
    assert read_output_lines(tmp_path / "out" / "symbol=AAA") == [
        "AAA,20110111100000000,100.3,105.0,98.0,102.4",
        "AAA,20110111110000000,104.0,104.0,104.0,104.0",
    ]
    assert read_output_lines(tmp_path / "out")[2:] == [
        "BBB,20110112100000000,50.0,50.0,50.0,50.0",
        "XAAAX,20110111170000000,7.0,7.0,7.0,7.0",
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "_quarantine"))
    assert collect_sorted_rows(quarantine_df.select("reason", "line")) == [
        ("bad_moment", TRADES[-1])
    ]


def test_config_file_is_merged_with_cli_overrides(run, tmp_path):
    config_path = write_file(
        tmp_path / "settings.xml",
        "<configuration>",
        "<property><name>candle.width</name><value>1000</value></property>",
        "<property><name>candle.time.to</name><value>1800</value></property>",
        "<property><name>candle.date.to</name><value/></property>",
        "</configuration>",
    )
    input_path = write_file(tmp_path / "in.csv", *TRADES)
    assert (
        run(
            "candles",
            "-conf",
            config_path,
            "-D",
            "candle.time.to=1002",
            input_path,
            tmp_path / "out",
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == [
        "AAA,20110111100000000,100.3,105.0,100.3,105.0",
        "AAA,20110111100100000,98.0,98.0,98.0,98.0",
    ]


def test_candle_output_is_range_partitioned_and_sorted(run, tmp_path):
    lines = [
        f"{symbol},F,2011011110{minute:02}00000,1,1"
        for symbol in "CAB"
        for minute in range(60)
    ]
    input_path = write_file(tmp_path / "in.csv", "header", *lines)
    assert (
        run(
            "candles",
            "-Dcandle.width=1000",
            "-Dcandle.num.reducers=7",
            input_path,
            tmp_path / "out",
        )
        == 0
    )
    output_lines = read_output_lines(tmp_path / "out")
    assert len(output_lines) == 180 and output_lines == sorted(output_lines)
    assert len({file.name[:10] for file in (tmp_path / "out").rglob("part-*.txt")}) == 7


@pytest.mark.parametrize(
    ("command", "setting"),
    [
        ("candles", f"candle.{option}")
        for option in ["width=0", "width=x", "securities=(", "num.reducers=0"]
    ]
    + [
        ("generate", f"mgen.{option}")
        for option in ["min=2", "max=0", "sparsity=1.5", "float-format=%d", "tag=\t"]
    ],
)
def test_invalid_settings_fail_without_modifying_output(
    run, tmp_path, command, setting
):
    write_file(tmp_path / "out" / "size", "kept")
    input_paths = (
        [write_file(tmp_path / "in.csv", *TRADES)] if command == "candles" else []
    )
    assert run(command, "-D", setting, *input_paths, tmp_path / "out") == 1
    assert [file.read_text() for file in (tmp_path / "out").iterdir()] == ["kept\n"]


def test_rejects_output_path_containing_input(run, tmp_path):
    input_path = write_file(tmp_path / "in" / "trades.csv", *TRADES)
    assert run("candles", input_path, tmp_path / "in") == 1
    assert Path(input_path).exists()


def test_read_trades_skips_only_first_line_of_each_file(
    spark, tmp_path, set_conf, short_batches
):
    set_conf("spark.sql.files.maxPartitionBytes", "700")
    set_conf("spark.sql.files.openCostInBytes", "1")
    for name, header, n_trades in [
        ("a", "", 100),
        ("b", "X,F,20110111100000000,-1,1", 3),
        ("c", "#", 2),
        ("d", "#", 0),
    ]:
        write_file(
            tmp_path / name,
            header,
            *(f"{name},F,20110111100000000,{n},1\r" for n in range(n_trades)),
        )
    assert collect_sorted_rows(
        read_trades(spark, str(tmp_path)).groupBy("symbol").count()
    ) == [("a", 100), ("b", 3), ("c", 2)]


@pytest.mark.parametrize("groups", [1, 2, 10])
def test_rectangular_product_omits_cells_that_cancel_to_zero(
    spark, run, tmp_path, groups
):
    left = make_matrix_folder(
        tmp_path / "a",
        "2 3",
        "A 0 0 1",
        "A 0 1 2",
        "A 1 1 3",
        "A 1 2 -1",
        "A 1 2 -8",
        "A 2 0 1",
    )
    right = make_matrix_folder(
        tmp_path / "b",
        "3 2",
        "B 0 0 4",
        " 0 1 2",
        "a 1 0 -2",
        "B 1 1 1",
        "B 2 1 0.5E1 x",
    )
    assert (
        run("multiply", "-D", f"mm.groups={groups}", left, right, tmp_path / "c") == 0
    )
    assert read_output_lines(tmp_path / "c") == [
        "C\t0\t1\t4.0",
        "C\t1\t0\t-6.0",
        "C\t1\t1\t-2.0",
    ]
    assert (tmp_path / "c" / "size").read_text() == "2\t2"
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "c" / "quarantine")).select("reason")
    ) == [("outside_shape",)]


def test_multiply_warns_when_operands_have_same_tag(run, tmp_path, caplog):
    folder = make_matrix_folder(tmp_path / "a", "1 1", "A 0 0 1")
    assert run("multiply", folder, folder, tmp_path / "c") == 0
    assert (
        read_output_lines(tmp_path / "c") == []
        and "the product is empty" in caplog.text
    )


def test_multiply_rejects_mismatched_inner_dimensions_before_writing(run, tmp_path):
    left = make_matrix_folder(tmp_path / "a", "2 3")
    right = make_matrix_folder(tmp_path / "b", "2 2")
    assert run("multiply", left, right, tmp_path / "c") == 1
    assert not (tmp_path / "c").exists()


def test_generated_product_matches_written_operands(spark, run, tmp_path):
    write_file(tmp_path / "A" / "data" / "part-stale.txt", "A\t0\t0\t99")
    left_spec = {"n_rows": 23, "n_cols": 17, "sparsity": 0.25, "seed": 1}
    generate_and_multiply(
        spark,
        str(tmp_path),
        left_spec,
        {"n_rows": 17, "n_cols": 12, "seed": 2},
        groups=3,
    )
    a, b, c = (read_matrix(spark, str(tmp_path / tag)) for tag in "ABC")
    assert to_dense(a.cells).max() <= 1
    np.testing.assert_allclose(
        to_dense(c.cells, c.shape),
        to_dense(a.cells, a.shape) @ to_dense(b.cells),
        rtol=1e-12,
    )

    assert (
        run(
            "multiply",
            "-Dmm.num-reducers=3",
            tmp_path / "A",
            tmp_path / "B",
            tmp_path / "C",
        )
        == 0
    )
    coordinates = [
        tuple(map(int, line.split("\t")[1:3]))
        for line in read_output_lines(tmp_path / "C")
    ]
    assert len(read_part_files(tmp_path / "C")) == 3 and coordinates == list(
        np.ndindex(23, 12)
    )


def test_read_matrix_rejects_partially_written_folder(spark, tmp_path):
    matrix = read_matrix(spark, make_matrix_folder(tmp_path / "a", "1 1", "A 0 0 1"))
    output_dir = str(tmp_path / "b")
    write_matrix(matrix, output_dir)
    with pytest.raises(FileExistsError):
        write_matrix(matrix, output_dir)
    failing_matrix = type(matrix)(
        matrix.cells.selectExpr("i", "j", "v / (v - 1) AS v"), 1, 1
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_matrix(failing_matrix, output_dir, overwrite=True)
    with pytest.raises(ValueError, match="no complete matrix folder"):
        read_matrix(spark, output_dir)


def test_load_matrix_folders_preserves_roles_and_shapes(spark, tmp_path):
    folders = {
        "m": make_matrix_folder(
            tmp_path / "m",
            "2 2",
            "A 0 0 1",
            "A 0 0 3",
            "a 0 0 2",
            "A 1 1 -1",
            "A 1 1 0",
            "?",
        )
    }
    write_file(tmp_path / "shapeless" / "data" / "cells", "A\t0\t0\t1")
    cells_df = load_matrix_folders(
        spark,
        {**folders, "shapeless": str(tmp_path / "shapeless")},
        str(tmp_path / "table"),
    )
    assert collect_sorted_rows(cells_df) == [
        ("m", "left", 0, 0, 3.0, 2, 2),
        ("m", "right", 0, 0, 2.0, 2, 2),
    ]
    assert spark.read.parquet(str(tmp_path / "table" / "quarantine")).count() == 2


@pytest.mark.parametrize(
    "foreign",
    ["matrix-m/notes.txt", "matrix-m/data/mine.csv", "matrix-notes.txt", "lot=1/a.csv"],
)
def test_export_overwrites_own_output_but_rejects_unmanaged_files(
    spark, tmp_path, foreign
):
    cells_df = frame(spark, SCHEMAS["matrix_cells"], [("m", 0, 1, 2.0)])
    shapes_df = frame(spark, SCHEMAS["matrix_shapes"], [("m", 1, 2), ("a/b", 1, 1)])
    export_transposes(cells_df, shapes_df, str(tmp_path))
    export_transposes(cells_df, shapes_df, str(tmp_path))
    write_file(tmp_path / foreign, "keep me")
    with pytest.raises(FileExistsError, match="did not write"):
        export_transposes(cells_df, shapes_df, str(tmp_path))
    assert (tmp_path / foreign).exists()


def test_export_writes_folder_for_every_declared_matrix(spark, tmp_path):
    cells_df = frame(
        spark,
        SCHEMAS["matrix_cells"],
        [("m", 0, 2, -0.0001), ("m", 5, 0, 1.0), ("stray", 0, 0, 1.0)],
    )
    shapes_df = frame(spark, SCHEMAS["matrix_shapes"], [("m", 2, 3), ("blank", 7, 5)])
    folders = export_transposes(cells_df, shapes_df, str(tmp_path))
    assert read_output_lines(folders["m"]) == ["B\t2\t0\t-0.000"]
    assert Path(folders["blank"], "size").read_text() == "5\t7"
    assert read_matrix(spark, folders["blank"]).cells.isEmpty()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2


def test_reports_run_by_name(spark, run, tiny_tables, tmp_path):
    assert run("report", "no_such_report", tiny_tables, tmp_path / "out") == 1
    assert run("report", "word_length_histogram", tiny_tables, tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["word_length", "n"]


@pytest.mark.parametrize(
    "foreign", ["notes.txt", "data/mine.csv", "quarantine/mine.csv"]
)
def test_matrix_jobs_reject_output_folder_with_unmanaged_files(
    spark, tmp_path, foreign
):
    output_dir = str(tmp_path / "output")
    operand_dir = str(tmp_path / "operand")
    unmanaged_file = Path(write_file(tmp_path / "output" / foreign, "mine"))
    assert main(["generate", operand_dir]) == 0
    assert (
        main(["generate", output_dir])
        == main(["multiply", operand_dir, operand_dir, output_dir])
        == 1
    )
    assert [file for file in Path(output_dir).rglob("*") if file.is_file()] == [
        unmanaged_file
    ]


def test_generate_overwrites_previous_product_and_quarantine(spark, tmp_path):
    write_file(tmp_path / "operand" / "size", "1\t1")
    write_file(
        tmp_path / "operand" / "data" / "cells",
        "A\t0\t0\t2",
        "B\t0\t0\t3",
        "broken",
        "broken",
    )
    output_dir = str(tmp_path / "output")
    operand_dir = str(tmp_path / "operand")
    assert main(["multiply", operand_dir, operand_dir, output_dir]) == 0
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == 4
    assert main(["generate", "-D", "mgen.tag=N", output_dir]) == 0
    assert [line[0] for line in read_output_lines(output_dir)] == [
        "N"
    ] * 4 and spark.read.parquet(f"{output_dir}/quarantine").isEmpty()
