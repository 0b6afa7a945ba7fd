"""Read and write matrix directories: a ``size`` file with ``rows<TAB>columns``, and ``data/`` with one line per cell.

Each cell line is ``tag<TAB>row<TAB>column<TAB>value``, with zero-based indexes. Extra fields are ignored.
"""

import re
from collections.abc import Mapping
from urllib.parse import quote

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    when,
)

from tallywick.functions.columns import evaluate_once
from tallywick.functions.numbers import format_double, parse_decimal, parse_integer
from tallywick.operators.matrix.cells import (
    Matrix,
    is_within_shape,
    deduplicate_by_max_value,
)
from tallywick.operators.ordering import range_partition
from tallywick.sources.filesystem import (
    Location,
    require_output_absent,
    require_safe_to_overwrite,
)
from tallywick.sources.quarantine import write_quarantine
from tallywick.sources.tables import empty_table

type Shape = tuple[int, int]

_QUARANTINE_SCHEMA = "matrix string, file string, reason string, line string"
_DATA_FILE_PATTERN = r"part-.*\.txt"
_QUARANTINE_FILE_PATTERN = r"part-.*\.parquet"


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(line, n_rows, n_cols)``, adding ``tag, i, j, v`` and ``reason`` (the first validation error, or null)."""
    split_lines = lines.withColumn("_fields", split("line", "\t", 5))
    fields = evaluate_once(
        _n_fields=size("_fields"),
        tag=get("_fields", 0),
        i=parse_integer(get("_fields", 1)),
        j=parse_integer(get("_fields", 2)),
        v=parse_decimal(get("_fields", 3)),
    )
    reason = (
        when(col("_n_fields") < 4, "few_fields")
        .when(isnull("i") | isnull("j"), "bad_index")
        .when(isnull("v"), "bad_value")
        .when(~is_within_shape(), "outside_shape")
    )
    return (
        split_lines.select(*lines.columns, fields)
        .withColumn("reason", reason)
        .drop("_n_fields")
    )


def read_shape(spark: SparkSession, matrix_dir: str) -> Shape:
    """Read the row and column counts from a matrix directory's size file."""
    text = Location(spark, f"{matrix_dir}/size").read_text()
    match = re.fullmatch(r"(-?[0-9]+)\t(-?[0-9]+)\s*", text)
    if not match:
        raise ValueError(
            f"{matrix_dir} is no complete matrix folder: its size file holds {text!r}"
        )
    return int(match[1]), int(match[2])


def read_matrix_lines(
    spark: SparkSession, matrix_dirs: Mapping[str, str], need_shapes: bool = True
) -> DataFrame:
    """Read raw lines as ``(matrix, n_rows, n_cols, file, line)`` from directories keyed by matrix name.

    If ``need_shapes`` is false, a directory without a size file gets shape (0, 0), so all its cells are out of bounds.
    """
    lines = empty_table(
        spark, "matrix string, n_rows bigint, n_cols bigint, file string, line string"
    )
    for name, matrix_dir in matrix_dirs.items():
        shape = (
            read_shape(spark, matrix_dir)
            if need_shapes or Location(spark, f"{matrix_dir}/size").exists()
            else (0, 0)
        )
        raw_lines = spark.read.text(f"{matrix_dir}/data", recursiveFileLookup=True)
        lines = lines.union(
            raw_lines.select(
                lit(name), *map(lit, shape), "_metadata.file_path", "value"
            )
        )
    return lines


def scan_matrix_folders(
    spark: SparkSession, matrix_dirs: Mapping[str, str], need_shapes: bool = True
) -> DataFrame:
    """Read and parse matrix directories. ``file`` and ``line`` are populated only for invalid rows."""
    parsed_lines = parse_matrix_lines(
        read_matrix_lines(spark, matrix_dirs, need_shapes)
    )
    return parsed_lines.withColumns(
        {name: when(isnotnull("reason"), col(name)) for name in ("file", "line")}
    )


def filter_valid_cells(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines as ``(matrix, n_rows, n_cols, tag, i, j, v)``."""
    return parsed_lines.filter(isnull("reason")).select(
        "matrix", "n_rows", "n_cols", "tag", "i", "j", "v"
    )


def quarantine_matrix_lines(parsed_lines: DataFrame, path: str) -> None:
    """Write the invalid parsed lines to Parquet as ``(matrix, file, reason, line)``."""
    invalid_lines = parsed_lines.filter(isnotnull("reason"))
    write_quarantine(
        invalid_lines.select("matrix", "file", "reason", "line"), path, "matrix lines"
    )


def read_tagged_cells(spark: SparkSession, *matrix_dirs: str) -> DataFrame:
    """Union the valid cells of several directories as ``(tag, i, j, v)``, keeping duplicate rows."""
    parsed_lines = scan_matrix_folders(
        spark, {matrix_dir: matrix_dir for matrix_dir in matrix_dirs}
    )
    return filter_valid_cells(parsed_lines).select("tag", "i", "j", "v")


def read_matrix(spark: SparkSession, matrix_dir: str) -> Matrix:
    """Read a matrix directory, ignoring tags and keeping the maximum value for duplicate coordinates."""
    return Matrix(
        deduplicate_by_max_value(read_tagged_cells(spark, matrix_dir)),
        *read_shape(spark, matrix_dir),
    )


def _format_cell_line(tag: str, float_format: str | None) -> Column:
    value = (
        format_double("v", float_format) if float_format else col("v").cast("string")
    )
    return concat_ws("\t", lit(tag), "i", "j", value)


def format_cells(
    cells: DataFrame, tag: str = "", float_format: str | None = None
) -> DataFrame:
    """Add a formatted ``line`` column. ``float_format`` is a Java format string; the default keeps full precision."""
    if re.search(r"[\t\r\n]", tag):
        raise ValueError(f"a tag cannot hold tabs or line breaks: {tag!r}")
    if float_format:
        try:
            cells.sparkSession.sql(
                "SELECT format_string(?, v) FROM VALUES 1D AS t(v)", [float_format]
            ).first()
        except PySparkException:
            raise ValueError(
                f"{float_format!r} is no format for one floating-point number"
            ) from None
    return cells.withColumn("line", _format_cell_line(tag, float_format))


def write_shape(spark: SparkSession, matrix_dir: str, shape: Shape) -> None:
    """Write the size file, which also serves as the directory's completion marker."""
    Location(spark, f"{matrix_dir}/size").write_text("{}\t{}".format(*shape))


def require_matrix_folder(spark: SparkSession, matrix_dir: str) -> None:
    """Raise if the directory contains anything other than the output of :func:`write_matrix` and the jobs."""
    require_safe_to_overwrite(spark, matrix_dir, "size|data|quarantine")
    require_safe_to_overwrite(spark, f"{matrix_dir}/data", _DATA_FILE_PATTERN)
    require_safe_to_overwrite(
        spark, f"{matrix_dir}/quarantine", _QUARANTINE_FILE_PATTERN
    )


def write_matrix(
    matrix: Matrix,
    matrix_dir: str,
    tag: str = "",
    float_format: str | None = None,
    num_partitions: int | None = None,
    ordered: bool = True,
    overwrite: bool = False,
) -> None:
    """Write a matrix directory. If ``ordered``, each data file is sorted by row, then column.

    There is no shuffle unless ``num_partitions`` is set, which range-partitions the cells into that many files.
    The size file stays empty while the data is being written, so readers reject the output of an interrupted run.
    ``overwrite`` only replaces an existing matrix directory, and clears its quarantine table.
    """
    spark = matrix.cells.sparkSession
    cells = matrix.cells
    if num_partitions is not None:
        cells = range_partition(cells, ["i", "j"], num_partitions)
    if ordered:
        cells = cells.sortWithinPartitions("i", "j")
    lines = format_cells(cells, tag, float_format).select("line")
    if overwrite:
        require_matrix_folder(spark, matrix_dir)
    else:
        require_output_absent(spark, matrix_dir)
    Location(spark, f"{matrix_dir}/size").write_text("")
    if Location(spark, f"{matrix_dir}/quarantine").exists():
        empty_table(spark, _QUARANTINE_SCHEMA).write.parquet(
            f"{matrix_dir}/quarantine", mode="overwrite"
        )
    lines.write.mode("overwrite").text(f"{matrix_dir}/data")
    write_shape(spark, matrix_dir, matrix.shape)


def _require_matrix_root(spark: SparkSession, root: str) -> None:
    """Raise if ``root`` or its subdirectories contain anything other than the output of :func:`write_matrices`."""
    require_safe_to_overwrite(spark, root, "matrix-.*|lot=[0-9]+|quarantine")
    require_safe_to_overwrite(spark, f"{root}/quarantine", _QUARANTINE_FILE_PATTERN)
    for name in Location(spark, root).names():
        if name.startswith("matrix-"):
            require_matrix_folder(spark, f"{root}/{name}")
        elif name.startswith("lot="):
            require_safe_to_overwrite(spark, f"{root}/{name}", _DATA_FILE_PATTERN)


def write_matrices(
    cells: DataFrame,
    shapes: Mapping[str, Shape],
    root: str,
    tag: str = "",
    float_format: str | None = None,
) -> dict[str, str]:
    """Overwrite ``root`` with one sorted matrix directory per entry in ``shapes``, from ``(matrix, i, j, v)`` rows.

    A single Spark job writes all matrices, partitioned by ``lot``; each partition is then moved to its matrix
    directory. Returns the directories keyed by matrix name.
    """
    spark = cells.sparkSession
    _require_matrix_root(spark, root)
    names = list(shapes)
    indexed_cells = cells.withColumn(
        "lot", array_position(lit(names).cast("array<string>"), col("matrix"))
    )
    lines = format_cells(
        indexed_cells.sortWithinPartitions("lot", "i", "j"), tag, float_format
    )
    writer = lines.select("lot", "line").write
    writer.option("partitionOverwriteMode", "static").mode("overwrite").partitionBy(
        "lot"
    ).text(root)
    matrix_dirs = {name: f"{root}/matrix-{quote(name, safe='')}" for name in names}
    for index, (name, matrix_dir) in enumerate(matrix_dirs.items(), 1):
        partition_dir = Location(spark, f"{root}/lot={index}")
        data_dir = Location(spark, f"{matrix_dir}/data")
        if partition_dir.exists():
            partition_dir.move_to(data_dir)
        else:
            data_dir.make_folder()
        write_shape(spark, matrix_dir, shapes[name])
    return matrix_dirs
