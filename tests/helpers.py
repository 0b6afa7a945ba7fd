"""Helpers for building small test inputs and collecting results."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywick.sources.tables import SCHEMAS

CELL_SCHEMA = "i bigint, j bigint, v double"


def frame(spark, schema, rows):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df):
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def at(time, day="2019-10-21"):
    return datetime.fromisoformat(f"{day} {time}")


def trade(deal_id, ts, price, symbol="AAA", reported_at=None, volume=1):
    return deal_id, symbol, "F", "B", ts, reported_at or ts, price, volume


def make_trades_df(spark, trades):
    return frame(spark, SCHEMAS["trades"], trades)


def make_cells_df(spark, dense):
    dense = np.asarray(dense, dtype=float)
    return frame(
        spark,
        CELL_SCHEMA,
        [(i, j, dense[i, j]) for i, j in np.argwhere(dense).tolist()],
    )


def to_dense(cells_df, shape=None):
    i, j, v = (
        column.to_numpy() for column in cells_df.select("i", "j", "v").toArrow().columns
    )
    assert len(set(zip(i, j, strict=True))) == len(v)
    dense = np.zeros(shape or (i.max() + 1, j.max() + 1))
    dense[i, j] = v
    return dense


def make_sparse_int_matrix(shape, density, seed=0):
    """Return a random matrix of small integer values, so floating-point sums are exact in any order."""
    rng = np.random.default_rng(seed)
    return rng.integers(-3, 4, shape) * (rng.random(shape) < density) * 1.0


def write_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_part_files(output_dir):
    """Return the lines of each text part file under a directory (recursively), ordered by file name, then path."""
    files = sorted(
        Path(output_dir).rglob("part-*.txt"), key=lambda file: (file.name, file)
    )
    return [file.read_text(encoding="utf-8").split("\n")[:-1] for file in files]


def read_output_lines(output_dir):
    return [line for lines in read_part_files(output_dir) for line in lines]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out
