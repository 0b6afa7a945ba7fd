"""Small input tables that cover edge cases. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallywick.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SYMBOLS = [
    "QORVH0",
    "QORVH0",
    "QORVH0",
    "qorvh0",
    "007",
    "A/B KM0",
    "Ω=%20",
    "￮",
    "😀",
    "L" * 300,
    "_x ",
]
_WORDS = [
    "the",
    "the",
    "The",
    "naïve",
    "naïve",
    "привет",
    "😀",
    "￮",
    '"q"',
    "a\\b",
    "x\fy",
    "n\xa0b",
    "3.14",
]
_VALUES = [1.0, -1.0, 0.5, -0.5, 2.0, 0.125, 1.0, -1.0, 0.0, -0.0, None, nan, inf]


def _make_trades(rng):
    days = [
        datetime(2019, 10, 21),
        datetime(2019, 11, 3),
        datetime(2019, 11, 5),
        datetime(2019, 11, 6),
    ]
    rows = []
    for deal_id in rng.sample(range(-3000, 3000), 1500):
        ts = rng.choice(days) + timedelta(
            minutes=rng.randrange(570, 1110, 2), seconds=rng.choice([0, 0, 59.999])
        )
        price = rng.choice(
            [100 + rng.randrange(20) / 20] * 24 + [0.0, -2.35, 1000.0, None, nan, -inf]
        )
        reported_at = ts + timedelta(
            minutes=rng.choice([0, 0, 1, 10, 11, 15, 3000, -5])
        )
        side = rng.choice(["B", "S", "b", None])
        volume = rng.choice([1, 7, 30, 250, 0, -4, None])
        rows.append(
            (
                deal_id,
                rng.choice([*_SYMBOLS, None]),
                "F",
                side,
                ts,
                reported_at,
                price,
                volume,
            )
        )
    noon = datetime(2019, 10, 21, 12)
    flat_price_timestamps = [
        day + timedelta(hours=hour) for day in days for hour in range(10, 18)
    ]
    rows += [
        (4000 + index, "FLAT", "F", "B", ts, ts, 7.3, 1)
        for index, ts in enumerate(flat_price_timestamps)
    ]
    rows += [
        (2**63 - 1, "", "F", "B", noon, noon, 2.0, 1),
        (-(2**63), "", "F", "B", noon, noon, 3.0, 1),
        (
            5001,
            "OLD",
            "F",
            "B",
            datetime(1969, 12, 31, 17, 59, 59, 999000),
            noon,
            1.0,
            1,
        ),
        (5002, "GAP", "F", "B", datetime(2019, 3, 10, 2, 30), noon, 1.0, 1),
        (5003, "TIMELESS", None, None, None, noon, 1.0, 1),
    ]
    return rows + rng.choices(rows, k=100) + [rows[-4]] * 700


def _make_corrections(rng, trades):
    kinds = ["amend", "cancel", "cancel", "other", "CANCEL"]
    prices = [99.0, 101.5, None, nan]
    deal_ids = [row[0] for row in trades[:150]] + [5001, 5003, 99999]
    issue_times = [datetime(2019, 11, 7), datetime(2019, 11, 8)]
    return [
        (
            n,
            rng.choice(deal_ids),
            rng.choice(kinds),
            rng.choice(prices),
            rng.choice(issue_times),
        )
        for n in range(300)
    ]


def _make_trade_lines(rng):
    timestamps = [
        "20191231100000000",
        "20191231175959999",
        "20191231180000000",
        "20200101100000000",
    ]
    timestamps += [
        "20191230103000500junk",
        "20190310023000000",
        "18991231120000000",
        "20160229101500000",
    ]
    invalid_timestamps = [
        "20190229100000000",
        "20191231100060000",
        "20191231240000000",
        "2019123110000000",
        "",
    ]
    prices = ["102.35", "100.25", "-0.25", "7", ".5", "5.", "+1.45", "1e2", "0"]
    invalid_prices = ["NaN", "Infinity", "1e999", " 1.0", "1.0d", "0x10", "", "1.2.3"]

    def make_line():
        deal_id = rng.choice(
            ["1", "2", "-3", "+4", "005"] * 5 + ["9223372036854775808", "1.0", " 1", ""]
        )
        ts = rng.choice(timestamps * 4 + invalid_timestamps)
        price = rng.choice(prices * 4 + invalid_prices)
        full_line = f"{rng.choice([*_SYMBOLS, ''])},,{ts},{deal_id},{price}"
        return rng.choice(
            [full_line] * 8 + [f'{full_line},"x,,', "", " ", "A,F,20191231100000000,1"]
        )

    headers = [
        "SYMBOL,SYSTEM,DATE,ID,PRICE",
        "",
        "FIRST,F,20191231100000000,1,1.0",
        "#",
        "#",
    ]
    files = [[header, *(make_line() for _ in range(80))] for header in headers] + [
        ["ONLY,A,HEADER"]
    ]
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, -1)
        for line_no, line in enumerate(lines, 1)
    ]


def _make_candle_settings():
    return [
        (1, None, None, None, None, None, None),
        (2, 90_000, "^QORV", "20191021", "20191105", "0945", "2400"),
        (3, 2**62, "", None, None, "0000", None),
        (4, 1, "0$", None, None, "1001", "1003"),
        (5, None, None, None, None, "1800", "1000"),
        (6, 0, None, None, None, None, None),
        (7, None, "(", None, None, None, None),
        (8, None, None, "20190230", None, None, None),
        (9, None, None, None, None, None, "2401"),
        (2**40, None, None, None, None, "2400", "2400"),
    ]


def _make_text_files(rng):
    folders = ["a", "A", "", None]
    subjects = ["law", "music", None]
    return [
        (
            file_id,
            "name.txt",
            rng.choice(folders),
            datetime(2019, 11, rng.randint(1, 5), 23, 59),
            rng.choice(subjects),
        )
        for file_id in range(-3, 14)
    ]


def _make_text_lines(rng):
    def make_line():
        separators = [" ", " ", "\t", ", ", ")(", "\r", "\n", "*"]
        return "".join(
            rng.choice(_WORDS) + rng.choice(separators) for _ in range(rng.randrange(9))
        )

    rows = [
        (file_id, n, rng.choice([make_line()] * 9 + [None]))
        for file_id in range(16)
        for n in range(1, 7)
    ]
    return (
        rows
        + [(3, n, make_line() + f"rare{n} " + "w" * n) for n in range(7, 80)]
        + [(-1, 1, "...")]
    )


def _make_matrix_shapes():
    square_shapes = [(name, 12, 12) for name in ("a", "b", "links", "mesh")]
    other_shapes = [
        ("tall", 2**40, 2**40),
        ("p", 0, 5),
        ("blank", 7, 5),
        ("../odd name/*", 3, 2),
    ]
    return [*square_shapes, *other_shapes, ("file_a", 5, 3), ("file_b", 3, 7)]


def _make_matrix_cells(rng):
    def sample_cells(name, row_indices, col_indices, density, values=_VALUES):
        return [
            (name, i, j, rng.choice(values))
            for i in row_indices
            for j in col_indices
            if rng.random() < density
        ]

    indices = [-70, -1, *range(13), 70_000, 2**40]
    rows = sample_cells("a", indices, indices, 0.4) + sample_cells(
        "b", indices, indices, 0.4
    )
    rows += sample_cells("p", indices, indices, 0.9) + sample_cells(
        "q", indices, indices, 0.9
    )
    rows += sample_cells("vec", indices, [0, 1], 0.7) + sample_cells(
        "../odd name/*", range(3), range(3), 1, [-0.0004, 2.0005]
    )
    for i in range(14):
        rows += sample_cells("mesh", [i], [i], 1, [4.0, -3.0, 0.5]) + sample_cells(
            "mesh", [i], [i - 1, i + 1], 1
        )
    rows += sample_cells("links", indices, indices, 0.35) + [
        ("links", n, n + 1, 0.5) for n in range(100, 112)
    ]
    rows += [("links", 200, 200, 1.0), ("links", 300, 301, -1.0)]
    rows += sample_cells("tall", range(-5, 40), [-2, 0, 7], 0.9) + sample_cells(
        "target", range(50), [0, 1], 0.8
    )
    rows += [
        ("tall", i, j, 1e6 + (i % 3) * (j == 9)) for i in range(-5, 40) for j in (8, 9)
    ]
    rows += sample_cells("scores", indices, indices, 0.5)
    return rows + rng.choices(rows, k=100)


def _make_cell_deltas(rng):
    indices = [-1, *range(6), 70_000, 140_000]
    sent_at = datetime(2019, 11, 4)
    rows = [
        (
            delta_id,
            rng.choice("aabbp"),
            *rng.choices(indices, k=2),
            rng.choice(_VALUES),
            sent_at,
        )
        for delta_id in range(120)
    ]
    return rows + rng.choices(rows, k=60)


def _make_matrix_lines(rng):
    def make_line(tags):
        i, j = rng.choices(
            ["0", "1", "2", "+2", "03", "4", "6"] * 3 + ["-1", "1.0", "", "9" * 20], k=2
        )
        value = rng.choice(
            ["1.000", "-1", "2.5", "1.25E7", "0", "-0.0"] * 3
            + ["NaN", "1,5", "", "1e400"]
        )
        full_line = f"{rng.choice(tags)}\t{i}\t{j}\t{value}"
        return rng.choice([full_line] * 9 + [f"{full_line}\textra\t", "", "A 1 1 1.0"])

    files = [
        ("file_a", "AAAB"),
        ("file_a", "A"),
        ("file_b", ["B", "a", "", "A"]),
        ("shapeless", "A"),
    ]
    return [
        (file_id, n, name, make_line(tags))
        for file_id, (name, tags) in enumerate(files)
        for n in range(1, 60)
    ]


def _make_matrix_specs():
    return [
        (1, None, None, None, None, None, None),
        (2, 10, 10, -1.0, 1.0, 0.9, 1),
        (3, 2, 5, 3.0, 3.0, 0.25, 2**40),
        (4, 2**31, 2**31, -1e308, 1e308, 1 - 2.0**-52, 3),
        (5, 7, 3, -1.0, 0.0, 1.0, 2),
        (6, 0, 3, None, None, None, None),
        (7, 3, 3, 0.0, 0.0, None, None),
        (8, 3, 3, 2.0, None, None, None),
        (9, 3, 3, None, None, nan, None),
        (10, 3, 3, None, None, 1.5, 0),
    ]


def _write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, ddl in SCHEMAS.items():
        fields = {
            field: _ARROW_TYPES[type_name]
            for field, type_name in map(str.split, ddl.split(","))
        }
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    trades = _make_trades(rng)
    tables = {
        "trades": trades,
        "trade_corrections": _make_corrections(rng, trades),
        "trade_lines": _make_trade_lines(rng),
        "candle_settings": _make_candle_settings(),
        "text_files": _make_text_files(rng),
        "text_lines": _make_text_lines(rng),
        "matrix_shapes": _make_matrix_shapes(),
        "matrix_cells": _make_matrix_cells(rng),
        "cell_deltas": _make_cell_deltas(rng),
        "matrix_lines": _make_matrix_lines(rng),
        "matrix_specs": _make_matrix_specs(),
    }
    return _write(data_dir, tables)


def write_cancelling_tables(data_dir: Path) -> str:
    """Write matrices and deltas whose exact sums are often zero, but leave rounding error under naive summation."""
    rng = random.Random(2)
    tenths = [0.1, 0.2, -0.1, -0.2]
    sent_at = datetime(2019, 11, 4)

    def make_cells(name, values):
        return [
            (name, i, (i + n) % 24, v)
            for i in range(24)
            for n, v in enumerate(rng.sample(values, len(values)))
        ]

    ones = [
        (name, i, j, 1.0)
        for name, j in [("vec", 0), ("b", 30), ("mesh", 30), ("a", 30)]
        for i in range(24)
    ]
    cells = [
        *make_cells("a", tenths),
        *make_cells("b", tenths),
        *make_cells("mesh", tenths),
        *ones,
        ("a", 0, 20, 1e-30),
    ]
    updates = [
        (name, i, 0, dv)
        for name in "ab"
        for i in range(40)
        for dv in rng.sample(tenths, 3 + (i % 5 > 0))
    ]
    deltas = [(delta_id, *update, sent_at) for delta_id, update in enumerate(updates)]
    return _write(data_dir, {"matrix_cells": cells, "cell_deltas": deltas})


def write_empty_tables(data_dir: Path) -> str:
    """Write all tables with no rows, except for ``matrix_shapes``."""
    return _write(data_dir, {"matrix_shapes": _make_matrix_shapes()})
