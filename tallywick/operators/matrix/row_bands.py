"""A row-partitioned sparse matrix for iterative algorithms that alternate multiplying by ``A.T`` and ``A``.

Rows are hash-partitioned into cached *bands*, each sized for about one task. A column that occurs in only one band is
processed locally. Every shared column has an *owner* task (``home``), which receives one partial sum from each of the
column's bands and sends back one result. Messages batch many columns, use precomputed routing indexes and omit zeros.
"""

import io
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tallywick.functions.arrays import from_numpy_rows, to_numpy_rows
from tallywick.operators.joins import estimate_task_count
from tallywick.sources.scratch import Snapshot, snapshot

# Maximum number of cells or column indexes stored in one DataFrame row.
CHUNK = 100_000
# A matrix row with more than this fraction of a band's cells is split across several bands to limit skew.
_LONG_ROW_SHARE = 0.25

_PARCELS = "band int, kind string, source int, data binary"


def _pack_messages(
    kind: str, messages: Iterable[tuple[int, int, Sequence[np.ndarray]]]
) -> pa.Table:
    """Serialize ``(destination, source, arrays)`` tuples into a table of messages."""
    records = []
    for band, source, arrays in messages:
        np.savez(buffer := io.BytesIO(), *arrays)
        records.append(
            {"band": band, "kind": kind, "source": source, "data": buffer.getvalue()}
        )
    schema = pa.schema(
        {
            "band": pa.int32(),
            "kind": pa.string(),
            "source": pa.int32(),
            "data": pa.binary(),
        }
    )
    return pa.Table.from_pylist(records, schema)


def _unpack_messages(kind: str, messages: pa.Table) -> dict[int, list[np.ndarray]]:
    """Deserialize the messages of one ``kind`` into a mapping from source to arrays, sorted by source."""
    entries = zip(
        messages["kind"].to_pylist(),
        messages["source"].to_pylist(),
        messages["data"],
        strict=True,
    )
    payloads = {
        source: data for message_kind, source, data in entries if message_kind == kind
    }
    return {
        source: list(np.load(io.BytesIO(payloads[source].as_py())).values())
        for source in sorted(payloads)
    }


def _compress_zeros(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.packbits(rows != 0), rows[rows != 0]


def _decompress_zeros(
    pattern: np.ndarray, values: np.ndarray, n_rows: int, width: int
) -> np.ndarray:
    rows = np.zeros(n_rows * width)
    rows[np.unpackbits(pattern, count=len(rows)).view(bool)] = values
    return rows.reshape(n_rows, width)


def _build_band_layout(
    key: tuple[pa.Scalar], cells: pa.Table, rows: pa.Table
) -> pa.Table:
    """Assign local indexes to a band's sorted rows and columns. Return its messages and global column ``indexes``."""
    band = key[0].as_py()
    rows = rows.sort_by("i")
    indexes = pc.unique(cells["j"]).sort()
    i = pc.index_in(cells["i"], rows["i"]).to_numpy()
    j = pc.index_in(cells["j"], indexes).to_numpy()
    v = cells["v"].to_numpy()
    order = np.argsort(j.astype(np.int64) * len(rows) + i)
    chunks = enumerate(np.split(order, range(CHUNK, len(order), CHUNK)))
    offsets = range(0, len(indexes), CHUNK)
    index_chunks = pa.ListArray.from_arrays([*offsets, len(indexes)], indexes)
    tables = [
        _pack_messages(
            "sides", [(band, 0, (rows["scale"].to_numpy(), np.array(len(indexes))))]
        ),
        _pack_messages(
            "cells",
            (
                (band, chunk_id, (i[chunk], j[chunk], v[chunk]))
                for chunk_id, chunk in chunks
            ),
        ),
        _pack_messages(
            "indexes", ((band, offset, ()) for offset in offsets)
        ).append_column("indexes", index_chunks),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _build_routing_table(key: tuple[pa.Scalar], holders: pa.Table) -> pa.Table:
    """Build a routing message for each band that holds shared columns of one owner.

    For each column, it gives the position in the band, the slot at the owner, and whether this is its first band.
    """
    holders = holders.sort_by([("band", "ascending"), ("place", "ascending")])
    columns = pc.index_in(holders["j"], pc.unique(holders["j"])).to_numpy()
    is_shared = np.bincount(columns)[columns] > 1
    bands = holders["band"].to_numpy()[is_shared]
    positions = holders["place"].to_numpy()[is_shared]
    _, first_indexes, slots = np.unique(
        columns[is_shared], return_index=True, return_inverse=True
    )
    route = (
        positions,
        slots.astype(np.int32),
        first_indexes[slots] == np.arange(len(slots)),
    )
    band_ranges = zip(
        *np.unique(bands, return_index=True, return_counts=True), strict=True
    )
    return _pack_messages(
        "route",
        (
            (band, key[0].as_py(), [array[start : start + n] for array in route])
            for band, start, n in band_ranges
        ),
    )


def _product(
    chunks: Iterable[Sequence[np.ndarray]], block: np.ndarray, n_output_rows: int
) -> np.ndarray:
    """Multiply a sparse matrix, given as locally indexed COO chunks ``(i, j, v)``, by a dense block."""
    sums = np.zeros((block.shape[1], n_output_rows))
    vectors = np.ascontiguousarray(block.T)
    for i, j, v in chunks:
        i, j = i.astype(np.intp), j.astype(np.intp)
        for total, vector in zip(sums, vectors, strict=True):
            np.add.at(total, i, v * vector[j])
    return sums.T


def _read_inbox_rows(inbox: pa.Table) -> tuple[pa.Table, np.ndarray]:
    rows = inbox.filter(pc.field("x").is_valid()).sort_by("i")
    return rows.select(["i", "pieces"]), to_numpy_rows(rows["x"].combine_chunks())


def _send_partial_sums(
    key: tuple[pa.Scalar], band: pa.Table, inbox: pa.Table
) -> pa.Table:
    (scales, n_columns), (_, block) = _unpack_messages("sides", band)[
        0
    ], _read_inbox_rows(inbox)
    transposed = ((j, i, v) for i, j, v in _unpack_messages("cells", band).values())
    sums = _product(transposed, block * scales[:, None], n_columns)
    source = key[0].as_py()
    routes = _unpack_messages("route", band).items()
    return _pack_messages(
        "sums",
        (
            (owner, source, (slots, *_compress_zeros(sums[positions])))
            for owner, (positions, slots, _) in routes
        ),
    )


def _fit_shared_columns(fit: Callable, width: int, messages: pa.Table) -> pa.Table:
    partial_sums = _unpack_messages("sums", messages)
    sums = np.zeros(
        (1 + max(slots.max() for slots, *_ in partial_sums.values()), width)
    )
    for slots, pattern, values in partial_sums.values():
        sums[slots] += _decompress_zeros(pattern, values, len(slots), width)
    fitted = fit(sums)
    owner = messages["band"][0].as_py()
    return _pack_messages(
        "fitted",
        (
            (band, owner, _compress_zeros(fitted[slots]))
            for band, (slots, *_) in partial_sums.items()
        ),
    )


def _fit_band_columns(
    fit: Callable, band: pa.Table, inbox: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted values of all of a band's columns, and a mask of those that occur in no earlier band."""
    (scales, n_columns), (_, block) = _unpack_messages("sides", band)[
        0
    ], _read_inbox_rows(inbox)
    fitted = np.zeros((n_columns, block.shape[1]))
    is_local, is_first = np.ones((2, n_columns), bool)
    replies = _unpack_messages("fitted", inbox.filter(pc.field("data").is_valid()))
    for owner, (positions, _, first_flags) in _unpack_messages("route", band).items():
        fitted[positions] = _decompress_zeros(
            *replies[owner], len(positions), block.shape[1]
        )
        is_local[positions], is_first[positions] = False, first_flags
    local_chunks = (
        [array[is_local[j]] for array in (j, i, v)]
        for i, j, v in _unpack_messages("cells", band).values()
    )
    fitted[is_local] = fit(
        _product(local_chunks, block * scales[:, None], n_columns)[is_local]
    )
    return fitted, is_first


def _multiply_band(
    fit: Callable, _: tuple[pa.Scalar], band: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Multiply a band by its fitted column values, and append its contribution to their Gram matrix as ``dots``."""
    (scales, _), (fitted, is_first) = _unpack_messages("sides", band)[
        0
    ], _fit_band_columns(fit, band, inbox)
    sums = (
        _product(_unpack_messages("cells", band).values(), fitted, len(scales))
        * scales[:, None]
    )
    partial_gram = pa.table(
        {
            "dots": from_numpy_rows(
                (fitted[is_first].T @ fitted[is_first]).reshape(1, -1)
            )
        }
    )
    rows = _read_inbox_rows(inbox)[0].append_column("x", from_numpy_rows(sums))
    return pa.concat_tables([rows, partial_gram], promote_options="default")


def _emit_column_results(
    fit: Callable, _: tuple[pa.Scalar], band: pa.Table, inbox: pa.Table
) -> pa.Table:
    fitted, is_first = _fit_band_columns(fit, band, inbox)
    indexes = pc.list_flatten(
        band.filter(pc.field("kind") == "indexes").sort_by("source")["indexes"]
    )
    return pa.table(
        {"i": indexes.filter(is_first), "x": from_numpy_rows(fitted[is_first])}
    )


class RowBands:
    """A cached sparse matrix A that computes ``A @ fit(A.T @ block)`` for a block ``(i, x)`` covering all rows of A.

    ``fit`` maps per-column sums to results of the same ``width``. It receives a batch of them as a two-dimensional
    array and must process each independently. With ``unit_rows``, every row of A is treated as scaled to unit norm.
    ``squares`` is the sum of the squared cells, and ``indexes`` holds the row indexes in column ``i``.

    Use it as a context manager and materialize results before exiting. ``cells`` is scanned twice, on construction.
    """

    def __init__(self, cells: DataFrame, unit_rows: bool = False):
        self._types = dict(cells.dtypes)
        cells = cells.selectExpr("i", "j", "double(v) AS v")
        row_stats = cells.groupBy("i").agg(
            count("*").alias("n_cells"), expr("sum(v * v) AS squares")
        )
        self._sizes = snapshot(
            row_stats.withColumn(
                "scale",
                expr("nvl(try_divide(1, sqrt(squares)), 0)" if unit_rows else "1D"),
            ),
            n_cells=expr("nvl(sum(n_cells), 0)"),
            longest=expr("nvl(max(n_cells), 0)"),
            squares=expr("nvl(sum(squares * scale * scale), 0)"),
        )
        self.indexes, self.squares = (
            self._sizes.rows.select("i"),
            self._sizes.measures["squares"],
        )
        self._n_bands = estimate_task_count(
            cells.sparkSession, self._sizes.measures["n_cells"]
        )
        self._piece_cells = (
            _LONG_ROW_SHARE * self._sizes.measures["n_cells"] / self._n_bands
        )
        self._has_long_rows = self._sizes.measures["longest"] > self._piece_cells

        banded_cells = self._with_pieces(cells).select(
            self._band(pmod(xxhash64("j"), "pieces")), "i", "j", "v"
        )
        scales = self._copy_to_bands(self._sizes.rows.select("i", "scale"))
        grouped = (
            self._spread(banded_cells)
            .groupBy("band")
            .cogroup(self._spread(scales).groupBy("band"))
        )
        self._layout = snapshot(
            grouped.applyInArrow(
                _build_band_layout, f"{_PARCELS}, indexes array<{self._types['j']}>"
            )
        )

        columns = self._layout.rows.select(
            "band", "source", posexplode("indexes").alias("at", "j")
        )
        owner = pmod(F.hash("j"), lit(self._n_bands)).alias("home")
        column_locations = self._spread(
            columns.select(owner, "j", "band", expr("source + at AS place")), "home"
        )
        self._routes = snapshot(
            column_locations.groupBy("home").applyInArrow(
                _build_routing_table, _PARCELS
            )
        )
        self._bands = self._spread(
            self._layout.rows.unionByName(self._routes.rows, allowMissingColumns=True)
        ).persist()

    def __enter__(self) -> "RowBands":
        return self

    def __exit__(self, *_: object) -> None:
        self._bands.unpersist()
        for materialized in (self._sizes, self._layout, self._routes):
            materialized.discard()

    def to_columns(
        self, block: DataFrame, width: int, fit: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Return ``fit(A.T @ block)`` as a block with one row per column of A."""
        schema = f"i {self._types['j']}, x array<double>"
        return self._with_columns(
            self._bands, block, width, fit, _emit_column_results, schema
        )

    def there_and_back(
        self, block: DataFrame, width: int, fit: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[Snapshot, np.ndarray]:
        """Return ``A @ Y`` and the Gram matrix ``Y.T @ Y`` for ``Y = fit(A.T @ block)``, without materializing Y."""
        schema = (
            f"i {self._types['i']}, pieces int, x array<double>, dots array<double>"
        )
        band_results = self._with_columns(
            self._bands.drop("indexes"), block, width, fit, _multiply_band, schema
        )
        gram_sql = ", ".join(
            f"nvl(sum(dots[{position}]), 0)" for position in range(width**2)
        )
        materialized = snapshot(band_results, dots=expr(f"array({gram_sql})"))
        product = materialized.rows.filter("pieces = 1").select("i", "x")
        if self._has_long_rows:
            sums_sql = ", ".join(f"sum(x[{position}])" for position in range(width))
            product = product.union(
                materialized.rows.filter("pieces > 1")
                .groupBy("i")
                .agg(expr(f"array({sums_sql})"))
            )
        gram = np.reshape(materialized.measures["dots"], (width, width))
        return Snapshot(product, self._sizes.n_rows, {}, materialized.folder), gram

    def _with_columns(
        self,
        bands: DataFrame,
        block: DataFrame,
        width: int,
        fit: Callable,
        finalize: Callable,
        schema: str,
    ) -> DataFrame:
        """Fit the shared columns in their owner tasks, then apply ``finalize`` to each band."""

        def fit_at_owner(messages: pa.Table) -> pa.Table:
            return _fit_shared_columns(fit, width, messages)

        rows = self._copy_to_bands(block)
        partial_sums = self._visit(
            self._bands.drop("indexes"), rows, _send_partial_sums, _PARCELS
        )
        replies = (
            self._spread(partial_sums)
            .groupBy("band")
            .applyInArrow(fit_at_owner, _PARCELS)
        )
        return self._visit(
            bands,
            rows.unionByName(replies, allowMissingColumns=True),
            partial(finalize, fit),
            schema,
        )

    def _visit(
        self, bands: DataFrame, inbox: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        return (
            bands.groupBy("band")
            .cogroup(self._spread(inbox).groupBy("band"))
            .applyInArrow(func, schema)
        )

    def _spread(self, rows: DataFrame, partition_col: str = "band") -> DataFrame:
        return rows.repartitionById(self._n_bands, partition_col)

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add ``pieces``, the number of bands each row spans. Long rows are few per band, so they can be broadcast."""
        if not self._has_long_rows:
            return rows.withColumn("pieces", lit(1))
        n_splits = least(
            ceil(col("n_cells") / self._piece_cells), lit(self._n_bands)
        ).cast("int")
        long_rows = self._sizes.rows.select("i", n_splits.alias("pieces")).filter(
            "pieces > 1"
        )
        return rows.join(broadcast(long_rows), "i", "left").fillna({"pieces": 1})

    def _band(self, salt: Column) -> Column:
        return (
            pmod(F.hash("i").cast("bigint") + salt, lit(self._n_bands))
            .cast("int")
            .alias("band")
        )

    def _copy_to_bands(self, rows: DataFrame) -> DataFrame:
        replicated = self._with_pieces(rows).withColumn(
            "piece", expr("explode(sequence(0, pieces - 1))")
        )
        return replicated.select(self._band(col("piece")), *rows.columns, "pieces")
