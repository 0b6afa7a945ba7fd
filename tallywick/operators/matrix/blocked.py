"""Dense matrix multiplication using tiles (blocks).

A join produces one row per scalar multiplication. When those rows far outnumber the cells, it is much cheaper to
shuffle packed tiles and multiply them with BLAS.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallywick.operators.joins import Salting, lookup, estimate_task_count
from tallywick.operators.matrix.cancellation import sum_with_cancellation_check
from tallywick.operators.matrix.cells import Matrix
from tallywick.operators.matrix.exact_sums import TermSpan, sum_exactly, sum_native
from tallywick.operators.matrix.product import measure_terms, partial_products
from tallywick.sources.scratch import Snapshot, snapshot

MIN_TILE_SIDE = 64
MAX_TILE_SIDE = 1024

# Number of tile products a task accumulates before emitting cells. Together with the tile size, this bounds its memory.
TILES_PER_SUM = 8

# Above this replication factor, repartition first so that more tasks replicate the tiles than would read them.
_COPIES_PER_READ = 16
# Approximate maximum number of partners for which a single task replicates a tile.
PARTNERS_PER_LOT = 256
# Up to this many multiplications per cell, a join is cheap enough to skip the check for dense regions.
_SPARSE_TERMS_PER_CELL = 16

# ``edge_start`` is a tile's offset along the outer dimension (left rows or right columns); ``layer`` is its block
# index along the inner dimension.
_TILE_KEY = ["is_left", "edge_start", "layer"]


def _pack_tiles(cells: DataFrame, side: int) -> DataFrame:
    """Return one row per non-empty tile, with arrays of its cells' offsets and values."""
    keyed_cells = cells.selectExpr(
        "is_left",
        f"edge - pmod(edge, {side}) AS edge_start",
        f"(k - pmod(k, {side})) div {side} AS layer",
        f"struct(int(pmod(edge, {side}) * {side} + pmod(k, {side})) AS place, v) AS cell",
    )
    tiles = (
        keyed_cells.repartition(*_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .agg(collect_list("cell").alias("cells"))
    )
    return tiles.select(*_TILE_KEY, "cells.place", "cells.v")


def _unpack_tile(tiles: pa.Table, row: int, side: int) -> np.ndarray:
    """Convert a tile to a dense array indexed by (outer, inner), trimming trailing empty rows and columns."""
    outer_idx, inner_idx = np.divmod(tiles["place"][row].values.to_numpy(), side)
    dense = np.zeros((outer_idx.max() + 1, inner_idx.max() + 1))
    dense[outer_idx, inner_idx] = tiles["v"][row].values.to_numpy()
    return dense


def _multiply_tiles(tiles: pa.Table, side: int, rounds: bool) -> pa.Table:
    """Compute the partial sums of one output tile from a few layers, each with one left and one right tile.

    If ``rounds`` is set, emit every cell that has a term, along with the sum of its terms' absolute values.
    """
    transforms = {"v": np.asarray, "magnitude": np.abs} if rounds else {"v": np.asarray}
    totals = np.zeros((len(transforms), side, side))
    pairs = np.lexsort(
        (tiles["is_left"].to_numpy(), tiles["layer"].to_numpy())
    ).reshape(-1, 2)
    for pair in pairs:
        right, left = (_unpack_tile(tiles, row, side) for row in pair)
        inner_dim = min(left.shape[1], right.shape[1])
        for total, transform in zip(totals, transforms.values(), strict=True):
            total[: len(left), : len(right)] += (
                transform(left[:, :inner_dim]) @ transform(right[:, :inner_dim]).T
            )
    i, j = np.nonzero(totals[-1])
    first_i = tiles["first_i"][0].as_py()
    first_j = tiles["first_j"][0].as_py()
    return pa.table(
        [i + first_i, j + first_j, *(total[i, j] for total in totals)],
        ["i", "j", *transforms],
    )


def _replicate_tiles(tiles: Snapshot) -> tuple[DataFrame, int]:
    """Replicate each tile once per ``partner`` and return the replicas with the number of tasks they need.

    A partner is a tile of the other operand in the same layer. If that operand is very tall, a single tile can have
    millions of partners. To avoid skew, partners are hashed into buckets (``lot``), the tile is sent once to each
    bucket, and each bucket creates its own replicas.
    """
    layer_key = ["is_left", "layer"]
    partners = tiles.rows.selectExpr(
        "NOT is_left AS is_left", "layer", "edge_start AS partner"
    )
    tile_counts = tiles.rows.groupBy("layer").agg(
        expr("count_if(is_left) AS n_left"), expr("count_if(NOT is_left) AS n_right")
    )
    layers = snapshot(
        tile_counts.filter("n_left > 0 AND n_right > 0"),
        n_copies=expr("nvl(sum(2D * n_left * n_right), 0)"),
        most_partners=expr("nvl(max(greatest(n_left, n_right)), 0)"),
    )
    n_tasks = estimate_task_count(
        partners.sparkSession,
        layers.measures["n_copies"] * tiles.measures["mean_cells"],
    )

    n_buckets = ceil(expr("if(is_left, n_right, n_left)") / PARTNERS_PER_LOT)
    bucketed = lookup(partners, layers, ["layer"]).withColumn(
        "lot", pmod(xxhash64("partner"), n_buckets)
    )
    buckets = bucketed.groupBy(*layer_key, "lot").agg(
        collect_list("partner").alias("partners")
    )
    replicas = lookup(tiles.rows, layers, ["layer"]).withColumn(
        "lot", explode(sequence(lit(0), n_buckets - 1))
    )
    if layers.measures["most_partners"] > _COPIES_PER_READ:
        replicas = replicas.repartition(n_tasks, *_TILE_KEY, "lot")
    return (
        lookup(replicas, buckets, [*layer_key, "lot"]).withColumn(
            "partner", explode("partners")
        ),
        n_tasks,
    )


def choose_tile_side(n_cells: int) -> int:
    """Choose a tile size that grows with the operands, since larger tiles need less replication."""
    return min(max(math.isqrt(n_cells) // 6, MIN_TILE_SIDE), MAX_TILE_SIDE)


def _compute_partial_sums(
    left: DataFrame, right: DataFrame, side: int, rounds: bool
) -> DataFrame:
    """Apply :func:`_multiply_tiles` to all matching pairs of left and right tiles."""
    operands = left.selectExpr("true AS is_left", "i AS edge", "j AS k", "v").union(
        right.selectExpr("false", "j", "i", "v")
    )
    tiles = snapshot(
        _pack_tiles(operands, side), mean_cells=expr("nvl(avg(size(v)), 0)")
    )
    replicas, n_tasks = _replicate_tiles(tiles)
    keyed_tiles = replicas.selectExpr(
        "if(is_left, edge_start, partner) AS first_i",
        "if(is_left, partner, edge_start) AS first_j",
        f"(layer - pmod(layer, {TILES_PER_SUM})) AS first_layer",
        "layer",
        "is_left",
        "place",
        "v",
    )
    group_key = ["first_i", "first_j", "first_layer"]
    groups = keyed_tiles.repartition(n_tasks, *group_key).groupBy(*group_key)
    schema = "i bigint, j bigint, v double" + (", magnitude double" if rounds else "")
    return groups.applyInArrow(
        lambda group: _multiply_tiles(group, side, rounds), schema
    )


def multiply_rounded(left: DataFrame, right: DataFrame, tile_side: int) -> DataFrame:
    """Compute the tiled product with BLAS rounding, for iterative methods that tolerate round-off in place of 0."""
    return sum_native(_compute_partial_sums(left, right, tile_side, rounds=False))


def multiply_blocked(
    left: DataFrame,
    right: DataFrame,
    tile_side: int | None = None,
    spans: list[TermSpan] | None = None,
) -> DataFrame:
    """Multiply two matrices with dense regions. Tiling never affects the sparsity pattern of the result.

    A tile is replicated only for non-empty tiles of the other operand, so empty regions cost nothing. Both operands
    are read more than once. Pass ``spans`` if the operands' spans have already been computed.
    """
    if tile_side is not None and not 1 <= tile_side <= MAX_TILE_SIDE:
        raise ValueError(
            f"a tile's side must be from 1 to {MAX_TILE_SIDE}, not {tile_side}"
        )
    spans = spans or TermSpan.of(left, right)
    side = tile_side or choose_tile_side(sum(span.count for span in spans))
    if not TermSpan.times(*spans).rounds:
        return multiply_rounded(left, right, side)
    return sum_with_cancellation_check(
        _compute_partial_sums(left, right, side, rounds=True),
        TILES_PER_SUM * side,
        left,
        right,
    )


def validate_product_shapes(
    left_shape: tuple[int, int], right_shape: tuple[int, int]
) -> None:
    """Raise ``ValueError`` if the inner dimensions do not match."""
    if left_shape[1] != right_shape[0]:
        raise ValueError(
            f"cannot multiply a matrix of shape {left_shape} by one of shape {right_shape}"
        )


def _should_use_tiles(left: Matrix, right: Matrix, terms: Salting, side: int) -> bool:
    """Return whether the tile products would contain fewer cells than a join would produce terms.

    The shapes are enough to establish this for uniformly dense operands. Detecting dense regions within a larger
    matrix requires counting the non-empty tiles.
    """
    if terms.work > left.n_rows * right.n_cols * math.ceil(left.n_cols / side):
        return True
    if terms.work <= _SPARSE_TERMS_PER_CELL * (terms.n_left + terms.n_right):
        return False
    tile_idx = f"i div {side} AS i", f"j div {side} AS j"
    tile_pairs = measure_terms(
        left.cells.selectExpr(*tile_idx).distinct(),
        right.cells.selectExpr(*tile_idx).distinct(),
    )
    return terms.work > tile_pairs.work * min(side, left.n_rows) * min(
        side, right.n_cols
    )


def multiply_matrices(
    left: Matrix, right: Matrix, groups: int = 10, spans: list[TermSpan] | None = None
) -> Matrix:
    """Multiply two matrices, using tiles if they are dense enough to benefit and a join otherwise.

    ``groups`` is the number of tiles along the longest dimension; more are used if a tile would not fit in memory.
    Neither it nor the chosen strategy affects the result's sparsity pattern. Both operands are read more than once.
    """
    validate_product_shapes(left.shape, right.shape)
    if groups < 1:
        raise ValueError(f"the number of block groups must be positive, not {groups}")
    side = min(math.ceil(max(*left.shape, right.n_cols, 1) / groups), MAX_TILE_SIDE)
    terms = measure_terms(left.cells, right.cells)
    spans = spans or TermSpan.of(left.cells, right.cells)
    if _should_use_tiles(left, right, terms, side):
        cells = multiply_blocked(left.cells, right.cells, side, spans)
    else:
        cells = sum_exactly(
            partial_products(left.cells, right.cells, terms), TermSpan.times(*spans)
        )
    return Matrix(cells, left.n_rows, right.n_cols)
