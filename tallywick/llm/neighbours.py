"""Approximate nearest neighbour search using a small number of stable random projections (Sun et al., 2014).

Vectors are projected onto ``m`` Gaussian directions and indexed with a kd-tree in the projected space. The ratio of
projected to true squared distance follows a chi-square distribution, and orthogonalizing the directions reduces its
variance. A query scans leaves in order of projected distance, computes exact distances on the original vectors, and
stops early once the next leaf has only a small, known probability of containing a point closer than its k-th best.

The top-level tree partitions the table into cells of bounded size, and each task builds the subtree for its own cell.
A query searches its home cell first, and the resulting distance bound determines which other cells it must probe.
Both passes belong to one query plan and reuse the same shuffle of the points.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, lit, mode, size, sqrt, when

from tallywick.functions.arrays import to_numpy_rows
from tallywick.llm.arrays import (
    groups,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tallywick.llm.corpus import bounded_sample, deduplicate_by_key
from tallywick.llm.kd_tree import (
    KdTree,
    iter_leaves_nearest_first,
    find_pairs_within_radius,
    squared_box_distances,
)
from tallywick.operators.joins import MAX_TASKS
from tallywick.operators.ordering import top_per_group
from tallywick.sources.scratch import snapshot

logger = logging.getLogger(__name__)

_LEAF_POINTS = 128
# Minimum number of sampled points used to fit each leaf of the top-level tree.
_SAMPLED_PER_REGION = 16
# Maximum number of array elements a task holds at once, and the number that fit in the CPU cache.
_WORKING_NUMBERS = 2**21
_CACHED_NUMBERS = 2**14
# Approximate limit on the total vector components per cell, unless the caller specifies a cell size.
CELL_NUMBERS = 2**23


def choose_cell_size(n_points: int, width: int) -> int:
    """Scale cell size with the table, up to a memory limit, since a query is replicated to every cell it probes."""
    return min(
        max(32 * math.isqrt(n_points), 64 * _LEAF_POINTS), max(CELL_NUMBERS // width, 1)
    )


def chi_square_quantile(probability: float, dof: float) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def random_projection_matrix(width: int, n_projections: int, seed: int) -> np.ndarray:
    """Return a matrix of at most ``width`` orthogonal columns, scaled to preserve squared distances in expectation."""
    directions, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((width, n_projections))
    )
    return directions * math.sqrt(width / directions.shape[1])


def distortion_quantile(probability: float, width: int, n_projections: int) -> float:
    """Return a quantile of the factor by which :func:`random_projection_matrix` scales a squared distance.

    The degrees of freedom are chosen to match the factor's true variance. A full-rank projection is a pure rotation.
    """
    dof = n_projections * (width + 2) / max(width - n_projections, 1e-9)
    return chi_square_quantile(probability, dof) / dof


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector)`` in double precision, dropping null, all-zero and non-finite vectors."""
    vectors = rows.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    valid_df = vectors.filter(
        forall("vector", lambda x: F.abs(x) < math.inf)
        & exists("vector", lambda x: x != 0)
    )
    return deduplicate_by_key(valid_df, "vec_id", "vector")


def _split_by_dimension(
    vectors: DataFrame, width: int, label: str
) -> tuple[DataFrame, DataFrame]:
    """Return the stored vectors of dimension ``width`` and ``(vec_id, length)`` for the rest, warning if any exist."""
    mismatched_df = vectors.selectExpr("vec_id", "size(vector) AS length").filter(
        F.col("length") != width
    )
    if count := mismatched_df.count():
        logger.warning(
            "%d %s set aside, as they do not have the index's %d components",
            count,
            label,
            width,
        )
    return vectors.filter(size("vector") == width), mismatched_df


def _slice_batches(
    batches: Iterator[pa.RecordBatch], elements_per_row: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(_WORKING_NUMBERS // elements_per_row, 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


@dataclass(frozen=True)
class _Layout:
    """The projection and top-level tree. Leaf ``r`` is hash-partitioned across cells ``offsets[r]:offsets[r + 1]``."""

    projection: np.ndarray
    top: KdTree
    offsets: np.ndarray

    @property
    def n_cells(self) -> int:
        return int(self.offsets[-1])

    def project(self, batch: pa.RecordBatch) -> np.ndarray:
        """Project a batch. Unlike BLAS, this gives bitwise-identical results for equal vectors at any row position."""
        return np.einsum("pw,wm->pm", to_numpy_rows(batch["vector"]), self.projection)

    def with_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region = self.top.leaf_of(self.project(batch))
            id_hash = mix64(batch["vec_id"].to_numpy().view(np.uint64))
            cell = (
                self.offsets[region]
                + id_hash.view(np.int64) % np.diff(self.offsets)[region]
            )
            yield batch.append_column("cell", pa.array(cell, pa.int32()))

    def place(self, vectors: DataFrame) -> DataFrame:
        """Add a ``cell`` column with each vector's home cell."""
        return vectors.mapInArrow(
            self.with_cells, "vec_id bigint, vector array<double>, cell int"
        )

    def extents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's point count and min and max coordinate for each top-level leaf and axis."""
        shape = len(self.top.leaves), self.projection.shape[1]
        counts = np.zeros(shape[0], np.int64)
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        for projected in map(self.project, batches):
            region = self.top.leaf_of(projected)
            np.add.at(counts, region, 1)
            np.minimum.at(low, region, projected)
            np.maximum.at(high, region, projected)
        columns = [
            np.arange(low.size),
            np.repeat(counts, shape[1]),
            low.ravel(),
            high.ravel(),
        ]
        yield pa.record_batch(columns, ["entry", "count", "low", "high"])

    def measure_leaves(self, vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the point count and minimum bounding box of each top-level leaf."""
        extents = vectors.mapInArrow(
            self.extents, "entry bigint, count bigint, low double, high double"
        )
        totals = (
            extents.groupBy("entry")
            .agg(F.sum("count"), F.min("low"), F.max("high"))
            .toArrow()
        )
        stats = np.zeros((3, len(self.top.leaves), self.projection.shape[1]))
        stats.reshape(3, -1)[:, totals["entry"].to_numpy()] = [
            column.to_numpy() for column in totals.columns[1:]
        ]
        return stats[0, :, 0].astype(np.int64), stats[1:]

    def other_visits(
        self, boxes: np.ndarray, reach: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every non-home cell that the early-termination test does not prune."""
        cell_to_region = offsets_to_parent_indices(self.offsets)
        for batch in _slice_batches(batches, self.n_cells * len(self.projection)):
            in_range = (
                squared_box_distances(self.project(batch), *boxes)
                <= reach * batch["bound"].to_numpy()[:, None]
            )
            query_idx, cell = np.nonzero(in_range[:, cell_to_region])
            is_new = cell != batch["cell"].to_numpy()[query_idx]
            field_idx = batch.schema.get_field_index("cell")
            yield batch.take(query_idx[is_new]).set_column(
                field_idx, "cell", pa.array(cell[is_new], pa.int32())
            )


class _TopKNeighbours:
    """The running top ``k`` neighbours of each query, and an upper ``bound`` on a better one's squared distance."""

    def __init__(self, bound: np.ndarray, k: int):
        self.bound = bound.copy()
        self.squares = np.full((len(bound), k), np.inf)
        self.ids = np.full((len(bound), k), np.iinfo(np.int64).max)

    def is_open(self, query_idx: np.ndarray, min_id: int) -> np.ndarray:
        """Return whether points with ids of at least ``min_id`` could still enter each query's top ``k``.

        An exact duplicate of the query (distance zero) can only be displaced by one with a smaller id.
        """
        return (self.squares[query_idx, -1] > 0) | (self.ids[query_idx, -1] > min_id)

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, squares: np.ndarray
    ) -> None:
        """Merge candidates, given their exact squared distances, into the top ``k`` of their respective queries."""
        in_bound = squares <= self.bound[query_idx]
        k = self.ids.shape[1]
        affected = np.unique(query_idx[in_bound])
        merged_queries = np.append(np.repeat(affected, k), query_idx[in_bound])
        merged_squares = np.append(self.squares[affected], squares[in_bound])
        merged_ids = np.append(self.ids[affected], ids[in_bound])
        order = np.lexsort((merged_ids, merged_squares, merged_queries))
        top_k_idx = order[
            np.searchsorted(merged_queries[order], affected)[:, None] + np.arange(k)
        ]
        self.squares[affected], self.ids[affected] = (
            merged_squares[top_k_idx],
            merged_ids[top_k_idx],
        )
        self.bound[affected] = np.minimum(
            self.bound[affected], self.squares[affected, -1]
        )


class _CellIndex:
    """A local kd-tree index over the points of one cell."""

    def __init__(self, layout: _Layout, points: pa.RecordBatch):
        self.layout = layout
        self.ids = points["vec_id"].to_numpy()
        self.vectors = to_numpy_rows(points["vector"])
        self.projected = layout.project(points)
        tree = KdTree.build(
            self.projected, ((len(points) - 1) // _LEAF_POINTS).bit_length()
        )
        self.leaves = [members[members >= 0] for members in tree.leaves]
        self.boxes = np.array(
            [
                [agg(self.projected[leaf], axis=0) for leaf in self.leaves]
                for agg in (np.min, np.max)
            ]
        )

    def verify(
        self, point_idx: np.ndarray, query_vectors: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the exact squared distance for each (point, query) pair."""
        squares = np.empty(len(point_idx))
        chunk_size = max(_CACHED_NUMBERS // query_vectors.shape[1], 1)
        for start in range(0, len(point_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            diffs = self.vectors.take(point_idx[chunk], axis=0)
            diffs -= query_vectors.take(query_idx[chunk], axis=0)
            squares[chunk] = np.einsum("pw,pw->p", diffs, diffs)
        return squares

    def search(self, queries: pa.RecordBatch, k: int, reach: float) -> pa.RecordBatch:
        """Return up to ``k`` neighbours within each query's ``bound``."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = to_numpy_rows(queries["vector"])
        projected = self.layout.project(queries)
        top_k = _TopKNeighbours(queries["bound"].to_numpy(), k)
        box_dists = squared_box_distances(projected, *self.boxes)
        for leaf, pending in iter_leaves_nearest_first(box_dists):
            members = self.leaves[leaf]
            active = pending[
                (box_dists[pending, leaf] <= reach * top_k.bound[pending])
                & top_k.is_open(pending, self.ids[members].min())
            ]
            if len(active):
                row, col = find_pairs_within_radius(
                    projected[active],
                    reach * top_k.bound[active],
                    self.projected[members],
                )
                not_self = self.ids[members][col] != query_ids[active][row]
                query_idx = active[row[not_self]]
                point_idx = members[col[not_self]]
                top_k.offer(
                    query_idx,
                    self.ids[point_idx],
                    self.verify(point_idx, query_vectors, query_idx),
                )
        result_idx = np.nonzero(np.isfinite(top_k.squares))
        columns = [
            query_ids[result_idx[0]],
            top_k.ids[result_idx],
            top_k.squares[result_idx],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "square"])


def _search_cells(
    layout: _Layout, k: int, reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index and search each cell. Rows must be grouped by cell, with a cell's points before any of its queries."""
    for _, cell_batches in groups(batches, "cell"):
        index = None
        for is_query, group in groups(cell_batches, "is_query"):
            if not is_query:
                index = _CellIndex(layout, pa.concat_batches(list(group)))
            elif index:
                chunks = _slice_batches(
                    group,
                    len(index.leaves) + _LEAF_POINTS + k + sum(layout.projection.shape),
                )
                yield from (index.search(queries, k, reach) for queries in chunks)


@dataclass(frozen=True)
class ProjectionIndex:
    """The valid vectors of a table and their cell assignments, materialized in scratch storage.

    Distance is undefined between vectors of different dimensions. ``left_out`` lists ``(vec_id, length)`` for vectors
    that do not have the most common dimension.
    """

    points: DataFrame
    left_out: DataFrame
    layout: _Layout
    boxes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_projections: int = 24,
        cell_points: int | None = None,
        sample_size: int = 16_384,
        seed: int = 0,
    ) -> "ProjectionIndex":
        """Index the valid vectors of ``embeddings`` (``vec_id, embedding``) that have the most common dimension.

        The top-level tree is fitted on at most ``sample_size`` points. Leaf sizes are then counted over all rows, and
        any leaf with more than ``cell_points`` (for example, due to many duplicates) is hash-partitioned across
        several cells. ``cell_points`` defaults to the result of :func:`choose_cell_size`.

        Vectors are validated by :func:`select_valid_vectors`, and other dimensions are excluded with a warning. Rows
        with a null id are dropped, ids are deduplicated, and searching an empty index returns no rows.
        """
        valid = snapshot(
            select_valid_vectors(embeddings), width=mode(size("vector"), True)
        )
        width = valid.measures["width"] or 1
        vectors, mismatched_df = _split_by_dimension(valid.rows, width, "vectors")
        cell_points = cell_points or choose_cell_size(valid.n_rows, width)
        projection = random_projection_matrix(width, n_projections, seed)
        sample = (
            bounded_sample(vectors, "vec_id", sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        n_regions = min(
            math.ceil(valid.n_rows / cell_points), len(sample) // _SAMPLED_PER_REGION
        )
        projected = sample.flatten().to_numpy().reshape(-1, width) @ projection
        top_tree = KdTree.build(projected, max(n_regions - 1, 0).bit_length())

        leaf_sizes, boxes = _Layout(
            projection, top_tree, np.arange(len(top_tree.leaves) + 1)
        ).measure_leaves(vectors)
        layout = _Layout(
            projection,
            top_tree,
            lengths_to_offsets(np.maximum(-(-leaf_sizes // cell_points), 1)),
        )
        return cls(snapshot(layout.place(vectors)).rows, mismatched_df, layout, boxes)

    def search(
        self, queries: DataFrame, k: int = 10, confidence: float = 0.95
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, distance)`` for the ``k`` approximate nearest neighbours of each query.

        ``queries`` has columns ``(vec_id, embedding)``. Invalid queries produce no rows, those of another dimension
        are skipped with a warning, and a query never matches its own id. Each true neighbour is found with probability
        of at least about ``confidence``. Distances are Euclidean, computed on the original vectors, with ties broken
        by the smaller id. If there are at most ``k`` candidates, all are returned.
        """
        if k < 1 or not 0.5 <= confidence < 1:
            raise ValueError(
                "k must be positive, and the confidence from 0.5 to below 1"
            )
        width, n_projections = self.layout.projection.shape
        reach = distortion_quantile(confidence, width, n_projections)
        valid_queries, _ = _split_by_dimension(
            snapshot(select_valid_vectors(queries)).rows, width, "queries"
        )
        assigned = snapshot(self.layout.place(valid_queries)).rows
        first_pass = self._visit(assigned.withColumn("bound", lit(math.inf)), k, reach)
        # Both consumers need all rows and columns, so Spark reuses the exchange and runs the first pass only once.
        home_matches = first_pass.filter("query_id IS NOT NULL").repartition("query_id")

        by_query = home_matches.groupBy("query_id")
        bounds = by_query.agg(
            when(F.count("vec_id") == k, F.max("square")).alias("bound")
        )
        bounded = assigned.join(
            bounds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"
        ).fillna(math.inf, "bound")
        probes = bounded.mapInArrow(
            partial(self.layout.other_visits, self.boxes, reach), bounded.schema
        )
        other_matches = self._visit(probes, k, reach).repartition("query_id")
        candidates = home_matches.union(other_matches).withColumn(
            "distance", sqrt("square")
        )
        nearest = top_per_group(candidates, ["query_id"], ["distance", "vec_id"], k)
        return nearest.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "distance"
        )

    def _visit(self, probes: DataFrame, k: int, reach: float) -> DataFrame:
        """Return ``(query_id, vec_id, square)`` for each query's matches in each cell it probes."""
        # Cells are hash-partitioned, so use twice as many partitions as cells to keep collisions low.
        n_partitions = min(2 * self.layout.n_cells, MAX_TASKS)
        points = self.points.repartition(n_partitions, "cell").withColumn(
            "is_query", lit(0)
        )
        queries = probes.repartition(n_partitions, "cell").withColumn(
            "is_query", lit(1)
        )
        # A union of co-partitioned inputs keeps their partitioning, so Spark skips the final shuffle.
        combined = points.unionByName(queries, allowMissingColumns=True).repartition(
            n_partitions, "cell"
        )
        sorted_df = combined.sortWithinPartitions("cell", "is_query", "vec_id")
        search_fn = partial(_search_cells, self.layout, k, reach)
        return sorted_df.mapInArrow(
            search_fn, "query_id bigint, vec_id bigint, square double"
        )
