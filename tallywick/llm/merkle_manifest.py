"""Merkle manifest for a corpus: a single root hash that commits to every row, with a short inclusion proof per row.

Each row is a leaf. The leaves of each source, sorted by ``doc_id``, form a tree whose root is the source's *subroot*.
The subroots, sorted by source, form a second tree whose root is the manifest *root*.

Trees are partitioned into aligned subtrees of bounded size, called *blocks*. Each block is built by one task and
stored in van Emde Boas order. The roots of one *tier* of blocks are the leaves of the next, so the work is
distributed across tasks regardless of the size or number of sources. A manifest directory contains:

``leaves``
    Parquet with the ``LEAVES`` schema: each row's digest, its source's ``tree`` index and its ``position`` in that tree.
``tier-*``
    Parquet with the ``BLOCKS`` schema.
``manifest.json``
    The root hash and tree layout, written last.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from tallywick.functions.columns import evaluate_once
from tallywick.llm.arrays import list_array, struct_array, unpack_binary
from tallywick.llm.veb_blocks import DIGEST, BlockShape, compute_tree_height
from tallywick.operators.joins import lookup, estimate_task_count
from tallywick.operators.ordering import with_row_number
from tallywick.sources.filesystem import Location, require_output_absent
from tallywick.sources.scratch import snapshot, write_measured
from tallywick.sources.tables import read_parquet

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEAVES = "doc_id bigint, source string, tree bigint, position bigint, n_positions bigint, digest binary"
BLOCKS = "tree bigint, block bigint, n_blocks bigint, height int, n_leaves int, top binary, nodes binary"
PROOF = "array<struct<left: string, right: string>>"
MAX_BLOCK_LEAVES = 2**16
# Building one proof costs about as much as processing this many rows.
_ROWS_PER_PROOF = 50


@dataclass(frozen=True)
class TreeLayout:
    """Tree shape: each node has up to ``fanout`` children, and a block's root is ``block_height`` levels above its leaves.

    Block height affects only how nodes are stored, not digests or proofs.
    """

    fanout: int = 16
    block_height: int = 3

    def __post_init__(self) -> None:
        if (
            self.fanout < 2
            or self.block_height < 1
            or self.block_leaves > MAX_BLOCK_LEAVES
        ):
            raise ValueError(
                f"a block needs from 2 to {MAX_BLOCK_LEAVES} leaves: {self}"
            )

    @property
    def block_leaves(self) -> int:
        return self.fanout**self.block_height

    def tiers_for(self, n_leaves: int) -> int:
        return max(compute_tree_height(n_leaves, self.block_leaves), 1)

    def in_blocks(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", expr(f"position div {self.block_leaves}"))


def leaf_digest() -> Column:
    """Return the SHA-256 of a row's ``FIELDS``, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = (col(name).cast("string") for name in FIELDS)
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return unhex(sha2(concat(*encoded), 256))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root hash from a leaf and its proof, without a manifest. Returns null if the leaf is null."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _hex(digest: Column | str) -> Column:
    return lower(F.hex(digest))


def _build_leaves(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        leaf_digest().alias("digest"),
    )


def _assign_leaf_positions(leaves: DataFrame) -> DataFrame:
    """Assign each leaf a tree and position, returning the ``LEAVES`` schema.

    Rows are numbered by range partition. The ``serial`` tiebreaker lets many identical rows span partitions.
    """
    source_key = coalesce(concat(lit("+"), "source"), lit(""))
    keyed = snapshot(
        leaves.withColumns(
            {"source_key": source_key, "serial": monotonically_increasing_id()}
        )
    ).rows
    numbered = with_row_number(
        keyed, ["source_key", "doc_id", "digest", "serial"], "number"
    )
    source_stats = numbered.groupBy("source_key").agg(
        F.min("number").alias("first"), count("*").alias("n_positions")
    )
    with_trees = lookup(
        numbered,
        with_row_number(source_stats, ["first"], "tree"),
        ["source_key"],
        frequency="n_positions",
    )
    return with_trees.selectExpr(
        "doc_id",
        "source",
        "tree",
        "number - first AS position",
        "n_positions",
        "digest",
    )


def _build_block(layout: TreeLayout, leaf_rows: pa.Table) -> pa.Table:
    """Build one block from its leaves, at minimum height if it is the tree's only block and at full height otherwise."""
    (first_row,) = (
        leaf_rows.select(["tree", "block", "n_positions"]).slice(0, 1).to_pylist()
    )
    height = min(
        compute_tree_height(first_row["n_positions"], layout.fanout),
        layout.block_height,
    )
    leaves, _ = unpack_binary(
        leaf_rows.sort_by("position")["digest"].combine_chunks(), DIGEST
    )
    nodes = BlockShape(layout.fanout, height, len(leaves)).build(leaves)
    return pa.table(
        {
            "tree": [first_row["tree"]],
            "block": [first_row["block"]],
            "n_blocks": [-(-first_row["n_positions"] // layout.block_leaves)],
            "height": pa.array([height], pa.int32()),
            "n_leaves": pa.array([len(leaves)], pa.int32()),
            "top": [nodes[0].tobytes()],
            "nodes": [nodes.tobytes()],
        }
    )


def _parent_position_exprs(is_last_source_tier: bool) -> list[str]:
    """Return SQL expressions for the ``tree`` and ``position`` of a block's root in the next tier."""
    return (
        ["0L AS tree", "tree AS position"]
        if is_last_source_tier
        else ["tree", "block AS position"]
    )


def write_manifest(
    docs: DataFrame, path: str, layout: TreeLayout = TreeLayout()
) -> "Manifest":
    """Write a new manifest that commits to the ``FIELDS`` of every row in ``docs``. Text is hashed before any shuffle.

    No rows are dropped. Null and empty values hash differently, null sources and IDs sort first, and rows with the
    same ID are ordered by digest, so duplicate rows become identical leaves. Text of any length is hashed in full
    as raw bytes. Other columns are ignored. An empty table has no root.
    """
    spark = docs.sparkSession
    require_output_absent(spark, path)
    leaf_metrics = write_measured(
        _assign_leaf_positions(_build_leaves(docs)),
        f"{path}/leaves",
        "errorifexists",
        n_rows=count("*"),
        n_sources=expr("nvl(max(tree) + 1, 0)"),
        largest_source=expr("nvl(max(n_positions), 0)"),
    )
    source_tiers = layout.tiers_for(leaf_metrics["largest_source"])
    n_tiers = source_tiers + layout.tiers_for(leaf_metrics["n_sources"])
    nodes = read_parquet(spark, LEAVES, f"{path}/leaves")
    for tier in range(n_tiers):
        grouped_nodes = layout.in_blocks(
            nodes.select("tree", "position", "n_positions", "digest")
        ).groupBy("tree", "block")
        tier_blocks = grouped_nodes.applyInArrow(
            lambda group: _build_block(layout, group), BLOCKS
        )
        tier_metrics = write_measured(
            tier_blocks, f"{path}/tier-{tier}", "errorifexists", root=F.max(_hex("top"))
        )
        is_last_source_tier = tier + 1 == source_tiers
        n_positions_expr = (
            f"{leaf_metrics['n_sources']}L AS n_positions"
            if is_last_source_tier
            else "n_blocks AS n_positions"
        )
        blocks = read_parquet(spark, BLOCKS, f"{path}/tier-{tier}")
        nodes = blocks.selectExpr(
            *_parent_position_exprs(is_last_source_tier),
            n_positions_expr,
            "top AS digest",
        )
    summary = {
        **tier_metrics,
        **leaf_metrics,
        "source_tiers": source_tiers,
        "n_tiers": n_tiers,
        "layout": asdict(layout),
    }
    Location(spark, f"{path}/manifest.json").write_atomically(json.dumps(summary))
    return Manifest.open(spark, path)


def _prove_in_block(
    layout: TreeLayout, requests: pa.Table, blocks: pa.Table
) -> pa.Table:
    """Build each request's proof: the siblings along its path within the block, then the proof of the block's root."""
    (block,), n = blocks.drop_columns("proof").to_pylist(), len(requests)
    shape = BlockShape(layout.fanout, block["height"], block["n_leaves"])
    nodes = np.frombuffer(block["nodes"], DIGEST)
    siblings_by_level = shape.siblings(
        nodes, requests["position"].to_numpy() % layout.block_leaves
    )
    upper_steps = blocks["proof"][0].values
    steps = pa.concat_arrays(
        [
            *(
                struct_array(left=left, right=right)
                for left, right in siblings_by_level
            ),
            upper_steps,
        ]
    )
    local_indices = np.arange(n * shape.height).reshape(shape.height, n).T
    step_indices = np.hstack(
        [
            local_indices,
            np.broadcast_to(
                local_indices.size + np.arange(len(upper_steps)), (n, len(upper_steps))
            ),
        ]
    )
    proofs = list_array(
        steps.take(step_indices.ravel()), step_indices.shape[1] * np.arange(n + 1)
    )
    return requests.append_column(
        "subroot", pa.repeat(blocks["subroot"][0], n)
    ).append_column("proof", proofs)


@dataclass(frozen=True)
class Manifest:
    """A fully written manifest. Digests are returned as lowercase hex.

    A ``proof`` has one step per level, from the leaf through the subroot to the root. Each step holds the
    concatenated sibling digests to the ``left`` and ``right`` of the path; see :func:`compute_root_from_proof`.
    """

    spark: SparkSession
    path: str
    summary: dict

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the manifest at ``path``. Raises ``FileNotFoundError`` if it is incomplete."""
        return cls(
            spark,
            path,
            json.loads(Location(spark, f"{path}/manifest.json").read_text()),
        )

    @property
    def root(self) -> str | None:
        return self.summary["root"]

    @property
    def leaves(self) -> DataFrame:
        return read_parquet(self.spark, LEAVES, f"{self.path}/leaves").drop(
            "n_positions"
        )

    def proofs(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return ``(doc_id, source, position, leaf, subroot, root, proof)`` for all rows, or only ``wanted.doc_id``."""
        if wanted is None:
            return self._proven(self.leaves, self.summary["n_rows"])
        selected = snapshot(
            lookup(
                self.leaves,
                wanted.selectExpr("bigint(doc_id)").distinct(),
                ["doc_id"],
                "semi",
            )
        )
        return self._proven(selected.rows, selected.n_rows)

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, leaf, n_recorded, n_present)`` for rows whose count in ``docs`` differs from the manifest.

        An edited row appears twice, once per version. An empty result means that ``docs`` matches the manifest's root.
        """
        combined = self.leaves.selectExpr(
            "doc_id", "digest", "true AS is_recorded"
        ).union(_build_leaves(docs).selectExpr("doc_id", "digest", "false"))
        counts = combined.groupBy("doc_id", "digest").agg(
            expr("count_if(is_recorded) AS n_recorded"),
            expr("count_if(NOT is_recorded) AS n_present"),
        )
        mismatches = counts.filter("n_recorded != n_present")
        return mismatches.select(
            "doc_id", _hex("digest").alias("leaf"), "n_recorded", "n_present"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the :meth:`proofs` for all recorded rows, plus ``present_leaf``, ``folded_root`` and ``verified``.

        ``present_leaf`` is the digest of the identical row in ``docs``, else the smallest digest among unrecorded rows
        with the same ID, else null. A row is verified if hashing that leaf with the recorded siblings reproduces the
        root. Use :meth:`differences` to detect added rows and removed duplicates.
        """
        changed = snapshot(self.differences(docs)).rows.withColumn(
            "id", struct("doc_id")
        )
        replacements = (
            changed.filter("n_recorded = 0")
            .groupBy("id")
            .agg(F.min("leaf").alias("successor"))
        )
        missing = lookup(changed.filter("n_present = 0"), replacements, ["id"], "left")
        missing_flags = missing.selectExpr(
            "unhex(leaf) AS digest", "true AS is_lost", "successor"
        )
        with_proofs = self._proven(
            lookup(self.leaves, missing_flags, ["digest"], "left"),
            self.summary["n_rows"],
        )
        with_present_leaf = with_proofs.withColumn(
            "present_leaf", expr("if(is_lost, successor, leaf)")
        )
        with_computed_root = with_present_leaf.select(
            "*",
            evaluate_once(folded_root=compute_root_from_proof("present_leaf", "proof")),
        )
        return with_computed_root.withColumn(
            "verified", expr("folded_root <=> root")
        ).drop("is_lost", "successor")

    def _proven(self, leaves: DataFrame, n_leaves: int) -> DataFrame:
        id_cols = ["doc_id", "source", "position"]
        digest_cols = (
            _hex("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
        )
        extra_cols = leaves.drop(*id_cols, "tree", "digest").columns
        return self._with_proofs(leaves, n_leaves, tier=0).select(
            *id_cols, *digest_cols, "proof", *extra_cols
        )

    def _with_proofs(
        self, requests: DataFrame, max_requests: int, tier: int
    ) -> DataFrame:
        """Add ``subroot`` and ``proof`` to ``requests``, each of which identifies a ``tree`` and ``position`` in ``tier``.

        ``max_requests`` is an upper bound on the row count. The proof of each referenced block's root is first fetched
        recursively from the next tier, so upper siblings are shuffled once per block and per-row proofs never are.
        """
        layout = TreeLayout(**self.summary["layout"])
        block_key = ["tree", "block"]
        keyed_requests, blocks = layout.in_blocks(requests), read_parquet(
            self.spark, BLOCKS, f"{self.path}/tier-{tier}"
        )
        if tier + 1 == self.summary["n_tiers"]:
            blocks = blocks.selectExpr(
                "*", "string(NULL) AS subroot", f"cast(array() AS {PROOF}) AS proof"
            )
        else:
            is_last_source_tier = tier + 1 == self.summary["source_tiers"]
            roots = (
                keyed_requests.select(*block_key)
                .distinct()
                .selectExpr(
                    "struct(*) AS below", *_parent_position_exprs(is_last_source_tier)
                )
            )
            max_roots = min(
                max_requests,
                self.summary["n_rows"] // layout.block_leaves
                + self.summary["n_sources"],
            )
            root_proofs = self._with_proofs(roots, max_roots, tier + 1).select(
                "below.*", "subroot", "proof"
            )
            blocks = blocks.join(root_proofs.hint("merge"), block_key)
            if is_last_source_tier:
                blocks = blocks.withColumn("subroot", _hex("top"))

        n_partitions = estimate_task_count(self.spark, max_requests * _ROWS_PER_PROOF)
        grouped_requests, grouped_blocks = (
            df.repartition(n_partitions, *block_key).groupBy(*block_key)
            for df in (keyed_requests, blocks)
        )
        schema = StructType(
            [
                *keyed_requests.schema,
                *StructType.fromDDL(f"subroot string, proof {PROOF}"),
            ]
        )
        return grouped_requests.cogroup(grouped_blocks).applyInArrow(
            lambda rows, block: _prove_in_block(layout, rows, block), schema
        )
