"""Test the block-based Merkle manifest against reference trees built level by level in pure Python."""

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywick.llm.merkle_manifest import (
    BLOCKS,
    FIELDS,
    TreeLayout,
    Manifest,
    compute_root_from_proof,
    write_manifest,
)
from tallywick.llm.veb_blocks import BlockShape
from tests.helpers import frame, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, losing_executors

ROWS = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# Synthetic test data. The last two sources sort differently in UTF-8 and UTF-16.
SOURCE_SIZES = {
    "hot": 82,
    None: 10,
    "": 1,
    "a": 9,
    "B": 27,
    "+": 2,
    "\uff5e": 3,
    "😀": 4,
}
CORPUS = [
    *(
        (
            1_000 * source_idx - 7 * n,
            source,
            "aa" if n % 3 else None,
            n or None,
            f"Text {n}",
        )
        for source_idx, (source, size) in enumerate(SOURCE_SIZES.items())
        for n in range(size)
    ),
    *((2**40 + n, "odd", "", -1, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(9_001, "repeats", "aa", 4, "same")] * 3,
    (9_001, "repeats", "aa", 5, "other"),
    (None, "repeats", None, None, "no id"),
    (None, None, None, None, None),
]


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof: its left and right sibling hashes at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = list(itertools.batched(nodes, fanout))
        for proof, position in zip(proofs, positions, strict=True):
            group = groups[position // fanout]
            proof.append(
                (
                    "".join(group[: position % fanout]),
                    "".join(group[position % fanout + 1 :]),
                )
            )
        nodes, positions = [sha256(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_proofs(rows, fanout):
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    entries_by_source = [
        sorted(
            (row[0] is not None, row[0], plain_leaf(row))
            for row in rows
            if row[1] == source
        )
        for source in sources
    ]
    trees = [
        reference_tree([leaf for _, _, leaf in entries], fanout)
        for entries in entries_by_source
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fanout)
    return [
        (
            doc_id,
            source,
            position,
            leaf,
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for source, entries, (subroot, proofs), subroot_proof in zip(
            sources, entries_by_source, trees, subroot_proofs, strict=True
        )
        for position, (_, doc_id, leaf) in enumerate(entries)
    ]


def plain_fold(node, proof):
    for left, right in proof:
        node = sha256(left, node, right)
    return node


def collect_sorted_proofs(proofs_df):
    table = proofs_df.toArrow().sort_by(
        [("source", "ascending"), ("position", "ascending")], null_placement="at_start"
    )
    return [
        (*row[:-1], [tuple(step.values()) for step in row[-1]])
        for row in zip(*table.to_pydict().values())
    ]


def make_documents_df(spark, rows):
    colliding_cols = "leaf digest tree block position number serial source_key first root proof".split()
    return (
        frame(spark, ROWS, rows)
        .repartition(3)
        .selectExpr("*", *(f"'own' AS {name}" for name in colliding_cols))
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifests") / "deep")
    with losing_executors(spark):
        return write_manifest(
            make_documents_df(spark, CORPUS), path, TreeLayout(fanout=3, block_height=2)
        )


@pytest.mark.parametrize(
    ("fanout", "height"), [(2, 0), (2, 1), (2, 6), (3, 4), (16, 3)]
)
def test_addresses_match_recursive_veb_layout(fanout, height):
    def build_veb_order(shape, depth, index, levels):
        if levels == 1:
            return [(depth, index)] * (index < shape.width(depth))
        top_levels = levels // 2
        roots = range(index * fanout**top_levels, (index + 1) * fanout**top_levels)
        subtrees = (
            build_veb_order(shape, depth + top_levels, root, levels - top_levels)
            for root in roots
        )
        return list(
            itertools.chain(build_veb_order(shape, depth, index, top_levels), *subtrees)
        )

    for n_leaves in {
        *range(1, min(fanout**height, 82)),
        fanout**height // 2 + 1,
        fanout**height,
    }:
        shape = BlockShape(fanout, height, n_leaves)
        addresses = [
            shape.address(depth, np.arange(shape.width(depth)))
            for depth in range(height + 1)
        ]
        order = [
            addresses[depth][index]
            for depth, index in build_veb_order(shape, 0, 0, height + 1)
        ]
        assert order == list(range(sum(map(len, addresses))))


def test_multi_tier_proofs_match_reference(spark, manifest):
    expected = reference_proofs(CORPUS, 3)
    assert (
        manifest.root,
        manifest.summary["source_tiers"],
        manifest.summary["n_tiers"],
    ) == (expected[0][5], 3, 5)
    assert (
        collect_sorted_proofs(Manifest.open(spark, manifest.path).proofs()) == expected
    )
    assert (
        spark.read.schema(BLOCKS)
        .parquet(f"{manifest.path}/tier-*")
        .agg(F.max("n_leaves"))
        .first()[0]
        == 9
    )


def test_individual_proofs_reproduce_root_without_manifest(spark, manifest):
    proofs_df = manifest.proofs(
        frame(spark, "doc_id int", [(-7,), (-7,), (9_001,), (123_456,), (None,)])
    )
    computed_roots = collect_sorted_rows(
        proofs_df.select("doc_id", compute_root_from_proof("leaf", "proof"))
    )
    assert computed_roots == [(-7, manifest.root)] + [(9_001, manifest.root)] * 4


def test_detects_updated_moved_deleted_and_inserted_rows(spark, tmp_path, as_if_huge):
    manifest = write_manifest(
        make_documents_df(spark, CORPUS), str(tmp_path / "manifest")
    )
    changes = {
        CORPUS[0]: (*CORPUS[0][:4], "text 0"),
        CORPUS[1]: (CORPUS[1][0], "a", *CORPUS[1][2:]),
        CORPUS[2]: None,
    }
    changes |= {
        CORPUS[-1]: (None, None, "", None, None),
        CORPUS[-3]: (*CORPUS[-3][:4], "OTHER"),
    }
    inserted = [(5, "new", None, None, "x"), CORPUS[5]]
    current_df = make_documents_df(
        spark,
        [new_row for row in CORPUS if (new_row := changes.get(row, row))] + inserted,
    )
    leaf_changes = {
        plain_leaf(row): new_row and plain_leaf(new_row)
        for row, new_row in changes.items()
    }

    expected = []
    for *recorded, proof in reference_proofs(CORPUS, 16):
        leaf = leaf_changes.get(recorded[3], recorded[3])
        expected.append(
            (
                *recorded,
                leaf,
                leaf and plain_fold(leaf, proof),
                recorded[3] not in leaf_changes,
                proof,
            )
        )
    result_df = manifest.verify(current_df)
    assert (
        collect_sorted_proofs(
            result_df.select(*result_df.drop("proof").columns, "proof")
        )
        == expected
    )
    counts = {
        row.leaf: (row.n_recorded, row.n_present)
        for row in manifest.differences(current_df).collect()
    }
    assert counts == {
        **dict.fromkeys(leaf_changes, (1, 0)),
        **dict.fromkeys(
            [*filter(None, leaf_changes.values()), plain_leaf(inserted[0])], (0, 1)
        ),
        plain_leaf(CORPUS[5]): (1, 2),
    }


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "a", "aa", 20_000_000, "Long " * 4_000_000)]],
    ids=["empty", "one long row"],
)
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(
    spark, tmp_path, rows
):
    docs_df = frame(spark, ROWS, rows)
    manifest = write_manifest(docs_df, str(tmp_path / "manifest"))
    leaves = list(map(plain_leaf, rows))
    assert [manifest.root] == (leaves or [None]) and docs_df.columns == list(FIELDS)
    result_df = manifest.verify(docs_df).select("subroot", "proof", "verified")
    assert collect_sorted_rows(result_df) == [(leaf, [], True) for leaf in leaves]


def test_rejects_invalid_layouts_and_existing_output_path(spark, manifest):
    for layout_args in [(1, 3), (16, 0), (16, 5)]:
        with pytest.raises(ValueError):
            TreeLayout(*layout_args)
    with pytest.raises(FileExistsError):
        write_manifest(frame(spark, ROWS, []), manifest.path)
