"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from tallywick.llm import jaccard_join, shingles
from tallywick.llm.jaccard_join import (
    SimilarityConfig,
    near_duplicate_components,
    similar_pairs,
)
from tallywick.llm.signatures import Signatures
from tests.helpers import frame, collect_sorted_rows
from tests.llm.samples import (
    TEXT_SCHEMA,
    collect_by_id,
    losing_executors,
    make_corpus,
    generate_text,
    split_on_whitespace,
    make_dirty_df,
    words,
)


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.random()}"
    return " ".join(edited)


def make_near_duplicate_corpus():
    rng = random.Random(0)
    numbered_words = [f"w{n}" for n in range(300)]
    original = words(rng, 150)
    omitted_original = words(rng, 150)
    return make_corpus(
        *(apply_random_edits(rng, original, n % 6) for n in range(40)),
        *(apply_random_edits(rng, omitted_original, 2) for _ in range(40)),
        # A transitive chain of near-duplicates, then subsets exactly at and just below the 80% threshold.
        *(" ".join(numbered_words[start : start + 60]) for start in range(0, 100, 5)),
        *(" ".join(numbered_words[200:end]) for end in (254, 244)),
        " ".join(numbered_words[211:254]),
        *(
            f"{generate_text(5, 60)} {generate_text(seed, 15)}"
            for seed in range(10, 20)
        ),
        generate_text(6, 20_000),
        generate_text(6, 19_000).upper().replace(" ", "\n\t"),
        "a b c",
        "A  b c",
        "a b c d",
        "la " * 9,
        "la " * 50,
    )


CORPUS = make_near_duplicate_corpus()


def get_shingle_set(text, width=5):
    tokens = split_on_whitespace(text)
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_pairs(shingle_sets, threshold_percent=80):
    pairs = itertools.combinations(sorted(shingle_sets.items()), 2)
    sizes = ((i, j, len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a & b)
    return [
        (i, j, intersection / union)
        for i, j, intersection, union in sizes
        if 100 * intersection >= threshold_percent * union
    ]


def assert_components(spark, texts_by_id):
    shingle_sets = {
        doc_id: get_shingle_set(text) for doc_id, text in texts_by_id.items()
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for i, j, _ in find_similar_pairs(shingle_sets):
        min_label, max_label = sorted([component_ids[i], component_ids[j]])
        component_ids = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in component_ids.items()
        }
    actual = collect_by_id(near_duplicate_components(make_dirty_df(spark, texts_by_id)))
    assert {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in actual.items()
    } == {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def test_components_match_brute_force_with_hot_shingles_and_executor_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "FEW_PAIRS_PER_POSTING", 0)
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 20_000)
    monkeypatch.setattr(shingles, "MIN_PROBES", 1)
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 4)
    with losing_executors(spark):
        assert_components(spark, CORPUS)


def test_finds_all_similar_pairs_without_broadcast(spark, as_if_huge):
    shingle_sets = {doc_id: get_shingle_set(text, 3) for doc_id, text in CORPUS.items()}
    canonical_ids = {
        doc_id: (
            min(key for key in shingle_sets if shingle_sets[key] == doc_shingles)
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingle_sets.items()
    }
    pairs_df, members_df = similar_pairs(
        make_dirty_df(spark, CORPUS), SimilarityConfig(percent=65, width=3)
    )
    assert collect_sorted_rows(members_df) == [
        (doc_id, len(shingle_sets[doc_id]), canonical_ids[doc_id])
        for doc_id in sorted(shingle_sets)
    ]
    assert collect_sorted_rows(pairs_df) == find_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}, 65
    )


def test_large_near_duplicate_cluster_needs_at_most_one_comparison_per_document(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_verify = jaccard_join._verify
    candidate_counts = []
    original = words(rng, 200)
    rows = [(n, apply_random_edits(rng, original, 1)) for n in range(600)] + [
        (n, " ".join(original)) for n in range(600, 900)
    ]

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    components_df = near_duplicate_components(frame(spark, TEXT_SCHEMA, rows))
    assert (
        collect_sorted_rows(components_df.groupBy("component_id").count()) == [(0, 900)]
        and sum(candidate_counts) <= 601
    )


def test_templated_page_pairs_are_pruned_before_verification(spark, monkeypatch):
    rng = random.Random(2)
    original_verify = jaccard_join._verify
    candidate_counts = []
    pages = [
        [
            f"a{slot} b{slot} c{slot} d{slot} v{slot}x{rng.randrange(3)}"
            for slot in range(40)
        ]
        for _ in range(300)
    ]
    # Each variant differs from its source page in at most the last four slots; some pairs barely meet the threshold.
    pages += [
        [*page[:36], *other[36:]] for page in pages[:20] for other in pages[20:23]
    ]

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    assert_components(spark, dict(enumerate(map(" ".join, pages))))
    assert len(candidate_counts) > 1 and sum(candidate_counts) < 2 * len(pages)


def test_signatures_bound_overlap_and_never_prune_intersecting_prefixes(spark):
    rng = random.Random(3)
    signatures = Signatures(parity_words=2, orders=3)
    tokens = [rng.getrandbits(64) - 2**63 for _ in range(150)]
    shingle_sets = [rng.sample(tokens, rng.randrange(9, 150)) for _ in range(40)]
    rows = [
        (doc_id, hashes, [hashes[:3], hashes[3:6], hashes[:9]])
        for doc_id, hashes in enumerate(shingle_sets)
    ]
    signatures_df = signatures.of(
        frame(
            spark,
            "doc_id long, shingles array<long>, prefixes array<array<long>>",
            rows,
        )
    )
    pairs = itertools.product(collect_sorted_rows(signatures_df), repeat=2)
    pairs_df = frame(
        spark,
        "i long, a array<long>, j long, b array<long>",
        [left + right for left, right in pairs],
    )
    filter_cols = signatures.most_overlap(
        pairs_df.a, pairs_df.b
    ), signatures.prefixes_may_meet(pairs_df.a, pairs_df.b)
    actual = pairs_df.select("i", "j", *filter_cols).collect()
    for i, j, max_overlap, may_intersect in actual:
        assert max_overlap >= len({*shingle_sets[i]} & {*shingle_sets[j]})
        assert may_intersect >= all(
            {*rows[i][2][order]} & {*rows[j][2][order]} for order in (1, 2)
        )
    assert sum(row[3] for row in actual) < 0.2 * len(actual)


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
