"""Test winnowing against a brute-force search for every benchmark window at every position."""

import random

import pytest

from tallywick.llm import bloom, decontamination
from tallywick.llm.decontamination import drop_contaminated, find_contamination
from tallywick.operators.joins import lookup
from tallywick.sources.scratch import snapshot
from tests.helpers import frame, get_query_plan, collect_sorted_rows
from tests.llm.samples import (
    TEXT_SCHEMA,
    collect_by_id,
    make_corpus,
    split_alphanumeric_words,
    generate_text,
    make_dirty_df,
)

ITEM_SCHEMA = "item_id bigint, text string"
RNG = random.Random(0)
PASSAGE = generate_text(1, 40).split()


def generate_small_vocab_text(n_words):
    """Generate text from a two-word vocabulary so that windows and their k-grams repeat by chance."""
    return " ".join(RNG.choices("pq", k=n_words))


LONG_ITEMS = [
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[5:20])),
    (9, generate_small_vocab_text(30)),
    (3, "z " * 12),
    (4, None),
]
SHORT_ITEMS = [
    (5, "One!"),
    (6, "éa İi"),
    (7, generate_small_vocab_text(7)),
    (None, generate_small_vocab_text(9)),
    (8, "--"),
    LONG_ITEMS[0],
]
CORPUS = make_corpus(
    *(
        f"{generate_text(start, start)} {' '.join(PASSAGE[start : start + 10])} zz"
        for start in range(31)
    ),
    " ".join(PASSAGE[:9]),
    ",\n".join(PASSAGE).upper(),
    f"{generate_text(2, 30_000)} {' '.join(PASSAGE[-10:])}",
    "z " * 25,
    *(generate_small_vocab_text(n_words) for n_words in range(0, 200, 9)),
)


def brute_force_overlap(text, items):
    doc_words = split_alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_alphanumeric_words(item_text)
        window_size = min(len(item_words), 10)
        windows = {
            tuple(item_words[start : start + window_size])
            for start in range(len(item_words) - window_size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + window_size]) in windows:
                hit_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


def assert_matches_brute_force(spark, items):
    actual = collect_by_id(
        find_contamination(
            make_dirty_df(spark, CORPUS), frame(spark, ITEM_SCHEMA, items)
        )
    )
    assert actual.keys() == CORPUS.keys()
    for doc_id, row in actual.items():
        hit_positions = [
            span["first_word"] + offset
            for span in row["spans"]
            for offset in range(span["n_words"])
        ]
        assert (
            row["n_words"],
            row["n_hit"],
            hit_positions,
            row["item_ids"],
        ) == brute_force_overlap(CORPUS[doc_id], items)


@pytest.mark.parametrize(
    "items", [LONG_ITEMS + SHORT_ITEMS, LONG_ITEMS + SHORT_ITEMS[2:], []]
)
def test_finds_every_occurrence(spark, items):
    assert_matches_brute_force(spark, items)


def test_matches_brute_force_without_broadcast(spark, as_if_huge):
    assert_matches_brute_force(spark, LONG_ITEMS + SHORT_ITEMS)


def test_matches_brute_force_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    assert_matches_brute_force(spark, LONG_ITEMS)


def test_unmatched_fingerprints_and_windows_are_pruned_before_joins(spark, monkeypatch):
    """Pruning must hold even with a single-word item, or an item that starts with the most frequent corpus word."""
    join_stats = {}

    def lookup_spy(df, lookup_table, on):
        join_stats[on[0]] = (
            df.dtypes,
            df.count(),
            getattr(lookup_table, "rows", lookup_table).count(),
        )
        return lookup(df, lookup_table, on)

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    items = [
        *((n, generate_text(n, 100, "bb")) for n in range(300)),
        (300, "unheard"),
        (301, "ka b c d e f g"),
    ]
    docs = [
        *((n, generate_text(n, 500)) for n in range(200)),
        (200, f"{generate_text(0, 30)} {generate_text(7, 12, 'bb')}"),
    ]
    result_df = find_contamination(
        frame(spark, TEXT_SCHEMA, docs), frame(spark, ITEM_SCHEMA, items)
    )
    assert collect_sorted_rows(
        result_df.where("n_hit > 0").select("doc_id", "n_hit", "item_ids")
    ) == [(200, 12, ["7"])]
    dtypes, n_doc_fingerprints, n_item_fingerprints = join_stats["fingerprint"]
    assert (
        {dtype for _, dtype in dtypes} == {"int", "bigint"}
        and n_doc_fingerprints < 1_200
        and n_item_fingerprints > 7_000
    )
    assert max(join_stats["window"][1:]) < 150


def test_drop_contaminated_preserves_clean_rows_and_uses_no_python_udfs(
    spark, monkeypatch, capsys
):
    snapshot_dfs = []
    docs_df = make_dirty_df(spark, CORPUS)
    monkeypatch.setattr(
        decontamination,
        "snapshot",
        lambda df, **kwargs: snapshot_dfs.append(df) or snapshot(df, **kwargs),
    )
    clean_df = drop_contaminated(docs_df, frame(spark, ITEM_SCHEMA, LONG_ITEMS))
    expected = {
        doc_id: text
        for doc_id, text in CORPUS.items()
        if not brute_force_overlap(text, LONG_ITEMS)[1]
    }
    assert (
        clean_df.columns == docs_df.columns
        and {doc_id: row["text"] for doc_id, row in collect_by_id(clean_df).items()}
        == expected
    )
    plans = "".join(get_query_plan(df, capsys) for df in [*snapshot_dfs, clean_df])
    assert not any(name in plans for name in ("EvalPython", "InPandas", "InArrow"))
