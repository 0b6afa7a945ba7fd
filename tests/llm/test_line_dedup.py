"""Tests for patience diff alignment and line-level deduplication."""

import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tallywick.llm.line_dedup import (
    LineDedupRules,
    find_copied_blocks,
    dedup_lines,
    drop_copied_lines,
    patience_matches,
)
from tests.helpers import frame
from tests.llm.samples import (
    TEXT_SCHEMA,
    collect_by_id,
    make_corpus,
    generate_text,
    make_dirty_df,
)

SERIAL_COUNTER = itertools.count(1_000)


def make_unique_lines(n_lines=1, n_words=12):
    return [
        f"{next(SERIAL_COUNTER)} {generate_text(next(SERIAL_COUNTER), n_words - 1)}"
        for _ in range(n_lines)
    ]


def make_annotated_corpus():
    """Return each document as a list of lines, with the lines expected to be removed wrapped in tuples."""
    block_a = make_unique_lines(3)
    block_b = make_unique_lines(2)
    boilerplate = make_unique_lines()
    passage = make_unique_lines(9, 6)
    long_doc = make_unique_lines(5_000)
    return [
        [*block_a, "short one", *make_unique_lines(), *block_b],
        [
            *make_unique_lines(),
            (block_a[0], "", f"  {block_a[1]}\r"),
            "",
            *make_unique_lines(),
        ],
        [
            tuple(block_b),
            *make_unique_lines(),
            tuple(block_a),
            *make_unique_lines(),
            tuple(block_b),
        ],
        [*make_unique_lines(), "short one"],
        [tuple(block_a)],
        make_unique_lines() * 3,
        [*make_unique_lines(), *boilerplate],
        *([*make_unique_lines(), tuple(boilerplate)] for _ in range(14)),
        [*passage, *make_unique_lines()],
        *([*make_unique_lines(), tuple(passage)] for _ in range(40)),
        long_doc,
        [tuple(long_doc[:2_500]), *make_unique_lines(), tuple(long_doc[:2_500:-1])],
    ]


def text_of(parts, deleted=False):
    lines = (
        [part] if isinstance(part, str) else [] if deleted else part for part in parts
    )
    return "\n".join(itertools.chain(*lines))


ANNOTATED_CORPUS = make_annotated_corpus()
CORPUS = make_corpus(*map(text_of, ANNOTATED_CORPUS))
EXPECTED = make_corpus(*(text_of(parts, deleted=True) for parts in ANNOTATED_CORPUS))


def test_patience_diff_anchors_on_unique_lines():
    assert patience_matches("x}a}b}y", "z}b}a}w") == [(3, 1), (4, 2), (5, 3)]
    assert patience_matches("aaab", "aacb") == [(0, 0), (1, 1), (3, 3)]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("abcdef", max_size=12), st.text("abcdef", max_size=12))
def test_alignment_pairs_equal_lines_in_order(left, right):
    matches = patience_matches(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in itertools.pairwise(matches))


def test_removes_only_duplicate_blocks(spark):
    actual = collect_by_id(dedup_lines(make_dirty_df(spark, CORPUS)))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == EXPECTED
    original_id, duplicate_id = sorted(CORPUS)[:2]
    assert actual[original_id]["removed"] is None
    assert actual[duplicate_id]["removed"] == {
        "lines": [1, 2, 3],
        "source_ids": [original_id],
    }


def test_drops_only_emptied_documents_without_broadcast(spark, as_if_huge):
    docs_df = make_dirty_df(spark, CORPUS)
    deduped_df = drop_copied_lines(docs_df)
    expected = {
        doc_id: (text, "own")
        for doc_id, text in EXPECTED.items()
        if text or not CORPUS[doc_id]
    }
    assert deduped_df.columns == docs_df.columns
    assert {
        doc_id: (row["text"], row["removed"])
        for doc_id, row in collect_by_id(deduped_df).items()
    } == expected


def assert_marked_lines_removed(spark, annotated_docs):
    actual = collect_by_id(
        dedup_lines(frame(spark, TEXT_SCHEMA, enumerate(map(text_of, annotated_docs))))
    )
    assert [actual[doc_id]["text"] for doc_id in sorted(actual)] == [
        text_of(parts, deleted=True) for parts in annotated_docs
    ]


def test_removes_duplicate_block_regardless_of_document_frequency(spark):
    annotated_docs = []
    for block in (
        make_unique_lines(1, 12),
        make_unique_lines(1, 10),
        make_unique_lines(5, 2),
    ):
        annotated_docs += [
            [*make_unique_lines(), *block],
            *(
                [*make_unique_lines(), tuple(block), *make_unique_lines()]
                for _ in range(12)
            ),
            [tuple(block)],
        ]
    assert_marked_lines_removed(spark, annotated_docs)


def test_removes_frequent_short_line_at_end_of_duplicate_block(spark):
    line = make_unique_lines()
    duplicates = (
        [*make_unique_lines(), (*line, "the end"), *make_unique_lines()]
        for _ in range(12)
    )
    assert_marked_lines_removed(spark, [line, [tuple(line), "the end"], *duplicates])


def test_removes_duplicate_short_documents_but_keeps_their_lines_in_other_documents(
    spark,
):
    annotated_docs = []
    for short_doc in (["Yes."], ["see you", "", "soon"]):
        annotated_docs += [
            [*make_unique_lines(), *short_doc],
            short_doc,
            *([tuple(short_doc)] for _ in range(12)),
            [*short_doc, *make_unique_lines()],
        ]
    assert_marked_lines_removed(spark, annotated_docs)


def test_removes_short_aligned_block_only_alongside_long_block(spark):
    block = make_unique_lines(2)
    original = [*block, *make_unique_lines(), "short one"]
    unrelated = [*make_unique_lines(), "short one"]
    assert_marked_lines_removed(
        spark,
        [
            original,
            [tuple(block), *make_unique_lines(), ("short one",), *make_unique_lines()],
            unrelated,
        ],
    )


def test_removes_single_duplicate_line_meeting_word_or_character_threshold(spark):
    annotated_docs = []
    for line in ("ka ki ko na no", "語" * 30):
        annotated_docs += [
            [line, *make_unique_lines()],
            *([*make_unique_lines(), (line,), *make_unique_lines()] for _ in range(12)),
        ]
    annotated_docs += [
        [*make_unique_lines(), line] for line in ("ka ki ko na", "語" * 29) * 2
    ]
    assert_marked_lines_removed(spark, annotated_docs)


def test_finds_all_duplicate_passages_of_frequent_lines_without_false_positives(spark):
    rng = random.Random(0)
    lines = make_unique_lines(4, 3)
    docs = [rng.choices(lines, k=rng.randrange(1, 25)) for _ in range(40)]
    rules = LineDedupRules(rare_documents=2, passage_words=12, block_words=12)
    texts = list(map("\n".join, docs))
    removed_lines = set()
    for doc_id, source_id, first_line, last_line in find_copied_blocks(
        frame(spark, TEXT_SCHEMA, enumerate(texts)), rules
    ).collect():
        assert (
            source_id < doc_id
            and "\n".join(docs[doc_id][first_line : last_line + 1]) in texts[source_id]
        )
        assert (
            last_line - first_line >= 3
            or docs[doc_id][first_line : last_line + 1]
            == docs[doc_id]
            == docs[source_id]
        )
        removed_lines.update(
            (doc_id, line) for line in range(first_line, last_line + 1)
        )
    seen, expected = set(), set()
    for doc_id, doc_lines in enumerate(docs):
        windows = [
            tuple(doc_lines[start : start + 4]) for start in range(len(doc_lines) - 3)
        ]
        expected.update(
            (doc_id, start + offset)
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(4)
        )
        expected.update(
            (doc_id, line)
            for line in range(len(doc_lines))
            if doc_lines in docs[:doc_id]
        )
        seen.update(windows)
    assert removed_lines == expected
