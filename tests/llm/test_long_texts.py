"""Test every text report on a 20 MB document, with the content to detect at the very end to catch truncation."""

import itertools

import pytest

from tallywick.llm import reports
from tests.llm.samples import generate_text
from tests.llm.test_pipeline import write_tables
from tests.llm.test_reports import run_reports_concurrently
from tests.llm.test_token_alignment import PIECES
from tests.llm.test_tokens import ids_of

LINE = (
    " ".join(map("".join, itertools.batched(generate_text(0, 6_000).split(), 3))) + "\n"
)
N_LINES = 20_000_000 // len(LINE) + 1
# The insult is synthetic test data.
ENDING = f"{generate_text(1, 40, 'bb')} under the MIT License idiot"
N_WORDS = 2_000 * N_LINES + 45
LONG_DOC_ID = 100


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    rows = [
        (n, generate_text(n + 2, 200, lang), lang, None, None)
        for n, lang in zip(range(40), itertools.cycle(["aa", "bb"]))
    ]
    rows += [
        (40, ENDING, None, None, None),
        (LONG_DOC_ID, LINE * N_LINES + ENDING, None, None, None),
    ]
    tables = {
        "documents": rows,
        "benchmark": [(7, generate_text(1, 12, "bb"))],
        "labels": [(40, 1, 1), (LONG_DOC_ID, 1, 0)],
    }
    report_fns = [
        reports.text_probabilities,
        reports.near_duplicates,
        reports.toxicity_scores,
        reports.aligned_tokens,
        reports.benchmark_overlap,
        reports.predicted_languages,
        reports.deduplicated_lines,
        reports.stored_tokens,
        reports.packed_pieces,
        reports.license_labels,
    ]
    futures = run_reports_concurrently(
        spark,
        write_tables(spark, tmp_path_factory.mktemp("long"), **tables),
        report_fns,
    )
    return (
        lambda report_fn: futures[report_fn]
        .result()
        .to_pandas()
        .query(f"doc_id == {LONG_DOC_ID}")
        .squeeze()
    )


def n_tokens(encode):
    """Extrapolate the long document's token count, which grows linearly with the number of lines."""
    one_line_count, two_line_count = (len(encode(LINE * n + ENDING)) for n in (1, 2))
    return one_line_count + (two_line_count - one_line_count) * (N_LINES - 1)


def test_all_tokens_are_stored_packed_and_aligned(found):
    assert (
        found(reports.stored_tokens).n_tokens
        == found(reports.packed_pieces).length.sum()
        == n_tokens(ids_of)
    )
    aligned = found(reports.aligned_tokens)
    assert (aligned.n_a, aligned.n_b) == (
        n_tokens(lambda text: ids_of(f" {text}")) - 1,
        n_tokens(PIECES.encode),
    )
    assert (
        aligned.count_sum
        >= aligned.n_links
        == aligned.n_a + aligned.n_b - aligned.n_groups
    )


def test_detects_content_at_end_of_document(found):
    overlap = found(reports.benchmark_overlap)
    licenses = found(reports.license_labels)
    assert (overlap.n_words, overlap.n_hit, licenses.last_word, licenses.labels) == (
        N_WORDS,
        12,
        N_WORDS - 5,
        "mit",
    )
    deduped = found(reports.deduplicated_lines)
    assert (deduped.n_lines_removed, deduped.first_source_id, len(deduped.text)) == (
        1,
        40,
        len(LINE) * N_LINES - 1,
    )
    tokens = (LINE * 2 + ENDING).lower().split()
    assert found(reports.near_duplicates).n_shingles == len(
        {tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)}
    )


def test_scores_entire_document(found):
    scores = found(reports.text_probabilities)
    language = found(reports.predicted_languages)
    assert (scores.n_tokens, scores.n_bytes) == (
        N_WORDS + 1,
        len(LINE) * N_LINES + len(ENDING.encode()) + 1,
    )
    assert language.lang_pred == "aa" and language.n_spans > 1
    assert 0 <= found(reports.toxicity_scores).score <= 1
