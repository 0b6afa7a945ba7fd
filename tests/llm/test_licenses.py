"""Test the containment join against a brute-force intersection of every block with every license template."""

import itertools
import random
import textwrap

import pytest

from tallywick.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from tallywick.llm.licenses import scan_licenses
from tests.llm.samples import (
    collect_by_id,
    make_corpus,
    split_alphanumeric_words,
    generate_text,
    make_dirty_df,
)

MIT_GRANT = TEMPLATES[1].text
EXPECTED_LICENSES = {
    "Released under the MIT\nLicense. CC BY-NC, cc by nc": ["cc-by-nc", "mit"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "Licensed under CC BY-SA 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-sa",
    ],
    textwrap.indent(textwrap.fill(MIT_GRANT.replace("person", "party"), 40), " * "): [
        "mit"
    ],
    " ".join(sorted(split_alphanumeric_words(MIT_GRANT))): [],
    "ends with under the mit": [],
    "license apache license version 20": [],
    f"{generate_text(0, 30_000)} Apache License, Version 2.0": ["apache-2"],
}


def make_corrupted_notices():
    """Yield license notices with words deliberately dropped at random, so some fall just below the match threshold."""
    rng = random.Random(0)
    for seed, template in enumerate(TEMPLATES * 3):
        sampled_words = [word for word in template.text.split() if rng.random() > 0.1]
        yield " ".join(
            [
                generate_text(seed, rng.randrange(300)),
                *sampled_words,
                generate_text(seed, rng.randrange(50)),
            ]
        )


CORPUS = make_corpus(*EXPECTED_LICENSES, *make_corrupted_notices())


@pytest.fixture(scope="module")
def found(spark):
    rows = collect_by_id(scan_licenses(make_dirty_df(spark, CORPUS)))
    assert rows.keys() == CORPUS.keys()
    return rows


def test_candidate_filters_have_no_false_negatives(found):
    tokenized_templates = [
        (template.label, split_alphanumeric_words(template.text))
        for template in TEMPLATES
    ]
    stride = max(len(tokens) for _, tokens in tokenized_templates)
    template_bigrams = [
        (label, set(itertools.pairwise(tokens)))
        for label, tokens in tokenized_templates
    ]
    for doc_id, row in found.items():
        doc_words, expected = split_alphanumeric_words(CORPUS[doc_id]), []
        for start in range(0, len(doc_words), stride):
            block_bigrams = set(
                itertools.pairwise(doc_words[start : start + 2 * stride + 1])
            )
            overlaps = (
                (label, len(block_bigrams & bigrams), len(bigrams))
                for label, bigrams in template_bigrams
            )
            expected += [
                (start, label, overlap / size)
                for label, overlap, size in overlaps
                if 100 * overlap >= 80 * size
            ]
        assert [tuple(match.values())[:3] for match in row["matches"]] == sorted(
            expected
        )
        assert row["score"] == max(
            [bool(row["phrases"]), *(containment for _, _, containment in expected)]
        )


def test_finds_every_phrase_occurrence(found):
    for doc_id, row in found.items():
        doc_words = split_alphanumeric_words(CORPUS[doc_id])
        expected = [
            {"word": start, "label": label}
            for start in range(len(doc_words))
            for phrase, label in PHRASES.items()
            if doc_words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        assert (row["n_words"], row["phrases"]) == (len(doc_words), expected)


def test_best_match_in_license_family_determines_label(found):
    assert [
        found[doc_id]["labels"] for doc_id in sorted(found)[: len(EXPECTED_LICENSES)]
    ] == list(EXPECTED_LICENSES.values())


def test_adjacent_notices_produce_only_their_own_labels(spark):
    pairs = [
        (a, b)
        for a, b in itertools.product(TEMPLATES, repeat=2)
        if a.family == b.family
    ]
    texts = {
        seed: f"{generate_text(seed, seed)} {a.text} and {b.text}"
        for seed, (a, b) in enumerate(pairs)
    }
    rows = collect_by_id(scan_licenses(make_dirty_df(spark, texts), phrases={}))
    assert [rows[seed]["labels"] for seed in texts] == [
        sorted({a.label, b.label}) for a, b in pairs
    ]


def test_detects_reworded_notice_next_to_exact_match_but_ignores_scattered_words(spark):
    exact_notice = "under the GNU Lesser General Public License, version 2.1"
    texts = {
        0: f"under the terms of the GNU General Public License, version 3, or {exact_notice}",
        1: f"{exact_notice}. See the GNU General Public License. {generate_text(0, 20)} Under the Apache License, Version 2.0",
    }
    rows = collect_by_id(scan_licenses(make_dirty_df(spark, texts)))
    assert [rows[doc_id]["labels"] for doc_id in texts] == [
        ["gpl-3", "lgpl-2.1"],
        ["apache-2", "lgpl-2.1"],
    ]


def test_label_includes_version_only_when_notice_states_it(spark):
    grant = next(
        template.text
        for template in TEMPLATES
        if template.label == "gpl-2" and "later" in template.text
    )
    expected = {
        "under the GNU General Public License, version 1": ["gpl"],
        "under the GNU Lesser General Public License, version 2": ["lgpl"],
        "under the GNU General Public License. This is the manual of version 3": [
            "gpl"
        ],
        grant.replace("version 2", "version 1"): ["gpl"],
        grant: ["gpl-2"],
    }
    rows = collect_by_id(scan_licenses(make_dirty_df(spark, dict(enumerate(expected)))))
    assert [rows[doc_id]["labels"] for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_dirty_df(spark, {}), [LicenseTemplate("mit", "mit", "MIT")])
