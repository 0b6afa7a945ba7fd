"""Small test corpora. All text is synthetic."""

import random
import re
from contextlib import contextmanager
from unittest import mock

from tallywick.sources import scratch
from tests.helpers import frame
from tests.test_lost_executors import simulate_executor_loss

TEXT_SCHEMA = "doc_id bigint, text string"

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko na no ta to shi mu ra".split(),
    "bb": "ber ung sch ein lich ver ach keit ü ß".split(),
    "cc": "да не ло ми ра ст ов ка же ы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 -- 5.6!",
    "one",
    "ONE",
    "Éa éa İi ǅ   x y \x00z",
    "it's  we'll\n\n 'd <|endoftext|> 日本語 😀😀 é \r\n",
    "x" * 70_000,
]


def words(rng, n_words, lang="aa"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words, lang="aa"):
    return " ".join(words(random.Random(seed), n_words, lang))


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def split_alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def make_corpus(*texts):
    """Map ascending IDs to ``texts``, then the edge-case texts. IDs have gaps and include negative and large values."""
    return {
        7 * index - 20 + 2**40 * (index > 5): text
        for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    }


def make_dirty_df(spark, texts_by_id):
    """Build a documents DataFrame with duplicate rows, a duplicate ID, a null ID and conflicting column names."""
    rows = list(texts_by_id.items())
    if rows:
        rows += [rows[0], rows[0], (rows[0][0], None), (None, rows[0][1])]
    random.Random(0).shuffle(rows)
    conflicting_cols = "count words key place size line lines score spans removed source_id n_words target".split()
    return (
        frame(spark, TEXT_SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", *(f"'own' AS {name}" for name in conflicting_cols))
    )


def collect_by_id(df):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by dropping all shuffle output and cached data after each write to scratch storage."""
    original_write = scratch.write_measured

    def write_then_lose_executors(*args, **kwargs):
        result = original_write(*args, **kwargs)
        simulate_executor_loss(spark)
        return result

    with mock.patch.object(scratch, "write_measured", write_then_lose_executors):
        yield
