"""Test the built-in corpus reports and the pipeline on sample and empty tables."""

import hashlib
import json
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from tallywick.llm import reports, reports_sql
from tallywick.llm.corpus import SCHEMAS
from tests.comparison import assert_same_rows
from tests.helpers import frame
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_token_alignment import reference_results
from tests.llm.test_tokens import ids_of
from tests.llm.test_web_archive import reference_records

REPORTS = [
    reports.near_duplicates,
    reports.text_probabilities,
    reports.toxicity_scores,
    reports.benchmark_overlap,
    reports.deduplicated_lines,
    reports.nearest_neighbours,
    reports.stored_tokens,
    reports.packed_pieces,
    reports.license_labels,
    reports.predicted_languages,
    reports.aligned_tokens,
    reports.archived_pages,
]


def run_reports_concurrently(spark, data_dir, report_fns):
    """Return a future for each report. They run in a thread pool because one small report leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            report: pool.submit(lambda report=report: report(spark, data_dir).toArrow())
            for report in report_fns
        }


@pytest.fixture(scope="module")
def results(spark, small_tables):
    return run_reports_concurrently(spark, small_tables, REPORTS)


@pytest.fixture(scope="module")
def documents(small_tables):
    return pd.read_parquet(f"{small_tables}/documents.parquet").sort_values("doc_id")


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (reports.benchmark_overlap, reports_sql.BENCHMARK_OVERLAP),
        (reports.near_duplicates, reports_sql.NEAR_DUPLICATES),
        (reports.text_probabilities, reports_sql.UNIGRAM_SCORES),
        (reports.license_labels, reports_sql.LICENSE_PHRASES),
    ],
    ids=["overlap", "duplicates", "unigrams", "phrases"],
)
def test_leading_report_columns_match_reference_sql(
    results, small_tables, report, statement
):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_tables}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(statement))
    assert_same_rows(
        results[report].result().select(range(expected.num_columns)), expected
    )


def test_stored_token_checksums_match_tokenizer_output(results, documents):
    actual = results[reports.stored_tokens].result().sort_by("doc_id").to_pandas()
    ids = [np.array(ids_of(text), "<u4") for text in documents.text]
    assert list(actual.ids_crc32) == list(map(zlib.crc32, ids))
    assert list(actual.start + actual.n_tokens) == list(np.cumsum(list(map(len, ids))))


def test_packing_pads_under_one_percent(results):
    actual = results[reports.packed_pieces].result().to_pandas()
    sequence_lengths = actual.groupby("sequence_id").length.sum()
    by_document = actual.groupby("doc_id")
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 0.99 * 1024
    assert (by_document.length.sum() == by_document.doc_tokens.first()).all()


def test_ppm_beats_byte_frequency_baseline_on_held_out_text(results, documents):
    actual = results[reports.text_probabilities].result().to_pandas().query("held_out")
    counts = np.unique(
        np.frombuffer(" ".join(documents.text).encode().lower(), np.uint8),
        return_counts=True,
    )[1]
    assert actual.bits_per_byte.median() < -0.7 * np.average(
        np.log2(counts / counts.sum()), weights=counts
    )


def test_line_dedup_empties_duplicate_documents_and_counts_removed_lines(
    results, documents
):
    actual = documents.merge(
        results[reports.deduplicated_lines].result().to_pandas(),
        on="doc_id",
        validate="1:1",
    )
    assert (
        len(actual) == len(documents)
        and ((actual.text_x == actual.text_y) == (actual.n_lines_removed == 0)).all()
    )
    duplicates = actual[actual.text_x.duplicated()]
    assert len(duplicates) > 20 and (duplicates.text_y.str.strip() == "").all()


def test_license_labels_combine_base_labels_and_best_matches(results):
    rows = results[reports.license_labels].result().to_pylist()
    assert any(row["labels"] != row["base_labels"] for row in rows)
    for row in rows:
        best_labels = {
            match["stated_label"]
            for match in json.loads(row["matches"])
            if match["is_best"]
        }
        assert row["labels"] == ",".join(
            sorted(best_labels.union(row["base_labels"].split(",")) - {""})
        )


def test_language_id_accuracy_on_held_out_documents(results, documents):
    actual = documents.merge(
        results[reports.predicted_languages].result().to_pandas()
    ).query("held_out")
    assert len(actual) > 200 and (actual.lang == actual.lang_pred).mean() >= 0.98


def test_toxicity_f1_on_held_out_documents(results, small_tables):
    labels = pd.read_parquet(f"{small_tables}/labels.parquet")
    actual = labels.merge(results[reports.toxicity_scores].result().to_pandas()).query(
        "held_out"
    )
    assert (
        2
        * (actual.predicted * actual.toxic).sum()
        / (actual.predicted + actual.toxic).sum()
        >= 0.8
    )


def test_nearest_neighbour_recall(spark, results, small_tables):
    embeddings = pd.read_parquet(f"{small_tables}/embeddings.parquet").sort_values(
        "vec_id"
    )
    result_df = spark.createDataFrame(results[reports.nearest_neighbours].result())
    assert (
        compute_recall(
            result_df, np.stack(embeddings.embedding), range(0, len(embeddings), 100)
        )
        >= 0.9
    )


def test_token_alignments_match_reference(results, documents):
    rows, _ = reference_results(
        dict(zip(documents.doc_id, documents.text, strict=True))
    )
    expected = [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in rows
    ]
    assert (
        sorted(
            tuple(row.values())
            for row in results[reports.aligned_tokens].result().to_pylist()
        )
        == expected
    )


def test_archived_page_sizes_and_digests_match_reference(results, small_tables):
    pages = pd.read_parquet(f"{small_tables}/pages.parquet")
    records = reference_records(
        {page.page_id: (page.url, page.html) for page in pages.itertuples()}
    )
    expected = [
        (key, size, digest[5:], record_type, first, url)
        for key, record_type, url, size, digest, first, _ in records
    ]
    assert (
        sorted(
            tuple(row.values())
            for row in results[reports.archived_pages].result().to_pylist()
        )
        == expected
    )


@pytest.mark.parametrize("n_rows", [0, 2], ids=["empty", "all null"])
def test_empty_and_all_null_tables_preserve_output_schema(
    spark, results, tmp_path, n_rows
):
    for name, schema in SCHEMAS.items():
        rows = [(key, *[None] * schema.count(",")) for key in range(n_rows)]
        frame(spark, schema, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    futures = run_reports_concurrently(
        spark, str(tmp_path), [corpus_pipeline.run, *REPORTS]
    )
    for job, future in futures.items():
        assert future.result().num_rows == n_rows * (
            job not in (corpus_pipeline.run, reports.nearest_neighbours)
        )
    assert all(
        futures[report].result().schema.types == results[report].result().schema.types
        for report in REPORTS
    )
