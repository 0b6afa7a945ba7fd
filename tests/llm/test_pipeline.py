"""Test the corpus pipeline stages in isolation and end to end."""

import logging
import random
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from tallywick.llm.corpus import SCHEMAS
from tallywick.sources.scratch import snapshot
from tests.helpers import frame, collect_sorted_rows
from tests.llm.samples import (
    collect_by_id,
    make_corpus,
    generate_text,
    make_dirty_df,
    words,
)
from tests.llm.test_tokens import ids_of


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        frame(spark, SCHEMAS[name], rows).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean_texts = {
        doc_id: f"{generate_text(doc_id, 60)}\n{generate_text(-doc_id - 500, 60)}"
        for doc_id in range(30)
    }
    clean_texts[30] = generate_text(30, 30_000)
    dropped_by_stage = {
        "language_id": {100: None, 101: "", 102: "12 34"},
        "line_dedup": {103: clean_texts[0]},
        "jaccard_join": {104: clean_texts[1].replace("\n", " and ")},
        "decontamination": {105: f"{generate_text(200, 50)} {generate_text(201, 10)}"},
    }
    texts = clean_texts | {106: f"{generate_text(202, 20)}\n{generate_text(2, 60)}"}
    texts |= {
        doc_id: text
        for stage_texts in dropped_by_stage.values()
        for doc_id, text in stage_texts.items()
    }
    rows = [
        (doc_id, text, "aa" if doc_id % 9 else None, None, None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[3], (None, "ka", "aa", None, 2)]
    docs_df = frame(spark, SCHEMAS["documents"], rows).selectExpr("*", "0 AS size")
    write_tables(spark, tmp_path, benchmark=[(1, generate_text(201, 25))])

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    input_dtypes = docs_df.dtypes
    for name, stage in filter_stages:
        docs_df = snapshot(stage(spark, docs_df, str(tmp_path))).rows
        remaining_ids -= dropped_by_stage[name].keys()
        assert (
            docs_df.dtypes == input_dtypes
            and collect_by_id(docs_df).keys() == remaining_ids
        ), name
    expected = clean_texts | {106: generate_text(202, 20)}
    assert {
        key: (row["text"], row["n_chars"])
        for key, row in collect_by_id(docs_df).items()
    } == {key: (text, len(text)) for key, text in expected.items()}
    token_counts = dict(
        pack_stage(spark, docs_df, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert token_counts == {
        doc_id: len(ids_of(text)) for doc_id, text in expected.items()
    }


def test_keeps_unlabelled_corpus_and_drops_near_duplicates_after_line_dedup(
    spark, tmp_path, caplog
):
    rng = random.Random(0)
    lines = [words(rng, 30) for _ in range(20)]
    edited_lines = [
        [*line[:15], "changed", *line[16:]] if i % 2 else line
        for i, line in enumerate(lines)
    ]
    original, near_duplicate, excerpt = (
        "\n".join(map(" ".join, doc_lines))
        for doc_lines in (lines, edited_lines, lines[:10])
    )
    texts = {
        1: original,
        2: near_duplicate,
        3: f"{excerpt}\n{generate_text(1, 300)}",
        4: generate_text(2, 50),
        5: "12 34",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    with caplog.at_level(logging.INFO, corpus_pipeline.__name__):
        pieces_df = corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents=rows, benchmark=[])
        )
    expected = {1: original, 3: generate_text(1, 300), 4: texts[4]}
    assert collect_sorted_rows(pieces_df.groupBy("doc_id").sum("length")) == [
        (key, len(ids_of(text))) for key, text in expected.items()
    ]
    assert "no language could be learned" in caplog.text
    assert (
        "language_id took 5 rows and gave 4" in caplog.text
        and "jaccard_join took 4 rows and gave 3" in caplog.text
    )


def test_each_stage_handles_dirty_input_in_isolation(spark, tmp_path):
    texts = make_corpus(
        generate_text(0, 40),
        generate_text(1, 9_000),
        generate_text(0, 40),
        generate_text(2, 40),
    )
    first_id, _, duplicate_id, contaminated_id, *edge_case_ids = texts
    # The input table has the same ids, all with one unrelated text. Deduplication must not treat these rows as originals.
    unrelated_rows = [
        (doc_id, generate_text(9, 20), None, None, None) for doc_id in texts
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=unrelated_rows,
        benchmark=[(None, None), (1, generate_text(2, 12))],
    )
    labelled_df = make_dirty_df(spark, texts).selectExpr(
        "*", "'aa' AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    tied_df = labelled_df.filter(labelled_df.doc_id == first_id).fillna(
        "greater", "source"
    )
    docs_df = snapshot(labelled_df.union(tied_df)).rows

    with ThreadPoolExecutor() as pool:
        *filtered_dfs, packed_df = pool.map(
            lambda stage: snapshot(stage[1](spark, docs_df, data_dir)).rows,
            corpus_pipeline.STAGES,
        )
    for result_df, dropped_ids in zip(
        filtered_dfs,
        [
            edge_case_ids[:4],
            [duplicate_id],
            [duplicate_id, edge_case_ids[5]],
            [contaminated_id],
        ],
        strict=True,
    ):
        rows = collect_by_id(result_df)
        assert result_df.dtypes == docs_df.dtypes and (
            rows[first_id]["source"],
            rows[first_id]["size"],
        ) == ("greater", "own")
        assert {key: row["text"] for key, row in rows.items()} == {
            key: texts[key] for key in texts.keys() - dropped_ids
        }
    assert collect_sorted_rows(packed_df.groupBy("doc_id").sum("length")) == [
        (key, len(ids_of(text))) for key, text in texts.items()
    ]
