"""The corpus pipeline applies every stage and preserves clean documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from careatlas.llm.kernels.vocabulary import TOKEN_ID_DTYPE
from careatlas.operators.frames import create_small_dataframe
from careatlas.sources.tables import read_table, write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    load_reference_tokenizer,
    generate_text,
    with_clashing_columns,
)

ITEM = generate_text(30, "item")


def run_pipeline(spark, data_dir, rows):
    docs_df = write_table(
        with_clashing_columns(documents(spark, rows)), str(data_dir), "documents"
    )
    benchmark_df = create_small_dataframe(
        spark, [(1, ITEM)], "item_id LONG, text STRING"
    )
    write_table(benchmark_df, str(data_dir), "benchmark")
    return docs_df, corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(80, n, language), language, "web")
        for n, language in enumerate([*SYLLABLES] * 15)
    ]
    # The credential is synthetic test data.
    text_with_secret = f"{generate_text(80, 'leak')} token=x8Kq2Lm9Zt4Rv7Wp"
    edge_cases = {
        100: None,
        101: "",
        102: "12 34",
        103: f"{clean_rows[0][1]} more",
        104: clean_rows[4][1],
    }
    edge_cases |= {
        105: f"{generate_text(60, 'host')} {ITEM}",
        106: text_with_secret,
        None: generate_text(40_000, "long"),
    }
    docs_df, tokens_df = run_pipeline(
        spark, tmp_path, [*clean_rows, clean_rows[1], *edge_cases.items()]
    )

    remaining_ids = {row.doc_id for row in docs_df.collect()}
    dropped_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = read_table(spark, str(tmp_path / "out"), name)
        assert stage_df.dtypes == docs_df.dtypes
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in stage_df.collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{100, 101, 102}, {103, 104}, {105}, set()]

    expected_texts = {row[0]: row[1] for row in clean_rows} | {None: edge_cases[None]}
    expected_texts[106] = f"{generate_text(80, 'leak')} token=<ASSIGN>"
    tokenizer = load_reference_tokenizer()
    rows = tokens_df.collect()
    assert len(rows) == len(expected_texts)
    for row in rows:
        ids = tokenizer.encode(expected_texts[row.doc_id]).ids
        assert np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() == ids
        assert row.lossless and (row.n_tokens, row.n_chars) == (
            len(ids),
            len(expected_texts[row.doc_id]),
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, stage):
    benchmark_df = create_small_dataframe(
        spark, [(None, None)], "item_id LONG, text STRING"
    )
    write_table(benchmark_df, str(tmp_path), "benchmark")
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, None)])
    )
    # Four rows contain no letters, and two duplicate another row's text.
    num_dropped = {"language_id": 4, "near_dedup": 2}.get(name, 0)
    assert (
        len(stage(spark, docs_df, str(tmp_path)).collect())
        == docs_df.count() - num_dropped
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [])[1].collect() == []
