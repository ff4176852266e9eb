"""Token shards round-trip the tokenizers library's output exactly and support token lookups."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from careatlas.llm import queries
from careatlas.llm.kernels.vocabulary import TOKEN_ID_DTYPE
from careatlas.llm.kernels.wavelet import ShapedMatrix, WaveletMatrix
from careatlas.llm.token_store import TokenStore
from careatlas.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_text,
    with_clashing_columns,
)


def unpack_token_ids(row):
    return np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize("size", [1, 63, 64, 511, 512, 513, 5000])
@pytest.mark.parametrize("alphabet", [1, 5, 256, 200_000])
@pytest.mark.parametrize("kind", [WaveletMatrix, ShapedMatrix])
def test_wavelet_matrix_queries_match_raw_sequence(kind, size, alphabet):
    ids = np.random.default_rng(size).integers(alphabet, size=size)
    matrix = kind.load(size, *kind.of(ids).stored())
    assert (
        matrix.sequence().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    query_tokens = [*ids[:5].tolist(), 0, alphabet, 2**20, -1]
    assert matrix.count(np.array(query_tokens)).tolist() == [
        (ids == token).sum() for token in query_tokens
    ]
    for token in query_tokens:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


def test_reads_multiple_shards_as_one_sequence(spark, tmp_path, tiny_tasks):
    tokenizer = load_reference_tokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(40_000, "long"),
        *[generate_text(30, seed) for seed in range(60)],
    ]
    rows = list(enumerate(texts, start=-5))
    docs_df = with_clashing_columns(documents(spark, rows[::-1]))
    TokenStore.write(docs_df, str(tmp_path / "store"), shard_tokens=200)
    store = TokenStore.open(spark, str(tmp_path / "store"))
    assert len(store.part_starts) > 1
    assert len(list(tmp_path.glob("store/*.parquet"))) == store.shards.count() > 10

    corpus = [
        (token, doc_id)
        for doc_id, text in rows
        for token in [*tokenizer.encode(text or "").ids, 0]
    ]
    indexed_tokens = [(position, *entry) for position, entry in enumerate(corpus)]
    stored_rows = sorted(store.documents().collect())
    assert [
        (r.start + offset, token, r.doc_id)
        for r in stored_rows
        for offset, token in enumerate(unpack_token_ids(r))
    ] == indexed_tokens
    assert all(row.n_tokens == len(unpack_token_ids(row)) for row in stored_rows)

    positions = [0, 17, len(corpus) // 2, len(corpus) - 1]
    actual = store.tokens_at([-1, *positions, len(corpus)]).collect()
    assert sorted(map(tuple, actual)) == [
        indexed_tokens[position] for position in positions
    ]
    query_tokens = [0, corpus[-3][0], 50256, 49_999]
    assert dict(store.counts(query_tokens).collect()) == Counter(
        token for token, _ in corpus if token in query_tokens
    )
    actual = store.occurrences(query_tokens).collect()
    assert sorted(map(tuple, actual)) == [
        entry for entry in indexed_tokens if entry[1] in query_tokens
    ]


def test_stores_all_rows_with_null_or_duplicate_ids(spark, tmp_path):
    docs_df = documents(spark, [(2, "b"), (1, "a"), (None, "c"), (1, "a")])
    stored_rows = (
        TokenStore.write(docs_df, str(tmp_path / "store"))
        .documents()
        .orderBy("start")
        .collect()
    )
    assert [(row.doc_id, row.start) for row in stored_rows] == [
        (None, 0),
        (1, 2),
        (1, 4),
        (2, 6),
    ]


def test_empty_table_produces_empty_store(spark, tmp_path):
    store = TokenStore.write(documents(spark, []), str(tmp_path / "store"))
    assert store.documents().count() == store.counts([0]).count() == 0
    assert store.tokens_at([0]).count() == 0


def test_supports_custom_tokenizer(spark, tmp_path):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Two  Words, unevenly spaced"
    store = TokenStore.write(
        documents(spark, [(1, text)]), str(tmp_path / "store"), path, end_id=7
    )
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert unpack_token_ids(store.documents().first()) == [*expected, 7]


def test_job_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = load_reference_tokenizer()
    expected = []
    start = 0
    for row in sorted(read_table(spark, sample_dir, "documents").collect()):
        ids = np.array([*tokenizer.encode(row.text).ids, 0], TOKEN_ID_DTYPE)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, sample_dir).collect()))
        == expected
    )
