"""Test that the streaming BPE encoder and decoder match ``tokenizers`` for any input chunking."""

from __future__ import annotations

import hashlib
import json
import os
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careatlas.llm import bpe, queries
from careatlas.llm.kernels.transducer import (
    StreamDecoder,
    StreamEncoder,
    ascii_stand_ins,
)
from careatlas.llm.kernels.vocabulary import (
    TOKEN_ID_DTYPE,
    ByteVocabulary,
    CachedWordEncoder,
)
from careatlas.llm.tasks import read_tokenizer_json
from careatlas.operators.frames import create_small_dataframe
from careatlas.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"'sdlre 1.!\n\t\xa0\u2003é漢😀\x1c<|>",
    *(
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
        "endoftext",
        "=" * 150,
        "ab" * 150,
        " " * 20,
        "0" * 300,
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=600, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary(json.loads(read_tokenizer_json(None)))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return StreamEncoder(vocabulary, ascii_stand_ins())


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return StreamDecoder(vocabulary)


@pytest.fixture(scope="module")
def memo(vocabulary, encoder):
    return CachedWordEncoder(vocabulary, lambda text: encoder.encode([text]))


def encode_reference_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_ID_DTYPE
    ).tobytes()


@HYPOTHESIS_SETTINGS
@given(text=TEXTS, size=st.integers(1, 40))
def test_encoder_matches_reference_for_any_chunk_size(library, encoder, text, size):
    chunks = [text[start : start + size] for start in range(0, len(text), size)]
    assert np.array(
        list(encoder.encode(chunks)), TOKEN_ID_DTYPE
    ).tobytes() == encode_reference_ids(library, text)


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(st.none() | TEXTS, min_size=1, max_size=5))
def test_cached_encoder_matches_reference(library, memo, texts):
    assert memo(pa.array(texts, pa.string())).to_pylist() == [
        encode_reference_ids(library, t) for t in texts
    ]


def test_cached_encoder_matches_reference_after_cache_overflow(
    library, memo, monkeypatch
):
    monkeypatch.setattr("careatlas.llm.kernels.vocabulary.REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert memo(pa.array([generate_text(300, seed)])).to_pylist() == [
            encode_reference_ids(library, generate_text(300, seed))
        ]


def test_encodes_unbounded_word_incrementally(library, encoder):
    prefix_ids = list(islice(encoder.encode(repeat("thereafter")), 500))
    assert prefix_ids == library.encode("thereafter" * 1000).ids[:500]


def test_lookahead_covers_chained_merges():
    config = json.loads(read_tokenizer_json(None))
    base_vocab = {
        token: n for token, n in config["model"]["vocab"].items() if len(token) == 1
    }
    # The last pair merges first, so one more letter at the end shifts every pair before it.
    merges = [list(pair) for pair in pairwise("abcdefghij")][::-1]
    merged_vocab = {"".join(pair): 256 + n for n, pair in enumerate(merges)}
    config["model"] |= {"vocab": base_vocab | merged_vocab, "merges": merges}
    chain_encoder = StreamEncoder(ByteVocabulary(config), ascii_stand_ins())
    assert chain_encoder.lookahead == 9
    for prefix_length in range(12):
        ids = list(
            chain_encoder.encode("z" * prefix_length + "abcdefghij" + "abcdefghi")
        )
        expected_tokens = [
            *"z" * prefix_length,
            *"ab cd ef gh ij a bc de fg hi".split(),
        ]
        assert ids == [(base_vocab | merged_vocab)[token] for token in expected_tokens]


@HYPOTHESIS_SETTINGS
@given(
    ids=st.lists(st.integers(94, 255) | st.integers(0, 50300)), size=st.integers(1, 4)
)
def test_decoder_matches_reference_for_arbitrary_ids(library, decoder, ids, size):
    chunks = [
        np.array(ids[start : start + size], TOKEN_ID_DTYPE)
        for start in range(0, len(ids), size)
    ]
    assert "".join(decoder.decode(chunks)) == library.decode(
        ids, skip_special_tokens=False
    )


def test_edge_case_rows_round_trip_independently(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(60_000, "long"), "ab" * 40_000]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    for result in (bpe.decode(bpe.encode(docs)), bpe.round_trip(docs)):
        assert result.columns == [*docs.columns, "ids", "decoded"]
        rows = result.collect()
        assert [bytes(row.ids) for row in rows] == [
            encode_reference_ids(library, text) for text in texts
        ]
        assert [row.decoded for row in rows] == [text or "" for text in texts]


def test_handles_empty_tables_and_null_ids(spark):
    assert bpe.round_trip(documents(spark, [])).collect() == []
    assert (
        bpe.decode(create_small_dataframe(spark, [(None,)], "ids BINARY"))
        .first()
        .decoded
        == ""
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, []), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_encoding_report_matches_reference_digests(spark, sample_dir, library):
    def build_expected_row(row):
        ids = encode_reference_ids(library, row.text)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode())
        ]
        return (row.doc_id, len(ids) // 4, *digests)

    actual = sorted(map(tuple, queries.encoding_report(spark, sample_dir).collect()))
    assert actual == sorted(
        map(build_expected_row, read_table(spark, sample_dir, "documents").collect())
    )
