"""Shuffle-free byte-level BPE encoding and decoding using streaming transducers.

Token ids match the output of the ``tokenizers`` library without added special tokens. They are
stored in a binary column as little-endian unsigned 32-bit integers, ready for a data loader.
``tokenizer_path`` points to a tokenizer file; anything but a plain byte-level BPE is rejected.

The encoder resets to its initial state after every word, so it runs once per distinct word.
Words of any length stream through a fixed-size window. Rows are processed independently:
duplicates are preserved, null is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from careatlas.llm.frames import with_struct_fields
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
from careatlas.llm.tasks import (
    BatchTransform,
    cache_per_worker,
    sliced_udf,
    read_tokenizer_json,
)

# Number of characters or token ids passed to a transducer at a time.
CHUNK_SIZE = 8192


def encode(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``text`` without truncation and add the token ids as ``ids``."""
    make_encoder, _ = _build_codec_factories(docs_df.sparkSession, tokenizer_path)
    return docs_df.withColumn(
        "ids", sliced_udf(docs_df.sparkSession, make_encoder, "BINARY")("text")
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``ids`` and add the text as ``decoded``.

    Unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    _, make_decoder = _build_codec_factories(encoded_df.sparkSession, tokenizer_path)
    decoded = sliced_udf(encoded_df.sparkSession, make_decoder, "STRING")("ids")
    return encoded_df.withColumn("decoded", decoded)


def round_trip(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply ``encode`` and ``decode`` in one pass, for checking that the encoding is lossless."""
    make_encoder, make_decoder = _build_codec_factories(
        docs_df.sparkSession, tokenizer_path
    )

    def make_round_trip() -> BatchTransform:
        encode_batch = make_encoder()
        decode_batch = make_decoder()

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, decode_batch(ids)], ["ids", "decoded"]
            )

        return round_trip_batch

    result = sliced_udf(
        docs_df.sparkSession, make_round_trip, "ids BINARY, decoded STRING"
    )("text")
    return with_struct_fields(docs_df, result, ids="ids", decoded="decoded")


def _build_codec_factories(
    spark: SparkSession, tokenizer_path: str | None
) -> list[Callable[[], BatchTransform]]:
    """Return the encoder and decoder factories, each cached per worker."""
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    ascii_substitutes = ascii_stand_ins()
    if not ByteVocabulary.describes(json.loads(tokenizer_json)):
        raise ValueError("the tokenizer is not a plain byte-level BPE")
    get_vocab = cache_per_worker(
        spark, lambda: ByteVocabulary(json.loads(tokenizer_json))
    )

    def iter_chunks(values: Sequence) -> Iterator[Sequence]:
        return (
            values[start : start + CHUNK_SIZE]
            for start in range(0, len(values), CHUNK_SIZE)
        )

    def make_encoder() -> BatchTransform:
        encoder = StreamEncoder(get_vocab(), ascii_substitutes)
        cached_encoder = CachedWordEncoder(
            get_vocab(), lambda text: encoder.encode(iter_chunks(text))
        )
        return lambda texts: cached_encoder(texts).cast(pa.binary())

    def make_decoder() -> BatchTransform:
        decoder = StreamDecoder(get_vocab())

        def decode_ids(ids: bytes | None) -> str:
            return "".join(
                decoder.decode(iter_chunks(np.frombuffer(ids or b"", TOKEN_ID_DTYPE)))
            )

        return lambda batch: pa.array(map(decode_ids, batch.to_pylist()), pa.string())

    return [
        cache_per_worker(spark, factory) for factory in (make_encoder, make_decoder)
    ]
