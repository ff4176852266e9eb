"""Kernels to pack a task's documents into token shards and query individual shards."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from careatlas.llm.kernels.buffers import iter_bounded_slices, from_byte_buffer
from careatlas.llm.kernels.vocabulary import TOKEN_ID_DTYPE
from careatlas.llm.kernels.wavelet import ShapedMatrix

SHARD_SCHEMA = (
    "part INT, first_token BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, "
    "doc_ends ARRAY<BIGINT>, alphabet BINARY, planes ARRAY<BINARY>, ranks ARRAY<BINARY>"
)
# Every encoder call scans its entire word cache, so use large batches to amortize the cost.
ENCODE_BATCH_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class Shard:
    """A stored token shard whose first token is at corpus position ``start``."""

    start: int
    doc_ids: pa.Array
    doc_ends: np.ndarray
    matrix: ShapedMatrix

    def documents(self) -> dict:
        offsets = np.r_[0, self.doc_ends]
        token_ids = from_byte_buffer(
            self.matrix.sequence(), offsets * TOKEN_ID_DTYPE.itemsize
        )
        return {
            "doc_id": self.doc_ids,
            "start": self.start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": token_ids.cast(pa.binary()),
        }

    def tokens_at(self, positions: np.ndarray) -> dict:
        offsets = positions - self.start
        offsets = offsets[(offsets >= 0) & (offsets < self.doc_ends[-1])]
        return self._located(offsets, self.matrix.access(offsets))

    def occurrences(self, token_id: int) -> dict:
        offsets = self.matrix.occurrences(token_id)
        return self._located(offsets, np.full(len(offsets), token_id))

    def _located(self, offsets: np.ndarray, token_ids: np.ndarray) -> dict:
        doc_ids = self.doc_ids.take(np.searchsorted(self.doc_ends, offsets, "right"))
        return {
            "position": self.start + offsets,
            "token_id": token_ids,
            "doc_id": doc_ids,
        }


def build_shards(
    encoder: Callable[[], Callable[[pa.Array], pa.Array]],
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build token shards from one partition's ordered (``part``, ``doc_id``, ``text``) rows."""
    end_token_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    first_token = 0
    token_buffer = bytearray()
    doc_ids = []
    doc_ends = []
    for batch in _rebatch(batches):
        partition_id = batch["part"][0].as_py()
        encoded_docs = encoder()(batch["text"]).to_pylist()
        for doc_id, encoded_doc in zip(batch["doc_id"].to_pylist(), encoded_docs):
            token_buffer += encoded_doc + end_token_bytes
            doc_ids.append(doc_id)
            doc_ends.append(len(token_buffer) // TOKEN_ID_DTYPE.itemsize)
            if doc_ends[-1] >= shard_tokens:
                yield _build_shard_row(
                    partition_id, first_token, doc_ids, doc_ends, token_buffer
                )
                first_token += doc_ends[-1]
                token_buffer = bytearray()
                doc_ids = []
                doc_ends = []
    if doc_ids:
        yield _build_shard_row(
            partition_id, first_token, doc_ids, doc_ends, token_buffer
        )


def open_shards(
    batches: Iterable[pa.RecordBatch], partition_offsets: Mapping[int, int]
) -> Iterator[Shard]:
    """Yield a ``Shard`` view of each stored shard row."""
    for batch in batches:
        for partition_id, first_token, size, doc_ids, doc_ends, *serialized in zip(
            *batch.columns
        ):
            yield Shard(
                partition_offsets[partition_id.as_py()] + first_token.as_py(),
                doc_ids.values,
                doc_ends.values.to_numpy(),
                ShapedMatrix.load(*(value.as_py() for value in (size, *serialized))),
            )


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``ENCODE_BATCH_BYTES`` bytes."""
    chunks = []
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["text"]):
            chunks.append(batch[row_slice])
            if sum(chunk.nbytes for chunk in chunks) >= ENCODE_BATCH_BYTES:
                yield pa.concat_batches(chunks)
                chunks = []
    if chunks:
        yield pa.concat_batches(chunks)


def _build_shard_row(
    partition_id: int,
    first_token: int,
    doc_ids: list,
    doc_ends: list[int],
    token_buffer: bytearray,
) -> pa.RecordBatch:
    alphabet, planes, ranks = ShapedMatrix.of(
        np.frombuffer(token_buffer, TOKEN_ID_DTYPE)
    ).stored()
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "first_token": [first_token],
            "n_tokens": doc_ends[-1:],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_ends": [doc_ends],
            "alphabet": [alphabet],
            "planes": [planes],
            "ranks": [ranks],
        }
    )
