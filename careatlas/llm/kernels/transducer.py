"""Streaming byte-pair encoding (BPE) and decoding in constant memory.

The lookahead bound follows Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023.
"""

from __future__ import annotations

import codecs
import functools
import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from careatlas.llm.kernels.buffers import to_byte_buffer
from careatlas.llm.kernels.vocabulary import ByteVocabulary

# Byte-level pre-tokenizer pattern. Non-ASCII characters must first be mapped to ASCII placeholders.
PRETOKEN_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
# Characters needed after a pre-token to determine its end, or from within it to resume matching.
PRETOKEN_CONTEXT_CHARS = 3


@functools.cache
def ascii_stand_ins() -> str:
    """Map each code point to an ASCII character of its class: letter, digit, whitespace or other.

    The classes come from the ``tokenizers`` library, whose Unicode version differs from Python's.
    """
    table = np.full(sys.maxunicode + 1, ord("!"), np.uint8)
    characters = (
        np.r_[128:0xD800, 0xE000 : len(table)]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    for char_class, placeholder in ((r"\p{L}", "x"), (r"\p{N}", "0"), (r"\s", "\t")):
        matched = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            characters
        )
        table[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = ord(placeholder)
    table[:128] = np.arange(128)
    return table.tobytes().decode()


def compute_lookahead_bytes(vocabulary: ByteVocabulary) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    Changes propagate leftward from the end of the input: if a merge's right token can change, so
    can its left token. Merges apply in rank order, so a change can only propagate along a chain of
    merges with increasing rank. The lookahead is the byte length of the longest such chain.
    """
    lookahead = dict.fromkeys(vocabulary.byte_ids, 0)
    for left, right, merged in vocabulary.merges:
        if left not in lookahead or right not in lookahead or merged in lookahead:
            raise ValueError("every merge must make a new token out of earlier ones")
        lookahead[left] = max(
            lookahead[left], len(vocabulary.spellings[left]) + lookahead[right]
        )
        lookahead[merged] = lookahead[left]
    return max(lookahead.values())


class StreamEncoder:
    """Encodes text chunks into token ids, emitting each id as soon as it is stable.

    Between chunks it buffers a few characters, plus at most the lookahead and one token in bytes.
    """

    def __init__(self, vocabulary: ByteVocabulary, translation_table: str) -> None:
        self.lookahead = compute_lookahead_bytes(vocabulary)
        self._vocabulary = vocabulary
        self._stand_ins = translation_table
        self._window = self.lookahead + max(map(len, vocabulary.spellings.values()))
        self._merged = [merged for _, _, merged in vocabulary.merges]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)}
        added_tokens = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._added_length = max(map(len, added_tokens), default=0)

    def encode(self, chunks: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of the concatenated text, regardless of chunk boundaries."""
        pending = b""
        for item in self._pieces(self._stretches(chunks)):
            if isinstance(item, int):
                yield item
                continue
            text, is_complete = item
            data, offset = pending + text.encode(), 0
            while len(data) - offset > self._window:
                stable_end = offset + self._window - self.lookahead
                for token_id in self._merge(data[offset : offset + self._window]):
                    end = offset + len(self._vocabulary.spellings[token_id])
                    if end > stable_end:
                        break
                    offset = end
                    yield token_id
            pending = b"" if is_complete else data[offset:]
            if is_complete:
                yield from self._merge(data[offset:])

    def _stretches(self, chunks: Iterable[str]) -> Iterator[tuple[str, bool] | int]:
        """Split on added tokens, yielding their ids and ``(text, is_complete)`` segments."""
        pending = ""
        chunks = iter(chunks)
        is_exhausted = False
        while not is_exhausted:
            chunk = next(chunks, None)
            is_exhausted = chunk is None
            text, offset = pending + (chunk or ""), 0
            stable_end = len(text) if is_exhausted else len(text) - self._added_length
            for match in self._added.finditer(text):
                if match.start() > stable_end:
                    break
                yield text[offset : match.start()], True
                yield self._vocabulary.added[match[0]]
                offset = match.end()
            yield text[offset : max(offset, stable_end)], is_exhausted
            pending = text[max(offset, stable_end) :]

    def _pieces(
        self, segments: Iterable[tuple[str, bool] | int]
    ) -> Iterator[tuple[str, bool] | int]:
        """Pre-tokenize segments, passing ids through; long pre-tokens may be yielded in parts."""
        pending = ""
        for item in segments:
            if isinstance(item, int):
                yield item
                continue
            text, offset = pending + item[0], 0
            stable_end = len(text) if item[1] else len(text) - PRETOKEN_CONTEXT_CHARS
            for length in map(
                len, PRETOKEN_PATTERN.findall(text.translate(self._stand_ins))
            ):
                if offset + length > stable_end:
                    if length > 2 * PRETOKEN_CONTEXT_CHARS:
                        yield text[
                            offset : offset + length - PRETOKEN_CONTEXT_CHARS
                        ], False
                        offset += length - PRETOKEN_CONTEXT_CHARS
                    break
                yield text[offset : offset + length], True
                offset += length
            pending = text[offset:]

    def _merge(self, data: bytes) -> list[int]:
        """Apply the lowest-rank BPE merge, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        no_merge_rank = len(self._merged)
        tokens = list(map(self._vocabulary.byte_ids.__getitem__, data))
        ranks = [get_rank(pair, no_merge_rank) for pair in zip(tokens, tokens[1:])]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            idx = ranks.index(min_rank)
            tokens[idx] = merged = self._merged[min_rank]
            del tokens[idx + 1], ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank((tokens[idx - 1], merged), no_merge_rank)
            if idx < len(ranks):
                ranks[idx] = get_rank((merged, tokens[idx + 1]), no_merge_rank)
        return tokens


class StreamDecoder:
    """Decodes chunks of token ids into text, buffering only an incomplete UTF-8 sequence."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self._unknown = max(vocabulary.spellings) + 1
        token_bytes = [
            vocabulary.spellings.get(i, b"") for i in range(self._unknown + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield decoded text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            data, _ = to_byte_buffer(
                self._spellings.take(np.minimum(ids, self._unknown))
            )
            yield decoder.decode(data.tobytes())
        yield decoder.decode(b"", final=True)
