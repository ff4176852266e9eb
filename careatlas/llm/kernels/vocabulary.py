"""A byte-level BPE vocabulary and an encoder that caches the token ids of each distinct word.

Token ids are serialized as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from careatlas.llm.kernels.buffers import from_byte_buffer, to_byte_buffer

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_BYTES = 48 * 1024**2
WORDS_PER_CALL = 256

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)


class ByteVocabulary:
    """The tokens and merges of a byte-level BPE tokenizer config that ``describes`` accepts."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.byte_ids = [vocab[char] for char in alphabet]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        byte_map = {ord(char): byte for byte, char in enumerate(alphabet)}
        self.spellings = {
            i: (
                text.encode()
                if text in self.added
                else text.translate(byte_map).encode("latin-1")
            )
            for text, i in (vocab | self.added).items()
        }

    @staticmethod
    def describes(config: dict) -> bool:
        """Return whether tokens preserve the text byte for byte and never cross word boundaries."""
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        return (
            (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
            and pre_tokenizer.get("use_regex", True)
            and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
            and not any(map(model.get, options))
            and not any(
                t["single_word"]
                or t["lstrip"]
                or t["rstrip"]
                or re.search(r"[\s.,]", t["content"])
                for t in config["added_tokens"]
            )
        )


class CachedWordEncoder:
    """Encodes texts word by word, caching the results up to ``REMEMBERED_BYTES``.

    Whitespace after non-whitespace always starts a new token, as does a period or comma after a
    letter. The two sides of such a boundary tokenize independently, so a text's token ids are the
    concatenated ids of the words between those boundaries.
    """

    def __init__(
        self, vocabulary: ByteVocabulary, encode: Callable[[str], Iterable[int]]
    ) -> None:
        self._encode = encode
        self._lengths = np.zeros(max(vocabulary.spellings) + 1, np.int64)
        self._lengths[list(vocabulary.spellings)] = list(
            map(len, vocabulary.spellings.values())
        )
        self._forget()
        # Lookup table of whether a text may end in whitespace, indexed by its last two bytes.
        self._ends_blank = np.zeros((256, 256), bool)
        for char_bytes in map(str.encode, WHITE_SPACE):
            self._ends_blank[(..., *char_bytes[-2:])] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data <= ord("."))
        is_boundary[candidates] = self._starts_word(data, candidates)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._recall(words.dictionary).take(words.indices)
        )
        return from_byte_buffer(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _starts_word(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        prev2, prev, current = (
            data.take(positions - lag, mode="clip") for lag in (2, 1, 0)
        )
        starts_whitespace = (
            self._ends_blank[0].take(current) & ~self._ends_blank[prev2, prev]
        )
        after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
        return starts_whitespace | after_letter & (
            (current == ord(".")) | (current == ord(","))
        )

    def _forget(self) -> None:
        self._words = self._ids = pa.chunked_array([], pa.large_binary())

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up or encode distinct words. The cache is scanned, never indexed or copied."""
        if not len(words):
            return words
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        matches = pc.index_in(self._words, words)
        hits = matches.drop_null().to_numpy()
        ids = self._ids.filter(matches.is_valid()).chunks
        misses = np.delete(np.arange(len(words)), hits)
        if len(misses):
            ids.append(self._work_out(new_words := words.take(misses)))
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, ids[-1]])
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate([hits, misses])))

    def _work_out(self, words: pa.Array) -> pa.Array:
        """Encode concatenated chunks of words, then split the ids per word by token byte length."""
        data, offsets = to_byte_buffer(words)
        can_concat = self._starts_word(data, offsets)
        can_concat[::WORDS_PER_CALL] = can_concat[-1] = False
        chunks = from_byte_buffer(data, offsets[~can_concat]).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(self._encode(c.decode()) for c in chunks),
            TOKEN_ID_DTYPE,
        )
        ends = np.cumsum(self._lengths[ids])
        return from_byte_buffer(
            ids, np.searchsorted(ends, offsets, "right") * TOKEN_ID_DTYPE.itemsize
        )


def build_library_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a text column encoder backed by ``tokenizers`` that adds no special tokens."""
    # Disable parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded = [
            np.array(encode(text or ""), TOKEN_ID_DTYPE).tobytes()
            for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.large_binary())

    config = json.loads(tokenizer_json)
    if ByteVocabulary.describes(config):
        return CachedWordEncoder(ByteVocabulary(config), encode)
    return encode_batch


def _build_byte_alphabet() -> list[str]:
    """Build the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 onward."""
    unused = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(unused))
        for b in range(256)
    ]
