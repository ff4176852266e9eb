"""A wavelet matrix that supports access, rank and select directly on packed bit planes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WORD, COUNT = np.dtype("<u8"), np.dtype("<u4")
WORD_BITS, BLOCK_WORDS = 64, 8
BLOCK_BITS = WORD_BITS * BLOCK_WORDS
COMMON_IDS = 256


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with a cumulative popcount at every block boundary."""

    size: int
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.zeros((len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view(WORD).reshape(-1, BLOCK_WORDS)
        popcounts = np.bitwise_count(blocks).sum(axis=1, dtype=np.int64)
        return cls(len(bits), blocks, np.r_[0, np.cumsum(popcounts)].astype(COUNT))

    @property
    def zeros(self) -> int:
        return self.size - int(self.ones_before[-1])

    def interleave(self, zero_values: np.ndarray, one_values: np.ndarray) -> np.ndarray:
        """Invert the stable sort by this plane's bits."""
        packed = self.blocks.view(np.uint8).ravel()
        bits = np.unpackbits(packed, count=self.size, bitorder="little").view(bool)
        values = np.empty(self.size, one_values.dtype)
        values[np.flatnonzero(~bits)] = zero_values
        values[np.flatnonzero(bits)] = one_values
        return values

    def at(self, positions: np.ndarray) -> np.ndarray:
        words = self.blocks.ravel()[positions // WORD_BITS]
        return (words >> (positions % WORD_BITS).astype(WORD) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        num_bits = np.clip(
            offset[:, None] - WORD_BITS * np.arange(BLOCK_WORDS), 0, WORD_BITS
        )
        return self.ones_before[block] + _popcount_low_bits(
            self.blocks[block], num_bits
        ).sum(axis=1)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        is_skipped = (
            np.cumsum(popcounts, axis=1) <= (ranks - block_ranks[block])[:, None]
        )
        rank_in_word = ranks - block_ranks[block] - (popcounts * is_skipped).sum(axis=1)
        word_idx = is_skipped.sum(axis=1)
        bits = words[np.arange(len(word_idx)), word_idx]
        bit_offset = np.zeros_like(word_idx)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                _popcount_low_bits(bits, bit_offset + step) <= rank_in_word
            )
        return block * BLOCK_BITS + word_idx * WORD_BITS + bit_offset

    def descend(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to the next plane (stable order, zeros first)."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    """An id sequence stored as one plane per bit, MSB first, each sorted by the previous bit."""

    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(tuple(planes))

    @classmethod
    def load(cls, size: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        """Load a matrix of ``size`` ids as a view over the buffers returned by ``stored``."""
        num_blocks = size // BLOCK_BITS + 1
        blocks = np.frombuffer(planes, WORD).reshape(-1, num_blocks, BLOCK_WORDS)
        ones_before = np.frombuffer(ranks, COUNT).reshape(-1, num_blocks + 1)
        return cls(tuple(BitPlane(size, *plane) for plane in zip(blocks, ones_before)))

    def stored(self) -> tuple[bytes, bytes]:
        """Serialize the bit planes and their rank directories."""
        return (
            b"".join(plane.blocks for plane in self.planes),
            b"".join(plane.ones_before for plane in self.planes),
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given id."""
        start, end = self._sorted_range(ids)
        return end - start

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        (start,), (end,) = self._sorted_range(np.array([token_id]))
        positions = np.arange(start, end)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(token_id >> shift & 1)
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def sequence(self) -> np.ndarray:
        """Decode all ids. Inverting the sorts is much faster than accessing each position."""
        ids = np.zeros(
            self.planes[0].size, np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            ids = plane.interleave(
                ids[: plane.zeros], ids[plane.zeros :] | (1 << shift)
            )
        return ids

    def _sorted_range(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[start, end)`` range that each id occupies after the last plane's sort."""
        start = np.zeros(len(ids), np.int64)
        end = np.where(ids >> len(self.planes) == 0, self.planes[0].size, 0)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bits = ids >> shift & 1 == 1
            start = plane.descend(bits, start)
            end = plane.descend(bits, end)
        return start, end


@dataclass(frozen=True)
class ShapedMatrix:
    """A wavelet matrix in which frequent ids use fewer planes, as in a Huffman code.

    Each id is encoded as its index in ``alphabet``, which is sorted by descending frequency. The
    top plane separates the first 256 codes from the rest, and each branch below it uses only the
    planes it needs.
    """

    alphabet: np.ndarray
    top: BitPlane
    common: WaveletMatrix
    rare: WaveletMatrix

    @classmethod
    def of(cls, ids: np.ndarray) -> ShapedMatrix:
        counts = np.bincount(ids)
        by_count = np.argsort(-counts, kind="stable")
        codes = (
            np.argsort(by_count)
            .astype(np.min_scalar_type(len(counts) + COMMON_IDS))
            .take(ids)
        )
        is_rare = codes >= COMMON_IDS
        return cls(
            by_count[: np.count_nonzero(counts)].astype(COUNT),
            BitPlane.of(is_rare),
            WaveletMatrix.of(codes.compress(~is_rare)),
            WaveletMatrix.of(codes.compress(is_rare) - COMMON_IDS),
        )

    @classmethod
    def load(
        cls, size: int, alphabet: bytes, planes: Sequence[bytes], ranks: Sequence[bytes]
    ) -> ShapedMatrix:
        """Load a matrix of ``size`` ids as a view over the buffers returned by ``stored``."""
        (top,) = WaveletMatrix.load(size, planes[0], ranks[0]).planes
        branches = map(
            WaveletMatrix.load, (top.zeros, size - top.zeros), planes[1:], ranks[1:]
        )
        return cls(np.frombuffer(alphabet, COUNT), top, *branches)

    def stored(self) -> tuple[bytes, Sequence[bytes], Sequence[bytes]]:
        """Serialize the alphabet and the top, common and rare planes with rank directories."""
        matrices = (WaveletMatrix((self.top,)), self.common, self.rare)
        return self.alphabet.tobytes(), *zip(*(matrix.stored() for matrix in matrices))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        is_rare = self.top.at(positions)
        rare_ranks = self.top.rank(positions)
        codes = np.empty(len(positions), np.int64)
        codes[~is_rare] = self.common.access((positions - rare_ranks)[~is_rare])
        codes[is_rare] = self.rare.access(rare_ranks[is_rare]) + COMMON_IDS
        return self.alphabet[codes].astype(np.int64)

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given id."""
        codes = self._codes(ids)
        return self.common.count(codes) + self.rare.count(codes - COMMON_IDS)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        code = self._codes(np.array([token_id])).item()
        if code < COMMON_IDS:
            return self.top.select(False, self.common.occurrences(code))
        return self.top.select(True, self.rare.occurrences(code - COMMON_IDS))

    def sequence(self) -> np.ndarray:
        """Decode all ids in their original order."""
        rare_ids = self.alphabet[COMMON_IDS:].take(self.rare.sequence())
        return self.top.interleave(self.alphabet.take(self.common.sequence()), rare_ids)

    def _codes(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's index in the alphabet, or -1 if it does not occur."""
        order = np.argsort(self.alphabet)
        candidates = order.take(np.searchsorted(self.alphabet[order], ids), mode="clip")
        return np.where(self.alphabet[candidates] == ids, candidates, -1)


def _popcount_low_bits(words: np.ndarray, num_bits: np.ndarray) -> np.ndarray:
    """Count the set bits among the lowest ``num_bits`` (0 to 64) bits of each word."""
    return np.bitwise_count(words << (WORD_BITS - num_bits).astype(WORD)).astype(
        np.int64
    )
