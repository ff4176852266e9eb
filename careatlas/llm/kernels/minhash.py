"""Word shingling and MinHash sketches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_BATCH_SIZE = 2048

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    hashes = hashes[words.indices.to_numpy()]
    ngram_hashes = [hashes]
    for offset in range(1, width):
        ngram_hashes.append(_mix_hashes(ngram_hashes[-1][:-1]) + hashes[offset:])
    blank_mask = pc.equal(trimmed, "").to_pylist()
    for is_blank, (start, end) in zip(
        blank_mask, pairwise(word_lists.offsets.to_pylist())
    ):
        length = min(width, end - start)
        if is_blank:
            yield hashes[:0]
        else:
            shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
            yield shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    """Return the output of ``iter_shingle_sets`` as an Arrow list array."""
    shingle_sets = [
        shingles.view(np.int64) for shingles in iter_shingle_sets(texts, width)
    ]
    return pa.array(shingle_sets, pa.list_(pa.int64()))


def sketches(
    texts: pa.Array, width: int, halves: int, hashes_per_half: int
) -> pa.Array:
    """Compute the ``size``, 128-bit ``digest`` and LSH ``halves`` of each text's shingle set.

    Each half is a half-band key that combines its own ``hashes_per_half`` MinHash values. Keys at
    even indices form the first collection and those at odd indices the second, ``halves`` in each.
    """
    num_hashes = 2 * halves * hashes_per_half
    seeds = _mix_hashes(np.arange(1, num_hashes + 1, dtype=np.uint64))[:, None]
    factors = (seeds | 1).astype(np.uint32)
    offsets = (seeds >> 32).astype(np.uint32)
    signatures = np.full((len(texts), num_hashes), np.iinfo(np.uint32).max, np.uint32)
    sizes, digests = [], []
    for signature, shingles in zip(signatures, iter_shingle_sets(texts, width)):
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles))
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            permuted = factors * shingles[start : start + SHINGLE_BATCH_SIZE].astype(
                np.uint32
            )
            permuted += offsets
            np.minimum(signature, permuted.min(axis=1), out=signature)

    keys = half_ids = np.arange(1, 2 * halves + 1, dtype=np.uint64)
    for minhashes in np.split(signatures, hashes_per_half, axis=1):
        keys = _mix_hashes(keys) + minhashes
    keys = (_mix_hashes(keys) << 1 | half_ids & 1).view(np.int64)
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.FixedSizeListArray.from_arrays(keys.ravel(), 2 * halves).cast(
                pa.list_(pa.int64())
            ),
        ],
        ["size", "digest", "halves"],
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31
