"""Build word shingle sets and their compact sketches for similarity search.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each shingle is represented by a
64-bit hash of its words.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from fundscope.llm import batches
from fundscope.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    ranges,
    splitmix64_mix,
)

PARITY_WORDS = 16
_PARITY_BITS = 64 * PARITY_WORDS


@dataclass(frozen=True)
class BandingConfig:
    """Parameters for tensored LSH banding (Andoni and Indyk, FOCS 2006; Christiani, SISAP 2019).

    Each of the `collections` hashes its `minhashes` into a half key, and each pair of half keys is
    the key of one hash table. By default, 112 MinHashes cover 378 tables of 8, which would otherwise
    need 3,024, and the false negative rate at a similarity of 0.8 is 1 in 125,000.
    """

    collections: int = 28
    minhashes: int = 4

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no LSH key."""
        match_prob = similarity**self.minhashes
        return (1 - match_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * match_prob
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with per-text offsets.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    data, text_offsets = batches.raw_bytes(pc.ascii_lower(texts))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = batches.word_spans(is_word_byte, text_offsets)
    n_words = np.diff(np.searchsorted(starts, text_offsets))

    # Zero-pad each text's words so that a short text still fills one shingle.
    padded_offsets = lengths_to_offsets(n_words + shingle_size)
    word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    word_hashes[ranges(padded_offsets[:-1], n_words)] = batches.hash_spans(
        data, starts, ends
    )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + word_hashes[i : i + len(rolling_hashes)]
        )
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    shingles = splitmix64_mix(rolling_hashes[ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_idx = np.flatnonzero(
        batches.run_starts(shingles, batches.offsets_to_segment_ids(offsets))
    )
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _compute_half_keys(
    shingles: np.ndarray, offsets: np.ndarray, banding: BandingConfig
) -> np.ndarray:
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    seeds = np.arange(1, banding.collections * banding.minhashes + 1, dtype=np.uint64)
    # Shingles are already hashed, so each odd multiplier gives a different permutation.
    multipliers = (splitmix64_mix(seeds * GOLDEN_GAMMA) | 1).reshape(
        banding.collections, -1
    )
    half_keys = np.zeros((len(offsets) - 1, banding.collections), np.uint64)
    permuted = np.empty_like(shingles)
    starts = offsets[nonempty_idx]
    for collection, collection_multipliers in enumerate(multipliers):
        half_key = np.zeros(len(nonempty_idx), np.uint64)
        for multiplier in collection_multipliers:
            minhash = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
            half_key = splitmix64_mix(half_key + minhash)
        half_keys[nonempty_idx, collection] = half_key
    return half_keys


def _compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a parity bitmap for each shingle set.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bit_idx = batches.offsets_to_segment_ids(offsets) * _PARITY_BITS + (
        shingles % _PARITY_BITS
    ).view(np.int64)
    bitmaps = np.zeros((len(offsets) - 1) * PARITY_WORDS, np.int64)
    np.bitwise_xor.at(bitmaps, bit_idx >> 6, 1 << (bit_idx & 63))
    return bitmaps.reshape(-1, PARITY_WORDS)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())


def shingle_array(text_col: str, shingle_size: int) -> Column:
    """Return an array column with each text's full shingle set."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, shingle_size)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    return batches.sliced_udf(compute_shingles, "array<bigint>")(
        coalesce(text_col, lit(""))
    )


def shingle_sketch(text_col: str, shingle_size: int, banding: BandingConfig) -> Column:
    """Sketch each shingle set as a struct of n_shingles, set_key (128-bit digest), halves and parity."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, shingle_size)
        sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
        digests = [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in sets
        ]
        return batches.struct_array(
            n_shingles=np.diff(offsets),
            set_key=pa.array(digests, pa.binary()),
            halves=_to_list_array(_compute_half_keys(shingles, offsets, banding)),
            parity=_to_list_array(_compute_parity_bitmaps(shingles, offsets)),
        )

    schema = (
        "n_shingles bigint, set_key binary, halves array<bigint>, parity array<bigint>"
    )
    return batches.sliced_udf(compute_sketches, schema)(coalesce(text_col, lit("")))
