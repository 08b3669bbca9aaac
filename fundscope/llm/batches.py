"""Array helpers for working on a whole Arrow batch of texts at once."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

# Texts are worked on in slices of about this size, which keeps temporary arrays in the CPU's cache.
SLICE_BYTES = 1 << 20

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(text: Column | str = "text") -> Column:
    """A text as Python can read it: null is empty, and broken UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, without a copy, and the bounds of each text in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if wide else np.int32, texts.offset + len(texts) + 1
    )
    bounds = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def row_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of rows with about `size` bytes each. A text is never cut."""
    bounds = raw_bytes(texts)[1]
    cuts = np.flatnonzero(np.diff(bounds[:-1] // size)) + 1
    return (slice(*rows) for rows in pairwise([0, *cuts.tolist(), len(texts)]))


def sliced_udf(
    function: Callable[..., pa.Array], result_type: DataType | str
) -> Callable:
    """An Arrow UDF that calls `function(texts, *others)` on small slices of each batch."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = row_slices(columns[0])
        return pa.concat_arrays(
            [function(*(one[rows] for one in columns)) for rows in slices]
        )

    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of one length as an array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start for its length, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def word_spans(
    in_word: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of marked bytes. A run never leaves its text."""
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[bounds] = False
    return (
        np.flatnonzero(in_word & ~joined[:-1]),
        np.flatnonzero(in_word & ~joined[1:]) + 1,
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit values that looks random."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as a number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each span, the same in every batch and process."""
    windows = eight_byte_windows(data)
    lengths = ends - starts

    def limbs(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        value = windows[at] & LOW_BYTE_MASKS[np.minimum(left, 8)]
        return splitmix64_mix(value + left.view(np.uint64) * GOLDEN_GAMMA)

    hashes = limbs(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) >> 3
    span = np.repeat(longer, counts)
    skipped = ranges(1, counts) << 3
    rest = limbs(starts[span] + skipped, lengths[span] - skipped)
    hashes[longer] += np.add.reduceat(rest, lengths_to_offsets(counts)[:-1])
    return hashes
