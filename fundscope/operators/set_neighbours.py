"""Approximate nearest-neighbour search over distinct sets, with a Jaccard similarity threshold.

Each hash table sorts the sets by a MinHash band, which places similar sets together regardless of
local density (LSH forest; Bawa, Condie and Ganesan, WWW 2005). Exact similarity is then computed
within a small sliding window. The work per set is linear in its size, no bucket needs an all-pairs
comparison, and range partitioning splits dense clusters too. Some neighbours may be missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fundscope.operators.ranking import top_per_group

_BAND_SIZE = 16


@dataclass(frozen=True)
class NeighbourConfig:
    """Match thresholds, the number of neighbours per set and LSH search parameters."""

    threshold: Fraction = Fraction(3, 5)
    min_size: int = 3
    neighbours: int = 5
    tables: int = 24
    window: int = 8


def _add_band_keys(
    batches: Iterator[pa.RecordBatch], tables: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set once per table, with a sort key of the table index and a byte per MinHash."""
    for batch in filter(len, batches):
        members = pc.dictionary_encode(batch["members"].flatten())
        base_hashes = hash_array(members.dictionary.to_numpy())
        indices = members.indices.to_numpy()
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for table in range(tables):
            keys = np.full((len(batch), 1 + _BAND_SIZE), table, np.uint8)
            for position in range(1, 1 + _BAND_SIZE):
                hashes = hash_array(base_hashes + (table * _BAND_SIZE + position))[
                    indices
                ]
                keys[:, position] = (
                    np.minimum.reduceat(hashes, np.cumsum(sizes) - sizes) % 256
                )
            band = pa.array(
                keys.view(f"V{1 + _BAND_SIZE}").ravel().tolist(), pa.binary()
            )
            yield batch.append_column("band", band)


def _find_similar_pairs(
    batches: Iterator[pa.RecordBatch], closeness: NeighbourConfig
) -> Iterator[pa.RecordBatch]:
    """Yield similar pairs at most `window` rows apart, in both directions; duplicates may occur."""
    overlap: list[pa.RecordBatch] = []
    numerator, denominator = closeness.threshold.as_integer_ratio()
    for input_batch in batches:
        batch = pa.concat_batches([*overlap, input_batch])
        overlap = [batch[-closeness.window :]]
        set_ids = batch["set_no"].to_numpy()
        sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
        row_indices = pc.list_parent_indices(batch["members"]).to_numpy()
        keys = row_indices << 40 | batch["members"].flatten().to_numpy()
        for offset in range(1, min(closeness.window + 1, len(batch))):
            probe_keys = keys + (offset << 40)
            found = (
                keys.take(np.searchsorted(keys, probe_keys), mode="clip") == probe_keys
            )
            shared = np.bincount(row_indices[found], minlength=len(batch) - offset)
            union = sizes[:-offset] + sizes[offset:] - shared
            matches = np.flatnonzero(shared * denominator >= union * numerator)
            metrics = {
                "shared": shared[matches],
                "similarity": shared[matches] / union[matches],
            }
            for left, right in (
                (matches, matches + offset),
                (matches + offset, matches),
            ):
                pair = {"set_no": set_ids[left], "other_set_no": set_ids[right]}
                yield pa.record_batch(pair | metrics)


def find_set_neighbours(sets: DataFrame, closeness: NeighbourConfig) -> DataFrame:
    """Return (set_no, other_set_no, shared, similarity, list_no) rows, ranked most similar first.

    `sets` is a materialized table of set_no and `members`, a sorted array of integers from 0 to
    2**40.
    """
    banded = sets.select("set_no", "members").mapInArrow(
        partial(_add_band_keys, tables=closeness.tables),
        "set_no long, members array<long>, band binary",
    )
    pairs = (
        banded.orderBy("band", "set_no")
        .drop("band")
        .mapInArrow(
            partial(_find_similar_pairs, closeness=closeness),
            "set_no long, other_set_no long, shared long, similarity double",
        )
    )
    order_by = [desc("similarity"), "other_set_no"]
    return top_per_group(pairs.distinct(), ["set_no"], order_by, closeness.neighbours)
