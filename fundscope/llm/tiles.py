"""Filter candidate pairs within LSH buckets using exact overlap bounds, in bounded-size tiles."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fundscope.llm.batches import lengths_to_offsets, offsets_to_segment_ids, ranges

_NUMERIC_FIELDS = (
    "node",
    "label",
    "n_shingles",
    "shareable",
    "table",
    "asks",
    "outside",
)
_LIST_FIELDS = ("halves", "parity")
_PAIRS_PER_STEP = 1 << 14


def meets_similarity_threshold(overlap, size_sum, similarity: Fraction):
    """Check the Jaccard threshold from overlap and summed set sizes. Accepts columns or arrays."""
    return (
        overlap * (similarity.denominator + similarity.numerator)
        >= size_sum * similarity.numerator
    )


def _filter_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        members = batch["members"].flatten()
        numeric_arrays = (np.array(members.field(name)) for name in _NUMERIC_FIELDS)
        node, label, size, shareable, table, is_probe, is_outside_main = numeric_arrays
        half_keys, parity = (
            np.array(members.field(f).flatten()).reshape(len(members), -1)
            for f in _LIST_FIELDS
        )
        offsets = lengths_to_offsets(pc.list_value_length(batch["members"]).to_numpy())
        tile_ids = offsets_to_segment_ids(offsets)
        probe_idx = np.flatnonzero(is_probe)
        pair_counts = np.diff(offsets)[tile_ids]
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(pair_counts[probe_idx]) // _PAIRS_PER_STEP)
            )
            + 1
        )
        candidate_pairs = []
        for chunk in np.split(probe_idx, split_points):
            a = np.repeat(chunk, pair_counts[chunk])
            b = ranges(offsets[tile_ids[chunk]], pair_counts[chunk])
            is_eligible = (
                ~is_probe[b]
                & (label[a] != label[b])
                & (~is_outside_main[b] | (node[a] < node[b]))
            )
            a, b = a[is_eligible], b[is_eligible]
            differing_bits = np.bitwise_count(
                parity.take(a, 0).view("u8") ^ parity.take(b, 0).view("u8")
            )
            parity_bound = (
                size[a] + size[b] - differing_bits.sum(axis=1, dtype=np.int16)
            ) // 2
            max_overlap = np.minimum(
                np.minimum(shareable[a], shareable[b]), parity_bound
            )
            is_candidate = meets_similarity_threshold(
                max_overlap, size[a] + size[b], similarity
            )
            a, b = a[is_candidate], b[is_candidate]
            # To avoid duplicates, emit a pair only from the table of its first two matching half keys.
            prefix_mask = np.arange(half_keys.shape[1]) < table[a, None]
            is_first_collision = ((half_keys[a] == half_keys[b]) & prefix_mask).sum(
                axis=1
            ) == 1
            candidate_pairs.append(
                np.column_stack([node[a], node[b]])[is_first_collision]
            )
        yield pa.record_batch(dict(zip("ab", np.concatenate(candidate_pairs).T)))


def find_candidate_pairs(
    members_df: DataFrame, similarity: Fraction, tile_size: int
) -> DataFrame:
    """Return distinct cross-component pairs (a, b) that share a bucket and pass the overlap bounds.

    `members_df` has each node's sketch and its bucket's `size`, `main_label` and `outsiders` (the
    number of nodes outside the main component). Only those nodes form the probe side. Each tile
    compares about `tile_size` probes with about `tile_size` members, and can run on any executor.
    """
    flagged_df = members_df.withColumn("outside", expr("label != main_label"))
    n_splits = {
        True: ceil(col("outsiders") / tile_size),
        False: ceil(col("size") / tile_size),
    }

    def assign_tiles(df: DataFrame, is_probe: bool) -> DataFrame:
        hashed_axis, replicated_axis = (
            ("row", "column") if is_probe else ("column", "row")
        )
        return df.withColumn("asks", lit(is_probe)).select(
            "bucket",
            pmod(xxhash64("node"), n_splits[is_probe]).alias(hashed_axis),
            explode(sequence(lit(0), n_splits[not is_probe] - 1)).alias(
                replicated_axis
            ),
            struct(*_NUMERIC_FIELDS, *_LIST_FIELDS).alias("member"),
        )

    assigned_df = assign_tiles(flagged_df.filter("outside"), True).unionByName(
        assign_tiles(flagged_df, False)
    )
    tile_keys = ("bucket", "row", "column")
    tiles_df = (
        assigned_df.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(collect_list("member").alias("members"))
    )
    return tiles_df[["members"]].mapInArrow(
        partial(_filter_candidate_pairs, similarity=similarity), "a long, b long"
    )
