"""Deduplicate repeated passages using a suffix array built with prefix-free parsing.

Suffixes that match up to the minimum match length have the same first trigger, so the corpus-wide
suffix order is built in independent shards keyed by trigger, each from its own part of the
dictionary and of the parse:

1. Partition the documents into blocks, parse them and count the triggers. A phrase whose trigger
   occurs only once cannot have a duplicate and does not need sorting.
2. Shuffle the remaining phrases by trigger. Phrases with identical context are first deduplicated
   within each block, so copies add little shuffle data. Triggers that are still skewed are split
   into individual suffixes, which are partitioned by a hash of their own bytes.
3. Combine the two suffix arrays in each shard. In each run of equal suffixes, mark all but the
   earliest for removal.
4. Shuffle the spans to remove back to their source blocks.

Hashes are only used for partitioning; every removal is based on an exact byte match. Phrases and
spans are far smaller than a Spark row, so they are batched by destination into compressed payloads.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fundscope.llm import batches, prefix_free
from fundscope.llm.batches import lengths_to_offsets, hash_spans, run_starts
from fundscope.llm.frames import disambiguate_keys
from fundscope.llm.prefix_free import PHRASE_DTYPE, ParseConfig
from fundscope.session import shuffle_partitions

_PAYLOAD_SCHEMA = pa.schema(
    {"to": pa.int32(), "holds_spans": pa.bool_(), "parcel": pa.binary()}
)
_TRIGGER_COUNT_DTYPE = np.dtype(
    [("trigger", "<u8"), ("count", "<u8"), ("block", "<i4")]
)
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("length", "<u2")])
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
_STRIDES_PER_STEP = 256
_CONTEXT_BYTES_PER_STEP = 12 << 20


def _serialize_records(destinations: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialize records into one compressed payload per destination."""
    order = np.argsort(destinations, kind="stable")
    group_starts = np.flatnonzero(run_starts(destinations[order]))
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(group.tobytes())
        for group in np.split(records.take(order), group_starts)[1:]
    ]
    is_span_payload = np.full(len(group_starts), records.dtype == _SPAN_DTYPE)
    partition_ids = destinations[order[group_starts]].astype(np.int32)
    return pa.table([partition_ids, is_span_payload, payloads], schema=_PAYLOAD_SCHEMA)


def _deserialize_records(payloads: pa.Table, dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(
        b"".join(map(decompress, payloads["parcel"].to_pylist())), dtype
    )


def _build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _sort_and_concat_texts(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's doc_ids, concatenated texts and offsets, independent of input row order."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_block["doc_id"].combine_chunks(), *batches.raw_bytes(
        sorted_block["text"].combine_chunks()
    )


@dataclass(frozen=True)
class _StageTasks:
    """Task functions for each stage. The number of shards equals the number of blocks."""

    depth: ParseConfig
    blocks: int
    common_trigger: int

    @property
    def occurrence(self) -> np.dtype:
        """Record dtype for a shuffled phrase, with the context needed to sort its suffixes."""
        context_field = ("context", "u1", self.depth.max_lead + self.depth.length)
        return np.dtype(
            [
                ("phrase", PHRASE_DTYPE),
                ("doc_id", "<i8"),
                ("block", "<i4"),
                context_field,
            ]
        )

    def count_triggers(self, key: tuple, block: pa.Table) -> pa.Table:
        _, data, offsets = _sort_and_concat_texts(block)
        tables = [_PAYLOAD_SCHEMA.empty_table()]
        for _, hashes in self._parse(data, offsets):
            triggers, counts = np.unique(hashes, return_counts=True)
            trigger_counts = _build_records(
                _TRIGGER_COUNT_DTYPE, triggers, counts, key[0].as_py()
            )
            tables.append(_serialize_records(triggers % self.blocks, trigger_counts))
        return pa.concat_tables(tables)

    def report_repeated_triggers(self, payloads: pa.Table) -> pa.Table:
        counts = _deserialize_records(payloads, _TRIGGER_COUNT_DTYPE).copy()
        trigger_ids = np.unique(counts["trigger"], return_inverse=True)[1]
        counts["count"] = np.bincount(trigger_ids, counts["count"].astype(float))[
            trigger_ids
        ]
        repeated = counts[counts["count"] > 1]
        return _serialize_records(repeated["block"], repeated)

    def send_phrases(
        self, key: tuple, block: pa.Table, trigger_payloads: pa.Table
    ) -> pa.Table:
        doc_ids, data, offsets = _sort_and_concat_texts(block)
        doc_ids = doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        windows = prefix_free.context_windows(data, self.depth)
        tables = [_PAYLOAD_SCHEMA.empty_table()]
        batch_size = _CONTEXT_BYTES_PER_STEP // self.occurrence.itemsize

        def emit_phrases(
            phrases: np.ndarray, hashes: np.ndarray, is_skewed: np.ndarray
        ) -> None:
            for start in range(0, len(phrases), batch_size):
                rows = slice(start, start + batch_size)
                batch = phrases[rows]
                batch_hashes = hashes[rows]
                needs_split = is_skewed[rows]
                context = prefix_free.extract_phrase_contexts(
                    windows, batch, self.depth
                )
                is_first = _first_occurrence_mask(batch, context)
                is_unsplit = is_first & ~needs_split
                block_id = key[0].as_py()
                doc_id = doc_ids[
                    np.searchsorted(offsets, batch["at"][is_unsplit], "right") - 1
                ]
                occurrences = _build_records(
                    self.occurrence,
                    batch[is_unsplit],
                    doc_id,
                    block_id,
                    context[is_unsplit],
                )
                tables.append(
                    _serialize_records(
                        batch_hashes[is_unsplit] % self.blocks, occurrences
                    )
                )
                tables.append(
                    _serialize_records(
                        np.full((~is_first).sum(), block_id),
                        self._spans(batch[~is_first]),
                    )
                )
                for suffixes in self._single_suffixes(
                    batch[is_first & needs_split], batch_size
                ):
                    starts = suffixes["at"].astype(np.int64) - suffixes["longest"]
                    suffix_hashes = hash_spans(data, starts, starts + self.depth.length)
                    emit_phrases(suffixes, suffix_hashes, np.zeros(len(suffixes), bool))

        repeated = _deserialize_records(trigger_payloads, _TRIGGER_COUNT_DTYPE)
        triggers, first_idx = np.unique(repeated["trigger"], return_index=True)
        for phrases, hashes in self._parse(data, offsets) if len(triggers) else ():
            trigger_idx = np.minimum(
                np.searchsorted(triggers, hashes), len(triggers) - 1
            )
            is_repeated = triggers[trigger_idx] == hashes
            counts = repeated["count"][first_idx[trigger_idx[is_repeated]]]
            emit_phrases(
                phrases[is_repeated], hashes[is_repeated], counts > self.common_trigger
            )
        return pa.concat_tables(tables)

    def find_later_suffixes(self, payloads: pa.Table) -> pa.Table:
        resolved_spans = payloads.filter(payloads["holds_spans"]).cast(_PAYLOAD_SCHEMA)
        occurrences = _deserialize_records(
            payloads.filter(pc.invert(payloads["holds_spans"])), self.occurrence
        )
        if not len(occurrences):
            return resolved_spans
        phrases = occurrences["phrase"]
        context = occurrences["context"]
        ranks = np.argsort(
            np.lexsort((phrases["at"], occurrences["block"], occurrences["doc_id"]))
        )
        # A phrase's suffixes overlap, so its first and last duplicates define the span to remove.
        duplicates = _build_records(PHRASE_DTYPE, phrases["at"], self.depth.length, 0)
        for lead, order, is_run_start in prefix_free.iter_sorted_suffixes(
            phrases, context, self.depth
        ):
            min_ranks = np.minimum.reduceat(ranks[order], np.flatnonzero(is_run_start))
            duplicate_idx = order[ranks[order] > min_ranks[np.cumsum(is_run_start) - 1]]
            duplicates["shortest"][duplicate_idx] = np.minimum(
                duplicates["shortest"][duplicate_idx], lead
            )
            duplicates["longest"][duplicate_idx] = lead
        has_duplicates = duplicates["shortest"] <= duplicates["longest"]
        new_spans = _serialize_records(
            occurrences["block"][has_duplicates],
            self._spans(duplicates[has_duplicates]),
        )
        return pa.concat_tables([resolved_spans, new_spans])

    def cut_spans(self, block: pa.Table, payloads: pa.Table) -> pa.Table:
        doc_ids, data, offsets = _sort_and_concat_texts(block)
        spans = _deserialize_records(payloads, _SPAN_DTYPE)
        coverage_deltas = np.zeros(len(data) + 1, np.int16)
        np.add.at(coverage_deltas, spans["start"], np.int16(1))
        np.add.at(coverage_deltas, spans["start"] + spans["length"], np.int16(-1))
        is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int16) > 0
        starts, ends = batches.word_spans(is_removed, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = offsets[batches.offsets_to_segment_ids(span_offsets)]
        removed_spans = batches.struct_array(
            start=starts - doc_starts, end=ends - doc_starts
        )
        output_offsets = (
            offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(output_offsets), pa.py_buffer(data[~is_removed])]
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers),
            }
        )

    def _parse(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield phrases and their trigger hashes, a few megabytes of text at a time."""

        def hash_triggers(phrases: np.ndarray) -> np.ndarray:
            starts = phrases["at"].astype(np.int64)
            stride_data = data[starts[0] : starts[-1] + self.depth.trigger]
            return hash_spans(
                stride_data, starts - starts[0], starts - starts[0] + self.depth.trigger
            )

        strides = filter(len, prefix_free.parse_phrases(data, offsets, self.depth))
        for batch in batched(strides, _STRIDES_PER_STEP):
            yield np.concatenate(batch), np.concatenate(
                [hash_triggers(stride) for stride in batch]
            )

    def _single_suffixes(
        self, phrases: np.ndarray, batch_size: int
    ) -> Iterator[np.ndarray]:
        """Explode phrases into one record per suffix, yielding at most `batch_size` at a time."""
        phrases_per_batch = max(batch_size // (self.depth.max_lead + 1), 1)
        for start in range(0, len(phrases), phrases_per_batch):
            batch = phrases[start : start + phrases_per_batch]
            counts = batch["longest"] - batch["shortest"] + 1
            leads = batches.ranges(batch["shortest"], counts)
            yield _build_records(
                PHRASE_DTYPE, np.repeat(batch["at"], counts), leads, leads
            )

    def _spans(self, phrases: np.ndarray) -> np.ndarray:
        """Return the byte span covered by each phrase's suffixes, truncated to the match length."""
        lengths = phrases["longest"] - phrases["shortest"] + self.depth.length
        return _build_records(_SPAN_DTYPE, phrases["at"] - phrases["longest"], lengths)


def _first_occurrence_mask(phrases: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first phrase for each combination of leads and context bytes."""
    leads = np.column_stack([phrases["shortest"], phrases["longest"]]).view(np.uint8)
    keys = np.hstack([context, leads])
    binary_keys = pa.Array.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    )
    key_ids = pc.dictionary_encode(binary_keys).indices.to_numpy()
    return run_starts(np.maximum.accumulate(key_ids))


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = 8 << 20,
    common_trigger: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller doc_id, or at a lower offset in the
    same document. Substrings never cross documents. For each row, returns doc_id, n_bytes,
    `removed` (the merged spans, as end-exclusive byte offsets), `kept` (the remaining bytes) and
    `text` (`kept` decoded, with U+FFFD replacing any partially removed character).

    Null text is treated as empty. Rows that share a doc_id are separate documents, in an order
    derived from their input position, and null doc_ids sort last. A task holds a small multiple of
    `block_bytes` regardless of duplicate rows, and up to `common_trigger` phrases per trigger.
    """
    text_col = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    texts_df = docs.select(col("doc_id").cast("bigint").alias("doc_id"), text_col)
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), shuffle_partitions(docs.sparkSession)
    )
    tasks = _StageTasks(ParseConfig(min_bytes), n_blocks, common_trigger)
    payload_schema = from_arrow_schema(_PAYLOAD_SCHEMA)
    keyed_df = disambiguate_keys(
        texts_df.withColumn("draw", xxhash64("doc_id")), "draw"
    )

    def group_by_block():
        # Spark shuffles the texts once, and all three stages that need them reuse that exchange.
        block_col = pmod("draw", lit(n_blocks)).cast("int").alias("block")
        return (
            keyed_df.toDF(*keyed_df.columns)
            .select("doc_id", "text", block_col)
            .groupBy("block")
        )

    trigger_counts_df = group_by_block().applyInArrow(
        lambda key, rows: tasks.count_triggers(key, rows), payload_schema
    )
    repeated_triggers_df = trigger_counts_df.groupBy("to").applyInArrow(
        lambda rows: tasks.report_repeated_triggers(rows), payload_schema
    )
    phrases_df = (
        group_by_block()
        .cogroup(repeated_triggers_df.groupBy("to"))
        .applyInArrow(
            lambda key, rows, triggers: tasks.send_phrases(key, rows, triggers),
            payload_schema,
        )
    )
    spans_df = phrases_df.groupBy("to").applyInArrow(
        lambda rows: tasks.find_later_suffixes(rows), payload_schema
    )
    deduplicated_df = (
        group_by_block()
        .cogroup(spans_df.groupBy("to"))
        .applyInArrow(lambda rows, spans: tasks.cut_spans(rows, spans), _RESULT_SCHEMA)
    )
    return deduplicated_df.withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )
