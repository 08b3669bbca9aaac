"""Build binary training data with best-fit-decreasing packing (Ding et al., ICML 2024).

Only documents longer than the sequence length are split, and no tokens are dropped. Chunks are
placed longest first, each into the fullest sequence with enough capacity. A segment tree over the
remaining capacities finds that sequence in logarithmic time.

Each task packs its own partition in blocks of `block_tokens`, so nothing is shuffled and memory is
bounded. A block has thousands of sequences, which pack as tightly as the whole corpus would.
"""

import io
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from fundscope.llm.batches import lengths_to_offsets, ranges
from fundscope.llm.pieces import (
    SEQUENCE_LENGTH,
    Piece,
    chunk_documents,
    select_packing_columns,
)
from fundscope.llm.tokens import Vocabulary, broadcast_encoder

_MATRIX_SCHEMA = pa.schema(
    {
        "n_sequences": pa.int64(),
        "n_tokens": pa.int64(),
        "n_padding": pa.int64(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.list_(pa.int32())),
        "doc_ids": pa.list_(pa.list_(pa.int64())),
        "doc_starts": pa.list_(pa.list_(pa.int64())),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.list_(pa.int64())}
)

# Rows are large, so Parquet must check its buffer sizes more often than the default.
_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 4,
    "parquet.enable.dictionary": False,
}


class CapacityTree:
    """Segment tree of open sequences by remaining capacity. Nodes store their subtree's maximum."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def offer(self, sequence_idx: int, capacity: int) -> None:
        """Insert a sequence with the given remaining capacity."""
        self._sequences[capacity].append(sequence_idx)
        self._refresh(capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `size` as (index, capacity), or return None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        capacity = node - self._leaves
        sequence_idx = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence_idx, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], length: int) -> list[list[int]]:
    """Return the item indices packed into each sequence. Equal sizes are placed in input order."""
    tree, sequences = CapacityTree(length), []
    for item_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        sequence_idx, capacity = tree.take_tightest(sizes[item_idx]) or (
            len(sequences),
            length,
        )
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(item_idx)
        tree.offer(sequence_idx, capacity - sizes[item_idx])
    return sequences


def _iter_blocks(chunks: Iterable[Piece], block_tokens: int) -> Iterator[list[Piece]]:
    block, n_tokens = [], 0
    for chunk in chunks:
        block.append(chunk)
        # Count a minimum size per chunk to account for its fixed memory overhead.
        n_tokens += max(len(chunk.ids), 128)
        if n_tokens >= block_tokens:
            yield block
            block, n_tokens = [], 0
    yield block


def _to_npy_bytes(matrix: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), matrix)
    return buffer.getvalue()


def load_matrix(npy_bytes: bytes) -> np.ndarray:
    """Deserialize an input_ids or position_ids value to an array of shape (sequences, positions)."""
    return np.load(io.BytesIO(npy_bytes))


def _build_matrix_row(
    sequences: Sequence[list[Piece]], length: int, pad_id: int
) -> dict:
    input_ids = np.full((len(sequences), length), pad_id, sequences[0][0].ids.dtype)
    position_ids = np.zeros(input_ids.shape, np.min_scalar_type(length - 1))
    cu_seqlens = []
    for row, chunks in enumerate(sequences):
        lengths = np.array([len(chunk.ids) for chunk in chunks])
        cu_seqlens.append(lengths_to_offsets(lengths).tolist())
        input_ids[row, : lengths.sum()] = np.concatenate(
            [chunk.ids for chunk in chunks]
        )
        position_ids[row, : lengths.sum()] = ranges(0, lengths)
    n_tokens = sum(offsets[-1] for offsets in cu_seqlens)
    return {
        "n_sequences": len(sequences),
        "n_tokens": n_tokens,
        "n_padding": input_ids.size - n_tokens,
        "input_ids": _to_npy_bytes(input_ids),
        "position_ids": _to_npy_bytes(position_ids),
        "cu_seqlens": cu_seqlens,
        "doc_ids": [[chunk.doc_id for chunk in chunks] for chunks in sequences],
        "doc_starts": [[chunk.start for chunk in chunks] for chunks in sequences],
    }


def pack_matrices(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    sequences_per_matrix: int = 16,
    block_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize and pack documents into one row per matrix of up to `sequences_per_matrix` sequences.

    - input_ids: a `.npy` matrix of uint16 (uint32 for a larger vocabulary), padded with the EOS id.
    - position_ids: a `.npy` matrix that restarts at 0 with each segment, and is 0 on padding.
    - cu_seqlens: per sequence, cumulative segment lengths from 0. Padding follows the last segment.
    - doc_ids, doc_starts: per segment, its document id and token offset within that document.
    - matrix_id, n_sequences, n_tokens, n_padding.

    Null or empty text produces only the EOS token. Duplicate rows are each packed, and a null
    doc_id stays null. The output is deterministic for the same input partitions.
    """
    if min(length, sequences_per_matrix) < 1:
        raise ValueError("length and sequences_per_matrix must be positive")
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = (
            [block[i] for i in chunk_idx]
            for block in _iter_blocks(
                chunk_documents(batches, get_encoder(), length), block_tokens
            )
            for chunk_idx in best_fit_decreasing(
                [len(chunk.ids) for chunk in block], length
            )
        )
        for batch in batched(sequences, sequences_per_matrix):
            yield pa.RecordBatch.from_pylist(
                [_build_matrix_row(batch, length, vocabulary.end_id)], _MATRIX_SCHEMA
            )

    matrices_df = select_packing_columns(docs).mapInArrow(
        pack_partition, from_arrow_schema(_MATRIX_SCHEMA)
    )
    return matrices_df.select(monotonically_increasing_id().alias("matrix_id"), "*")


def write_matrices(matrices_df: DataFrame, folder: str) -> DataFrame:
    """Write matrices to a new Parquet directory and return a DataFrame that reads from it."""
    matrices_df.write.options(**_WRITE_OPTIONS).parquet(folder)
    return matrices_df.sparkSession.read.schema(matrices_df.schema).parquet(folder)


def unpack_matrices(matrices_df: DataFrame) -> DataFrame:
    """Unpack matrices into (doc_id, start, ids) segments. Order by start to rebuild a document."""

    def iter_segments(row: dict) -> Iterator[dict]:
        metadata = (row[name] for name in ("cu_seqlens", "doc_ids", "doc_starts"))
        for token_ids, offsets, doc_ids, doc_starts in zip(
            load_matrix(row["input_ids"]), *metadata
        ):
            for (start, end), doc_id, doc_start in zip(
                pairwise(offsets), doc_ids, doc_starts
            ):
                yield {
                    "doc_id": doc_id,
                    "start": doc_start,
                    "ids": token_ids[start:end].astype(np.int64),
                }

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(iter_segments(row)), _SEGMENT_SCHEMA
                )

    packed_df = matrices_df.select("input_ids", "cu_seqlens", "doc_ids", "doc_starts")
    return packed_df.mapInArrow(unpack_partition, from_arrow_schema(_SEGMENT_SCHEMA))
