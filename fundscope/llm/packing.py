"""Online bin packing with the sum-of-squares algorithm (Csirik et al., JACM 2006).

A histogram counts the open windows by fill level. Each incoming document is assigned to the level
that minimizes the sum of the squared counts. This keeps gaps of every size available, so most
windows end up exactly full.

Each partition is packed as an independent stream: there is no shuffle, and the order produced by an
upstream mixing step is preserved as far as packing allows.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fundscope.llm.pieces import (
    SEQUENCE_LENGTH,
    Piece,
    chunk_documents,
    select_packing_columns,
)
from fundscope.llm.tokens import Vocabulary, broadcast_encoder

Window = list[Piece]

_INT_COLUMNS = (
    "doc_id",
    "row_id",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)
_PLACEMENT_SCHEMA = pa.schema(
    {**dict.fromkeys(_INT_COLUMNS, pa.int64()), "ids": pa.binary()}
)
_WINDOWS_PER_BATCH = 256
_PARTITION_SHIFT = 33


def choose_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level to add an item to, or 0 for a new window. Ties go to the highest level.

    `counts[level]` is the number of open windows at each level below the window length. Moving one
    from a level with a windows to one with b changes the sum of squares by (2b + 1) - (2a - 1).
    Empty and full windows are excluded.
    """
    source_counts = counts[: len(counts) - size + 1]
    increase = np.append(2 * counts[size:] + 1, 0)
    delta = np.where(
        source_counts > 0, increase - (2 * source_counts - 1), np.iinfo(np.int32).max
    )
    delta[0] = increase[0]
    return len(delta) - 1 - int(delta[::-1].argmin())


def _count_tokens(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


def _fill_gaps(
    windows: Iterable[Window], length: int, max_gap: int
) -> Iterator[Window]:
    """Yield windows, filling gaps larger than `max_gap` with tokens from the least full ones."""
    pending = deque(sorted(windows, key=_count_tokens))
    while pending:
        window = pending.pop()
        while pending and (gap := length - _count_tokens(window)) > max_gap:
            head, remainder = pending[0].pop().split(gap)
            window.append(head)
            if len(remainder.ids):
                pending[0].append(remainder)
            elif not pending[0]:
                pending.popleft()
        yield window


def fill_windows(
    pieces: Iterable[Piece], length: int, max_gap: int, max_open: int
) -> Iterator[Window]:
    """Yield windows as they fill. Flush the rest at end of input or when `max_open` are open."""
    counts = np.zeros(length, np.int32)
    by_level: dict[int, deque[Window]] = defaultdict(deque)

    def flush_open_windows() -> Iterator[Window]:
        windows = [
            window for level in sorted(by_level) for window in by_level.pop(level)
        ]
        counts[:] = 0
        return _fill_gaps(windows, length, max_gap)

    for piece in pieces:
        window = [piece]
        if level := choose_fill_level(counts, len(piece.ids)):
            window = by_level[level].popleft() + window
            counts[level] -= 1
        level += len(piece.ids)
        if level == length:
            yield window
            continue
        by_level[level].append(window)
        counts[level] += 1
        if len(window) == 1 and counts.sum() >= max_open:
            yield from flush_open_windows()
    yield from flush_open_windows()


def split_underfilled_windows(
    windows: Iterable[Window], least_fill: int
) -> Iterator[Window]:
    """Split each window with fewer than `least_fill` tokens into windows of power-of-two lengths.

    These can be batched by length and need no padding (Pouransari et al., NeurIPS 2024).
    """
    for window in windows:
        if (remaining := _count_tokens(window)) >= least_fill:
            yield window
            continue
        pending = deque(window)
        while remaining:
            subwindow = []
            capacity = 1 << (remaining.bit_length() - 1)
            remaining -= capacity
            while capacity:
                head, remainder = pending.popleft().split(capacity)
                subwindow.append(head)
                capacity -= len(head.ids)
                if len(remainder.ids):
                    pending.appendleft(remainder)
            yield subwindow


def _to_placement_batch(
    windows: Iterable[tuple[int, Window]], first_row_id: int
) -> pa.RecordBatch:
    rows = [
        {
            "doc_id": piece.doc_id,
            "row_id": first_row_id + piece.row,
            "doc_tokens": piece.doc_tokens,
            "start": piece.start,
            "length": len(piece.ids),
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": piece.ids.astype("<u4").tobytes(),
        }
        for sequence_id, window in windows
        for piece, offset in zip(
            window, accumulate((len(p.ids) for p in window), initial=0)
        )
    ]
    return pa.RecordBatch.from_pylist(rows, _PLACEMENT_SCHEMA)


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    max_gap: int = 16,
    max_open: int = 4096,
    split_underfilled: bool = True,
) -> DataFrame:
    """Pack documents into sequences of at most `length` tokens, returning one row per piece.

    A piece holds `length` of the document's `doc_tokens` tokens, beginning at `start`. It is placed
    at `offset` in sequence `sequence_id`, and `ids` stores its token ids as little-endian uint32.
    Every token belongs to exactly one piece, and the pieces of a sequence are contiguous.

    Documents longer than a sequence are split. Windows flushed with more than `max_gap` free slots
    are also filled with tokens split from the least full ones; `max_gap=length` disables this.
    With `split_underfilled`, the one leftover window is split into sequences of power-of-two
    lengths, so padding does not grow with the number of partitions.

    A null or empty text yields only the end token, and a null doc_id stays null. Duplicate rows are
    packed separately, with distinct `row_id`s. Output is deterministic for given input partitions.
    """
    if length < 1 or max_gap < 0:
        raise ValueError("length must be positive, and max_gap must not be negative")
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
        windows = fill_windows(
            chunk_documents(batches, encoder(), length), length, max_gap, max_open
        )
        if split_underfilled:
            windows = split_underfilled_windows(windows, length - max_gap)
        for window_batch in batched(enumerate(windows, first_id), _WINDOWS_PER_BATCH):
            yield _to_placement_batch(window_batch, first_id)

    return select_packing_columns(docs).mapInArrow(
        pack_partition, from_arrow_schema(_PLACEMENT_SCHEMA)
    )
