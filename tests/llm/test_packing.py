"""Test that online bin packing follows the sum-of-squares rule and packs each token exactly once."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fundscope.llm import queries
from fundscope.llm.packing import (
    choose_fill_level,
    fill_windows,
    pack_sequences,
    split_underfilled_windows,
)
from fundscope.llm.pieces import Piece
from fundscope.llm.tokens import word_vocabulary
from tests.llm.corpora import corpus, generate_prose
from tests.llm.test_tokens import reference_token_ids
from tests.support.rows import collect_sorted_tuples


def make_pieces(sizes) -> list[Piece]:
    return [Piece(i, i, size, 0, np.arange(size)) for i, size in enumerate(sizes)]


def get_piece_sizes(windows) -> list[list[int]]:
    return [[len(piece.ids) for piece in window] for window in windows]


@pytest.mark.parametrize("length", [1, 2, 9, 32])
def test_chosen_fill_level_minimizes_sum_of_squares(length):
    rng = random.Random(length)
    for _ in range(300):
        counts = [0, *rng.choices(range(4), k=length - 1)]
        size = rng.randint(1, length)
        candidates = []
        for level in range(length - size + 1):
            if level == 0 or counts[level]:
                new_counts = [*counts, 0]
                new_counts[level] -= 1
                new_counts[level + size] += 1
                candidates.append(
                    (sum(count**2 for count in new_counts[1:length]), -level)
                )
        assert (
            choose_fill_level(np.array(counts, np.int32), size) == -min(candidates)[1]
        )


def test_sum_of_squares_differs_from_best_fit():
    # A piece of size 3 skips the best fit at level 6 to reduce the number of windows at level 4.
    assert choose_fill_level(np.array([0, 0, 0, 0, 2, 0, 1, 0, 0, 0], np.int32), 3) == 4
    assert get_piece_sizes(fill_windows(make_pieces([6, 7, 4, 3]), 10, 10, 99)) == [
        [6, 4],
        [7, 3],
    ]


def test_fills_and_flushes_windows_at_max_open():
    consumed = []
    pieces = (consumed.append(piece) or piece for piece in make_pieces([6] * 1000))
    windows = fill_windows(pieces, 10, max_gap=0, max_open=50)
    assert sum(get_piece_sizes([next(windows)])[0]) == 10 and len(consumed) == 50
    assert list(map(sum, get_piece_sizes(windows))) == [10] * 599


def test_splits_underfilled_window_into_powers_of_two():
    windows = list(
        split_underfilled_windows(
            [make_pieces([9, 6]), make_pieces([3, 7, 3])], least_fill=15
        )
    )
    assert get_piece_sizes(windows) == [[9, 6], [3, 5], [2, 2], [1]]
    assert [(piece.doc_id, piece.start) for piece in windows[2]] == [(1, 5), (2, 0)]


def test_packs_each_token_once_into_contiguous_sequences(spark, corpus_dir, texts):
    token_ids = dict(zip(texts, reference_token_ids(word_vocabulary(), texts.values())))
    pieces = queries.packed_pieces(spark, corpus_dir).toArrow()
    packed_counts, seq_lengths = Counter(), Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in collect_sorted_tuples(
        pieces
    ):
        assert (
            start == packed_counts[doc_id]
            and length > 0
            and doc_tokens == len(token_ids[doc_id])
        )
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    for sequence_id, offset, length in collect_sorted_tuples(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == seq_lengths[sequence_id] and offset + length <= 2048
        seq_lengths[sequence_id] += length
    full_lengths = [
        seq_length
        for seq_length in seq_lengths.values()
        if seq_length > 1024 or seq_length.bit_count() > 1
    ]
    assert (
        2048 * len(full_lengths) <= 1.005 * sum(full_lengths)
        and len(seq_lengths) - len(full_lengths) <= 11
    )


def test_packs_each_duplicate_row_unsplit_when_max_gap_allows(spark):
    docs_df = corpus(spark, [{"doc_id": 5, "text": generate_prose(1, 20)}] * 7)
    pieces_df = pack_sequences(docs_df, word_vocabulary(), length=128, max_gap=128)
    assert (
        pieces_df.filter("length = doc_tokens").select("row_id").distinct().count() == 7
    )
