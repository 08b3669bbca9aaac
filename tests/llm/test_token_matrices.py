"""Sequence packing is lossless and matches best-fit-decreasing bin packing."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from fundscope.llm import queries
from fundscope.llm.token_matrices import (
    best_fit_decreasing,
    load_matrix,
    pack_matrices,
    unpack_matrices,
)
from fundscope.llm.tokens import byte_vocabulary
from tests.llm.corpora import corpus, generate_prose
from tests.support.rows import collect_rows, collect_sorted_tuples


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_brute_force(length):
    sizes = random.Random(length).choices(range(1, length + 1), k=400)
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + size <= length), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + size)
    bins = best_fit_decreasing(sizes, length)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(
        bin_loads
    )
    assert sorted(item for items in bins for item in items) == list(range(400))


def test_matrices_decode_to_original_texts(spark, corpus_dir, texts):
    ids_by_doc = defaultdict(list)
    vocabulary = byte_vocabulary()
    for doc_id, start, ids in collect_sorted_tuples(
        unpack_matrices(queries.token_matrices(spark, corpus_dir))
    ):
        assert start == len(ids_by_doc[doc_id]) and start % 2048 == 0
        ids_by_doc[doc_id] += ids
    assert all(ids.pop() == vocabulary.end_id for ids in ids_by_doc.values())
    tokenizer = Tokenizer.from_file(vocabulary.path)
    assert {
        doc_id: tokenizer.decode(ids) for doc_id, ids in ids_by_doc.items()
    } == texts


def test_position_ids_reset_per_segment_and_sequences_are_right_padded(spark):
    docs_df = corpus(spark, [generate_prose(seed, seed) for seed in range(90)])
    vocabulary = byte_vocabulary()
    for matrix in collect_rows(
        pack_matrices(docs_df, vocabulary, 64, 4, block_tokens=3000)
    ):
        ids = load_matrix(matrix["input_ids"])
        positions = load_matrix(matrix["position_ids"])
        assert (
            ids.shape == positions.shape == (matrix["n_sequences"], 64)
            and ids.dtype == "uint16"
        )
        assert matrix["n_padding"] == sum(
            64 - bounds[-1] for bounds in matrix["cu_seqlens"]
        )
        for row, bounds in enumerate(matrix["cu_seqlens"]):
            expected = [
                position
                for start, end in pairwise(bounds)
                for position in range(end - start)
            ]
            assert positions[row].tolist() == expected + [0] * (64 - bounds[-1])
            assert set(ids[row, bounds[-1] :]) <= {vocabulary.end_id}


def test_padding_overhead_is_below_half_a_percent(spark, sample_dir):
    matrices_df = queries.token_matrices(spark, sample_dir)
    assert matrices_df.selectExpr("sum(n_padding) / sum(n_tokens)").first()[0] < 0.005
