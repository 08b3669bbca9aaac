"""Test that near-duplicate groups match an all-pairs comparison, even with skewed LSH buckets."""

import random
from itertools import combinations

import pytest

from fundscope.llm import near_duplicates as near
from fundscope.llm import queries, queries_sql
from fundscope.llm.shingles import BandingConfig, shingle_sketch
from tests.llm.corpora import corpus
from tests.support.rows import assert_same_rows, run_sql, collect_sorted_tuples


def make_numbered_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"e{seed}" if i in positions else word for i, word in enumerate(words)
    )


def brute_force_duplicate_groups(texts: list[str], shingle_size: int) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
        }
        for w in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.fixture
def checked_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification against full shingle sets."""
    pair_counts, original_verify = [], near._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near, "_verified", count_and_verify)
    return pair_counts


def test_groups_match_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.NEAR_DUPLICATE_GROUPS).to_pylist()
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_finds_pairs_near_threshold_with_tiling_and_salted_joins(
    spark, nothing_broadcast
):
    base = make_numbered_words("w", 100)
    chain = make_numbered_words("c", 400)
    texts = [replace_random_words(base, 3 + seed % 5, seed) for seed in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(make_numbered_words("x", count)) for count in (41, 51)]
    texts += [" ".join(make_numbered_words("y", count)) for count in (40, 51)] * 2
    groups_df = near.near_duplicates(corpus(spark, texts), shingle_words=2, tile=8)
    assert collect_sorted_tuples(groups_df) == brute_force_duplicate_groups(texts, 2)


def test_large_groups_and_shared_template_verify_fewer_pairs_than_documents(
    spark, checked_pairs
):
    base = make_numbered_words("w", 200)
    template = " ".join(make_numbered_words("t", 70))
    texts = [replace_random_words(base, 1, seed) for seed in range(1000)] + [
        " ".join(base).upper()
    ] * 1000
    texts += [
        " ".join([template, *make_numbered_words(f"own{seed}-", 20)])
        for seed in range(1000)
    ]
    deduplicated_df = near.drop_near_duplicates(corpus(spark, texts))
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (0, *range(2000, 3000))
    ]
    assert sum(checked_pairs) < len(texts)


def test_treats_rows_with_duplicate_or_null_ids_as_separate_documents(spark):
    base = make_numbered_words("w", 200)
    rows = [(4, replace_random_words(base, 1, 0))] * 2 + [
        (None, replace_random_words(base, 1, 1)),
        (7, replace_random_words(base, 1, 2)),
    ]
    rows += [(7, "two words"), (None, "Other words"), (9, "TWO\twords")]
    docs_df = corpus(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    groups = collect_sorted_tuples(
        near.near_duplicates(docs_df), "doc_id", "component_id"
    )
    assert groups == [(None, None), (None, 4), (4, 4), (4, 4), (7, 4), (7, 7), (9, 7)]


def test_half_band_collision_rate_matches_independent_minhashes(spark):
    unions = (make_numbered_words(f"p{seed}-", 100) for seed in range(400))
    docs_df = corpus(
        spark,
        [" ".join(subset) for union in unions for subset in (union[:90], union[10:])],
    )
    sketches_df = docs_df.select(
        "doc_id", shingle_sketch("text", 1, BandingConfig())["halves"]
    )
    half_bands = [set(hashes) for _, hashes in collect_sorted_tuples(sketches_df)]
    collision_counts = [
        len(left & right) for left, right in zip(half_bands[::2], half_bands[1::2])
    ]
    assert (
        sum(collision_counts) / 400 == pytest.approx(28 * 0.8**4, rel=0.05)
        and min(collision_counts) >= 2
    )
    assert BandingConfig().miss_chance(0.8) < 1e-5
