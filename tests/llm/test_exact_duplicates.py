"""Test that exact deduplication gives the same groups on the heavy-hitter and regular paths."""

import random
from collections import Counter
from itertools import batched

import pyarrow as pa
import pytest

from fundscope.llm import exact_duplicates as exact
from fundscope.llm import queries, queries_sql
from tests.llm.corpora import corpus
from tests.support.rows import assert_same_rows, run_sql, collect_sorted_tuples

SKEWED_TEXTS = (
    ["hot"] * 400 + ["warm"] * 250 + [f"text {number % 200}" for number in range(350)]
)
random.Random(0).shuffle(SKEWED_TEXTS)


def test_groups_match_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.EXACT_DUPLICATE_GROUPS).to_pylist()
    assert_same_rows(queries.exact_duplicate_groups(spark, corpus_dir), expected)


def test_misra_gries_respects_size_and_error_bounds():
    batches = (pa.array(batch, pa.binary()) for batch in batched(SKEWED_TEXTS, 37))
    estimated_counts = dict(
        collect_sorted_tuples(exact.misra_gries(batches, counters=4))
    )
    assert len(estimated_counts) <= 4
    for text, count in Counter(SKEWED_TEXTS).items():
        assert count - 1000 / 5 <= estimated_counts.get(text.encode(), 0) <= count


def test_heavy_hitters_include_only_verified_digests(spark):
    docs_df = corpus(spark, SKEWED_TEXTS, 7)
    digests_df = docs_df.selectExpr(
        "doc_id", "binary(text) AS digest", "doc_id AS row_no"
    )
    heavy_hitters_df = exact.find_heavy_hitters(digests_df, counters=9)
    assert collect_sorted_tuples(heavy_hitters_df, "digest", "group_size") == [
        (b"hot", 400),
        (b"warm", 250),
    ]


@pytest.mark.parametrize("counters", [1, 3, 2000])
def test_heavy_hitter_split_does_not_change_result(spark, many_partitions, counters):
    docs_df = corpus(spark, SKEWED_TEXTS)
    group_sizes = Counter(SKEWED_TEXTS)
    max_ids = {text: doc_id for doc_id, text in enumerate(SKEWED_TEXTS)}
    assert collect_sorted_tuples(
        exact.find_exact_duplicates(docs_df, counters).drop("digest")
    ) == [
        (i, max_ids[text], group_sizes[text], i == max_ids[text])
        for i, text in enumerate(SKEWED_TEXTS)
    ]
    deduplicated_df = exact.drop_exact_duplicates(docs_df, counters)
    assert collect_sorted_tuples(deduplicated_df, "text", "doc_id") == sorted(
        max_ids.items()
    )


@pytest.mark.parametrize("counters", [1, 100])
def test_keeps_one_row_on_ties_and_ranks_null_ids_last(spark, counters):
    rows = [(2, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b")]
    rows += [(1, None), (0, ""), (3, "A")]
    docs_df = corpus(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    canonical_df = exact.find_exact_duplicates(docs_df, counters).filter("kept")
    assert collect_sorted_tuples(canonical_df, "doc_id", "group_size") == [
        (None, 2),
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    deduplicated_df = exact.drop_exact_duplicates(docs_df, counters)
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "b"),
        (1, None),
        (2, "a"),
        (3, "A"),
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_breaks_ties_without_shuffling_to_one_partition(spark, doc_id):
    docs_df = corpus(spark, [{"doc_id": doc_id, "text": "hot"}] * 900).repartition(6)
    groups_df = exact.find_exact_duplicates(docs_df).selectExpr(
        "kept", "group_size", "spark_partition_id()"
    )
    kept_counts, group_size_counts, partition_sizes = map(
        Counter, zip(*groups_df.collect())
    )
    assert kept_counts == {True: 1, False: 899} and group_size_counts == {900: 900}
    assert max(partition_sizes.values()) < 900
