"""Test source mixing: Poisson replication counts, target proportions and global shuffle order."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, spark_partition_id, xxhash64

from fundscope.llm import mixing, queries
from tests.llm.corpora import corpus
from tests.support.rows import collect_sorted_tuples


def poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


@pytest.mark.parametrize("max_broadcast_steps", [mixing.MAX_BROADCAST_STEPS, 0])
def test_copy_counts_match_poisson_quantile_of_id_hash(spark, max_broadcast_steps):
    rates = {"rare": 0.05, None: 1.0, "often": 7.5, "tiny": 2000.0, "none": 0.0}
    sources = ["rare", None, "often", "none", "unknown"] * 120 + ["tiny"] * 3
    docs_df = corpus(spark, [{"text": "t", "source": source} for source in sources])
    rates_df = spark.createDataFrame(list(rates.items()), "source string, rate double")
    mixed_df = mixing.poisson_resample(
        docs_df, rates_df, seed=3, max_broadcast_steps=max_broadcast_steps
    )
    hashed_rows = collect_sorted_tuples(
        docs_df.select("doc_id", "source", xxhash64(lit(3), "doc_id"))
    )
    assert collect_sorted_tuples(mixed_df, "doc_id", "copy_no") == [
        (doc_id, copy_no)
        for doc_id, source, id_hash in hashed_rows
        if rates.get(source)
        for copy_no in range(poisson_quantile(rates[source], id_hash / 2**64 + 0.5))
    ]


def test_downsamples_dominant_source_to_target_weight(spark):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN 'mid' END AS source"
    )
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('x', 1 + id % 7) AS text", source_expr
    )
    weights = [("hot", 1.0), ("mid", 1.0), ("mid", 2.0), (None, 4.0), ("absent", 50.0)]
    mixed_df = mixing.mix_sources(
        docs_df, spark.createDataFrame(weights, ["source", "weight"]), epochs=2
    )
    chars_by_source = dict(
        mixed_df.groupBy("source").agg(F.sum(length("text"))).collect()
    )
    assert chars_by_source == pytest.approx(
        {"hot": 30_000, "mid": 90_000, None: 120_000}, rel=0.04
    )


def test_temperature_weights_upsample_small_source(spark):
    sizes_df = spark.createDataFrame(
        [("a", 900), ("b", 100), ("c", 0)], "source string, size long"
    )
    rates_df = mixing.repetition_rates(
        sizes_df, mixing.temperature_weights(sizes_df, 0.5)
    )
    assert dict(rates_df.collect()) == pytest.approx({"a": 750 / 900, "b": 2.5, "c": 0})


def test_order_is_shuffled_and_independent_of_partitioning(spark):
    rows = [{"text": "t", "source": f"s{i // 100}"} for i in range(400)]
    baseline, repartitioned = (
        mixing.mix_sources(corpus(spark, rows, partitions)).collect()
        for partitions in (1, 5)
    )
    assert (
        baseline == repartitioned == sorted(baseline, key=lambda row: row.shuffle_key)
    )
    assert max(Counter(row.source for row in baseline[:100]).values()) < 45


def test_copies_full_rows_without_python_udfs_or_range_partitioning(
    spark, corpus_dir, texts
):
    mixed_df = queries.source_mixture(spark, corpus_dir)
    assert all((row.text or "") == texts[row.doc_id] for row in mixed_df.collect())
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "Arrow", "rangepartitioning")
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_meets_target_weight_without_partition_skew(
    spark, doc_id
):
    docs_df = corpus(
        spark, [{"doc_id": doc_id, "text": "t", "source": "hot"}] * 3000 + ["t"] * 6000
    )
    mixed_df = mixing.mix_sources(docs_df, exponent=1).select(
        "source", spark_partition_id()
    )
    source_counts, partition_sizes = map(Counter, zip(*mixed_df.collect()))
    assert source_counts == pytest.approx({"hot": 3000, "web": 6000}, rel=0.07)
    assert max(partition_sizes.values()) < 1.2 * 9000 / 8
