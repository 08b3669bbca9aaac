"""Tests for the generic operators, forcing code paths that normally need large or skewed data."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit

from fundscope.operators.components import connected_components
from fundscope.operators.joins import MAX_BROADCAST_KEYS_SETTING, split_by_keys
from fundscope.operators.ranking import number_rows
from fundscope.operators.timeline import apply_ordered_by_key
from fundscope.session import scoped_conf
from fundscope.tables import TableSpec
from tests.support.rows import make_dataframe, collect_rows, collect_sorted_tuples

EVENTS = TableSpec("events", {"key": "string", "time": "bigint", "amount": "bigint"})
EDGES = TableSpec("edges", {"a": "string", "b": "string"})

pytestmark = pytest.mark.usefixtures("many_partitions")


def events(count: int) -> list[dict]:
    """Generate skewed events: about half share a hot key, and one time is an extreme outlier."""
    rng = random.Random(1)
    times = [*rng.sample(range(-5000, 5000), count - 1), 10**17]
    keys = (
        rng.choice(["hot", rng.choice(["warm", f"cold-{rng.randrange(40)}"])])
        for _ in times
    )
    return [
        {"key": key, "time": ts, "amount": rng.randrange(9)}
        for key, ts in zip(keys, times)
    ]


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    rows = events(1000)
    numbered_df = number_rows(
        make_dataframe(spark, EVENTS, rows), [desc("key"), "time"]
    )
    sorted_rows = sorted(
        sorted(rows, key=lambda r: r["time"]), key=lambda r: r["key"], reverse=True
    )
    expected = [
        (row_number, row["time"]) for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert collect_sorted_tuples(numbered_df, "list_no", "time") == expected


@pytest.mark.parametrize("hot_key_rows", [2, 50, 10_000])
def test_running_aggregates_are_independent_of_hot_key_threshold(spark, hot_key_rows):
    def add_running_aggregates(df, timeline):
        summed_df = timeline.earlier(df, before=(F.sum, col("amount")))
        return timeline.later(summed_df, following=(F.min, col("time")))

    rows, expected = events(600), []
    for key in {row["key"] for row in rows}:
        times, amounts = zip(
            *sorted((r["time"], r["amount"]) for r in rows if r["key"] == key)
        )
        expected += zip(times, [None, *accumulate(amounts)], [*times[1:], None])
    result_df = apply_ordered_by_key(
        make_dataframe(spark, EVENTS, rows),
        "key",
        "time",
        add_running_aggregates,
        hot_key_rows,
    )
    assert collect_sorted_tuples(result_df, "time", "before", "following") == sorted(
        expected
    )


def test_hot_key_is_split_into_balanced_chunks_despite_outlier(spark):
    def count_rows_per_chunk(df, timeline):
        chunk = lit(-1) if timeline.chunk is None else timeline.chunk
        return df.groupBy("key", chunk.alias("chunk")).count()

    events_df = make_dataframe(spark, EVENTS, events(2000))
    chunk_sizes = collect_rows(
        apply_ordered_by_key(
            events_df, "key", "time", count_rows_per_chunk, hot_key_rows=100
        )
    )
    assert max(row["count"] for row in chunk_sizes) <= 100
    assert sum(row["count"] for row in chunk_sizes) == 2000


@pytest.mark.parametrize("edges_per_block", [40, 10_000])
def test_connected_components_handles_chain_star_cycle_and_self_loops(
    spark, edges_per_block
):
    chain = [f"chain-{n}" for n in random.Random(2).sample(range(300), 300)]
    star = ["hub", *(f"spoke-{n}" for n in range(150))]
    cycle = ["", "x", "y"]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "hub") for spoke in star),
        *zip(cycle * 2, cycle[1:] + cycle),
        ("alone", "alone"),
    ]
    edges_df = make_dataframe(spark, EDGES, [{"a": a, "b": b} for a, b in edges])
    components_df = connected_components(edges_df, edges_per_block)
    groups = collect_rows(
        components_df.groupBy("component").agg(collect_list("node").alias("nodes"))
    )
    assert sorted(sorted(g["nodes"]) for g in groups) == sorted(
        map(sorted, [chain, star, cycle])
    )


@pytest.mark.parametrize(("broadcast_keys", "most_suspects"), [("50", 50), ("8", 250)])
def test_split_by_keys_preserves_rows_without_false_negatives(
    spark, broadcast_keys, most_suspects
):
    with scoped_conf(spark, {MAX_BROADCAST_KEYS_SETTING: broadcast_keys}):
        splits = split_by_keys(spark.range(1000), spark.range(50))
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert min(unmatched_ids) >= 50 and len(candidate_ids) <= most_suspects
