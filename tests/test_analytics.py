"""Test the guarantees of non-deterministic and approximate reports, and exact reports under skew."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from fundscope.analytics import queries_sql
from fundscope.analytics.families import find_award_families
from fundscope.analytics.history import build_project_versions
from fundscope.analytics.keyword_sets import find_frequent_itemsets
from fundscope.analytics.portfolio import duration_quantiles
from fundscope.analytics.similarity import find_similar_projects
from fundscope.analytics.trends import keyword_reach
from fundscope.operators.set_neighbours import NeighbourConfig
from fundscope.plans.growth import growth_over_baseline
from fundscope.plans.queries_sql import STAGE_PROJECTS
from fundscope.tables import PROJECT_RECORDS, RAW_ALL_TAGS, RAW_PROJECTS
from fundscope.warehouse import Warehouse
from tests.support.rows import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    read_rows,
    collect_sorted_tuples,
)


def make_tags(keyword_sets: dict[str, set[str]]) -> list[dict]:
    return [
        {"project_id": p, "keyword": keyword}
        for p in keyword_sets
        for keyword in keyword_sets[p]
    ]


def assert_neighbours_found(
    result, tags: list[dict], closeness: NeighbourConfig = NeighbourConfig()
):
    """Assert all pairs are valid, no project exceeds the neighbour limit, and recall is at least 98%."""
    keywords_by_project = defaultdict(set)
    for tag in tags:
        keywords_by_project[tag["project_id"]].add(tag["keyword"])
    eligible_sets = {
        p: keywords
        for p, keywords in keywords_by_project.items()
        if len(keywords) >= closeness.min_size
    }
    numerator, denominator = closeness.threshold.as_integer_ratio()
    true_pairs = {
        (left_id, right_id): (len(a & b), len(a & b) / len(a | b))
        for left_id, a in eligible_sets.items()
        for right_id, b in eligible_sets.items()
        if left_id != right_id and len(a & b) * denominator >= len(a | b) * numerator
    }
    actual_rows = collect_sorted_tuples(result)
    assert len({row[:2] for row in actual_rows}) == len(actual_rows)
    assert all(true_pairs.get(row[:2]) == row[2:] for row in actual_rows)
    neighbour_counts = Counter(left_id for left_id, _ in true_pairs)
    expected_counts = {
        project: min(count, closeness.neighbours)
        for project, count in neighbour_counts.items()
    }
    assert Counter(row[0] for row in actual_rows) <= Counter(expected_counts)
    assert len(actual_rows) >= 0.98 * sum(expected_counts.values())


@pytest.mark.parametrize("name", ["similar_projects"])
def test_similar_projects_finds_true_neighbours(data_dir, result):
    assert_neighbours_found(result, read_rows(data_dir, "raw_all_tags"))


@pytest.mark.parametrize(
    "closeness", [NeighbourConfig(), NeighbourConfig(Fraction(3, 4), 1, 2)]
)
def test_similarity_handles_overlapping_duplicate_and_large_sets_with_skew(
    spark, closeness
):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(20)]
    keyword_sets = {
        f"p{n}": set(rng.sample(vocabulary, rng.randint(1, 12))) for n in range(400)
    }
    keyword_sets |= {f"twin{n}": set(vocabulary[:4]) for n in range(200)}
    keyword_sets |= {
        "long": {f"v{n}" for n in range(30)},
        "longer": {f"v{n}" for n in range(50)},
    }
    keyword_sets |= {
        f"rare{n}": {"w0", *(f"r{n + k}" for k in range(n % 9))} for n in range(200)
    }
    large_vocabulary = [f"w{n}" for n in range(96)]
    keyword_sets |= {
        f"wide{n}": {"w0", *rng.sample(large_vocabulary, rng.randint(60, 96))}
        for n in range(300)
    }
    tags = make_tags(keyword_sets)
    result = find_similar_projects(make_dataframe(spark, RAW_ALL_TAGS, tags), closeness)
    assert_neighbours_found(result, tags, closeness)


def test_frequent_itemsets_respect_max_size(spark):
    keyword_sets = {f"p{n}": {f"w{k}" for k in range(40)} for n in range(5)} | {
        "rare": {"w0", "x"}
    }
    itemsets_df = find_frequent_itemsets(
        make_dataframe(spark, RAW_ALL_TAGS, make_tags(keyword_sets)), max_size=3
    )
    assert collect_sorted_tuples(
        itemsets_df.groupBy("set_size", "projects").count()
    ) == [(2, 5, 780), (3, 5, 9880)]


@pytest.mark.parametrize("name", ["approx_keyword_reach"])
def test_keyword_reach_approximates_exact_counts(data_dir, result):
    ids_by_keyword_month = defaultdict(list)
    for tag in read_rows(data_dir, "raw_all_tags"):
        ids_by_keyword_month[
            tag["keyword"], tag["ingested_at"].date().replace(day=1)
        ].append(tag["project_id"])
    actual_rows = collect_sorted_tuples(result)
    assert [row[:2] for row in actual_rows] == sorted(ids_by_keyword_month)
    for keyword, month, row_count, monthly_reach, cumulative_reach in actual_rows:
        ids_to_date = [
            ids
            for (k, m), ids in ids_by_keyword_month.items()
            if k == keyword and m <= month
        ]
        assert row_count == len(ids_by_keyword_month[keyword, month])
        assert monthly_reach == pytest.approx(
            len(set(ids_by_keyword_month[keyword, month])), rel=0.02
        )
        assert cumulative_reach == pytest.approx(
            len(set().union(*ids_to_date)), rel=0.02
        )


def test_keyword_reach_deduplicates_projects_across_months_in_large_groups(spark):
    months = [lit(datetime(2026, month, 1, tzinfo=UTC)) for month in (1, 2)]
    tags_df = spark.range(400_000).select(
        (col("id") % 300_000).cast("string").alias("project_id"),
        lit("k").alias("keyword"),
        when(col("id") < 200_000, months[0]).otherwise(months[1]).alias("ingested_at"),
    )
    january, february = collect_sorted_tuples(keyword_reach(tags_df))
    assert [*january[3:], *february[3:]] == pytest.approx(
        [200_000] * 3 + [300_000], rel=0.03
    )


def assert_quantiles_within_tolerance(estimates, sorted_durations: list[int]):
    size = len(sorted_durations)
    for quantile, days in zip((0.25, 0.5, 0.75, 0.95), estimates, strict=True):
        min_rank = bisect_left(sorted_durations, days) + 1
        max_rank = bisect_right(sorted_durations, days)
        assert min_rank <= max_rank
        assert min_rank - size / 100 - 1 <= quantile * size <= max_rank + size / 100 + 1


@pytest.mark.parametrize("name", ["approx_duration_quantiles"])
def test_duration_quantiles_are_observed_values_within_rank_tolerance(data_dir, result):
    durations_by_group = defaultdict(list)
    for row in run_sql(data_dir, STAGE_PROJECTS).to_pylist():
        start = row["start_date"]
        end = row["end_date"]
        grant_category = row["grant_category"]
        if grant_category is not None and start and end and start <= end:
            durations_by_group[row["lead_funder"], grant_category].append(
                (end - start).days
            )
    actual_rows = collect_sorted_tuples(result)
    assert [row[:3] for row in actual_rows] == sorted(
        (*key, len(durations_by_group[key])) for key in durations_by_group
    )
    for row in actual_rows:
        assert_quantiles_within_tolerance(row[3:], sorted(durations_by_group[row[:2]]))


def test_duration_quantiles_stay_within_tolerance_for_large_group(spark):
    projects_df = spark.range(200_000).selectExpr(
        "'f' AS lead_funder",
        "'g' AS grant_category",
        "DATE '2000-01-01' AS start_date",
        "date_add(DATE '2000-01-01', int(id * id % 50021)) AS end_date",
    )
    (row,) = collect_sorted_tuples(duration_quantiles(projects_df))
    assert_quantiles_within_tolerance(
        row[3:], sorted(n * n % 50021 for n in range(200_000))
    )


@pytest.mark.parametrize("hot_key_rows", [4, 30])
def test_project_versions_match_sql_when_hot_keys_are_split(
    spark, odd_dir, many_partitions, hot_key_rows
):
    versions_df = build_project_versions(
        Warehouse(spark, odd_dir).read(RAW_PROJECTS), hot_key_rows
    )
    assert_same_rows(
        versions_df, run_sql(odd_dir, queries_sql.PROJECT_CHANGE_HISTORY).to_pylist()
    )


def test_award_families_match_sql_with_multiple_passes(
    spark, sample_dir, many_partitions
):
    records_df = Warehouse(spark, sample_dir).read(PROJECT_RECORDS)
    families_df = find_award_families(records_df, edges_per_block=15)
    assert_same_rows(
        families_df, run_sql(sample_dir, queries_sql.PROJECT_FAMILIES).to_pylist()
    )


def test_growth_rounds_half_away_from_zero_and_threshold_is_exclusive(spark):
    series = {
        "up": (26, 27, 27, 27),
        "down": (26, 27, 27, 25),
        "edge": (4, 4, 5),
        "over": (3, 4, 5),
    }
    rows = [
        (c, date(2020 + n, 1, 1), count)
        for c in series
        for n, count in enumerate(series[c])
    ]
    quarterly_df = spark.createDataFrame(
        rows, ["category", "quarter_start", "projects_funded"]
    )
    growth_rows = collect_sorted_tuples(growth_over_baseline(quarterly_df))
    assert {row[0]: row[-2:] for row in growth_rows} == {
        "up": (1.3, False),
        "down": (-6.3, False),
        "edge": (25.0, False),
        "over": (42.9, True),
    }
