"""Funder and department portfolio metrics, built from staged projects and all-funder tags."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    percentile_approx,
    rank,
)

from fundscope.operators.calendar import forward_fill_periods
from fundscope.operators.ranking import top_per_group
from fundscope.plans.marts import is_active_on
from fundscope.sources.taxonomy import CATEGORIES

TOP_DEPARTMENTS = 10
DURATION_PERCENTILES = (25, 50, 75, 95)


def _project_categories(tags: DataFrame) -> DataFrame:
    """Collect categories into one row per tagged project, so joins to projects are one-to-one."""
    return tags.groupBy("project_id").agg(collect_set("category").alias("categories"))


def _explode_by_category(projects: DataFrame, tags: DataFrame) -> DataFrame:
    tagged_projects = projects.join(_project_categories(tags), "project_id")
    return tagged_projects.withColumn("category", explode("categories"))


def rank_funders(projects: DataFrame) -> DataFrame:
    """Return each funder's project count, share and rank within each grant category."""
    grant_window = Window.partitionBy("grant_category")
    return (
        projects.filter(isnotnull("grant_category"))
        .groupBy("grant_category", "lead_funder")
        .agg(count("*").alias("projects"))
        .withColumns(
            {
                "project_share": col("projects") / F.sum("projects").over(grant_window),
                "funder_rank": rank()
                .over(grant_window.orderBy(desc("projects")))
                .cast("bigint"),
            }
        )
    )


def tag_coverage(projects: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each funder's total, tagged and per-category project counts, and its tagged share."""
    tagged_count = count("categories")
    total_count = count("*")
    return (
        projects.join(_project_categories(tags), "project_id", "left")
        .groupBy("lead_funder")
        .agg(
            total_count.alias("projects"),
            tagged_count.alias("tagged_projects"),
            (tagged_count / total_count).alias("tagged_share"),
            *(
                count_if(array_contains("categories", c)).alias(c.lower())
                for c in CATEGORIES
            ),
        )
    )


def rank_departments(
    projects: DataFrame, tags: DataFrame, today: date, limit: int = TOP_DEPARTMENTS
) -> DataFrame:
    """Return the top departments per category by number of projects active on `today`."""
    active_projects = projects.filter(isnotnull("department") & is_active_on(today))
    project_counts = (
        _explode_by_category(active_projects, tags)
        .groupBy("category", "department")
        .agg(count("*").alias("projects"))
    )
    return top_per_group(
        project_counts, ["category"], [desc("projects"), "department"], limit
    )


def monthly_workload(projects: DataFrame, tags: DataFrame) -> DataFrame:
    """Count running, starting and ending projects per category and month.

    Each project adds +1 to a running total in its first month and -1 after its last. Only the
    aggregated totals are forward-filled across months, so long projects cost no more to process.
    """
    categorized = _explode_by_category(projects.filter("start_date <= end_date"), tags)
    deltas = (
        categorized.selectExpr(
            "category",
            """stack(2, trunc(start_date, 'month'), 1, 0, trunc(end_date, 'month'), 0, 1)
               AS (month_start, starting, ending)""",
        )
        .groupBy("category", "month_start")
        .agg(F.sum("starting").alias("starting"), F.sum("ending").alias("ending"))
    )
    window = Window.partitionBy("category").orderBy("month_start")
    running_totals = deltas.withColumn(
        "carried", F.sum(col("starting") - col("ending")).over(window)
    )
    return (
        forward_fill_periods(running_totals, "category", "month_start", months=1)
        .selectExpr(
            "category",
            "month_start",
            "carried + IF(is_repeat, 0, ending) AS running_projects",
            "IF(is_repeat, 0, starting) AS starting_projects",
            "IF(is_repeat, 0, ending) AS ending_projects",
        )
        .filter("running_projects > 0")
    )


def duration_quantiles(projects: DataFrame) -> DataFrame:
    """Compute approximate percentiles of project duration in days per funder and grant category.

    Mergeable sketches avoid sorting or collecting any group. Each result is an observed duration
    with a rank error of at most 0.1% of the group size.
    """
    quantiles = [percentile / 100 for percentile in DURATION_PERCENTILES]
    duration = datediff("end_date", "start_date").cast("bigint")
    return (
        projects.filter("grant_category IS NOT NULL AND start_date <= end_date")
        .groupBy("lead_funder", "grant_category")
        .agg(
            count("*").alias("projects"),
            percentile_approx(duration, quantiles, 1000).alias("days"),
        )
        .withColumns(
            {f"p{p}_days": col("days")[i] for i, p in enumerate(DURATION_PERCENTILES)}
        )
        .drop("days")
    )
