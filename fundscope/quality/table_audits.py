"""Raw table audits: nulls, duplicates, stale rows and cross-table reconciliation."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from fundscope.functions.dates import to_utc_date
from fundscope.functions.scoring import LIST_SEPARATOR
from fundscope.operators.joins import prefilter
from fundscope.plans.staging import TAG_KEY
from fundscope.quality.checks import accepted_values
from fundscope.storage import materialize

# The URL and ingestion timestamp are excluded because they differ between jobs.
RECONCILED_COLUMNS = (
    "title",
    "status",
    "grant_category",
    "start_date",
    "end_date",
    "category",
    "found_in",
)


def union_model_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-model results of an audit, adding the model name as the first column."""
    labeled_dfs = (
        df.select(lit(model).alias("model"), "*") for model, df in reports.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def null_counts(df: DataFrame) -> DataFrame:
    """Count total rows, null rows and distinct projects with nulls for each column.

    Rows without nulls are pre-aggregated into a single group to minimize the shuffle.
    """
    columns = df.columns
    has_null = " OR ".join(f"{name} IS NULL" for name in columns)
    per_project = df.groupBy(expr(f"IF({has_null}, project_id, NULL) AS _project")).agg(
        *(expr(f"count_if({name} IS NULL) AS {name}") for name in columns),
        count("*").alias("_rows"),
    )
    profiles_sql = ", ".join(
        f"""('{name}' AS column_name, nvl(sum(_rows), 0) AS row_count,
             nvl(sum({name}), 0) AS null_rows,
             count_if({name} > 0 AND _project IS NOT NULL) AS projects)"""
        for name in columns
    )
    return per_project.agg(expr(f"array({profiles_sql}) AS profiles")).select(
        inline("profiles")
    )


def find_reloaded_projects(raw_projects: DataFrame) -> DataFrame:
    """Return duplicated projects with their row count, load count and ingestion time range."""
    return (
        raw_projects.groupBy("project_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ingested_at").alias("loads"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter("row_count > 1")
    )


def daily_loads(raw: DataFrame) -> DataFrame:
    """Count rows, distinct projects and first-seen projects per UTC ingestion date."""
    first_load_day = F.min("load_day").over(Window.partitionBy("project_id"))
    return (
        raw.groupBy("project_id", to_utc_date(col("ingested_at")).alias("load_day"))
        .count()
        .withColumn("is_new", col("load_day") == first_load_day)
        .groupBy("load_day")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("projects"),
            count_if("is_new").alias("new_projects"),
        )
    )


def audit_tag_grain(tags: DataFrame) -> DataFrame:
    """Check that tags are unique per project and keyword, returning a one-row summary."""
    return (
        tags.groupBy(*TAG_KEY)
        .count()
        .selectExpr(
            "nvl(sum(count), 0) AS row_count",
            "count(*) AS pairs",
            "count_if(count > 1) AS repeated_pairs",
            "nvl(max(count), 0) AS most_rows",
            "count_if(count > 1) = 0 AS passed",
        )
    )


def foreign_categories(
    raw: DataFrame, stage: Callable[[DataFrame], DataFrame], accepted: Sequence[str]
) -> DataFrame:
    """Count raw rows, distinct projects and staged rows for each category not in `accepted`.

    To avoid staging the whole table, `stage` runs only on keywords that have had an invalid category.
    """
    is_invalid = accepted_values("category", accepted).suspects()
    affected_keywords = materialize(raw.filter(is_invalid).select("keyword").distinct())
    staged = stage(prefilter(raw, affected_keywords))
    invalid_raw = raw.filter(is_invalid).selectExpr(
        "category", "project_id", "false AS staged"
    )
    invalid_staged = staged.filter(is_invalid).selectExpr(
        "category", "project_id", "true AS staged"
    )
    return (
        invalid_raw.union(invalid_staged)
        .groupBy("category")
        .agg(
            count_if(~col("staged")).alias("row_count"),
            count_distinct("project_id").alias("projects"),
            count_if("staged").alias("staged_rows"),
        )
    )


def find_stale_tags(tags: DataFrame, raw_projects: DataFrame) -> DataFrame:
    """Return staged tags last ingested before their project's latest load date.

    The raw tables are append-only, so a tag persists after its keyword is removed from an abstract.
    The project table is included to detect reloads that produced no tags.
    """
    tag_loads = tags.select("project_id", "keyword", "category", "ingested_at")
    latest_loads = raw_projects.groupBy("project_id").agg(
        F.max("ingested_at").alias("ingested_at")
    )
    last_loaded = F.max("last_seen").over(Window.partitionBy("project_id"))
    return (
        tag_loads.unionByName(latest_loads, allowMissingColumns=True)
        .withColumn("last_seen", to_utc_date(col("ingested_at")))
        .withColumn("last_loaded", last_loaded)
        .filter("keyword IS NOT NULL AND last_seen < last_loaded")
        .withColumn("days_stale", datediff("last_loaded", "last_seen").cast("bigint"))
        .drop("ingested_at")
    )


def reconcile_tags(funder_tags: DataFrame, shared_tags: DataFrame) -> DataFrame:
    """Diff a funder's staged tags from raw_tags (`funder_tags`) and raw_all_tags (`shared_tags`)."""

    def nest_columns(tags: DataFrame, alias: str) -> DataFrame:
        return tags.select(*TAG_KEY, struct(*RECONCILED_COLUMNS).alias(alias))

    diff_exprs = (
        expr(f"IF(own.{c} <=> shared.{c}, NULL, '{c}')") for c in RECONCILED_COLUMNS
    )
    finding = (
        when(isnull("shared"), "only_raw_tags")
        .when(isnull("own"), "only_raw_all_tags")
        .otherwise("differs")
    )
    differing_columns = when(
        finding == "differs", concat_ws(LIST_SEPARATOR, *diff_exprs)
    )
    return (
        nest_columns(funder_tags, "own")
        .join(nest_columns(shared_tags, "shared"), TAG_KEY, "full")
        .filter("NOT (own <=> shared)")
        .select(
            *TAG_KEY,
            finding.alias("finding"),
            differing_columns.alias("differing_columns"),
        )
    )
