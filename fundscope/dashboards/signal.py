"""Signal dashboard: the watched funder's projects that are expected to need computing services."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from fundscope.dashboards.selection import range_filter, isin_filter
from fundscope.functions.dates import format_month, utc_midnight, format_utc_minute
from fundscope.functions.literals import literal_array
from fundscope.functions.scoring import PRIORITY_SCORES
from fundscope.operators.ranking import number_rows, top_rows
from fundscope.operators.records import project_url
from fundscope.settings import Settings

TOP_KEYWORDS = 30
RECENT_LOAD_DAYS = 30

_LIST_BASE_COLUMNS = ("priority", "compute_score", "title", "status")


@dataclass(frozen=True)
class SignalSelection:
    """Dashboard filter values. None leaves a filter unset; an empty sequence matches nothing."""

    priorities: Sequence[str] = tuple(PRIORITY_SCORES)
    categories: Sequence[str] | None = None
    statuses: Sequence[str] | None = None
    grant_categories: Sequence[str] | None = None
    start_from: date | None = None
    start_to: date | None = None
    alerts_only: bool = False

    def matches(self) -> Column:
        """Build the filter predicate for the signal mart. Categories match on any overlap."""
        is_match = (
            isin_filter("priority", self.priorities)
            & isin_filter("status", self.statuses)
            & isin_filter("grant_category", self.grant_categories)
            & range_filter("start_date", self.start_from, self.start_to)
        )
        if self.categories is not None:
            is_match &= arrays_overlap(
                "categories", literal_array(self.categories, "string")
            )
        return is_match & col("starting_soon") if self.alerts_only else is_match


@dataclass(frozen=True)
class SignalDashboard:
    """Dashboard panels computed from a signal mart, which must include its helper columns."""

    PANELS: ClassVar = (
        "kpis",
        "categories",
        "priorities",
        "timeline",
        "cooccurrence",
        "keywords",
        "projects",
        "alerts",
        "facets",
    )

    mart: DataFrame
    settings: Settings
    selection: SignalSelection = SignalSelection()

    def kpis(self) -> DataFrame:
        """Return one row with KPIs for matching projects and the mart's total row count."""
        is_match = self.selection.matches()
        recent_cutoff = utc_midnight(
            self.settings.today - timedelta(days=RECENT_LOAD_DAYS)
        )
        return self.mart.agg(
            count_if(is_match).alias("projects_matched"),
            count_if(is_match & col("starting_soon")).alias("active_alerts"),
            count_if(is_match & isin_filter("priority", ["Critical", "High"])).alias(
                "high_or_critical"
            ),
            count_if(is_match & (col("ingested_at") >= recent_cutoff)).alias(
                "ingested_last_30_days"
            ),
            count("*").alias("projects_total"),
        )

    def categories(self) -> DataFrame:
        """Count matching projects per selected category, once in each category they belong to."""
        return (
            self._shown()
            .select(explode("categories").alias("category"))
            .filter(isin_filter("category", self.selection.categories))
            .groupBy("category")
            .agg(count("*").alias("projects"))
        )

    def priorities(self) -> DataFrame:
        """Count matching projects per priority tier, highest tier first, including empty tiers."""
        tier_counts = [
            struct(
                lit(tier).alias("priority"),
                lit(rank).cast("bigint").alias("list_no"),
                count_if(col("priority") == tier).alias("projects"),
            )
            for rank, tier in enumerate(PRIORITY_SCORES, start=1)
        ]
        return (
            self._shown().agg(array(tier_counts).alias("tiers")).select(inline("tiers"))
        )

    def timeline(self) -> DataFrame:
        """Count matching projects per start month."""
        month = format_month(col("start_date")).alias("start_month")
        return self._shown().groupBy(month).agg(count("*").alias("projects"))

    def cooccurrence(self) -> DataFrame:
        """Return the co-occurrence matrix of matching projects over all categories in the mart.

        Projects are pre-aggregated by category combination, so the cost of the remaining steps
        depends only on the size of the matrix.
        """
        pair_counts_df = (
            self.mart.groupBy("categories")
            .agg(count_if(self.selection.matches()).alias("projects"))
            .withColumn("category_a", explode("categories"))
            .withColumn("category_b", explode("categories"))
            .groupBy(struct("category_a", "category_b").alias("cell"))
            .agg(F.sum("projects").alias("projects"))
        )
        matrix_df = pair_counts_df.agg(
            collect_set("cell.category_a").alias("axis"),
            map_from_entries(collect_list(struct("cell", "projects"))).alias("filled"),
        )
        pair_count = try_element_at("filled", struct("category_a", "category_b"))
        return (
            matrix_df.withColumn("category_a", explode("axis"))
            .withColumn("category_b", explode("axis"))
            .select(
                "category_a",
                "category_b",
                coalesce(pair_count, lit(0)).alias("projects"),
            )
        )

    def keywords(self, limit: int = TOP_KEYWORDS) -> DataFrame:
        """Return the top keywords in the selected categories by matching project count."""
        counts_df = (
            self._shown()
            .select(inline("tags"))
            .filter(isin_filter("category", self.selection.categories))
            .groupBy("category", "keyword")
            .agg(count("*").alias("projects"))
        )
        return top_rows(counts_df, [desc("projects"), "category", "keyword"], limit)

    def projects(self) -> DataFrame:
        """Return matching projects ranked by score descending, with URLs from current settings."""
        projects_df = self._shown().withColumn(
            "project_url", project_url(self.settings)
        )
        tag_columns = ("categories_flagged", "keywords_matched")
        return _build_project_list(
            projects_df,
            "grant_category",
            "start_date",
            "end_date",
            *tag_columns,
            "project_url",
        )

    def alerts(self) -> DataFrame:
        """Return matching projects with a recent or upcoming start, ranked by score descending."""
        alerts_df = self._shown().filter("starting_soon")
        return _build_project_list(
            alerts_df, "start_date", "days_to_start", "categories_flagged"
        )

    def facets(self) -> DataFrame:
        """Return the available filter values and last ingestion time as (facet, facet_value) rows.

        Every project is also added to a 'ranges' group, so the same pass computes the global
        minimums and maximums.
        """
        facets_df = self.mart.selectExpr(
            """inline(concat(
                   transform(categories, category -> ('category' AS facet, category AS choice)),
                   array(('status' AS facet, status AS choice),
                         ('grant_category' AS facet, grant_category AS choice),
                         ('ranges' AS facet, string(NULL) AS choice))))""",
            "start_date",
            "ingested_at",
        )
        ranges = create_map(
            *(lit("first_start"), F.min("start_date").cast("string")),
            *(lit("last_start"), F.max("start_date").cast("string")),
            *(lit("last_ingested"), format_utc_minute(F.max("ingested_at"))),
        )
        return (
            facets_df.groupBy("facet", "choice")
            .agg(ranges.alias("ranges"))
            .selectExpr("explode(IF(facet = 'ranges', ranges, map(facet, choice)))")
            .toDF("facet", "facet_value")
            .filter(isnotnull("facet_value"))
        )

    def _shown(self) -> DataFrame:
        return self.mart.filter(self.selection.matches())


def _build_project_list(projects_df: DataFrame, *extra_columns: str) -> DataFrame:
    order_by = [desc("compute_score"), desc("start_date"), "project_id"]
    ranked_df = number_rows(
        projects_df.selectExpr("project_id", *_LIST_BASE_COLUMNS, *extra_columns),
        order_by,
    )
    return ranked_df.selectExpr(
        "project_id", "list_no", *_LIST_BASE_COLUMNS, *extra_columns
    )
