"""Funding landscape dashboard: projects by funder, grant category and year, across all funders."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    when,
)

from fundscope.dashboards.selection import range_filter, isin_filter
from fundscope.operators.ranking import number_rows, top_rows

TOP_GRANT_CATEGORIES = 12

_LIST_COLUMNS = (
    "lead_funder",
    "grant_category",
    "title",
    "status",
    "start_date",
    "end_date",
    "project_url",
)


@dataclass(frozen=True)
class LandscapeSelection:
    """Dashboard filter values. None leaves a filter unset; an empty sequence matches nothing."""

    funders: Sequence[str] | None = None
    grant_categories: Sequence[str] | None = None
    first_year: int | None = None
    last_year: int | None = None

    def matches(self) -> Column:
        """Build the filter predicate for the landscape mart."""
        return (
            isin_filter("lead_funder", self.funders)
            & isin_filter("grant_category", self.grant_categories)
            & range_filter("start_year", self.first_year, self.last_year)
        )


@dataclass(frozen=True)
class LandscapeDashboard:
    """Dashboard panels computed from a funding landscape mart."""

    PANELS: ClassVar = (
        "kpis",
        "funders",
        "grant_categories",
        "trend",
        "projects",
        "facets",
    )

    mart: DataFrame
    selection: LandscapeSelection = LandscapeSelection()

    def kpis(self) -> DataFrame:
        """Return one row with KPIs for matching projects and the mart's total row count."""
        is_match = self.selection.matches()
        return self.mart.agg(
            count_if(is_match).alias("projects_matched"),
            count_if(is_match & col("currently_active")).alias("active_projects"),
            count_distinct(when(is_match, col("lead_funder"))).alias("funders"),
            count_if(is_match & col("started_last_2_years")).alias("recent_projects"),
            count("*").alias("projects_total"),
        )

    def funders(self) -> DataFrame:
        """Count matching projects per funder."""
        return self._count_by("lead_funder")

    def grant_categories(self, limit: int = TOP_GRANT_CATEGORIES) -> DataFrame:
        """Return the top grant categories by matching project count."""
        counts_df = self._count_by("grant_category")
        return top_rows(counts_df, [desc("projects"), "grant_category"], limit)

    def trend(self) -> DataFrame:
        """Count matching projects per start year and funder."""
        return self._count_by("start_year", "lead_funder")

    def projects(self) -> DataFrame:
        """Return matching projects, ranked by start date descending."""
        filtered_df = self.mart.filter(self.selection.matches()).selectExpr(
            "project_id", *_LIST_COLUMNS
        )
        ranked_df = number_rows(filtered_df, [desc("start_date"), "project_id"])
        return ranked_df.selectExpr("project_id", "list_no", *_LIST_COLUMNS)

    def facets(self) -> DataFrame:
        """Return the available filter values as (facet, facet_value) rows."""
        facets_df = self.mart.selectExpr("""stack(3, 'funder', lead_funder,
                        'landscape_grant_category', grant_category,
                        'start_year', string(start_year)) AS (facet, facet_value)""")
        return facets_df.filter(isnotnull("facet_value")).distinct()

    def _count_by(self, *columns: str) -> DataFrame:
        filtered_df = self.mart.filter(self.selection.matches())
        return filtered_df.groupBy(*columns).agg(count("*").alias("projects"))
