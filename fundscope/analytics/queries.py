"""Named queries for the planning reports."""

from pyspark.sql import DataFrame, SparkSession

from fundscope.analytics import history, portfolio, trends
from fundscope.analytics.families import find_award_families
from fundscope.analytics.keyword_sets import find_frequent_itemsets
from fundscope.analytics.similarity import find_similar_projects
from fundscope.plans.models import Staged
from fundscope.settings import PINNED_SETTINGS, Settings
from fundscope.tables import PROJECT_RECORDS, RAW_ALL_TAGS, RAW_PROJECTS, RAW_TAGS
from fundscope.warehouse import Warehouse


def funder_rank_by_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funders by project count within each grant category, including their project share."""
    return portfolio.rank_funders(Staged.at(spark, data_dir).projects())


def tag_coverage_by_funder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technology tag coverage of each funder's portfolio, overall and by category."""
    staged = Staged.at(spark, data_dir)
    return portfolio.tag_coverage(staged.projects(), staged.all_tags())


def top_departments(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the ten departments with the most active projects in each category."""
    staged = Staged.at(spark, data_dir, settings)
    return portfolio.rank_departments(
        staged.projects(), staged.all_tags(), settings.today
    )


def active_projects_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starting, running and ending tagged projects per category and month."""
    staged = Staged.at(spark, data_dir)
    return portfolio.monthly_workload(staged.projects(), staged.all_tags())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate project duration percentiles per funder and grant category."""
    return portfolio.duration_quantiles(Staged.at(spark, data_dir).projects())


def emerging_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compare each keyword's project starts in the last two years with the previous two years."""
    return trends.keyword_momentum(
        Staged.at(spark, data_dir).all_tags(), settings.today
    )


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct projects per keyword, by ingestion month and cumulatively."""
    return trends.keyword_reach(Warehouse(spark, data_dir).read(RAW_ALL_TAGS))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Forecast new projects per category for four quarters from the trend of the last twelve."""
    return trends.forecast_demand(Staged.at(spark, data_dir).all_tags(), settings.today)


def project_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each project with its validity interval."""
    return history.build_project_versions(Warehouse(spark, data_dir).read(RAW_PROJECTS))


def priority_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the days on which a signal project's score changed, with the resulting priority."""
    return history.compute_score_changes(
        Warehouse(spark, data_dir).read(RAW_TAGS), settings.funder
    )


def project_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project with the id and size of its family of follow-on awards."""
    return find_award_families(Warehouse(spark, data_dir).read(PROJECT_RECORDS))


def frequent_keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to five keywords, with support and lift."""
    return find_frequent_itemsets(Warehouse(spark, data_dir).read(RAW_ALL_TAGS))


def similar_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five neighbours per project with keyword Jaccard similarity of at least 0.6."""
    return find_similar_projects(Warehouse(spark, data_dir).read(RAW_ALL_TAGS))
