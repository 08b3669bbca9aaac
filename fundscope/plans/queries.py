"""Named queries for the staging views and marts. Marts are written to a branch of `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from fundscope import tables
from fundscope.plans import growth, marts
from fundscope.plans.models import Staged, register_temp_view, build_models, model_sizes
from fundscope.settings import PINNED_SETTINGS, Settings
from fundscope.warehouse import Warehouse


def _write_and_read_mart(
    staged: Staged, spec: tables.TableSpec, df: DataFrame
) -> DataFrame:
    return staged.warehouse.branch().table(spec).replace(df).read()


def stage_funder_tags(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Register a view of the configured funder's latest tag per project and keyword."""
    return register_temp_view(
        Staged.at(spark, data_dir, settings).funder_tags(), "stage_funder_tags"
    )


def stage_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of the latest tag per project and keyword across all funders."""
    return register_temp_view(Staged.at(spark, data_dir).all_tags(), "stage_all_tags")


def stage_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of each project's latest record with a non-null funder."""
    return register_temp_view(Staged.at(spark, data_dir).projects(), "stage_projects")


def keyword_tag_mart(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the configured funder's tag mart, numbered newest first and flagged by source field."""
    staged = Staged.at(spark, data_dir, settings)
    return _write_and_read_mart(
        staged, tables.KEYWORD_TAG_MART, marts.number_tags(staged.funder_tags())
    )


def all_funder_tag_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tag mart for all funders, flagging keywords found in the technical abstract."""
    staged = Staged.at(spark, data_dir)
    return _write_and_read_mart(
        staged, tables.ALL_FUNDER_TAG_MART, marts.flag_tags(staged.all_tags())
    )


def project_signal_mart(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build scores, priority tiers and starting-soon alerts for the configured funder's tagged projects."""
    staged = Staged.at(spark, data_dir, settings)
    signals_df = marts.project_signals(staged.funder_tags(), settings.today)
    return _write_and_read_mart(staged, tables.PROJECT_SIGNAL_MART, signals_df)


def funding_landscape_mart(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the mart of all projects with years, duration and recent, active and upcoming flags."""
    staged = Staged.at(spark, data_dir, settings)
    landscape_df = marts.funding_landscape(staged.projects(), settings.today)
    return _write_and_read_mart(staged, tables.FUNDING_LANDSCAPE_MART, landscape_df)


def category_growth_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of quarterly category growth against the previous four non-empty quarters."""
    staged = Staged.at(spark, data_dir)
    return _write_and_read_mart(
        staged, tables.CATEGORY_GROWTH_MART, growth.category_growth(staged.all_tags())
    )


def category_growth_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly category growth against the previous four quarters, including empty ones."""
    return growth.category_growth(
        Staged.at(spark, data_dir).all_tags(), count_empty_quarters=True
    )


def build_marts(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build all three views and five marts, and report the size of each."""
    return model_sizes(build_models(Warehouse(spark, data_dir).branch(), settings))
