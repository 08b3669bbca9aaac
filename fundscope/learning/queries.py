"""Named queries that apply machine learning to the text of harvested records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundscope.learning.candidates import suggest_keywords
from fundscope.learning.funders import predict_funders
from fundscope.learning.missed_signals import predict_category_scores
from fundscope.learning.shortlist import SHORTLIST_LENGTH, build_shortlist
from fundscope.learning.themes import assign_project_themes, theme_portfolios
from fundscope.settings import PINNED_SETTINGS, Settings
from fundscope.sources.taxonomy import configured_taxonomy
from fundscope.tables import PROJECT_RECORDS, RAW_ALL_TAGS
from fundscope.warehouse import Warehouse


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 non-taxonomy words most strongly associated with each category."""
    warehouse = Warehouse(spark, data_dir)
    return suggest_keywords(
        warehouse.read(PROJECT_RECORDS), configured_taxonomy(warehouse)
    )


def missed_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's probability per category, predicted with the keywords removed."""
    warehouse = Warehouse(spark, data_dir)
    return predict_category_scores(
        warehouse.read(PROJECT_RECORDS), configured_taxonomy(warehouse)
    )


def missed_signal_shortlist(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    as_of_date: date | None = None,
    length: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return each category's top-scoring active projects that match none of its keywords."""
    warehouse = Warehouse(spark, data_dir)
    records = warehouse.read(PROJECT_RECORDS)
    raw_tags = warehouse.read(RAW_ALL_TAGS)
    scores = predict_category_scores(records, configured_taxonomy(warehouse))
    return build_shortlist(
        records, scores, raw_tags, as_of_date or settings.today, length
    )


def predict_missing_funder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's funder from its title and text fields."""
    return predict_funders(Warehouse(spark, data_dir).read(PROJECT_RECORDS))


def research_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster abstracts into themes and return their top words and project counts by funder and year."""
    warehouse = Warehouse(spark, data_dir)
    project_themes = assign_project_themes(
        warehouse.read(PROJECT_RECORDS), configured_taxonomy(warehouse)
    )
    return theme_portfolios(project_themes)
