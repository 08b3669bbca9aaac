"""Named queries for the data tests and audits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundscope import tables
from fundscope.plans.marts import flag_tags
from fundscope.plans.models import Staged, build_models
from fundscope.plans.staging import latest_funder_tags, latest_tags
from fundscope.quality import page_audits, table_audits, taxonomy_audits
from fundscope.quality.declared_tests import declared_tests
from fundscope.quality.table_audits import union_model_reports
from fundscope.settings import PINNED_SETTINGS, Settings
from fundscope.sources import taxonomy
from fundscope.warehouse import Warehouse


def data_test_report(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the models in a warehouse branch and return the result of each declared data test."""
    branch = Warehouse(spark, data_dir).branch()
    return declared_tests(branch, build_models(branch, settings)).results()


def data_test_violations(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the violating values and their row counts for each failed data test."""
    branch = Warehouse(spark, data_dir).branch()
    return declared_tests(branch, build_models(branch, settings)).violations()


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load volumes per raw table to help detect missed or partial loads."""
    warehouse = Warehouse(spark, data_dir)
    raw_dfs = {spec.name: warehouse.read(spec) for spec in tables.RAW_TABLES}
    return union_model_reports(
        {name: table_audits.daily_loads(df) for name, df in raw_dfs.items()}
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and affected projects for each column of the three raw tables."""
    warehouse = Warehouse(spark, data_dir)
    raw_dfs = {spec.name: warehouse.read(spec) for spec in tables.RAW_TABLES}
    return union_model_reports(
        {name: table_audits.null_counts(df) for name, df in raw_dfs.items()}
    )


def repeated_project_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate project IDs in the raw project table."""
    return table_audits.find_reloaded_projects(
        Warehouse(spark, data_dir).read(tables.RAW_PROJECTS)
    )


def unaccepted_categories(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count tags outside the four accepted categories, before and after staging."""
    warehouse = Warehouse(spark, data_dir)
    staging_steps = (
        (tables.RAW_TAGS, partial(latest_funder_tags, funder=settings.funder)),
        (tables.RAW_ALL_TAGS, latest_tags),
    )
    audit = partial(table_audits.foreign_categories, accepted=taxonomy.CATEGORIES)
    return union_model_reports(
        {
            spec.name: audit(warehouse.read(spec, helpers=True), stage)
            for spec, stage in staging_steps
        }
    )


def tag_grain_check(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Check that the raw tag tables and tag marts have one row per project and keyword."""
    staged = Staged.at(spark, data_dir, settings)
    models = {
        tables.RAW_TAGS.name: staged.warehouse.read(tables.RAW_TAGS),
        tables.RAW_ALL_TAGS.name: staged.warehouse.read(tables.RAW_ALL_TAGS),
        tables.KEYWORD_TAG_MART.name: flag_tags(staged.funder_tags()),
        tables.ALL_FUNDER_TAG_MART.name: flag_tags(staged.all_tags()),
    }
    return union_model_reports(
        {name: table_audits.audit_tag_grain(tags) for name, tags in models.items()}
    )


def stale_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that remain in staging but are missing from their project's latest load."""
    staged = Staged.at(spark, data_dir)
    return table_audits.find_stale_tags(
        staged.all_tags(), staged.warehouse.read(tables.RAW_PROJECTS)
    )


def tag_table_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find mismatches in the configured funder's tags between the two separately loaded tables."""
    staged = Staged.at(spark, data_dir, settings)
    raw_all_tags = staged.warehouse.read(tables.RAW_ALL_TAGS, helpers=True)
    shared_tags = latest_funder_tags(raw_all_tags, settings.funder)
    return table_audits.reconcile_tags(staged.funder_tags(), shared_tags)


def page_cache_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing or unreadable pages that still need to be fetched."""
    return page_audits.find_cache_gaps(
        Warehouse(spark, data_dir).read(tables.API_PAGES)
    )


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in listing records, including undeclared fields."""
    return page_audits.profile_fields(Warehouse(spark, data_dir).read(tables.API_PAGES))


def taxonomy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the configured keywords and their manually maintained CSV copy."""
    warehouse = Warehouse(spark, data_dir)
    csv_keywords = taxonomy.parse_keyword_lines(warehouse.read(tables.TAXONOMY_CSV))
    return taxonomy_audits.keyword_list_drift(
        taxonomy.configured_keywords(warehouse), csv_keywords
    )


def taxonomy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tag and score changes per record if the CSV keyword list were adopted."""
    warehouse = Warehouse(spark, data_dir)
    current = taxonomy.configured_taxonomy(warehouse)
    proposed = taxonomy.collect_taxonomy(
        taxonomy.parse_keyword_lines(warehouse.read(tables.TAXONOMY_CSV))
    )
    return taxonomy_audits.retagging_impact(
        warehouse.read(tables.PROJECT_RECORDS), current, proposed
    )


def whole_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each keyword matches only as a substring of a longer word."""
    warehouse = Warehouse(spark, data_dir)
    records = warehouse.read(tables.PROJECT_RECORDS)
    return taxonomy_audits.partial_word_match_rates(
        records, taxonomy.configured_keywords(warehouse)
    )


def field_signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's current tags by the text field that matched."""
    return taxonomy_audits.matches_by_field(Staged.at(spark, data_dir).all_tags())
