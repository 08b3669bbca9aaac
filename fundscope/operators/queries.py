"""Named queries for the individual pipeline steps from cached pages to keyword tags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundscope.functions.keywords import TEXT_FIELDS
from fundscope.operators import pages, records
from fundscope.operators.pages import DEFAULT_SINCE, POSITION_COLUMNS
from fundscope.operators.tagging import explode_tags, tag_records
from fundscope.settings import PINNED_SETTINGS, Settings
from fundscope.sources.page_cache import restore_pages
from fundscope.sources.taxonomy import configured_taxonomy
from fundscope.tables import API_PAGES, PAGE_RECORDS, PROJECT_RECORDS, RECENT_PAGES
from fundscope.warehouse import Warehouse

TRIAL_PAGES = 5


def _parse_listing(listing: DataFrame, settings: Settings) -> DataFrame:
    decoded = records.decode_texts(pages.valid_records(listing))
    return decoded.withColumn("project_url", records.project_url(settings))


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable flag, envelope and record count of each cached page file."""
    return pages.scan_pages(restore_pages(Warehouse(spark, data_dir).read(API_PAGES)))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed record's validation result and its first reject reason, if any."""
    validated = pages.page_records(Warehouse(spark, data_dir).read(API_PAGES))
    return validated.select(
        *POSITION_COLUMNS, records.is_valid().alias("is_valid"), "reject_reason"
    )


def parse_project_records(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the valid listed records as typed rows with decoded text, funding dates and a URL."""
    return _parse_listing(Warehouse(spark, data_dir).read(API_PAGES), settings)


def page_cap_trial(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    max_pages: int | None = TRIAL_PAGES,
) -> DataFrame:
    """Return project rows for a trial run over the first `max_pages` pages; None or 0 reads all."""
    first_pages = pages.limit_pages(
        Warehouse(spark, data_dir).read(API_PAGES), max_pages
    )
    return _parse_listing(first_pages, settings).selectExpr(
        *PAGE_RECORDS.columns, "project_url"
    )


def recent_page_cutoff(
    spark: SparkSession, data_dir: str, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return each recent page's earliest funding start and whether an incremental run reads it."""
    return pages.recency_cutoff(Warehouse(spark, data_dir).read(RECENT_PAGES), since)


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested record's title and free-text fields with HTML entities decoded."""
    decoded = records.decode_texts(Warehouse(spark, data_dir).read(PROJECT_RECORDS))
    return decoded.select("record_no", "title", *TEXT_FIELDS)


def resolve_fund_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested record's funding period, from its own fields or its first FUND link."""
    resolved = records.resolve_fund_dates(
        Warehouse(spark, data_dir).read(PROJECT_RECORDS)
    )
    return resolved.select(
        "record_no", "project_id", "start_ms", "end_ms", "start_date", "end_date"
    )


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ingested record and matched keyword, with the fields that contain it."""
    warehouse = Warehouse(spark, data_dir)
    tagged = tag_records(
        warehouse.read(PROJECT_RECORDS), configured_taxonomy(warehouse)
    )
    tags = explode_tags(tagged)
    return tags.select("record_no", "project_id", "category", "keyword", "found_in")
