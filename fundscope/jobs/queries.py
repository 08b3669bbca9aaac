"""Named queries that run the batch jobs on a branch of `data_dir` and return their output."""

import uuid
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundscope import tables
from fundscope.functions.dates import utc_midnight
from fundscope.jobs import archive, page_loads, signal_merge, summaries, uploads
from fundscope.jobs.page_loads import LoadOptions
from fundscope.jobs.weekly import refresh_warehouse
from fundscope.operators.pages import DEFAULT_SINCE, valid_records
from fundscope.operators.records import is_funded_by
from fundscope.operators.tagging import explode_tags, tag_records
from fundscope.plans.marts import funding_landscape
from fundscope.plans.models import Staged, build_models
from fundscope.plans.publishing import publish, published_sizes
from fundscope.session import run_concurrently
from fundscope.settings import PINNED_SETTINGS, Settings
from fundscope.sinks.csv_export import export_projects, export_tags, read_export
from fundscope.sources.page_cache import restore_pages
from fundscope.sources.taxonomy import (
    configured_taxonomy,
    read_keyword_csv,
    write_keyword_csv,
)
from fundscope.sources.uploads import coerce_for_display
from fundscope.storage import scratch_path
from fundscope.warehouse import Warehouse

DEFAULT_CUT_OFF = datetime(2026, 4, 1, tzinfo=UTC)


def _run_funder_load(
    warehouse: Warehouse,
    source: tables.TableSpec,
    target: tables.TableSpec,
    settings: Settings,
    options: LoadOptions,
) -> DataFrame:
    table = warehouse.branch().table(target)
    page_loads.load_funder_tags(
        restore_pages(warehouse.read(source)),
        configured_taxonomy(warehouse),
        settings,
        scratch_path(warehouse.spark, "exports"),
        table,
        options,
    )
    return table.read()


def _run_all_funder_load(
    source: Warehouse, target: Warehouse, settings: Settings, options: LoadOptions
) -> Warehouse:
    page_loads.load_all_funders(
        restore_pages(source.read(tables.API_PAGES)),
        configured_taxonomy(source),
        settings,
        scratch_path(source.spark, "exports"),
        target.table(tables.RAW_PROJECTS),
        target.table(tables.RAW_ALL_TAGS),
        options,
    )
    return target


def funder_tag_load(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Append tags from all cached pages to the configured funder's tag table and return it."""
    warehouse = Warehouse(spark, data_dir)
    return _run_funder_load(
        warehouse, tables.API_PAGES, tables.RAW_TAGS, settings, LoadOptions()
    )


def funder_tag_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Overwrite the configured funder's tag table with tags from all cached pages and return it."""
    warehouse = Warehouse(spark, data_dir)
    options = LoadOptions(overwrite=True)
    return _run_funder_load(
        warehouse, tables.API_PAGES, tables.RAW_TAGS, settings, options
    )


def recent_tag_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    since: date = DEFAULT_SINCE,
) -> DataFrame:
    """Load the newest-first pages back to `since` into a new tag table and return it."""
    warehouse = Warehouse(spark, data_dir)
    options = LoadOptions(since=since)
    target = tables.RAW_TAGS.named("recent_tags")
    return _run_funder_load(warehouse, tables.RECENT_PAGES, target, settings, options)


def all_funder_project_load(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Append the projects and tags of all funders and return the project table."""
    source = Warehouse(spark, data_dir)
    loaded = _run_all_funder_load(source, source.branch(), settings, LoadOptions())
    return loaded.table(tables.RAW_PROJECTS).read()


def all_funder_tag_load(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Run an initial all-funder load into an empty warehouse and return the tag table."""
    target = Warehouse(spark, scratch_path(spark, "warehouse"))
    loaded = _run_all_funder_load(
        Warehouse(spark, data_dir), target, settings, LoadOptions()
    )
    return loaded.table(tables.RAW_ALL_TAGS).read()


def skipped_record_log(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the records and pages quarantined by an all-funder load, with reason and payload."""
    target = Warehouse(spark, scratch_path(spark, "warehouse"))
    options = LoadOptions(quarantine=target.table(tables.SKIPPED_RECORDS))
    _run_all_funder_load(Warehouse(spark, data_dir), target, settings, options)
    return options.quarantine.read()


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    prefix: str | None = None,
) -> DataFrame:
    """Publish, run both loads and return each catalog object's size as read from a new session.

    The three databases get unique names unless `prefix` is given. Their data is in scratch storage.
    """
    source = Warehouse(spark, data_dir)
    prefix = prefix or f"trial_{uuid.uuid4().hex[:12]}"
    published = publish(source.branch(), prefix, settings)
    build_models(published, settings)
    inputs = (
        restore_pages(source.read(tables.API_PAGES)),
        configured_taxonomy(source),
        settings,
    )
    tags, all_tags, projects = map(published.table, tables.RAW_TABLES)
    page_loads.load_funder_tags(*inputs, scratch_path(spark, "exports"), tags)
    page_loads.load_all_funders(
        *inputs, scratch_path(spark, "exports"), projects, all_tags
    )
    sizes = published_sizes(spark.newSession(), prefix)
    return spark.createDataFrame(sizes.toArrow(), sizes.schema)


def archive_superseded_loads(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Archive superseded rows and return retained and archived counts per raw table and project."""
    branch = Warehouse(spark, data_dir).branch()
    pairs = archive.raw_tables_with_archives(branch)
    run_concurrently(
        spark, *(partial(archive.archive_superseded, *pair, cut_off) for pair in pairs)
    )
    return reduce(DataFrame.union, (archive.summarize_archive(*pair) for pair in pairs))


def landscape_reload(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Overwrite both all-funder raw tables, then rebuild and return the landscape mart."""
    source = Warehouse(spark, data_dir)
    loaded = _run_all_funder_load(
        source, source.branch(), settings, LoadOptions(overwrite=True)
    )
    landscape = funding_landscape(Staged(loaded, settings).projects(), settings.today)
    return loaded.table(tables.FUNDING_LANDSCAPE_MART).replace(landscape).read()


def weekly_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Run the weekly job (load, staging, marts and data tests) and return the signal mart."""
    branch = Warehouse(spark, data_dir).branch()
    pages = restore_pages(branch.read(tables.API_PAGES))
    export_dir = scratch_path(spark, "exports")
    refresh_warehouse(branch, pages, configured_taxonomy(branch), settings, export_dir)
    return branch.table(tables.PROJECT_SIGNAL_MART).read()


def run_counters(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return a tagging run's progress counters and running totals for each readable page."""
    warehouse = Warehouse(spark, data_dir)
    pages = warehouse.read(tables.API_PAGES)
    return summaries.page_counters(
        pages, configured_taxonomy(warehouse), settings.funder
    )


def tag_run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Summarize a tagging run over the cached pages: projects per category and overall totals."""
    warehouse = Warehouse(spark, data_dir)
    records = valid_records(warehouse.read(tables.API_PAGES)).filter(
        is_funded_by(settings.funder)
    )
    tagged = tag_records(records, configured_taxonomy(warehouse))
    return summaries.tag_summary(explode_tags(tagged))


def project_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize an all-funder run over the cached pages: the top ten funders and overall totals."""
    pages = Warehouse(spark, data_dir).read(tables.API_PAGES)
    return summaries.funder_summary(valid_records(pages))


def tag_csv_export(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Export the configured funder's current tags to the CSV audit trail and read them back."""
    tags = Staged.at(spark, data_dir, settings).funder_tags()
    path = export_tags(
        tags, scratch_path(spark, "exports"), "funder_tags", settings.run_at
    )
    return read_export(spark, path, tables.RAW_TAGS.columns)


def project_csv_export(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Export all funders' current projects to the CSV audit trail and read them back."""
    projects = Staged.at(spark, data_dir, settings).projects()
    path = export_projects(projects, scratch_path(spark, "exports"), settings.run_at)
    return read_export(spark, path, tables.RAW_PROJECTS.columns)


def taxonomy_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained keyword CSV into the taxonomy table and return it."""
    branch = Warehouse(spark, data_dir).branch()
    path = scratch_path(spark, "keywords")
    write_keyword_csv(branch.read(tables.TAXONOMY_CSV), path)
    return branch.table(tables.TAXONOMY).replace(read_keyword_csv(spark, path)).read()


def coerce_upload_types(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return all uploads with typed dates, start month and current URL; invalid values become null."""
    coerced = coerce_for_display(
        Warehouse(spark, data_dir).read(tables.PROJECT_UPLOADS), settings
    )
    date_cols = ("start_date", "end_date", "ingested_at", "start_year", "start_month")
    return coerced.select("upload_no", "project_id", *date_cols, "project_url")


def append_project_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid uploads, quarantine the rest and return the raw project table."""
    branch = Warehouse(spark, data_dir).branch()
    projects = branch.table(tables.RAW_PROJECTS)
    quarantine = branch.table(tables.REFUSED_UPLOADS)
    uploads.append_uploads(branch.read(tables.PROJECT_UPLOADS), projects, quarantine)
    return projects.read()


def merge_project_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads and return the current projects, each with its merge action."""
    staged = Staged.at(spark, data_dir)
    target = staged.warehouse.branch().table(tables.CURRENT_PROJECTS)
    uploads.init_current_projects(staged.projects(), target)
    uploads.merge_uploads(staged.warehouse.read(tables.PROJECT_UPLOADS), target)
    return target.read()


def incremental_signal_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    since: datetime | None = None,
) -> DataFrame:
    """Build the signal mart as of `since` (default: month start), merge later loads and return it."""
    since = since or utc_midnight(settings.today.replace(day=1))
    branch = Warehouse(spark, data_dir).branch()
    raw_tags = branch.read(tables.RAW_TAGS, helpers=True)
    signals = branch.table(tables.CURRENT_SIGNALS)
    baseline_tags = raw_tags.filter(col("ingested_at") < since)
    signal_merge.init_current_signals(baseline_tags, signals, settings)
    signal_merge.merge_new_tags(raw_tags, since, signals, settings)
    return signal_merge.read_current_signals(signals, settings.today)
