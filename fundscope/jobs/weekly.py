"""Scheduler entry point for the weekly refresh: load, staging, marts and data tests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundscope.functions.keywords import Taxonomy
from fundscope.jobs.page_loads import FunderLoadReport, load_funder_tags
from fundscope.plans.models import build_models
from fundscope.quality.declared_tests import declared_tests, log_results
from fundscope.settings import Settings
from fundscope.tables import RAW_TAGS
from fundscope.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """Result of `refresh_warehouse`."""

    load: FunderLoadReport
    models: tuple[str, ...]
    tests_run: int
    failed_tests: tuple[str, ...]


def refresh_warehouse(
    warehouse: Warehouse,
    pages: DataFrame,
    taxonomy: Taxonomy,
    settings: Settings,
    export_dir: str,
) -> RefreshReport:
    """Append this week's tags, rebuild the models from the full load history, and test them.

    An exception in any step aborts the run before the next step starts. The whole job is safe to
    retry because staging deduplicates repeated loads. Failed data tests are reported but do not
    roll back the marts.
    """
    load_report = load_funder_tags(
        pages, taxonomy, settings, export_dir, warehouse.table(RAW_TAGS)
    )
    models = build_models(warehouse, settings)
    results = declared_tests(warehouse, models).results().collect()
    return RefreshReport(
        load_report, (*models.views, *models.marts), len(results), log_results(results)
    )
