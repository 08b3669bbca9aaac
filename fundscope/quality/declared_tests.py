"""The data tests that run after every build."""

import logging
from collections.abc import Iterable

from pyspark.sql import Row

from fundscope.functions.scoring import NO_PRIORITY, PRIORITY_SCORES
from fundscope.plans.models import Models
from fundscope.quality.checks import CheckRun, accepted_values, not_null, unique
from fundscope.sources.taxonomy import CATEGORIES
from fundscope.tables import RAW_TABLES
from fundscope.warehouse import Warehouse

log = logging.getLogger(__name__)

_CATEGORY_CHECK = accepted_values("category", CATEGORIES)
_PRIORITY_CHECK = accepted_values("priority", [*PRIORITY_SCORES, NO_PRIORITY])
_UNIQUE_PROJECT_CHECK = unique("project_id")

DECLARED_TESTS = {
    "raw_tags": not_null("project_id", "keyword", "ingested_at"),
    "raw_all_tags": not_null("project_id", "keyword", "ingested_at"),
    "raw_projects": not_null("project_id", "lead_funder", "ingested_at"),
    "stage_funder_tags": [
        *not_null("project_id", "keyword", "category"),
        _CATEGORY_CHECK,
    ],
    "stage_all_tags": [*not_null("project_id", "keyword", "category"), _CATEGORY_CHECK],
    "stage_projects": [*not_null("project_id", "lead_funder"), _UNIQUE_PROJECT_CHECK],
    "keyword_tag_mart": [*not_null("project_id", "keyword"), _CATEGORY_CHECK],
    "all_funder_tag_mart": [*not_null("project_id", "keyword"), _CATEGORY_CHECK],
    "project_signal_mart": [
        *not_null("project_id", "compute_score"),
        _UNIQUE_PROJECT_CHECK,
        _PRIORITY_CHECK,
    ],
    "funding_landscape_mart": [
        *not_null("project_id", "lead_funder"),
        _UNIQUE_PROJECT_CHECK,
    ],
    "category_growth_mart": [*not_null("category", "quarter_start"), _CATEGORY_CHECK],
}


def declared_tests(warehouse: Warehouse, models: Models) -> CheckRun:
    """Create a `CheckRun` for the warehouse's raw tables and their downstream views and marts."""
    raw_tables = [warehouse.table(spec) for spec in RAW_TABLES]
    raw_dfs = {table.spec.name: table.read() for table in raw_tables if table.exists()}
    return CheckRun({**raw_dfs, **models.views, **models.marts}, DECLARED_TESTS)


def log_results(results: Iterable[Row]) -> tuple[str, ...]:
    """Log each test result and return the failure messages."""
    failures = []
    for result in sorted(results):
        message = f"{result.check_name} on {result.model}.{result.column_name}: {result.failures} failures"
        log.log(logging.INFO if result.passed else logging.WARNING, "%s", message)
        if not result.passed:
            failures.append(message)
    return tuple(failures)
