"""Batch loads for the configured funder's tags, and for the projects and tags of all funders."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fundscope.functions.keywords import Taxonomy
from fundscope.jobs.harvest import RecordCounts, extract_records
from fundscope.jobs.summaries import funder_summary, tag_summary
from fundscope.operators.pages import POSITION_COLUMNS, limit_pages, recent_pages
from fundscope.operators.tagging import explode_tags, add_load_metadata, tag_records
from fundscope.session import run_concurrently
from fundscope.settings import Settings
from fundscope.sinks.csv_export import export_projects, export_tags
from fundscope.tables import RAW_PROJECTS
from fundscope.warehouse import Table

log = logging.getLogger(__name__)


class EmptyRunError(RuntimeError):
    """Raised when an export-only run produces no rows."""


@dataclass(frozen=True)
class LoadOptions:
    """Options controlling which pages a load reads and whether it appends or overwrites.

    `max_pages` limits a trial run to the lowest page numbers. `since` applies to a newest-first
    listing, which is read up to the first page with an earlier start date. Invalid records and
    unreadable pages are appended to `quarantine` with the rejection reason and original payload.
    """

    max_pages: int | None = None
    since: date | None = None
    overwrite: bool = False
    quarantine: Table | None = None

    def select(self, pages: DataFrame) -> DataFrame:
        """Filter `pages` by `max_pages` and `since`."""
        limited = limit_pages(pages, self.max_pages)
        return recent_pages(limited, self.since) if self.since else limited


@dataclass(frozen=True)
class FunderLoadReport:
    """Result of `load_funder_tags`."""

    records: RecordCounts
    tagged_projects: int
    tag_rows: int
    projects_per_category: Mapping[str, int]
    export: str | None


@dataclass(frozen=True)
class AllFunderLoadReport:
    """Result of `load_all_funders`."""

    records: RecordCounts
    funders: int
    largest_funders: Mapping[str, int]
    exports: tuple[str, ...]


def _extract_tagged_projects(
    pages: DataFrame,
    funder: str | None,
    taxonomy: Taxonomy,
    settings: Settings,
    options: LoadOptions,
) -> tuple[DataFrame, RecordCounts]:
    output_cols = {*RAW_PROJECTS.columns, *RAW_PROJECTS.helpers, "tags", "skipped"}

    def transform(records: DataFrame) -> DataFrame:
        tagged = add_load_metadata(
            tag_records(records, taxonomy), settings, POSITION_COLUMNS
        )
        return tagged.selectExpr(
            *(name for name in tagged.columns if name in output_cols)
        )

    def quarantine_skipped(skipped: DataFrame) -> None:
        options.quarantine.append(
            skipped.withColumn("ingested_at", lit(settings.run_at))
        )

    return extract_records(
        options.select(pages),
        funder,
        transform,
        quarantine_skipped if options.quarantine else None,
    )


def _export_and_load(
    df: DataFrame,
    table: Table | None,
    overwrite: bool,
    export: Callable[[DataFrame], str],
) -> str | None:
    """Export and load `df`. Empty input creates a missing table but never truncates an existing one."""
    if df.isEmpty():
        if table and not table.exists():
            table.append(df)
        return None
    steps = [partial(export, df)]
    if table:
        steps.append(partial(table.replace if overwrite else table.append, df))
    return run_concurrently(df.sparkSession, *steps)[0]


def load_funder_tags(
    pages: DataFrame,
    taxonomy: Taxonomy,
    settings: Settings,
    export_dir: str,
    tag_table: Table | None = None,
    options: LoadOptions = LoadOptions(),
) -> FunderLoadReport:
    """Tag the configured funder's records, export the tags and load them into `tag_table`, if given.

    Each occurrence of a project produces its own rows; staging later deduplicates to the latest.
    An export-only run with no rows raises `EmptyRunError`, usually because the funder is misspelt.
    """
    projects, counts = _extract_tagged_projects(
        pages, settings.funder, taxonomy, settings, options
    )
    tags = explode_tags(projects)
    export = partial(
        export_tags, folder=export_dir, stem="funder_tags", run_at=settings.run_at
    )
    path, summary = run_concurrently(
        pages.sparkSession,
        lambda: _export_and_load(tags, tag_table, options.overwrite, export),
        lambda: tag_summary(tags).collect(),
    )
    if not summary and not tag_table:
        raise EmptyRunError(
            f"no tags in the {counts.selected} records of {settings.funder!r}"
        )
    report = FunderLoadReport(
        records=counts,
        tagged_projects=summary[0].total_projects if summary else 0,
        tag_rows=summary[0].total_tag_rows if summary else 0,
        projects_per_category={row.category: row.projects for row in sorted(summary)},
        export=path,
    )
    log.info("%s", report)
    return report


def load_all_funders(
    pages: DataFrame,
    taxonomy: Taxonomy,
    settings: Settings,
    export_dir: str,
    project_table: Table | None = None,
    tag_table: Table | None = None,
    options: LoadOptions = LoadOptions(),
) -> AllFunderLoadReport:
    """Export a project row for every valid record and a tag row for every match, and load both."""
    projects, counts = _extract_tagged_projects(
        pages, None, taxonomy, settings, options
    )
    project_export = partial(export_projects, folder=export_dir, run_at=settings.run_at)
    tag_export = partial(
        export_tags, folder=export_dir, stem="all_tags", run_at=settings.run_at
    )
    *paths, summary = run_concurrently(
        pages.sparkSession,
        lambda: _export_and_load(
            projects, project_table, options.overwrite, project_export
        ),
        lambda: _export_and_load(
            explode_tags(projects), tag_table, options.overwrite, tag_export
        ),
        lambda: funder_summary(projects).orderBy("list_no").collect(),
    )
    report = AllFunderLoadReport(
        records=counts,
        funders=summary[0].total_funders if summary else 0,
        largest_funders={row.lead_funder: row.records for row in summary},
        exports=tuple(filter(None, paths)),
    )
    log.info("%s", report)
    return report
