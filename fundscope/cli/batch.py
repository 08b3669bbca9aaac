"""Commands for the batch jobs."""

from datetime import date

from pyspark.sql import DataFrame

from fundscope import tables
from fundscope.cli.command import (
    CATALOG,
    MAX_PAGES,
    PAGES,
    SETTINGS,
    WAREHOUSE,
    Command,
    Run,
    instant,
    option,
    print_report,
    table_option,
)
from fundscope.jobs import archive, page_loads, signal_merge, uploads
from fundscope.jobs.page_loads import LoadOptions
from fundscope.jobs.weekly import refresh_warehouse
from fundscope.operators.pages import DEFAULT_SINCE
from fundscope.plans.models import build_models, model_sizes, load_models
from fundscope.plans.staging import latest_projects
from fundscope.quality.declared_tests import declared_tests, log_results
from fundscope.sources.taxonomy import read_keyword_csv


def _build_load_options(run: Run, since: date | None = None) -> LoadOptions:
    quarantine = (
        run.warehouse.table(tables.SKIPPED_RECORDS) if run.args.keep_skipped else None
    )
    return LoadOptions(run.args.max_pages, since, run.args.overwrite, quarantine)


def load_funder_tags(run: Run) -> None:
    """Tag the configured funder's projects from cached pages, then export and load the tags."""
    args = run.args
    options = _build_load_options(run, args.since if args.recent else None)
    table = run.warehouse.table(args.table) if args.load else None
    inputs = (run.pages, run.taxonomy, run.settings)
    print_report(page_loads.load_funder_tags(*inputs, args.export_dir, table, options))


def load_all_funders(run: Run) -> None:
    """Extract projects and tags for all funders from cached pages, then export and load them."""
    args = run.args
    options = _build_load_options(run)
    specs = (args.project_table, args.tag_table)
    targets = [run.warehouse.table(spec) if args.load else None for spec in specs]
    inputs = (run.pages, run.taxonomy, run.settings)
    print_report(
        page_loads.load_all_funders(*inputs, args.export_dir, *targets, options)
    )


def refresh(run: Run) -> int:
    """Run the weekly job: load the configured funder's tags, rebuild staging and marts, run tests."""
    inputs = (run.pages, run.taxonomy, run.settings)
    report = refresh_warehouse(run.warehouse, *inputs, run.args.export_dir)
    print_report(report)
    return 1 if run.args.strict and report.failed_tests else 0


def build(run: Run) -> None:
    """Rebuild the marts from the raw tables."""
    models = build_models(run.warehouse, run.settings)
    model_sizes(models).show(truncate=False)


def check(run: Run) -> int:
    """Run the declared data tests against the existing warehouse; exit with 1 if any fail."""
    models = load_models(run.warehouse, run.settings)
    results = declared_tests(run.warehouse, models).results().collect()
    failed = log_results(results)
    print(
        f"{len(results) - len(failed)} of {len(results)} data tests passed",
        *failed,
        sep="\n",
    )
    return 1 if failed else 0


def load_keywords(run: Run) -> None:
    """Replace the warehouse's taxonomy with a CSV list of category,keyword."""
    run.warehouse.table(tables.TAXONOMY).replace(
        read_keyword_csv(run.spark, run.args.csv)
    )


def _read_uploads(run: Run) -> DataFrame:
    reader = run.spark.read.schema(tables.ddl(tables.PROJECT_UPLOADS.columns))
    return reader.parquet(run.args.uploads)


def append_uploads(run: Run) -> None:
    """Append uploaded project rows to the raw table and quarantine invalid rows."""
    projects, quarantine = map(
        run.warehouse.table, (run.args.table, tables.REFUSED_UPLOADS)
    )
    uploads.append_uploads(_read_uploads(run), projects, quarantine, run.args.load_id)


def merge_uploads(run: Run) -> None:
    """Upsert uploaded project rows into current_projects, seeding it from staging if missing."""
    target = run.warehouse.table(tables.CURRENT_PROJECTS)
    if not target.exists():
        raw_projects = run.warehouse.table(tables.RAW_PROJECTS).read(helpers=True)
        uploads.init_current_projects(latest_projects(raw_projects), target)
    uploads.merge_uploads(_read_uploads(run), target)


def merge_signals(run: Run) -> None:
    """Update current_signals for projects with newly loaded tags; the first run scores them all."""
    raw_tags = run.warehouse.read(tables.RAW_TAGS, helpers=True)
    target = run.warehouse.table(tables.CURRENT_SIGNALS)
    if target.exists():
        signal_merge.merge_new_tags(raw_tags, run.args.since, target, run.settings)
    else:
        signal_merge.init_current_signals(raw_tags, target, run.settings)


def archive_superseded(run: Run) -> None:
    """Move old raw rows superseded by a later load to archive tables. Stop the writers first."""
    for raw_table, archive_table in archive.raw_tables_with_archives(run.warehouse):
        archive.archive_superseded(raw_table, archive_table, run.args.before)


_APPEND_TABLES = {
    spec.name: spec
    for spec in (*tables.RAW_TABLES, tables.PAGE_RECORDS, tables.PRIORITY_ALERTS)
}


def compact(run: Run) -> None:
    """Compact a table and list the superseded folders. Stop its writers first."""
    table = run.warehouse.table(_APPEND_TABLES[run.args.table])
    table.compact()
    print(*table.superseded_folders(), sep="\n")


_EXPORT_DIR = option(
    "--export-dir", required=True, metavar="DIR", help="folder for CSV exports"
)
_WRITE_OPTIONS = (WAREHOUSE, CATALOG, *SETTINGS)
_PAGE_JOB_OPTIONS = (*_WRITE_OPTIONS, PAGES, _EXPORT_DIR)
_LOAD_OPTIONS = (
    MAX_PAGES,
    option(
        "--load", action="store_true", help="write to the warehouse, not only the CSV"
    ),
    option(
        "--overwrite",
        action="store_true",
        help="with --load: replace instead of appending",
    ),
    option(
        "--keep-skipped",
        action="store_true",
        help="add what is skipped to skipped_records",
    ),
)
_INCREMENTAL_OPTIONS = (
    option(
        "--recent",
        action="store_true",
        help="the pages are newest first; stop at --since",
    ),
    option(
        "--since",
        type=date.fromisoformat,
        default=DEFAULT_SINCE,
        metavar="DATE",
        help="with --recent: stop at the first page with an earlier start (default: %(default)s)",
    ),
)
_ALL_FUNDER_TABLE_OPTIONS = (
    table_option("--project-table", tables.RAW_PROJECTS),
    table_option("--tag-table", tables.RAW_ALL_TAGS),
)
_TAG_TABLE = table_option("--table", tables.RAW_TAGS)
_PROJECT_TABLE = table_option("--table", tables.RAW_PROJECTS)
_BEFORE = option(
    "--before",
    type=instant,
    required=True,
    metavar="TIME",
    help="rows from this time on all stay",
)
_STRICT = option(
    "--strict", action="store_true", help="exit with 1 if a data test fails"
)
_UPLOADS = option("uploads", help="Parquet file or folder of uploaded rows")
_LOAD_ID = option(
    "--load-id", help="name of this batch; a rerun with the same name adds nothing"
)
_LOADED_SINCE = option(
    "--since",
    type=instant,
    required=True,
    metavar="TIME",
    help="loads from this time on are new",
)

COMMANDS = (
    Command(
        load_funder_tags,
        (*_PAGE_JOB_OPTIONS, *_LOAD_OPTIONS, *_INCREMENTAL_OPTIONS, _TAG_TABLE),
    ),
    Command(
        load_all_funders,
        (*_PAGE_JOB_OPTIONS, *_LOAD_OPTIONS, *_ALL_FUNDER_TABLE_OPTIONS),
    ),
    Command(refresh, (*_PAGE_JOB_OPTIONS, _STRICT)),
    Command(build, _WRITE_OPTIONS),
    Command(check, (WAREHOUSE, *SETTINGS)),
    Command(
        load_keywords, (option("csv", help="the CSV file, with a header"), WAREHOUSE)
    ),
    Command(append_uploads, (_UPLOADS, *_WRITE_OPTIONS, _PROJECT_TABLE, _LOAD_ID)),
    Command(merge_uploads, (_UPLOADS, WAREHOUSE)),
    Command(merge_signals, (WAREHOUSE, _LOADED_SINCE, *SETTINGS)),
    Command(archive_superseded, (*_WRITE_OPTIONS, _BEFORE)),
    Command(compact, (option("table", choices=_APPEND_TABLES), *_WRITE_OPTIONS)),
)
