"""Read-only warehouse commands: dashboard panels, named queries and ad hoc SQL."""

import argparse
import inspect
import logging
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from fundscope import tables
from fundscope.catalog import discover_queries
from fundscope.cli.command import SETTINGS, WAREHOUSE, Command, Option, Run, option
from fundscope.dashboards.landscape import LandscapeDashboard, LandscapeSelection
from fundscope.dashboards.signal import SignalDashboard, SignalSelection
from fundscope.jobs.signal_merge import read_current_signals
from fundscope.plans.models import register_temp_view, define_staging_views
from fundscope.warehouse import Table

log = logging.getLogger(__name__)


def _write_or_show(run: Run, df: DataFrame) -> None:
    if run.args.output:
        df.write.parquet(run.args.output)
    else:
        ordered_df = df.orderBy("list_no") if "list_no" in df.columns else df
        ordered_df.show(run.args.rows, truncate=60)


def _read_mart(run: Run, spec: tables.TableSpec) -> DataFrame:
    mart = run.warehouse.table(spec)
    if not mart.exists():
        log.warning("%s has not been built in %s yet", spec.name, run.warehouse.root)
    return mart.read(helpers=True)


def _build_selection(selection_cls: type, args: argparse.Namespace):
    filters = {field.name: getattr(args, field.name) for field in fields(selection_cls)}
    return selection_cls(
        **{name: value for name, value in filters.items() if value is not None}
    )


def signals(run: Run) -> None:
    """Show a panel of the signal dashboard, from the stored mart."""
    mart_df = _read_mart(run, tables.PROJECT_SIGNAL_MART)
    dashboard = SignalDashboard(
        mart_df, run.settings, _build_selection(SignalSelection, run.args)
    )
    _write_or_show(run, getattr(dashboard, run.args.panel)())


def landscape(run: Run) -> None:
    """Show a panel of the funding landscape dashboard, from the stored mart."""
    mart_df = _read_mart(run, tables.FUNDING_LANDSCAPE_MART)
    dashboard = LandscapeDashboard(
        mart_df, _build_selection(LandscapeSelection, run.args)
    )
    _write_or_show(run, getattr(dashboard, run.args.panel)())


def query(run: Run) -> None:
    """Run a named query. Job queries run on a temporary branch of the warehouse."""
    query_fn = discover_queries()[run.args.name]
    takes_settings = "settings" in inspect.signature(query_fn).parameters
    kwargs = {"settings": run.settings} if takes_settings else {}
    _write_or_show(run, query_fn(run.spark, run.warehouse.root, **kwargs))


def list_queries(run: Run) -> None:
    """List the named queries and what each returns."""
    for name, query_fn in discover_queries().items():
        print(f"{name:27} {inspect.getdoc(query_fn).splitlines()[0]}")


def sql(run: Run) -> None:
    """Run Spark SQL over the warehouse's tables and staging views."""
    existing_tables = list(
        filter(Table.exists, map(run.warehouse.table, tables.ALL_TABLES))
    )
    for table in existing_tables:
        is_current_signals = table.spec is tables.CURRENT_SIGNALS
        df = (
            read_current_signals(table, run.settings.today)
            if is_current_signals
            else table.read()
        )
        register_temp_view(df, table.spec.name)
    if any(table.spec in tables.RAW_TABLES for table in existing_tables):
        define_staging_views(run.warehouse, run.settings)
    _write_or_show(run, run.spark.sql(run.args.statement))


def _filter_option(flag: str, label: str) -> Option:
    return option(flag, nargs="+", metavar="NAME", help=f"show only these {label}")


_REPORT_OPTIONS = (
    WAREHOUSE,
    *SETTINGS,
    option(
        "--rows", type=int, default=50, metavar="N", help="rows to print (default: 50)"
    ),
    option(
        "--output",
        metavar="DIR",
        help="write all rows to this new Parquet folder instead",
    ),
)
_GRANT_CATEGORIES = _filter_option("--grant-categories", "grant types")
_SIGNAL_OPTIONS = (
    option("panel", choices=SignalDashboard.PANELS),
    _filter_option("--priorities", "priority tiers"),
    _filter_option("--categories", "technology categories"),
    _filter_option("--statuses", "statuses"),
    _GRANT_CATEGORIES,
    option(
        "--start-from", type=date.fromisoformat, metavar="DATE", help="earliest start"
    ),
    option("--start-to", type=date.fromisoformat, metavar="DATE", help="latest start"),
    option(
        "--alerts-only", action="store_true", help="only recent and imminent starts"
    ),
)
_LANDSCAPE_OPTIONS = (
    option("panel", choices=LandscapeDashboard.PANELS),
    _filter_option("--funders", "funders"),
    _GRANT_CATEGORIES,
    option("--first-year", type=int, metavar="YEAR", help="earliest start year"),
    option("--last-year", type=int, metavar="YEAR", help="latest start year"),
)
_QUERY_NAME = option(
    "name", choices=discover_queries(), metavar="NAME", help="see list-queries"
)

COMMANDS = (
    Command(signals, (*_SIGNAL_OPTIONS, *_REPORT_OPTIONS)),
    Command(landscape, (*_LANDSCAPE_OPTIONS, *_REPORT_OPTIONS)),
    Command(query, (_QUERY_NAME, *_REPORT_OPTIONS)),
    Command(list_queries),
    Command(sql, (option("statement"), *_REPORT_OPTIONS)),
)
