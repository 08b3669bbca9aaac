"""Shared CLI infrastructure: common options and the session and settings built from them."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fundscope.functions.keywords import Taxonomy
from fundscope.plans.publishing import publish
from fundscope.session import build_session
from fundscope.settings import Settings
from fundscope.sources.page_cache import read_pages
from fundscope.sources.taxonomy import configured_taxonomy
from fundscope.tables import TableSpec
from fundscope.warehouse import Warehouse

Option = Callable[[argparse.ArgumentParser], object]


def option(*flags: str, **kwargs: Any) -> Option:
    """Define an argparse argument that can be reused across commands."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def table_option(flag: str, default: TableSpec) -> Option:
    """Define an argument that overrides a table name. Invalid names are rejected at parse time."""

    def parse_table_name(name: str) -> TableSpec:
        try:
            return default.named(name)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from None

    help_text = f"table to write (default: {default.name})"
    return option(
        flag, type=parse_table_name, default=default, metavar="NAME", help=help_text
    )


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


WAREHOUSE = option(
    "--warehouse", required=True, metavar="DIR", help="folder of the tables"
)
CATALOG = option(
    "--catalog",
    metavar="PREFIX",
    help="keep the databases PREFIX_raw, PREFIX_staging and PREFIX_marts up to date",
)
PAGES = option(
    "--pages",
    required=True,
    metavar="PATH",
    help="folder of page_NNNN.json files, or *.jsonl or *.parquet rows of (page_no, body)",
)
MAX_PAGES = option(
    "--max-pages", type=int, metavar="N", help="read the first N pages (0: all)"
)
SETTINGS = (
    option(
        "--run-at", type=instant, metavar="TIME", help="time of the run (default: now)"
    ),
    option(
        "--funder",
        default=Settings.funder,
        help="funder to watch (default: %(default)s)",
    ),
    option(
        "--url-prefix",
        default=Settings.url_prefix,
        help="what a project's link starts with",
    ),
)


@dataclass
class Run:
    """Context for a single command invocation. The Spark session is created lazily."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        warehouse = Warehouse(self.spark, self.args.warehouse)
        prefix = getattr(self.args, "catalog", None)
        return publish(warehouse, prefix, self.settings) if prefix else warehouse

    @cached_property
    def settings(self) -> Settings:
        run_at = self.args.run_at or datetime.now(UTC)
        return Settings(run_at, self.args.funder, self.args.url_prefix)

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return configured_taxonomy(self.warehouse)

    @cached_property
    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.args.pages)


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its action's name and docstring."""

    action: Callable[[Run], int | None]
    options: Sequence[Option] = ()

    def add_to(self, subparsers) -> None:
        """Register this command as an argparse subparser."""
        name = self.action.__name__.replace("_", "-")
        help_text = self.action.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(action=self.action)
        for add_option in self.options:
            add_option(parser)


def print_report(report: Any) -> None:
    """Print a job's report dataclass as JSON."""
    print(json.dumps(asdict(report), indent=2, ensure_ascii=False))
