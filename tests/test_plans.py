"""Tests for the physical plan properties that keep jobs fast on large data."""

import re

import pytest

from fundscope import tables
from fundscope.catalog import discover_queries
from fundscope.dashboards.signal import SignalDashboard, SignalSelection
from fundscope.operators.pages import limit_pages
from fundscope.plans.marts import project_signals
from fundscope.plans.models import Staged
from fundscope.quality.checks import CheckRun
from fundscope.quality.declared_tests import DECLARED_TESTS
from fundscope.settings import PINNED_SETTINGS
from fundscope.sources.page_cache import read_pages
from fundscope.warehouse import Warehouse

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def operators(plan: str) -> list[str]:
    """Return the plan's operator names in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "name",
    [
        "parse_project_records",
        "decode_entities",
        "tag_keywords",
        "taxonomy_change_impact",
    ],
)
def test_text_queries_use_one_python_eval_and_no_shuffle(spark, odd_dir, plan_of, name):
    plan_operators = operators(plan_of(QUERIES[name](spark, odd_dir)))
    assert [op for op in plan_operators if "Exchange" in op or "Python" in op] == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize(
    "name", ["validate_records", "tag_run_summary", "record_schema_drift"]
)
def test_page_json_is_parsed_once(spark, odd_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, odd_dir)).count("parseJson") == 1


def test_staging_pushes_down_filter_and_deduplicates_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(QUERIES["stage_funder_tags"](spark, odd_dir))
    plan_operators = operators(plan)
    assert "EqualTo(lead_funder,Enterprise Board)" in plan
    assert plan_operators.count("Exchange") == 1
    assert plan_operators.index("WindowGroupLimit") < plan_operators.index("Exchange")


@pytest.mark.parametrize(
    "name", ["signal_kpis", "top_keywords", "category_cooccurrence", "landscape_kpis"]
)
def test_panels_scan_once_and_prune_wide_columns(spark, odd_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert operators(plan).count("Scan") == 1
    assert "Join" not in plan
    assert "project_id" in get_scanned_columns(plan)
    assert not get_scanned_columns(plan) & {
        "title",
        "project_url",
        "found_in",
        "department",
    }


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("project_change_history", 1),
        ("priority_transitions", 2),
        ("tag_table_reconciliation", 2),
    ],
)
def test_downstream_operators_reuse_partitioning(
    spark, odd_dir, plan_of, name, shuffles
):
    assert (
        operators(plan_of(QUERIES[name](spark, odd_dir))).count("Exchange") == shuffles
    )


def test_dashboard_filter_is_pushed_down_to_mart_scan(
    spark, odd_dir, warehouse, plan_of
):
    signals_df = project_signals(
        Staged.at(spark, odd_dir).funder_tags(), PINNED_SETTINGS.today
    )
    mart_df = (
        warehouse.table(tables.PROJECT_SIGNAL_MART)
        .replace(signals_df)
        .read(helpers=True)
    )
    plan = plan_of(
        SignalDashboard(
            mart_df, PINNED_SETTINGS, SignalSelection(statuses=["Active"])
        ).timeline()
    )
    assert "EqualTo(status,Active)" in plan
    assert get_scanned_columns(plan) == {
        "status",
        "grant_category",
        "start_date",
        "priority",
    }


def test_null_checks_are_pushed_down_to_scan(spark, odd_dir, plan_of):
    raw_dfs = {"raw_tags": Warehouse(spark, odd_dir).read(tables.RAW_TAGS)}
    plan = plan_of(CheckRun(raw_dfs, DECLARED_TESTS).results())
    assert "Or(IsNull(project_id),IsNull(keyword))" in plan


def test_page_limit_prunes_later_files(spark, tmp_path):
    for page_no in (1, 2):
        (tmp_path / f"page_{page_no:04d}.json").write_text("{}")
    limited_df = limit_pages(read_pages(spark, str(tmp_path)), 1)
    (tmp_path / "page_0002.json").unlink()
    assert [tuple(row) for row in limited_df.collect()] == [(1, "{}")]
