"""Boundary tests for each business rule, using small inputs and hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from fundscope.catalog import discover_queries
from fundscope.settings import PINNED_SETTINGS
from tests.support.odd_tables import write_tables
from tests.support.rows import collect_sorted_tuples


def row(project_id: str, **overrides) -> dict:
    """Build a row for any raw table from default values and the given overrides."""
    defaults = {
        "lead_funder": PINNED_SETTINGS.funder,
        "category": "ML_AI",
        "keyword": "k",
        "title": "t",
    }
    return {
        "project_id": project_id,
        "ingested_at": PINNED_SETTINGS.run_at,
        **defaults,
        **overrides,
    }


def date_from_offset(offset_days: int | None) -> date | None:
    return (
        None
        if offset_days is None
        else PINNED_SETTINGS.today + timedelta(days=offset_days)
    )


@pytest.fixture
def answer(spark, tmp_path):
    """Run a named query on the given raw rows and return the selected columns as sorted tuples."""

    def run_query(
        query_name: str, columns: str, **raw_tables: list[dict]
    ) -> list[tuple]:
        input_tables = (
            dict.fromkeys(["raw_tags", "raw_all_tags", "raw_projects"], ()) | raw_tables
        )
        result_df = discover_queries()[query_name](
            spark, write_tables(tmp_path, input_tables)
        )
        return collect_sorted_tuples(result_df, *columns.split())

    return run_query


def test_starting_soon_covers_start_dates_365_days_back_to_90_ahead(answer):
    expected = [
        (None, False),
        (-366, False),
        (-365, True),
        (0, True),
        (90, True),
        (91, False),
    ]
    tags = [row(str(days), start_date=date_from_offset(days)) for days, _ in expected]
    assert (
        answer("project_signal_mart", "days_to_start starting_soon", raw_tags=tags)
        == expected
    )


def test_funding_landscape_flags_cover_730_days_back_to_180_ahead(answer):
    flags_by_offset = {
        -731: (False, False),
        -730: (True, False),
        -1: (True, False),
        0: (True, True),
    }
    flags_by_offset |= {180: (False, True), 181: (False, False)}
    projects = [
        row(str(days), start_date=date_from_offset(days)) for days in flags_by_offset
    ]
    columns = "start_date started_last_2_years starting_soon"
    actual = answer("funding_landscape_mart", columns, raw_projects=projects)
    assert actual == [
        (date_from_offset(days), *flags) for days, flags in flags_by_offset.items()
    ]


def test_duration_counts_month_boundaries_and_active_range_is_inclusive(answer):
    cases = [
        (date(2026, 1, 31), date(2026, 2, 1), 1, False),
        (date(2026, 6, 1), date(2026, 6, 29), 0, True),
        (date(2026, 6, 29), date(2028, 1, 1), 19, True),
        (date(2026, 6, 30), date(2026, 5, 31), -1, False),
        (date(2026, 1, 1), None, None, False),
    ]
    projects = [
        row(str(n), start_date=case[0], end_date=case[1])
        for n, case in enumerate(cases)
    ]
    columns = "project_id duration_months currently_active"
    actual = answer("funding_landscape_mart", columns, raw_projects=projects)
    assert [values[1:] for values in actual] == [case[2:] for case in cases]


def test_tech_abstract_signal_requires_tech_abstract_match(answer):
    cases = [(None, False), ("", False), ("abstractText", False)]
    cases += [("abstractText, techAbstractText", True), ("techabstracttext", False)]
    tags = [row(str(found_in), found_in=found_in) for found_in, _ in cases]
    assert (
        answer("keyword_tag_mart", "found_in is_tech_abstract_signal", raw_tags=tags)
        == cases
    )


def test_forecast_extrapolates_linear_trend_and_clamps_at_zero(answer):
    quarters = [
        date(2023 + month // 12, month % 12 + 1, 1) for month in range(3, 39, 3)
    ]
    tags = [
        row(f"{category}/{start}/{n}", category=category, start_date=start)
        for quarter_no, start in enumerate(quarters, 1)
        for category, project_count in (
            ("falls", 14 - quarter_no),
            ("rises", 2 * quarter_no),
        )
        for n in range(project_count)
    ]
    columns = "category quarter_start forecast_projects history_mean"
    actual = answer("category_demand_forecast", columns, raw_all_tags=tags)
    assert [values[2] for values in actual] == pytest.approx(
        [1, 0, 0, 0, 26, 28, 30, 32], abs=1e-9
    )
    assert [values[3] for values in actual] == pytest.approx([7.5] * 4 + [13] * 4)


def test_staleness_counts_utc_days_from_latest_load_in_either_table(answer):
    ingestion_times = {
        "old": datetime(2026, 5, 31, 23, 59),
        "fresh": datetime(2026, 6, 3),
    }
    tags = [
        row("p", keyword=k, ingested_at=ts.replace(tzinfo=UTC))
        for k, ts in ingestion_times.items()
    ]
    projects = [
        row("p", lead_funder=None, ingested_at=datetime(2026, 6, 3, 23, tzinfo=UTC))
    ]
    actual = answer(
        "stale_tags", "keyword days_stale", raw_all_tags=tags, raw_projects=projects
    )
    assert actual == [("old", 3)]


def test_project_is_active_in_every_overlapping_month(answer):
    date_ranges = {"a": ((1, 31), (3, 1)), "b": ((3, 5), (3, 6)), "c": ((5, 1), (5, 1))}
    projects = [
        row(project_id, start_date=date(2026, *start), end_date=date(2026, *end))
        for project_id, (start, end) in date_ranges.items()
    ]
    columns = "month_start running_projects starting_projects ending_projects"
    raw_tables = {"raw_projects": projects, "raw_all_tags": projects}
    actual = answer("active_projects_by_month", columns, **raw_tables)
    expected = [(1, 1, 1, 0), (2, 1, 0, 0), (3, 2, 1, 2), (5, 1, 1, 1)]
    assert [(start.month, *counts) for start, *counts in actual] == expected


def test_reconciliation_lists_differing_columns_in_order(answer):
    tags = [row("same"), row("differs", status="Active", found_in=""), row("lonely")]
    all_tags = [
        row("same", project_url="other"),
        row("differs", title="T", status="Active"),
    ]
    columns = "project_id finding differing_columns"
    assert answer(
        "tag_table_reconciliation", columns, raw_tags=tags, raw_all_tags=all_tags
    ) == [
        ("differs", "differs", "title, found_in"),
        ("lonely", "only_raw_tags", None),
    ]
