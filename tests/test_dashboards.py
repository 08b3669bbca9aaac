"""Test that each dashboard filter selects the expected rows."""

from datetime import date

import pytest

from fundscope.dashboards.landscape import LandscapeDashboard, LandscapeSelection
from fundscope.dashboards.signal import SignalDashboard, SignalSelection
from fundscope.plans.marts import funding_landscape, project_signals
from fundscope.settings import PINNED_SETTINGS
from fundscope.tables import RAW_PROJECTS, RAW_TAGS
from tests.support.rows import make_dataframe, collect_sorted_tuples

COLUMNS = (
    "project_id",
    "status",
    "lead_funder",
    "grant_category",
    "start_date",
    "categories",
)
PROJECTS = [
    dict(zip(COLUMNS, values))
    for values in (
        ("broad", "Active", "North", "Pilot", date(2026, 9, 27), "ABC"),
        ("narrow", "Active", "South", "Study", date(2026, 9, 28), "A"),
        ("old", "Closed", "North", "Study", date(2015, 12, 31), "BC"),
        ("undated", "Active", "North", "Pilot", None, "A"),
        ("beyond the tiers", None, "North", None, date(2026, 1, 1), "ABCDE"),
    )
]


@pytest.fixture(scope="module")
def signals(spark):
    tags = [
        p | {"category": c, "keyword": c.lower()}
        for p in PROJECTS
        for c in p["categories"]
    ]
    return project_signals(make_dataframe(spark, RAW_TAGS, tags), PINNED_SETTINGS.today)


@pytest.mark.parametrize(
    ("selection", "shown"),
    [
        (SignalSelection(), ["broad", "narrow", "old"]),
        (SignalSelection(priorities=["High", "Low"]), ["broad", "narrow"]),
        (SignalSelection(categories=["C", "Z"]), ["broad", "old"]),
        (SignalSelection(statuses=["Active"], grant_categories=["Study"]), ["narrow"]),
        (
            SignalSelection(start_from=date(2016, 1, 1), start_to=date(2026, 9, 27)),
            ["broad"],
        ),
        (SignalSelection(alerts_only=True), ["broad"]),
        (SignalSelection(statuses=[]), []),
        (SignalSelection(categories=[]), []),
    ],
)
def test_signal_filters(signals, selection, shown):
    assert [
        row[0]
        for row in collect_sorted_tuples(
            signals.filter(selection.matches()), "project_id"
        )
    ] == shown


def test_category_filter_limits_breakdown_but_not_cooccurrence_categories(signals):
    dashboard = SignalDashboard(
        signals, PINNED_SETTINGS, SignalSelection(categories=["A"])
    )
    assert collect_sorted_tuples(dashboard.categories()) == [("A", 2)]
    matrix = {
        a + b: project_count
        for a, b, project_count in collect_sorted_tuples(dashboard.cooccurrence())
    }
    assert (len(matrix), matrix["AA"], matrix["BC"], matrix["DE"]) == (25, 2, 1, 0)


@pytest.mark.parametrize(
    ("selection", "trend"),
    [
        (
            LandscapeSelection(funders=["North"]),
            [(2015, "North", 1), (2026, "North", 1)],
        ),
        (
            LandscapeSelection(grant_categories=["Study"], first_year=2016),
            [(2026, "South", 1)],
        ),
        (LandscapeSelection(last_year=2015), [(2015, "North", 1)]),
    ],
)
def test_landscape_filters(spark, selection, trend):
    mart_df = funding_landscape(
        make_dataframe(spark, RAW_PROJECTS, PROJECTS), PINNED_SETTINGS.today
    )
    assert (
        collect_sorted_tuples(LandscapeDashboard(mart_df, selection).trend()) == trend
    )
