"""Named queries for the dashboard panels.

They derive the marts from the raw tables on the fly, so they need no prior build and compute only
the mart columns that the panel uses. Each takes a filter selection that defaults to a preset.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundscope.dashboards.landscape import LandscapeDashboard, LandscapeSelection
from fundscope.dashboards.signal import SignalDashboard, SignalSelection
from fundscope.plans.marts import funding_landscape, project_signals
from fundscope.plans.models import Staged
from fundscope.settings import PINNED_SETTINGS, Settings

# Filter presets.
ALL_SIGNALS = SignalSelection()
ML_OR_DATA = SignalSelection(categories=("ML_AI", "Data_Intensive"))
ML_OR_SIMULATION = SignalSelection(categories=("ML_AI", "HPC_Simulation"))
BUSINESS_ML_OR_CLOUD = SignalSelection(
    priorities=("Critical", "High", "Medium"),
    categories=("ML_AI", "Cloud_Infrastructure"),
    statuses=("Active", "Closed"),
    grant_categories=(
        "Joint Development",
        "Scoping Study",
        "Skills Exchange",
        "Pilot Voucher",
        "Prototype Award",
        "R&D Alliance",
    ),
    start_from=date(2010, 1, 1),
    start_to=PINNED_SETTINGS.today,
)
WHOLE_LANDSCAPE = LandscapeSelection()
MAIN_SCHEMES = LandscapeSelection(
    funders=("Machines Board", "Medicine Board", "Enterprise Board"),
    grant_categories=("Standard Award", "Doctoral Place", "Joint Development"),
    first_year=2015,
    last_year=2026,
)


def _build_signal_dashboard(
    spark: SparkSession, data_dir: str, settings: Settings, selection: SignalSelection
) -> SignalDashboard:
    mart_df = project_signals(
        Staged.at(spark, data_dir, settings).funder_tags(), settings.today
    )
    return SignalDashboard(mart_df, settings, selection)


def _build_landscape_dashboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    selection: LandscapeSelection,
) -> LandscapeDashboard:
    mart_df = funding_landscape(
        Staged.at(spark, data_dir, settings).projects(), settings.today
    )
    return LandscapeDashboard(mart_df, selection)


def signal_project_list(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: SignalSelection = BUSINESS_ML_OR_CLOUD,
) -> DataFrame:
    """Return the selected signal projects, ranked by score descending."""
    return _build_signal_dashboard(spark, data_dir, settings, selection).projects()


def signal_alert_list(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: SignalSelection = ALL_SIGNALS,
) -> DataFrame:
    """Return signal projects that started in the last year or start within 90 days."""
    return _build_signal_dashboard(spark, data_dir, settings, selection).alerts()


def signal_kpis(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: SignalSelection = ALL_SIGNALS,
) -> DataFrame:
    """Count signal projects, active alerts, and high-priority and recently ingested projects."""
    return _build_signal_dashboard(spark, data_dir, settings, selection).kpis()


def category_breakdown(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: SignalSelection = ALL_SIGNALS,
) -> DataFrame:
    """Count signal projects per technology category."""
    return _build_signal_dashboard(spark, data_dir, settings, selection).categories()


def priority_distribution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: SignalSelection = ALL_SIGNALS,
) -> DataFrame:
    """Count signal projects in each of the four priority tiers."""
    return _build_signal_dashboard(spark, data_dir, settings, selection).priorities()


def start_month_timeline(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: SignalSelection = ALL_SIGNALS,
) -> DataFrame:
    """Count signal projects per start month."""
    return _build_signal_dashboard(spark, data_dir, settings, selection).timeline()


def category_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: SignalSelection = ML_OR_DATA,
) -> DataFrame:
    """Count the selected projects flagged for each pair of categories."""
    return _build_signal_dashboard(spark, data_dir, settings, selection).cooccurrence()


def top_keywords(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: SignalSelection = ML_OR_SIMULATION,
) -> DataFrame:
    """Return the top 30 keywords in the selected categories by signal project count."""
    return _build_signal_dashboard(spark, data_dir, settings, selection).keywords()


def landscape_project_list(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: LandscapeSelection = MAIN_SCHEMES,
) -> DataFrame:
    """Return the selected projects across funders, ranked by start date descending."""
    return _build_landscape_dashboard(spark, data_dir, settings, selection).projects()


def landscape_kpis(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: LandscapeSelection = WHOLE_LANDSCAPE,
) -> DataFrame:
    """Count projects, funders, active projects and recently started projects."""
    return _build_landscape_dashboard(spark, data_dir, settings, selection).kpis()


def projects_by_funder(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: LandscapeSelection = WHOLE_LANDSCAPE,
) -> DataFrame:
    """Count projects per funder."""
    return _build_landscape_dashboard(spark, data_dir, settings, selection).funders()


def top_grant_categories(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: LandscapeSelection = WHOLE_LANDSCAPE,
) -> DataFrame:
    """Return the top 12 grant categories by project count."""
    return _build_landscape_dashboard(
        spark, data_dir, settings, selection
    ).grant_categories()


def funder_year_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    selection: LandscapeSelection = WHOLE_LANDSCAPE,
) -> DataFrame:
    """Count projects per start year and funder."""
    return _build_landscape_dashboard(spark, data_dir, settings, selection).trend()


def filter_facets(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the available filter values and ranges for both dashboards."""
    signal_dashboard = _build_signal_dashboard(spark, data_dir, settings, ALL_SIGNALS)
    return signal_dashboard.facets().union(
        _build_landscape_dashboard(spark, data_dir, settings, WHOLE_LANDSCAPE).facets()
    )
