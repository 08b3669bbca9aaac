"""The tag, signal and landscape marts, derived from staged data and the reporting date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    datediff,
    desc_nulls_last,
    expr,
    lit,
    sort_array,
    struct,
    year,
)

from fundscope.functions.dates import calendar_months_between, within_days
from fundscope.functions.keywords import TEXT_FIELDS
from fundscope.functions.scoring import score_columns
from fundscope.operators.ranking import number_rows
from fundscope.tables import PROJECT_SIGNAL_MART

# A project triggers an alert if it is already using resources or is about to.
ALERT_DAYS_BEFORE = 365
ALERT_DAYS_AFTER = 90

# Thresholds for the landscape mart's recently-started and starting-soon flags.
RECENT_START_DAYS = 730
UPCOMING_START_DAYS = 180

_PROJECT_ATTRIBUTES = (
    "title",
    "status",
    "lead_funder",
    "grant_category",
    "start_date",
    "end_date",
    "project_url",
    "ingested_at",
)


def listing_order() -> list[Column | str]:
    """Return the sort order for displaying and exporting tags: start date descending, nulls last."""
    return [desc_nulls_last("start_date"), "project_id", "category", "keyword"]


def flag_tags(tags_df: DataFrame) -> DataFrame:
    """Flag the tags found in the technical abstract, which names tools most precisely."""
    in_tech_abstract = col("found_in").contains(TEXT_FIELDS["tech_abstract_text"])
    return tags_df.withColumn(
        "is_tech_abstract_signal", coalesce(in_tech_abstract, lit(False))
    )


def number_tags(tags_df: DataFrame) -> DataFrame:
    """Apply `flag_tags` and number the rows in listing order, since tables do not preserve order."""
    return number_rows(flag_tags(tags_df), listing_order())


def start_alert_columns(today: date) -> dict[str, Column]:
    """Return the two signal mart columns that depend on the reporting date."""
    start = col("start_date")
    return {
        "starting_soon": within_days(start, today, ALERT_DAYS_BEFORE, ALERT_DAYS_AFTER),
        "days_to_start": datediff(start, lit(today)).cast("bigint"),
    }


def project_signals(tags_df: DataFrame, today: date) -> DataFrame:
    """Return one row per tagged project with its score, priority tier and starting-soon alert.

    A project's tags may come from different loads and have conflicting attributes, so the maximum
    of each attribute is taken independently. Staged tags are unique per project and keyword, so the
    collected arrays are bounded by the taxonomy size however often a project was loaded.
    """
    projects_df = tags_df.groupBy("project_id").agg(
        *(expr(f"max({name}) AS {name}") for name in _PROJECT_ATTRIBUTES),
        sort_array(collect_set("category")).alias("categories"),
        collect_list(struct("category", "keyword")).alias("tags"),
    )
    scores = score_columns(col("categories"), col("tags.keyword"))
    scored_df = projects_df.withColumns(scores | start_alert_columns(today))
    return scored_df.selectExpr(
        *PROJECT_SIGNAL_MART.columns, *PROJECT_SIGNAL_MART.helpers
    )


def is_active_on(today: date) -> Column:
    """Return whether `today` is between start_date and end_date; false if either is null."""
    return coalesce(lit(today).between(col("start_date"), col("end_date")), lit(False))


def funding_landscape(projects_df: DataFrame, today: date) -> DataFrame:
    """Add start and end years, duration in months and activity flags to staged projects."""
    start = col("start_date")
    end = col("end_date")
    return projects_df.withColumns(
        {
            "start_year": year(start).cast("bigint"),
            "end_year": year(end).cast("bigint"),
            "duration_months": calendar_months_between(start, end),
            "started_last_2_years": within_days(start, today, RECENT_START_DAYS, 0),
            "currently_active": is_active_on(today),
            "starting_soon": within_days(start, today, 0, UPCOMING_START_DAYS),
        }
    )
