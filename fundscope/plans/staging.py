"""Staging views that deduplicate the append-only raw tables to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from fundscope.operators.ranking import latest_per_key
from fundscope.operators.records import is_funded_by
from fundscope.tables import RAW_TAGS

# Category is not part of the key, so a keyword that changed category is still one tag.
TAG_KEY = ["project_id", "keyword"]


def _deduplicate_by_latest_load(
    raw_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, breaking ties within a run by highest source position."""
    order_cols = [
        name for name in ("ingested_at", "source_position") if name in raw_df.columns
    ]
    return latest_per_key(raw_df, key_cols, order_cols).drop(*RAW_TAGS.helpers)


def latest_tags(raw_tags: DataFrame) -> DataFrame:
    """Return the latest row per project and keyword. Tags missing from later loads are retained."""
    return _deduplicate_by_latest_load(raw_tags, TAG_KEY)


def latest_funder_tags(raw_tags: DataFrame, funder: str) -> DataFrame:
    """Filter to `funder` before deduplicating, so other funders' rows cannot supersede its tags."""
    return latest_tags(raw_tags.filter(is_funded_by(funder)))


def latest_projects(raw_projects: DataFrame) -> DataFrame:
    """Return each project's latest row with a funder. Nulls are not filled from earlier loads."""
    return _deduplicate_by_latest_load(
        raw_projects.filter(isnotnull("lead_funder")), ["project_id"]
    )
