"""Incremental updates to the signal mart between full rebuilds, rescoring only changed projects."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fundscope.operators.joins import prefilter
from fundscope.operators.records import is_funded_by
from fundscope.plans.marts import project_signals, start_alert_columns
from fundscope.plans.staging import latest_funder_tags, latest_tags
from fundscope.settings import Settings
from fundscope.storage import materialize
from fundscope.warehouse import Table


def init_current_signals(
    raw_tags: DataFrame, signals: Table, settings: Settings
) -> None:
    """Initialize the merge target with the signal mart built from `raw_tags`."""
    mart = project_signals(
        latest_funder_tags(raw_tags, settings.funder), settings.today
    )
    signals.replace(mart.withColumn("merge_action", lit("kept")))


def merge_new_tags(
    raw_tags: DataFrame, since: datetime, signals: Table, settings: Settings
) -> None:
    """Rescore and upsert the projects that have a row in `raw_tags` loaded at or after `since`.

    A new row supersedes the previous one for its keyword, so a score or date can also decrease. That
    cannot be derived from the stored row, so each changed project is rescored from all its tags.
    """
    history = raw_tags.filter(is_funded_by(settings.funder))
    new_rows = history.filter(col("ingested_at") >= since)
    changed_ids = materialize(new_rows.select("project_id").distinct())
    staged = latest_tags(prefilter(history, changed_ids))
    tags = staged.join(changed_ids, "project_id", "left_semi")
    existing = signals.read().select("project_id", lit("updated").alias("merge_action"))
    rescored = project_signals(tags, settings.today).join(
        existing, "project_id", "left"
    )
    signals.upsert(rescored.fillna({"merge_action": "inserted"}))
    signals.tidy()


def read_current_signals(signals: Table, today: date) -> DataFrame:
    """Read the merged mart, recomputing alerts because its rows were scored on different days."""
    return signals.read().withColumns(start_alert_columns(today))
