"""Batch loads of uploaded project rows, by appending or by upserting into the current-state table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fundscope.operators.ranking import latest_per_key
from fundscope.session import run_concurrently
from fundscope.sources.uploads import is_loadable, cast_uploads
from fundscope.warehouse import Table


def append_uploads(
    uploads: DataFrame, projects: Table, quarantine: Table, load_id: str | None = None
) -> None:
    """Append uploads that conform to the table's schema, and quarantine the rest unchanged.

    With a `load_id`, retrying after a failure is idempotent for both tables.
    """
    is_valid = is_loadable()
    run_concurrently(
        uploads.sparkSession,
        lambda: projects.append(cast_uploads(uploads.filter(is_valid)), load_id),
        lambda: quarantine.append(uploads.filter(~is_valid), load_id),
    )


def init_current_projects(projects: DataFrame, target: Table) -> None:
    """Initialize the merge target for uploads with the staged projects."""
    target.replace(projects.withColumn("merge_action", lit("kept")))


def merge_uploads(uploads: DataFrame, target: Table) -> None:
    """Upsert each project's latest upload, if it is strictly newer than the stored row.

    Late-arriving rows therefore never overwrite newer data, and the merge is idempotent. On a
    timestamp tie, the last upload to arrive is treated as a correction and takes precedence.
    """
    valid_uploads = cast_uploads(uploads).dropna(
        subset=["project_id", "lead_funder", "ingested_at"]
    )
    latest_uploads = latest_per_key(
        valid_uploads, ["project_id"], ["ingested_at", "upload_no"]
    )
    existing = target.read().selectExpr("project_id", "ingested_at AS stored_at")
    changes = (
        latest_uploads.join(existing, "project_id", "left")
        .filter("stored_at IS NULL OR ingested_at > stored_at")
        .withColumn(
            "merge_action", expr("IF(stored_at IS NULL, 'inserted', 'updated')")
        )
    )
    target.upsert(changes)
    target.tidy()
