"""Project change history derived from repeated loads in the raw tables."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from fundscope.functions.dates import to_utc_date
from fundscope.functions.scoring import score_to_priority
from fundscope.operators.ranking import latest_per_key
from fundscope.operators.records import is_funded_by
from fundscope.operators.timeline import HOT_KEY_ROWS, Timeline, apply_ordered_by_key
from fundscope.storage import materialize

# A change in any of these starts a new version.
TRACKED_COLUMNS = (
    "title",
    "status",
    "lead_funder",
    "grant_category",
    "department",
    "start_date",
    "end_date",
)


def _collapse_unchanged_loads(loads: DataFrame, *key_columns: str) -> DataFrame:
    """Collapse each key's consecutive loads with equal `state` into versions, by `valid_from`."""
    window = Window.partitionBy(*key_columns).orderBy("valid_from")
    has_changed = ~col("state").eqNullSafe(lag("state").over(window))
    return (
        loads.distinct()
        .withColumn("changed", has_changed)
        .withColumn("version_no", count_if("changed").over(window))
        .groupBy(*key_columns, "version_no", "state")
        .agg(F.min("valid_from").alias("valid_from"), count("*").alias("loads"))
        .withColumn("valid_to", lead("valid_from").over(window))
    )


def _merge_chunk_versions(versions: DataFrame) -> DataFrame:
    """Merge versions computed and numbered per chunk into one history per project.

    Only a chunk's first and last versions can span a chunk boundary, so only those are shuffled to
    a single task per project. Interior versions just have their version numbers offset.
    """
    is_first = col("version_no") == 1
    is_last = isnull("valid_to")
    window = Window.partitionBy("project_id").orderBy("valid_from")
    is_continuation = col("state").eqNullSafe(lag("state").over(window))
    offset_increment = lag("version_no", default=0).over(window) - is_continuation.cast(
        "int"
    )
    boundaries = materialize(
        versions.filter(is_first | is_last)
        .withColumn("shift", when(is_first, offset_increment))
        .withColumn("shift", F.sum("shift").over(window))
        .withColumn("valid_to", coalesce("valid_to", lead("valid_from").over(window)))
    )
    version_no = col("version_no") + col("shift")
    merged = boundaries.groupBy(
        "project_id", version_no.alias("version_no"), "state"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("loads").alias("loads"),
    )
    offsets = boundaries.filter(is_first).select("project_id", "chunk", "shift")
    interior = versions.filter(~(is_first | is_last)).join(
        offsets, ["project_id", "chunk"]
    )
    return merged.union(
        interior.withColumn("version_no", version_no).select(*merged.columns)
    )


def _build_versions(loads: DataFrame, timeline: Timeline) -> DataFrame:
    if timeline.chunk is None:
        return _collapse_unchanged_loads(loads, "project_id")
    chunked = loads.withColumn("chunk", timeline.chunk)
    return _merge_chunk_versions(
        materialize(_collapse_unchanged_loads(chunked, "project_id", "chunk"))
    )


def build_project_versions(
    raw_projects: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of unchanged loads of a project.

    As in staging, loads with a null funder are excluded, so the current version (null `valid_to`)
    matches the staged row. Reverting to earlier values creates a new version.
    """
    loads = raw_projects.filter(isnotnull("lead_funder")).select(
        "project_id",
        col("ingested_at").alias("valid_from"),
        struct(*TRACKED_COLUMNS).alias("state"),
    )
    versions = apply_ordered_by_key(
        loads, "project_id", "valid_from", _build_versions, hot_key_rows
    )
    return versions.select(
        "project_id", "version_no", "state.*", "valid_from", "valid_to", "loads"
    )


def _daily_window(*columns: str) -> WindowSpec:
    return Window.partitionBy("project_id", *columns).orderBy("load_day")


def _daily_keyword_counts(daily_tags: DataFrame) -> DataFrame:
    """Return the keyword count delta and running total per project, category and day of change."""
    with_previous = daily_tags.withColumn(
        "former", lag("category").over(_daily_window("keyword"))
    )
    deltas = expr("stack(2, category, 1, former, -1) AS (category, gain)")
    return (
        with_previous.filter("NOT (former <=> category)")
        .select("project_id", "load_day", deltas)
        .filter(isnotnull("category"))
        .groupBy("project_id", "category", "load_day")
        .agg(F.sum("gain").alias("gain"))
        .withColumn("keywords", F.sum("gain").over(_daily_window("category")))
    )


def compute_score_changes(raw_tags: DataFrame, funder: str) -> DataFrame:
    """Return the days on which a project's compute score changed, with the old and new scores.

    Tags are first deduplicated to the latest load per project, keyword and day, which bounds each
    project at keywords * days rows. All later steps then reuse the same partitioning.
    """
    funder_tags = raw_tags.filter(is_funded_by(funder))
    dated_tags = funder_tags.withColumn("load_day", to_utc_date(col("ingested_at")))
    daily_tags = latest_per_key(
        dated_tags, ["project_id", "keyword", "load_day"], ["ingested_at"]
    )
    # A category contributes to the score while it has at least one keyword.
    score_delta = expr("count_if(keywords > 0) - count_if(keywords - gain > 0)")
    return (
        _daily_keyword_counts(daily_tags.repartition("project_id"))
        .groupBy("project_id", "load_day")
        .agg(score_delta.alias("step"))
        .filter("step != 0")
        .withColumn("new_score", F.sum("step").over(_daily_window()))
        .selectExpr(
            "project_id", "load_day", "new_score - step AS old_score", "new_score"
        )
        .withColumn("priority", score_to_priority(col("new_score")))
    )
