"""Follow-up shortlist of active projects that score highly for a category without a keyword match."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, max_by, struct

from fundscope.functions.text import decode_entities
from fundscope.operators.joins import prefilter
from fundscope.operators.ranking import top_per_group
from fundscope.operators.records import resolve_fund_dates
from fundscope.plans.marts import is_active_on
from fundscope.storage import materialize

SHORTLIST_LENGTH = 25

_KEY_COLUMNS = ["category", "project_id"]
_DETAIL_COLUMNS = ("record_no", "title", "lead_funder", "department", "end_date")


def build_shortlist(
    records: DataFrame,
    scores: DataFrame,
    raw_tags: DataFrame,
    as_of_date: date,
    length: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return each category's top projects active on `as_of_date` with no keyword match in any record.

    `scores` comes from `predict_category_scores`, and each project is represented by its latest record.
    `tagged_before` flags projects given the category by an earlier load; it does not affect ranking.
    """
    record_details = resolve_fund_dates(records).select(
        "project_id", *_DETAIL_COLUMNS, is_active_on(as_of_date).alias("running")
    )
    latest_record = max_by(
        struct("running", "score", *_DETAIL_COLUMNS), "record_no"
    ).alias("current")
    candidates = (
        scores.join(record_details, "record_no")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.max("has_keyword").alias("has_keyword"), latest_record)
        .filter("current.running AND NOT has_keyword")
        .select(*_KEY_COLUMNS, "current.*")
    )
    shortlist = materialize(
        top_per_group(
            candidates, ["category"], [desc("score"), _KEY_COLUMNS[1]], length
        )
    )
    existing_tags = prefilter(
        raw_tags.select(*_KEY_COLUMNS), shortlist.select(*_KEY_COLUMNS)
    ).distinct()
    return (
        shortlist.join(
            existing_tags.withColumn("tagged", lit(True)), _KEY_COLUMNS, "left"
        )
        .withColumn("title", decode_entities("title"))
        .selectExpr(
            *_KEY_COLUMNS,
            "list_no",
            "score",
            *_DETAIL_COLUMNS,
            "tagged IS TRUE AS tagged_before"
        )
    )
