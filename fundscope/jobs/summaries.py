"""Run metrics: per-page progress counters and end-of-run summaries.

The summaries compute totals with a window over rows already aggregated by category or funder,
so they need only a single pass over the input.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    size,
    when,
)

from fundscope.functions.keywords import Taxonomy
from fundscope.operators.pages import is_skipped, page_contents, page_timeline
from fundscope.operators.ranking import top_rows
from fundscope.operators.records import is_funded_by, is_valid
from fundscope.operators.tagging import tag_records

TOP_FUNDERS = 10


def page_counters(pages: DataFrame, taxonomy: Taxonomy, funder: str) -> DataFrame:
    """Count parsed, skipped and funder records and tags per readable page, with running totals."""
    is_funder_match = is_valid() & is_funded_by(funder)
    per_page = (
        tag_records(page_contents(pages), taxonomy, only=is_funder_match)
        .groupBy("page_no")
        .agg(
            count_if(is_valid()).alias("parsed"),
            count_if(is_skipped()).alias("skipped"),
            count_if(is_funder_match).alias("funder_matches"),
            F.sum(size("tags")).alias("tag_rows"),
            bool_and("readable").alias("readable"),
        )
        .filter("readable")
        .drop("readable")
    )
    totals = {
        f"{name}_so_far": name for name in ("parsed", "funder_matches", "tag_rows")
    }
    return page_timeline().running_sums(per_page, **totals)


def tag_summary(tags: DataFrame) -> DataFrame:
    """Count distinct projects per category, with the run's total project and tag row counts."""
    rollup_counts = tags.rollup("category").agg(
        (grouping("category") == 1).alias("is_total"),
        count_distinct("project_id").alias("projects"),
        count("*").alias("tag_rows"),
    )
    totals = {
        f"total_{name}": F.max(when(col("is_total"), col(name))).over(
            Window.partitionBy()
        )
        for name in ("projects", "tag_rows")
    }
    return (
        rollup_counts.withColumns(totals)
        .filter("NOT is_total")
        .select("category", "projects", *totals)
    )


def funder_summary(projects: DataFrame, limit: int = TOP_FUNDERS) -> DataFrame:
    """Return the top funders by row count, with the run's total row and funder counts."""
    global_window = Window.partitionBy()
    funders = (
        projects.groupBy("lead_funder")
        .agg(count("*").alias("records"))
        .withColumns(
            {
                "total_records": F.sum("records").over(global_window),
                "total_funders": count("lead_funder").over(global_window),
            }
        )
        .filter(isnotnull("lead_funder"))
    )
    top_funders = top_rows(funders, [desc("records"), "lead_funder"], limit)
    return top_funders.select(
        "lead_funder", "records", "list_no", "total_records", "total_funders"
    )
