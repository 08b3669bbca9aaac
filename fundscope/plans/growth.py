"""Quarterly growth of each technology category relative to its own trailing baseline.

Categories differ in size and keyword count, so they are not compared with each other.
Window partitions stay small because they hold only one row per category and quarter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    trunc,
    try_divide,
    when,
)

from fundscope.operators.calendar import forward_fill_periods

BASELINE_QUARTERS = 4
# A single quarter is too noisy to use as a baseline.
MIN_BASELINE_QUARTERS = 2
ACCELERATION_PCT = 25


def quarterly_projects(tags_df: DataFrame) -> DataFrame:
    """Count distinct projects per category and start quarter, omitting empty quarters."""
    return (
        tags_df.filter(isnotnull("start_date"))
        .groupBy("category", trunc("start_date", "quarter").alias("quarter_start"))
        .agg(count_distinct("project_id").alias("projects_funded"))
    )


def fill_empty_quarters(quarterly_df: DataFrame) -> DataFrame:
    """Zero-fill missing quarters between each category's first and last quarter."""
    filled_df = forward_fill_periods(
        quarterly_df, "category", "quarter_start", months=3
    )
    return filled_df.selectExpr(
        "category",
        "quarter_start",
        "IF(is_repeat, 0, projects_funded) AS projects_funded",
    )


def growth_over_baseline(
    quarterly_df: DataFrame,
    baseline_quarters: int = BASELINE_QUARTERS,
    min_quarters: int = MIN_BASELINE_QUARTERS,
    acceleration_pct: int = ACCELERATION_PCT,
) -> DataFrame:
    """Compare each row with the mean of up to `baseline_quarters` preceding rows in its category.

    Growth uses integer arithmetic: a baseline such as 80/3 has no exact double representation, so
    floating-point error could change how ties round or whether the threshold is exceeded.
    """
    baseline_window = (
        Window.partitionBy("category")
        .orderBy("quarter_start")
        .rowsBetween(-baseline_quarters, -1)
    )
    baseline_df = quarterly_df.withColumns(
        {
            "total": F.sum("projects_funded").over(baseline_window),
            "depth": count("*").over(baseline_window),
        }
    )
    total = col("total")
    num_quarters = col("depth")
    has_baseline = (num_quarters >= min_quarters) & (total > 0)
    scaled_delta = col("projects_funded") * num_quarters - total
    rounding_offset = when(scaled_delta < 0, -total).otherwise(total)
    tenths_of_pct = call_function(
        "div", scaled_delta * 2000 + rounding_offset, total * 2
    )
    is_accelerating = has_baseline & (scaled_delta * 100 > total * acceleration_pct)
    return baseline_df.select(
        "category",
        "quarter_start",
        "projects_funded",
        try_divide(total, num_quarters).alias("trailing_baseline"),
        num_quarters.alias("baseline_quarters_available"),
        when(has_baseline, tenths_of_pct / 10).alias("growth_rate_pct"),
        coalesce(is_accelerating, lit(False)).alias("is_accelerating"),
    )


def category_growth(
    tags_df: DataFrame, count_empty_quarters: bool = False
) -> DataFrame:
    """Compute quarterly growth per category. Empty quarters are skipped or optionally zero-filled."""
    quarterly_df = quarterly_projects(tags_df)
    if count_empty_quarters:
        quarterly_df = fill_empty_quarters(quarterly_df)
    return growth_over_baseline(quarterly_df)
