"""Technology keyword trends and demand forecasts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    trunc,
    try_divide,
    xxhash64,
)

from fundscope.functions.dates import calendar_months_between, to_utc_date
from fundscope.plans.growth import ACCELERATION_PCT, quarterly_projects

TWO_YEARS_DAYS = 730
FOUR_YEARS_DAYS = 1461
HISTORY_QUARTERS = 12
FORECAST_QUARTERS = 4

# A sketch of 2^14 buckets has a standard error of 0.8 percent, and is exact for small counts.
_SKETCH_BITS = 14


def keyword_momentum(tags: DataFrame, today: date) -> DataFrame:
    """Compare each keyword's project starts in the last two years with the previous two years."""
    age_days = datediff(lit(today), "start_date")
    recent_count = col("recent_projects")
    prior_count = col("earlier_projects")
    delta = recent_count - prior_count
    return (
        tags.filter(age_days.between(0, FOUR_YEARS_DAYS))
        .groupBy("keyword")
        .agg(
            count_if(age_days <= TWO_YEARS_DAYS).alias("recent_projects"),
            count_if(age_days > TWO_YEARS_DAYS).alias("earlier_projects"),
        )
        .withColumns(
            {
                "growth_pct": try_divide(delta, prior_count) * 100,
                "is_accelerating": (prior_count > 0)
                & (delta * 100 > prior_count * ACCELERATION_PCT),
            }
        )
    )


def keyword_reach(raw_tags: DataFrame) -> DataFrame:
    """Estimate distinct projects per keyword, by ingestion month and cumulatively.

    HyperLogLog sketches ignore duplicates and are mergeable, so the raw rows need no deduplication
    and each task shuffles only one sketch per keyword and month.
    """
    month = trunc(to_utc_date(col("ingested_at")), "month").alias("month_start")
    # Hash the id first, because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("project_id"), _SKETCH_BITS)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("keyword").orderBy("month_start")
    )
    return (
        raw_tags.groupBy("keyword", month)
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
        .withColumns(
            {
                "projects_in_month": hll_sketch_estimate("sketch"),
                "projects_so_far": hll_sketch_estimate(cumulative_sketch),
            }
        )
        .drop("sketch")
    )


def forecast_demand(
    tags: DataFrame,
    today: date,
    lookback: int = HISTORY_QUARTERS,
    horizon: int = FORECAST_QUARTERS,
) -> DataFrame:
    """Forecast new projects per category for `horizon` quarters, starting with the current one.

    The forecast extrapolates a least-squares fit of the last `lookback` complete quarters and is
    clipped at zero. Empty quarters add nothing to either sum in the fit, so they count as zero
    without gap filling.
    """
    if lookback < 2:
        raise ValueError("a trend needs at least two quarters")
    current_quarter = trunc(lit(today), "quarter")
    start = col("start_date")
    observed = tags.filter(
        (start >= add_months(current_quarter, -3 * lookback))
        & (start < current_quarter)
    )
    # Centre quarter offsets on the lookback midpoint, so the intercept equals the mean.
    current_offset = (lookback + 1) / 2
    offset = (
        calendar_months_between(current_quarter, col("quarter_start")) / 3
        + current_offset
    )
    sum_of_squares = lookback * (lookback**2 - 1) / 12
    coefficients = (
        quarterly_projects(observed)
        .groupBy("category")
        .agg(
            (F.sum("projects_funded") / lookback).alias("history_mean"),
            (F.sum(offset * col("projects_funded")) / sum_of_squares).alias("slope"),
        )
    )
    step = col("step")
    prediction = col("history_mean") + col("slope") * (step + current_offset)
    return coefficients.withColumn(
        "step", explode(sequence(lit(0), lit(horizon - 1)))
    ).select(
        "category",
        add_months(current_quarter, step * 3).alias("quarter_start"),
        greatest(prediction, lit(0.0)).alias("forecast_projects"),
        "history_mean",
    )
