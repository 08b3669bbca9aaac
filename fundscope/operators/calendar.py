"""Gap filling for monthly and quarterly time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, coalesce, col, explode, expr, lead, lit

from fundscope.functions.dates import calendar_months_between


def forward_fill_periods(
    series: DataFrame, key: str, period: str, months: int
) -> DataFrame:
    """Forward-fill each key's gaps at intervals of `months` months; is_repeat flags filled rows.

    `period` holds the first day of a period, so each key has at most one row per calendar period.
    """
    next_period = lead(period).over(Window.partitionBy(key).orderBy(period))
    gap_months = coalesce(
        calendar_months_between(col(period), next_period).cast("int"), lit(months)
    )
    return (
        series.withColumn("_distance", gap_months)
        .withColumn("_ahead", explode(expr(f"sequence(0, _distance - 1, {months:d})")))
        .withColumns(
            {period: add_months(period, "_ahead"), "is_repeat": col("_ahead") > 0}
        )
        .drop("_distance", "_ahead")
    )
