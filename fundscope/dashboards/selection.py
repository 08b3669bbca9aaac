"""Dashboard filter predicates. An unset filter matches all non-null values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull


def isin_filter(column: str, values: Sequence[str] | None) -> Column:
    """Build an IN predicate; None matches all non-null values."""
    return isnotnull(column) if values is None else col(column).isin(list(values))


def range_filter(
    column: str, lower_bound: object | None, upper_bound: object | None
) -> Column:
    """Build an inclusive range predicate; None leaves that end unbounded."""
    value = col(column)
    in_range = value.isNotNull()
    if lower_bound is not None:
        in_range &= value >= lower_bound
    if upper_bound is not None:
        in_range &= value <= upper_bound
    return in_range
