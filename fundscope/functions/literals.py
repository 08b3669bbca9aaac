"""Helpers for embedding small Python collections in a query plan as literals."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from fundscope.tables import ddl


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in a single call regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame of literal rows that can be scanned without a Python worker."""
    values = literal_array(
        (dict(zip(columns, row)) for row in rows), f"struct<{ddl(columns)}>"
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(inline(values))
        .filter(lit(bool(rows)))
    )
