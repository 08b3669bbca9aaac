"""DataFrame helpers for preserving input rows through intermediate transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    nvl2,
    struct,
    xxhash64,
)

from fundscope.operators.joins import lookup_join, split_by_keys
from fundscope.storage import materialize


def nest_input_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with working columns."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return docs.select(struct("*").alias("row"), *aliased_cols)


def unnest_input_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the input columns and append `extra_cols`, which replace any of the same name."""
    names = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    )
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def disambiguate_keys(df: DataFrame, key: str) -> DataFrame:
    """Rehash duplicate values of the 64-bit hash column `key` so that each row's value is unique.

    Identical rows differ only by position, so they are assigned ids and materialized to keep the
    values stable across task retries. All other rows are left unchanged and are not shuffled.
    """
    counts = df.groupBy(key).agg(count("*").alias("_sharers"))
    duplicate_keys = materialize(counts.filter("_sharers > 1"))
    if duplicate_keys.isEmpty():
        return df
    candidates, remaining = split_by_keys(df, duplicate_keys.select(key))
    indexed = materialize(
        candidates.withColumn("_place", monotonically_increasing_id())
    )
    new_key = nvl2("_sharers", xxhash64(key, "_place"), key)
    rehashed = lookup_join(indexed, duplicate_keys, key, "_place", "left").withColumn(
        key, new_key
    )
    return remaining.select(df.columns).union(rehashed.select(df.columns))
