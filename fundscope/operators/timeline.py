"""Skew-resistant running aggregates over ordered rows.

A window function processes each key in a single task, however many rows the key has. A `Timeline`
instead splits the rows into chunks, aggregates each chunk, and seeds it with the aggregate of the
preceding chunks. A lag can be computed the same way, as the running maximum of (order, value).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    get,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from fundscope.functions.literals import literal_array
from fundscope.storage import materialize

# Keys with more rows than this are split into chunks.
HOT_KEY_ROWS = 20_000
# Any key outside this many largest keys holds under 0.1% of the rows and needs no splitting.
_MAX_HOT_KEYS = 1000
_MAX_CHUNKS = 8192

# An aggregate function (F.sum, F.min or F.max) and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class Timeline:
    """A window ordered by a column that is unique and non-null within each key.

    `chunk` must be non-decreasing in `order`. If it is omitted, a regular window is used per key.
    """

    keys: Sequence[str]
    order: str
    chunk: Column | None = None

    def earlier(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over all preceding rows with the same key; null for the first row."""
        return self._accumulate(rows, aggregates, asc_nulls_first)

    def later(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over all following rows with the same key; null for the last row."""
        return self._accumulate(rows, aggregates, desc_nulls_first)

    def running_sums(self, rows: DataFrame, **sums: str) -> DataFrame:
        """Add cumulative sums of the given columns per key, including the current row."""
        preceding_df = self.earlier(
            rows, **{name: (F.sum, col(source)) for name, source in sums.items()}
        )
        return preceding_df.withColumns(
            {
                name: coalesce(name, lit(0)) + col(source)
                for name, source in sums.items()
            }
        )

    def _accumulate(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        sort_fn: Callable[[str], Column],
    ) -> DataFrame:
        def aggregate_preceding(
            partition_cols: Sequence[str], order_col: str
        ) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(sort_fn(order_col))
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: agg_fn(name).over(preceding)
                for name, (agg_fn, _) in aggregates.items()
            }

        values_df = rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        if self.chunk is None:
            return values_df.withColumns(aggregate_preceding(self.keys, self.order))

        chunked_df = materialize(values_df.withColumn("_chunk", self.chunk))
        seeds_df = (
            chunked_df.groupBy(*self.keys, "_chunk")
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
            )
            .withColumns(aggregate_preceding(self.keys, "_chunk"))
        )
        # Each chunk gets a seed row with the preceding chunks' aggregates; its null order sorts first.
        return (
            chunked_df.unionByName(seeds_df, allowMissingColumns=True)
            .withColumns(aggregate_preceding([*self.keys, "_chunk"], self.order))
            .filter(isnotnull(self.order))
            .drop("_chunk")
        )


def _quantile_chunk_id(rows: DataFrame, position: Column, num_chunks: int) -> Column:
    """Return a chunk ID that splits `rows` roughly evenly, using binary search over quantiles."""
    fractions = literal_array((i / num_chunks for i in range(1, num_chunks)), "double")
    bounds = rows.agg(percentile_approx(position, fractions, 10 * num_chunks)).first()[
        0
    ]
    steps = literal_array(
        (1 << bit for bit in reversed(range(len(bounds).bit_length()))), "int"
    )
    bounds_array = literal_array(bounds, "double")

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) < position, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def apply_ordered_by_key(
    rows: DataFrame,
    key: str,
    order_col: str,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply `transform` to the ordered rows of each non-null string `key`, chunking hot keys.

    The other keys are shuffled once; all windows and aggregations in `transform` reuse that shuffle.
    """
    counts_df = rows.groupBy(key).count().filter(col("count") > hot_key_rows)
    hot_key_counts = dict(
        counts_df.orderBy(desc("count")).limit(_MAX_HOT_KEYS).collect()
    )
    if not hot_key_counts:
        return transform(rows.repartition(key), Timeline([key], order_col))

    is_hot = col(key).isin(list(hot_key_counts))
    hot_df = rows.filter(is_hot)
    regular_df = rows.filter(~is_hot)
    num_chunks = min(
        math.ceil(2 * sum(hot_key_counts.values()) / hot_key_rows), _MAX_CHUNKS
    )
    chunk_id = _quantile_chunk_id(hot_df, col(order_col).cast("double"), num_chunks)
    return transform(
        regular_df.repartition(key), Timeline([key], order_col)
    ).unionByName(transform(hot_df, Timeline([key], order_col, chunk_id)))
