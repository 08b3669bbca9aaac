"""Latest-row deduplication, top-N and row numbering without sending a large group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from fundscope.functions.literals import literal_array
from fundscope.storage import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in list_no.

    Spark applies the limit in every map task before the shuffle, so a skewed group costs no more
    than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    ranked = df.withColumn("list_no", row_number).filter(f"list_no <= {limit:d}")
    return ranked.withColumn("list_no", col("list_no").cast("bigint"))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the `order_by` columns, treating null as oldest."""
    return top_per_group(df, key, [desc(name) for name in order_by], 1).drop("list_no")


def top_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows overall, numbered from 1 in list_no."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).withColumn("list_no", row_number)


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Number all rows consecutively from 1 in list_no; `order_by` must have no ties.

    A global window would move all rows to one task. Instead, the rows are range-sorted and
    materialized with their position in their partition, and each partition is then offset by the
    number of preceding rows. Only one count per partition is collected to the driver.
    """
    id_columns = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    offset = get(literal_array(offsets, "bigint"), col("_part"))
    return indexed.withColumn("list_no", col("_place") + offset).drop(*id_columns)
