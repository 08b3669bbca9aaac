"""Exact deduplication by SHA-256, keeping heavy hitters out of the shuffle to avoid skew.

Misra-Gries summaries find every digest that could account for over 1/(counters + 1) of the rows. An
exact count verifies these and selects the row to keep for each. That result is broadcast, so their
duplicates are resolved map-side. All other digests are less frequent and use a regular shuffle.

Texts are compared byte for byte, with null treated as empty. The row with the largest doc_id is
kept, and a null doc_id ranks last. If rows tie on both text and doc_id, exactly one is kept.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fundscope.llm.frames import unnest_input_columns, nest_input_columns
from fundscope.storage import materialize

NUM_COUNTERS = 16_384

_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "weight": pa.int64()})


def _digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def misra_gries(batches: Iterable[pa.Array], counters: int) -> pa.Table:
    """Return up to `counters` digests with weights that undercount by at most n / (counters + 1).

    Each batch is merged in full, then the (counters + 1)-th largest weight is subtracted from all
    weights (Agarwal et al., "Mergeable summaries", PODS 2012).
    """
    summary = _SUMMARY_SCHEMA.empty_table()
    for digests in batches:
        batch_table = pa.table(
            [digests, np.ones(len(digests), np.int64)], schema=_SUMMARY_SCHEMA
        )
        grouped = pa.concat_tables([summary, batch_table]).group_by(
            "digest", use_threads=False
        )
        merged = grouped.aggregate([("weight", "sum")])
        weights = merged["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], weights], schema=_SUMMARY_SCHEMA)
        summary = summary.filter(pc.field("weight") > 0)
    return summary


def find_heavy_hitters(digests: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return the duplicated digests found in over 1/(counters + 1) of the rows (at most `counters`).

    `digests` is a materialized DataFrame of (doc_id, digest, row_no). Each result has the exact
    group_size, plus the keep_id and keep_row of the row to keep.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from misra_gries(
            (batch["digest"] for batch in batches), counters
        ).to_batches()

    summaries = digests.select("digest").mapInArrow(
        summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA)
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = (
        merged.orderBy(desc("weight"), "digest").limit(counters).select("digest")
    )
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.max("doc_id").alias("keep_id"),
            coalesce(max_by("row_no", "doc_id"), F.max("row_no")).alias("keep_row"),
            count("*").alias("group_size"),
        )
    )
    threshold = max(digests.count() // (counters + 1), 1)
    return materialize(exact_counts.where(col("group_size") > threshold))


def _materialize_digests(docs: DataFrame) -> DataFrame:
    row_no = monotonically_increasing_id().alias("row_no")
    return materialize(docs.select("doc_id", _digest().alias("digest"), row_no))


def find_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return each row's doc_id, keep_id (the doc_id kept for its text), group_size, kept and digest.

    The texts are read once and never shuffled.
    """
    digests = _materialize_digests(docs)
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    long_tail_rows = joined.where("keep_row IS NULL").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
            "kept": _rank_within_digest() == 1,
        }
    )
    heavy_hitter_rows = joined.where("keep_row IS NOT NULL").withColumn(
        "kept", expr("row_no = keep_row")
    )
    return long_tail_rows.unionByName(heavy_hitter_rows).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return one input row per distinct text, with all columns unchanged."""
    heavy_hitters = find_heavy_hitters(_materialize_digests(docs), counters)
    nested = nest_input_columns(docs, doc_id=col("doc_id"), digest=_digest())
    remaining = nested.join(broadcast(heavy_hitters), "digest", "left").where(
        ~_is_heavy_hitter_duplicate()
    )
    return unnest_input_columns(
        remaining.withColumn("rank", _rank_within_digest()).where("rank = 1")
    )


def _is_heavy_hitter_duplicate() -> Column:
    """Flag duplicates of a heavy hitter. Rows tied on keep_id pass; each task shuffles only one of them."""
    return isnotnull("group_size") & ~col("doc_id").eqNullSafe(col("keep_id"))


def _rank_within_digest() -> Column:
    return row_number().over(Window.partitionBy("digest").orderBy(desc("doc_id")))
