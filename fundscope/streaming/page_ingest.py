"""Ingest page files incrementally as they are fetched, so an interrupted run loses no progress."""

from pyspark.sql import SparkSession

from fundscope.operators.pages import valid_records
from fundscope.operators.records import decode_texts
from fundscope.session import scoped_conf
from fundscope.sources.page_cache import stream_pages
from fundscope.streaming.drain import drain
from fundscope.warehouse import Table

FILES_PER_BATCH = 50_000


def ingest_new_pages(
    spark: SparkSession,
    folder: str,
    record_table: Table,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append the valid records from all page files that have not been ingested yet."""
    parsed = decode_texts(valid_records(stream_pages(spark, folder, files_per_batch)))
    # By default, Spark lists a batch's files with one task each, which is far slower than the read.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with scoped_conf(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        drain(
            parsed.selectExpr(*record_table.spec.columns),
            checkpoint,
            record_table.append,
        )
