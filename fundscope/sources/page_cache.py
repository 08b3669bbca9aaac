"""Read and write cached listing pages as (page_no, body) rows. The path determines the layout.

    any folder   one JSON file per page: page_NNNN.json when written by a fetcher, or
                 page_no=N/part-* when written by `write_pages`, since Spark names its own files
    *.jsonl      JSON Lines files with one {"page_no", "body"} object per page
    *.parquet    a Parquet table with the same columns

All layouts return the same rows for the same pages, including large, corrupt or empty ones. Spark
does not parallelize the listing of a single directory, so one file per page only suits small caches.

Bodies are kept as strings here; the envelope schema is applied in `operators.pages`. Spark's JSON
reader would accept a page with trailing garbage and treat a top-level array as multiple pages.
"""

from enum import Enum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    regexp_extract,
    substring,
)
from pyspark.sql.streaming import DataStreamReader

from fundscope import storage
from fundscope.tables import API_PAGES, ddl

Reader = DataFrameReader | DataStreamReader

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_NAME_PATTERN = r"/page_(?:no=)?(-?[0-9]+)(?:\.json|/part-[^/]*)$"
_BYTES_PER_TASK = 64 << 20


class Layout(Enum):
    """Cache storage layouts, identified by path suffix."""

    LINES = ".jsonl"
    TABLE = ".parquet"
    FILES = ""

    @classmethod
    def of(cls, path: str) -> "Layout":
        """Infer the layout from the path suffix."""
        return next(layout for layout in cls if path.rstrip("/").endswith(layout.value))


def _page_no(path_col: str) -> Column:
    return (
        regexp_extract(path_col, _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("page_no")
    )


def _load_files(spark: SparkSession, reader: Reader, path: str) -> DataFrame:
    options = {"pathGlobFilter": "{page_*.json,part-*}", "recursiveFileLookup": True}
    # Strip the trailing newline that Spark appends to each part file.
    newline_length = col("_metadata.file_name").startswith("part-").cast("int")
    body = substring("content", lit(1), length("content") - newline_length).cast(
        "string"
    )
    # Spark adds megabytes of open cost per small file, which would leave only a few pages per task.
    partitions_by_size = storage.size_in_bytes(spark, path) // _BYTES_PER_TASK
    # Derive page_no from file metadata so that filters on it prune files without opening them.
    return (
        reader.load(path, "binaryFile", _FILE_SCHEMA, **options)
        .select(_page_no("_metadata.file_path"), body.alias("body"))
        .coalesce(max(partitions_by_size, spark.sparkContext.defaultParallelism))
    )


def _load_lines(reader: Reader, path: str) -> DataFrame:
    """Load JSON Lines. A corrupt line becomes an unreadable page if its page number is recoverable."""
    options = {"columnNameOfCorruptRecord": "damaged", "maxStringLen": 2**31 - 1}
    lines = reader.load(
        path, "json", f"{ddl(API_PAGES.columns)}, damaged string", **options
    )
    recovered_page_no = regexp_extract(
        "damaged", r'"page_no": ?(-?[0-9]+),', 1
    ).try_cast("bigint")
    body = coalesce("body", "damaged", lit(""))
    return lines.select(
        coalesce("page_no", recovered_page_no).alias("page_no"), body.alias("body")
    )


def _load(spark: SparkSession, reader: Reader, path: str) -> DataFrame:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no pages at {path}")
    match Layout.of(path):
        case Layout.FILES:
            pages = _load_files(spark, reader, path)
        case Layout.LINES:
            pages = _load_lines(reader, path)
        case Layout.TABLE:
            pages = reader.load(path, "parquet", ddl(API_PAGES.columns))
    return pages.filter(isnotnull("page_no"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read cached pages. Zero-byte files, e.g. from an interrupted fetch, yield an empty body."""
    pages = _load(spark, spark.read, path)
    if Layout.of(path) is not Layout.FILES:
        return pages
    # Spark lists empty files but returns no rows for them.
    input_files = spark.createDataFrame(
        pa.table({"path": pa.array(pages.inputFiles(), pa.string())})
    )
    empty_pages = (
        input_files.select(_page_no("path"))
        .dropna()
        .join(pages, "page_no", "left_anti")
    )
    return pages.union(empty_pages.withColumn("body", lit("")))


def stream_pages(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream cached pages, reading each file once on arrival. Files must be written atomically."""
    return _load(spark, storage.file_stream(spark, files_per_batch), path)


def write_pages(pages: DataFrame, path: str) -> None:
    """Append pages to a cache on any file system using Spark's output committer."""
    writer = pages.select(*API_PAGES.columns).write.mode("append")
    match Layout.of(path):
        case Layout.FILES:
            writer.partitionBy("page_no").text(path)
        case Layout.LINES:
            writer.json(path, compression="lz4")
        case Layout.TABLE:
            writer.parquet(path)


def restore_pages(archive: DataFrame, layout: Layout = Layout.LINES) -> DataFrame:
    """Write archived pages to a scratch cache in the given layout and read them back."""
    cache_path = storage.scratch_path(archive.sparkSession, "pages") + layout.value
    write_pages(archive, cache_path)
    return read_pages(archive.sparkSession, cache_path)
