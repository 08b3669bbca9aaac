"""Helpers for Spark's configured file system and for scratch space in shared storage."""

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

_PART_FILE = re.compile(r"part-([0-9]+)-.*c([0-9]+)\.")
_SHORT_LIVED: ContextVar[list[str]] = ContextVar("short_lived")


def _resolve_hadoop_path(spark: SparkSession | SparkContext, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so other applications resolve it to the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_committed_folders(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the names of subdirectories with a _SUCCESS marker, in descending order."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent}/*")
    names = (status.getPath().getName() for status in fs.globStatus(pattern) or [])
    for name in sorted(names, reverse=True):
        if exists(spark, f"{parent}/{name}/_SUCCESS"):
            yield name


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising OSError if `target` exists or the rename fails."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def write_parquet(rows: DataFrame, folder: str, **options: object) -> None:
    """Write `rows` to a new Parquet directory, adding a _SUCCESS marker on completion."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**options).parquet(folder)


def set_sequential_mtimes(spark: SparkSession, folder: str) -> None:
    """Set the modification times of one write's part files in row order, at least 1 ms apart."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/part-*")
    files = [status.getPath() for status in fs.globStatus(pattern)]
    files.sort(
        key=lambda file: tuple(map(int, _PART_FILE.match(file.getName()).groups()))
    )
    for file in files:
        fs.setTimes(file, now_ms := time.time_ns() // 1_000_000, -1)
        time.sleep(0.001)
    if len(files) > 1 and fs.getFileStatus(files[-1]).getModificationTime() != now_ms:
        raise OSError(
            f"the file system of {folder} cannot date files, so their order is lost"
        )


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that includes old files; Spark's default maxFileAge is one week."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", files_per_batch)


@cache
def _create_app_scratch_dir(context: SparkContext, shared_folder: str) -> str:
    """Create the application's scratch directory. The library never deletes anything outside it."""
    folder = f"{shared_folder.rstrip('/')}/fundscope-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that all executors can access and that is deleted on application exit.

    The path is under `spark.checkpoint.dir`. Only local sessions may leave the checkpoint directory
    unset, in which case the system temp directory is used.
    """
    context = spark.sparkContext
    shared_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_folder = f"file:{tempfile.gettempdir()}"
    return f"{_create_app_scratch_dir(context, shared_folder)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block when it exits, instead of on application exit."""
    token = _SHORT_LIVED.set(folders := [])
    try:
        yield
    finally:
        _SHORT_LIVED.reset(token)
        for fs, hadoop_path in (
            _resolve_hadoop_path(spark, folder) for folder in folders
        ):
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch space and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics, so it only broadcasts the result when it is actually small.
    """
    folder = scratch_path(rows.sparkSession, "rows")
    _SHORT_LIVED.get([]).append(folder)
    write_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
