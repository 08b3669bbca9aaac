"""Spark session configuration and concurrent execution of independent jobs."""

import logging
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Required so that JSON parsing keeps the last value of a duplicate key. Spark reads this setting at
# query execution time, so it cannot be scoped to a single call.
REQUIRED_SESSION_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# These defaults only improve performance and output readability; they do not affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults; leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("fundscope")
    if master:
        builder = builder.master(master)
    merged_conf = {**SESSION_DEFAULTS, **REQUIRED_SESSION_CONF, **(conf or {})}
    return builder.config(map=merged_conf).getOrCreate()


def apply_required_conf(spark: SparkSession) -> None:
    """Apply the required config to an existing session, logging a warning for each change."""
    for key, value in REQUIRED_SESSION_CONF.items():
        if spark.conf.get(key) != value:
            log.warning(
                "setting %s=%s for this session, as the library requires", key, value
            )
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scoped_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. All steps finish before the first exception is re-raised.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
