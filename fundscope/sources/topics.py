"""Message topics backed by Kafka or a Parquet directory.

A message is a row of msg_partition, msg_offset, msg_key, msg_value, sent_at and a map of headers.
Partition and offset identify it. Offsets increase within a partition, and may have gaps.
"""

import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    now,
)

from fundscope import storage
from fundscope.functions.literals import literal_table
from fundscope.tables import MESSAGE_ID, PARTITIONED_MESSAGES, ddl

MESSAGE_COLUMNS = {**PARTITIONED_MESSAGES.columns, "headers": "map<string, string>"}
SOURCE_HEADERS = """
    map('source_partition', string(msg_partition), 'source_offset', string(msg_offset))"""


class Topic(Protocol):
    """Topic interface used by the streaming jobs."""

    def read(self) -> DataFrame:
        """Return all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream from the earliest offset in bounded batches, preserving per-partition order."""

    def publish(self, messages: DataFrame, order_by: Sequence[str]) -> None:
        """Publish new messages, assigning offsets in the order of the `order_by` columns."""

    def forward(self, messages: DataFrame, load_id: str, ordered: bool = True) -> None:
        """Append a batch of messages from another topic. Shuffles only if `ordered` is set."""


def _with_default_partition(messages: DataFrame) -> DataFrame:
    """Default a null msg_partition to 0, treating an unpartitioned log as a single partition."""
    return messages.withColumn("msg_partition", coalesce("msg_partition", lit(0)))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as a Parquet directory, with one segment per write.

    A segment is written to a hidden staging path and committed by an atomic rename. Spark streams
    files oldest first, so modification times are set in offset order; a batch can then end after
    any file. Both steps require a file system such as HDFS rather than a plain object store.

    Forwarding preserves partitions and offsets and is idempotent per batch. Any other Parquet log
    can also be read as a topic, but without ordering guarantees.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = 1_000
    messages_per_file: int = 20_000

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return literal_table(self.spark, [], MESSAGE_COLUMNS)
        reader = self.spark.read.schema(ddl(MESSAGE_COLUMNS))
        return _with_default_partition(
            reader.parquet(self.path, recursiveFileLookup=True)
        )

    def stream(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            raise FileNotFoundError(f"no topic at {self.path}")
        reader = storage.file_stream(self.spark, self.files_per_batch).schema(
            ddl(MESSAGE_COLUMNS)
        )
        # Spark can only stream a single file if its path is a glob pattern.
        parent, name = posixpath.split(self.path.rstrip("/"))
        pattern = posixpath.join(parent, f"{{{name}}}")
        return _with_default_partition(
            reader.parquet(pattern, recursiveFileLookup=True)
        )

    def publish(self, messages: DataFrame, order_by: Sequence[str]) -> None:
        next_offset = 0
        if storage.exists(self.spark, self.path):
            next_offset = (
                self.read().selectExpr("nvl(max(msg_offset) + 1, 0)").first()[0]
            )
        id_exprs = lit(0).cast("bigint"), monotonically_increasing_id() + next_offset
        with_offsets = messages.orderBy(*order_by).withColumns(
            dict(zip(MESSAGE_ID, id_exprs))
        )
        self._add_segment(with_offsets, uuid.uuid4().hex, ordered=True)

    def forward(self, messages: DataFrame, load_id: str, ordered: bool = True) -> None:
        self._add_segment(
            messages.orderBy("msg_offset") if ordered else messages, load_id, ordered
        )

    def _add_segment(self, messages: DataFrame, name: str, ordered: bool) -> None:
        segment_dir = f"{self.path}/segment-{name}"
        staging_dir = f"{self.path}/_writing-{uuid.uuid4().hex}"
        if not storage.exists(self.spark, segment_dir):
            rows = messages.selectExpr(*MESSAGE_COLUMNS)
            storage.write_parquet(
                rows, staging_dir, maxRecordsPerFile=self.messages_per_file
            )
            if ordered:
                storage.set_sequential_mtimes(self.spark, staging_dir)
            storage.rename(self.spark, staging_dir, segment_dir)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package.

    Writes are at-least-once. Forwarded messages carry their source partition and offset in headers,
    so consumers can deduplicate retried batches. `options` are passed to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        """Return the Kafka connector options for reading."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            # Allows a partition skewed by a hot key to be split across tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka connector options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka(self.spark.read.load(format="kafka", **self.source_options()))

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.source_options())
        )

    def publish(self, messages: DataFrame, order_by: Sequence[str]) -> None:
        if order_by:
            # Kafka preserves per-key order only if one producer sends all of a key's messages.
            # Messages with a null key need no ordering and are distributed across tasks.
            partition_key = coalesce("msg_key", concat_ws(":", *order_by))
            messages = messages.repartition(partition_key).sortWithinPartitions(
                *order_by
            )
        to_kafka(messages).write.save(
            format="kafka", mode="append", **self.sink_options()
        )

    def forward(self, messages: DataFrame, load_id: str, ordered: bool = True) -> None:
        base_headers = "map_filter(nvl(headers, map()), (name, _) -> NOT startswith(name, 'source_'))"
        with_lineage = messages.withColumn(
            "headers", expr(f"map_concat({base_headers}, {SOURCE_HEADERS})")
        )
        self.publish(with_lineage, ["msg_offset"] if ordered else [])


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, keeping the last value of a duplicate header."""
    header_keys = "array_distinct(headers.key)"
    last_value = (
        "string(element_at(filter(headers, header -> header.key = name), -1).value)"
    )
    return records.selectExpr(
        "bigint(partition) AS msg_partition",
        "offset AS msg_offset",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        "timestamp AS sent_at",
        f"map_from_arrays({header_keys}, transform({header_keys}, name -> {last_value})) AS headers",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    return messages.selectExpr(
        "msg_key AS key",
        "msg_value AS value",
        "CAST(map_entries(headers) AS array<struct<key string, value binary>>) AS headers",
    )


def deduplicate_messages(messages: DataFrame, watermark_delay: str) -> DataFrame:
    """Deduplicate a stream by partition and offset within `watermark_delay`, e.g. '7 days'.

    The watermark uses processing time, so it bounds state without dropping messages as late.
    """
    watermarked = messages.withColumn("_arrived", now()).withWatermark(
        "_arrived", watermark_delay
    )
    return watermarked.dropDuplicatesWithinWatermark(list(MESSAGE_ID)).drop("_arrived")


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a `KafkaTopic` for kafka://<servers>/<name>, or a `FolderTopic` for any other path."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        if not servers or not name:
            raise ValueError(f"expected kafka://<servers>/<topic>, got {address!r}")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, address)
