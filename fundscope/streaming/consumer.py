"""Consumers of the project topic. Invalid messages are routed to a dead-letter topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from fundscope.functions.keywords import Taxonomy
from fundscope.operators.records import is_valid
from fundscope.operators.tagging import explode_tags
from fundscope.session import run_concurrently
from fundscope.settings import Settings
from fundscope.sources.topics import MESSAGE_COLUMNS, Topic, deduplicate_messages
from fundscope.streaming.drain import ContinuousRun, drain_cached
from fundscope.streaming.messages import (
    dead_letters,
    validate_messages,
    parse_dead_letters,
    tag_messages_with_lineage,
)
from fundscope.tables import MESSAGE_ID, RAW_TAGS
from fundscope.warehouse import Table


def consume_projects(
    source: Topic,
    taxonomy: Taxonomy,
    settings: Settings,
    tag_table: Table,
    dead_letter_topic: Topic,
    checkpoint: str,
    continuous: ContinuousRun | None = None,
    copies_within: str | None = None,
) -> None:
    """Append tags from valid messages to a raw tag table and dead-letter the invalid messages.

    Every valid message is processed: the producer filters by funder and staging deduplicates
    replays. The job stops once the topic is drained, unless `continuous` is set. For a captured log
    that may contain duplicate messages, `copies_within` sets the deduplication window.
    """
    messages = (
        deduplicate_messages(source.stream(), copies_within)
        if copies_within
        else source.stream()
    )
    tagged = tag_messages_with_lineage(messages, taxonomy, settings)
    pruned = tagged.withColumn("msg_value", when(~is_valid(), col("msg_value")))

    def write_batch(batch: DataFrame, load_id: str) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: tag_table.append(explode_tags(batch), load_id),
            lambda: dead_letter_topic.forward(
                dead_letters(batch), load_id, ordered=False
            ),
        )

    drain_cached(pruned, checkpoint, write_batch, continuous)


def consumed_tags(tag_table: Table) -> DataFrame:
    """Return the raw tag rows written by the consumer, with their source message ID and fix_no."""
    message_tags = tag_table.read(helpers=True).filter(isnotnull("source_message"))
    return message_tags.select("source_message.*", *RAW_TAGS.columns)


def message_outcomes(tag_table: Table, dead_letter_topic: Topic) -> DataFrame:
    """Count tag rows and dead letters per message that produced any, with its keys and error."""
    tags = consumed_tags(tag_table).select(*MESSAGE_ID, "project_id")
    rejected = parse_dead_letters(dead_letter_topic.read()).drop(
        "original", "error_text"
    )
    return (
        tags.unionByName(rejected, allowMissingColumns=True)
        .groupBy(*MESSAGE_ID)
        .agg(
            F.max("project_id").alias("project_id"),
            count("project_id").alias("tag_rows"),
            count("error_type").alias("dead_letters"),
            F.max("dead_key").alias("dead_key"),
            F.max("error_type").alias("error_type"),
        )
    )


def route_messages(
    source: Topic, valid_topic: Topic, dead_letter_topic: Topic, checkpoint: str
) -> None:
    """Forward valid messages unchanged for non-validating consumers, and dead-letter the rest."""
    validated = validate_messages(source.stream())

    def write_batch(batch: DataFrame, load_id: str) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: valid_topic.forward(batch.filter(is_valid()), load_id),
            lambda: dead_letter_topic.forward(
                dead_letters(batch), load_id, ordered=False
            ),
        )

    drain_cached(
        validated.select(*MESSAGE_COLUMNS, "reject_reason", "project_id"),
        checkpoint,
        write_batch,
    )
