"""Named queries that run a streaming job in fresh scratch space and return its output."""

from pyspark.sql import DataFrame, SparkSession

from fundscope import tables
from fundscope.functions.keywords import Taxonomy
from fundscope.settings import PINNED_SETTINGS, Settings
from fundscope.sources.page_cache import restore_pages
from fundscope.sources.taxonomy import configured_taxonomy
from fundscope.sources.topics import FolderTopic
from fundscope.storage import scratch_path
from fundscope.streaming import monitors
from fundscope.streaming.consumer import consume_projects, consumed_tags, route_messages
from fundscope.streaming.fixes import replay_fixes
from fundscope.streaming.messages import parse_dead_letters
from fundscope.streaming.producer import publish_projects
from fundscope.streaming.replays import drop_replays
from fundscope.warehouse import Table, Warehouse


def _message_log(
    spark: SparkSession, data_dir: str, spec: tables.TableSpec = tables.PROJECT_MESSAGES
) -> FolderTopic:
    return FolderTopic(spark, f"{data_dir}/{spec.name}.parquet")


def _ordered_log(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Copy the captured log, which is unordered, to a new topic in offset order."""
    topic = _new_topic(spark)
    topic.forward(_message_log(spark, data_dir).read(), "restored")
    return topic


def _load_taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    return configured_taxonomy(Warehouse(spark, data_dir))


def _new_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, scratch_path(spark, "topic"))


def _new_table(spark: SparkSession, spec: tables.TableSpec) -> Table:
    return Warehouse(spark, scratch_path(spark, "warehouse")).table(spec)


def _new_checkpoint(spark: SparkSession) -> str:
    return scratch_path(spark, "checkpoint")


def _publish_to_topic(
    spark: SparkSession, data_dir: str, settings: Settings, max_pages: int | None = None
) -> FolderTopic:
    pages = restore_pages(Warehouse(spark, data_dir).read(tables.API_PAGES))
    topic = _new_topic(spark)
    publish_projects(pages, topic, settings, max_pages)
    return topic


def _consume_to_table(source: FolderTopic, data_dir: str, settings: Settings) -> Table:
    spark = source.spark
    tag_table = _new_table(spark, tables.RAW_TAGS)
    taxonomy = _load_taxonomy(spark, data_dir)
    consume_projects(
        source, taxonomy, settings, tag_table, _new_topic(spark), _new_checkpoint(spark)
    )
    return tag_table


def publish_project_messages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    max_pages: int | None = None,
) -> DataFrame:
    """Return the keyed JSON messages published for the configured funder's listing records."""
    return (
        _publish_to_topic(spark, data_dir, settings, max_pages)
        .read()
        .selectExpr(
            "bigint(headers['page_no']) AS page_no",
            "bigint(headers['record_pos']) AS record_pos",
            "msg_key",
            "msg_value",
        )
    )


def stream_tag_messages(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Consume the message log and return the tag rows with their source offsets."""
    tag_table = _consume_to_table(_message_log(spark, data_dir), data_dir, settings)
    return consumed_tags(tag_table).drop("msg_partition", "fix_no")


def dead_letter_replay(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Consume a partitioned log, replay its corrected dead letters, and return the tags."""
    source = _message_log(spark, data_dir, tables.PARTITIONED_MESSAGES)
    taxonomy = _load_taxonomy(spark, data_dir)
    checkpoint = _new_checkpoint(spark)
    tag_table = _new_table(spark, tables.RAW_TAGS)
    dead_letter_topic = _new_topic(spark)
    consume_projects(
        source,
        taxonomy,
        settings,
        tag_table,
        dead_letter_topic,
        checkpoint,
        copies_within="30 days",
    )
    fixes = Warehouse(spark, data_dir).read(tables.MESSAGE_FIXES)
    replay_fixes(
        dead_letter_topic,
        fixes,
        taxonomy,
        settings,
        tag_table,
        _new_table(spark, tables.RESOLVED_LETTERS),
    )
    return consumed_tags(tag_table)


def stream_page_relay(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Publish and consume the cached pages, then return the tags. Both steps decode text."""
    return _consume_to_table(
        _publish_to_topic(spark, data_dir, settings), data_dir, settings
    ).read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid messages with their original payloads and errors."""
    dead_letter_topic = _new_topic(spark)
    route_messages(
        _ordered_log(spark, data_dir),
        _new_topic(spark),
        dead_letter_topic,
        _new_checkpoint(spark),
    )
    return parse_dead_letters(dead_letter_topic.read()).drop("msg_partition")


def stream_signal_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each project's live score and priority, based on the tags from all its messages."""
    source = _message_log(spark, data_dir)
    taxonomy = _load_taxonomy(spark, data_dir)
    signal_table = _new_table(spark, tables.LIVE_SIGNALS)
    monitors.track_signals(
        source, taxonomy, settings.funder, signal_table, _new_checkpoint(spark)
    )
    return signal_table.read()


def stream_priority_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the messages at which each project first reached High and Critical priority."""
    source = _ordered_log(spark, data_dir)
    taxonomy = _load_taxonomy(spark, data_dir)
    alert_table = _new_table(spark, tables.PRIORITY_ALERTS)
    checkpoint = _new_checkpoint(spark)
    monitors.raise_priority_alerts(
        source, taxonomy, settings.funder, alert_table, checkpoint
    )
    return alert_table.read()


def stream_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message, dead-letter and tag counts by publish hour, including late messages."""
    source = _message_log(spark, data_dir)
    taxonomy = _load_taxonomy(spark, data_dir)
    health_table = _new_table(spark, tables.HOURLY_HEALTH)
    monitors.track_hourly_health(source, taxonomy, health_table, _new_checkpoint(spark))
    return health_table.read()


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message log with consecutive duplicate values removed for each key."""
    target = _new_topic(spark)
    state_table = _new_table(spark, tables.LAST_MESSAGES)
    drop_replays(
        _ordered_log(spark, data_dir), target, state_table, _new_checkpoint(spark)
    )
    return target.read().drop("msg_partition", "headers")
