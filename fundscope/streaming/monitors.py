"""Live metrics and alerts computed directly from the project topic.

All three monitors are standard streaming aggregations. Map-side partial aggregation handles hot
project keys, and the state per key stays small regardless of its message count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    now,
    size,
    sort_array,
    struct,
    when,
    window,
)

from fundscope.functions.keywords import Taxonomy
from fundscope.functions.scoring import PRIORITY_SCORES, score_columns
from fundscope.operators.records import is_valid
from fundscope.operators.tagging import explode_tags
from fundscope.sources.taxonomy import CATEGORIES
from fundscope.sources.topics import Topic
from fundscope.streaming.drain import drain_updates
from fundscope.streaming.messages import funder_signals, tag_messages
from fundscope.warehouse import Table

ALERT_PRIORITIES = ("High", "Critical")


def track_signals(
    source: Topic, taxonomy: Taxonomy, funder: str, signal_table: Table, checkpoint: str
) -> None:
    """Upsert the score and priority of each project in a batch. Tags are never removed."""
    aggregated = (
        explode_tags(funder_signals(source.stream(), taxonomy, funder))
        .groupBy("project_id")
        .agg(
            collect_set("category").alias("categories"),
            collect_set("keyword").alias("keywords"),
            max_by("title", "msg_offset").alias("title"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    scored = aggregated.withColumns(score_columns(col("categories"), col("keywords")))
    drain_updates(scored, checkpoint, signal_table.upsert)
    signal_table.tidy()


def _compute_due_alerts(tagged: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return alerts for projects that reach a priority threshold in the current batch.

    A project reaches score n at the message that adds its n-th distinct category. The state stores
    the batch timestamp of each category's first message, so only that batch emits the alert.
    """
    message = struct("msg_offset", now().alias("batch_time"), "sent_at", "title")
    first_per_category = (
        F.min(when(array_contains("tags.category", category), message))
        for category in sorted({*CATEGORIES, *(category for category, _ in taxonomy)})
    )
    first_messages = tagged.groupBy("project_id").agg(
        array(*first_per_category).alias("firsts")
    )

    def build_alert(priority: str) -> Column:
        cause = get(sort_array(array_compact("firsts")), PRIORITY_SCORES[priority] - 1)
        return struct(lit(priority).alias("priority"), cause.alias("cause"))

    return (
        first_messages.select("*", inline(array(*map(build_alert, ALERT_PRIORITIES))))
        .filter(col("cause.batch_time") == now())
        .selectExpr(
            "project_id",
            "priority",
            "cause.*",
            "size(filter(firsts, one -> one.msg_offset <= cause.msg_offset)) AS compute_score",
        )
    )


def raise_priority_alerts(
    source: Topic, taxonomy: Taxonomy, funder: str, alert_table: Table, checkpoint: str
) -> None:
    """Append an alert when a project first reaches High, and one when it first reaches Critical.

    The state schema has one field per category. Keywords may change between runs, but changing the
    categories requires a new checkpoint and a new table. The job never reads the alert table.
    """
    alerts = _compute_due_alerts(
        funder_signals(source.stream(), taxonomy, funder), taxonomy
    )
    drain_updates(alerts, checkpoint, alert_table.append)


def track_hourly_health(
    source: Topic, taxonomy: Taxonomy, health_table: Table, checkpoint: str
) -> None:
    """Upsert hourly message, dead-letter and tag counts, windowed by publish time.

    There is no watermark, so late messages are always counted. The trade-off is one small state
    row per hour, fewer than 9,000 a year.
    """
    hourly_counts = (
        tag_messages(source.stream(), taxonomy)
        .groupBy(window("sent_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(~is_valid()).alias("dead_letters"),
            count_if(size("tags") > 0).alias("tagged_messages"),
            F.sum(size("tags")).alias("tag_rows"),
        )
    )
    drain_updates(hourly_counts, checkpoint, health_table.upsert)
    health_table.tidy()
