"""Replay corrected dead letters, writing the tags for each exactly once."""

import uuid

from pyspark.sql import DataFrame

from fundscope.functions.keywords import Taxonomy
from fundscope.operators.ranking import top_per_group
from fundscope.operators.records import is_valid
from fundscope.operators.tagging import explode_tags
from fundscope.settings import Settings
from fundscope.sources.topics import Topic
from fundscope.streaming.messages import (
    validate_messages,
    parse_dead_letters,
    tag_messages_with_lineage,
)
from fundscope.tables import MESSAGE_ID
from fundscope.warehouse import Table


def find_unresolved_dead_letters(
    dead_letter_topic: Topic, resolved_table: Table
) -> DataFrame:
    """Return the dead letters with no valid fix recorded, including their original payloads."""
    rejected = parse_dead_letters(dead_letter_topic.read())
    return rejected.join(resolved_table.read(), list(MESSAGE_ID), "left_anti")


def replay_fixes(
    dead_letter_topic: Topic,
    fixes: DataFrame,
    taxonomy: Taxonomy,
    settings: Settings,
    tag_table: Table,
    resolved_table: Table,
) -> None:
    """Apply the first valid fix to each unresolved dead letter.

    Selected fixes are written to `resolved_table` first, then their tags are appended with the same
    load ID. If a run stops between the two writes, the next completes it regardless of its `fixes`.
    """

    def append_tags_for_last_load() -> None:
        if last_load := resolved_table.last_load():
            load_id, recorded_fixes = last_load
            tag_table.append(
                explode_tags(
                    tag_messages_with_lineage(recorded_fixes, taxonomy, settings)
                ),
                load_id,
            )

    append_tags_for_last_load()
    valid_fixes = validate_messages(
        fixes.withColumnRenamed("fixed_value", "msg_value")
    ).filter(is_valid())
    first_fixes = top_per_group(
        valid_fixes.select(*resolved_table.spec.columns), MESSAGE_ID, ["fix_no"], 1
    )
    unresolved = find_unresolved_dead_letters(dead_letter_topic, resolved_table)
    resolved_table.append(
        first_fixes.join(unresolved, list(MESSAGE_ID), "left_semi"),
        f"fixes-{uuid.uuid4().hex}",
    )
    append_tags_for_last_load()
