"""Drop consecutive duplicate messages per key, since the producer resends every record.

A per-key stateful function would send all messages for a hot key through one task. State is
therefore stored in a keyed table holding the SHA-256 digest of each key's latest value. Each batch
reads only the state rows for its own keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2, struct

from fundscope.operators.ranking import latest_per_key
from fundscope.operators.timeline import HOT_KEY_ROWS, Timeline, apply_ordered_by_key
from fundscope.sources.topics import Topic
from fundscope.storage import materialize
from fundscope.streaming.drain import drain_cached
from fundscope.warehouse import Table


def _drop_consecutive_duplicates(rows: DataFrame, timeline: Timeline) -> DataFrame:
    with_previous = timeline.earlier(
        rows, previous=(F.max, struct("msg_offset", "digest"))
    )
    return with_previous.filter(
        "previous IS NULL OR NOT (previous.digest <=> digest)"
    ).drop("previous")


def drop_replays(
    source: Topic,
    target: Topic,
    state_table: Table,
    checkpoint: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> None:
    """Forward messages whose value differs from the previous one for the key: A A B A -> A B A.

    Values are compared as strings with null-safe equality. Null-key messages are always forwarded.
    """

    def write_batch(batch: DataFrame, load_id: str) -> None:
        keyed = batch.filter("msg_key IS NOT NULL")
        keyless = batch.filter("msg_key IS NULL")
        digests = keyed.select(*state_table.spec.columns)
        latest_digests = materialize(
            latest_per_key(digests, ["msg_key"], ["msg_offset"])
        )
        previous_state = state_table.rows_for(latest_digests.select("msg_key"))
        history = keyed.unionByName(previous_state, allowMissingColumns=True)
        changes = apply_ordered_by_key(
            history, "msg_key", "msg_offset", _drop_consecutive_duplicates, hot_key_rows
        )
        # Update the state last, so a retried batch still sees the previous state.
        target.forward(changes.filter("in_batch").unionByName(keyless), load_id)
        state_table.upsert(latest_digests, load_id)

    helper_columns = {"digest": sha2("msg_value", 256), "in_batch": lit(True)}
    drain_cached(source.stream().withColumns(helper_columns), checkpoint, write_batch)
    state_table.tidy()
