"""Run streaming queries until drained or idle, with exactly-once semantics per micro-batch."""

import time
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, field
from threading import Event, Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundscope.session import scoped_conf
from fundscope.storage import short_lived_scratch

Write = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class ContinuousRun:
    """Options for keeping a job running while messages arrive.

    The job stops after `idle_seconds` without messages, or once `stop` is set and the current batch
    is written. `after_batch` is called after each batch is written, for example as a heartbeat.
    """

    idle_seconds: float = 30
    poll_seconds: float = 0.5
    stop: Event = field(default_factory=Event)
    after_batch: Callable[[], object] = lambda: None


def _start(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str,
    write_batch: Write,
    **trigger: object,
) -> StreamingQuery:
    # The query ID is stored in the checkpoint. A retried batch therefore keeps its load ID, while
    # batches from a new checkpoint, whose IDs restart at 0, are never mistaken for retries.
    query_id: Future[str] = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch.sparkSession):
            write_batch(batch, f"{query_id.result()}-{batch_id}")

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    conf_overrides = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with scoped_conf(stream.sparkSession, conf_overrides):
        query = writer.start(checkpointLocation=checkpoint)
    query_id.set_result(query.id)
    return query


def _run_until_drained(
    stream: DataFrame, checkpoint: str, output_mode: str, write_batch: Write
) -> None:
    query = _start(stream, checkpoint, output_mode, write_batch, availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _run_until_idle(
    stream: DataFrame, checkpoint: str, write_batch: Write, continuous: ContinuousRun
) -> None:
    write_lock = Lock()
    stopping = Event()
    last_active_at = time.monotonic()

    def write_unless_stopping(batch: DataFrame, load_id: str) -> None:
        with write_lock:
            if stopping.is_set():
                raise InterruptedError(
                    "the job is stopping; its next start takes this batch"
                )
            write_batch(batch, load_id)
            continuous.after_batch()
            if continuous.stop.is_set():
                stopping.set()

    interval = f"{round(1000 * continuous.poll_seconds)} milliseconds"
    query = _start(
        stream, checkpoint, "append", write_unless_stopping, processingTime=interval
    )
    try:
        while query.isActive and not continuous.stop.wait(continuous.poll_seconds / 7):
            status = query.status
            if status["isDataAvailable"] or status["message"].startswith(
                "Initializing"
            ):
                last_active_at = time.monotonic()
            elif not status["isTriggerActive"]:
                if time.monotonic() - last_active_at >= continuous.idle_seconds:
                    break
    finally:
        with write_lock:
            error = None if stopping.is_set() else query.exception()
            stopping.set()
        query.stop()
    if error:
        raise error


def drain(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Write,
    continuous: ContinuousRun | None = None,
) -> None:
    """Call `write_batch(batch, load_id)` per batch until drained, or keep running if `continuous`.

    Spark retries a batch that was written but not committed. Tables and folder topics recognise
    its load ID and skip the duplicate. A batch's scratch data is deleted once it is written.
    """
    if continuous:
        _run_until_idle(stream, checkpoint, write_batch, continuous)
    else:
        _run_until_drained(stream, checkpoint, "append", write_batch)


def drain_cached(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Write,
    continuous: ContinuousRun | None = None,
) -> None:
    """Like `drain`, but cache each batch so `write_batch` can reuse it without recomputation."""

    def write_cached(batch: DataFrame, load_id: str) -> None:
        try:
            # Evaluate the batch even on a retry, since Spark commits its state as a side effect.
            batch.persist().write.save(format="noop", mode="append")
            write_batch(batch, load_id)
        finally:
            batch.unpersist()

    drain(stream, checkpoint, write_cached, continuous)


def drain_updates(
    aggregate: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, str], bool]
) -> None:
    """Drain an aggregation in update mode. `write_batch` returns False for a duplicate batch."""

    def write_or_evaluate(batch: DataFrame, load_id: str) -> None:
        if not write_batch(batch, load_id):
            batch.write.save(format="noop", mode="append")

    _run_until_drained(aggregate, checkpoint, "update", write_or_evaluate)
