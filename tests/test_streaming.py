"""Tests that streaming jobs produce the same results regardless of batching or failure point."""

from collections.abc import Callable
from datetime import UTC, datetime
from os import utime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from fundscope import tables
from fundscope.settings import PINNED_SETTINGS
from fundscope.sources.page_cache import write_pages
from fundscope.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from fundscope.storage import scratch_path
from fundscope.streaming import monitors
from fundscope.streaming.consumer import (
    consume_projects,
    consumed_tags,
    message_outcomes,
    route_messages,
)
from fundscope.streaming.drain import ContinuousRun
from fundscope.streaming.fixes import replay_fixes, find_unresolved_dead_letters
from fundscope.streaming.messages import parse_dead_letters
from fundscope.streaming.page_ingest import ingest_new_pages
from fundscope.streaming.producer import publish_projects
from fundscope.streaming.replays import drop_replays
from fundscope.warehouse import Table, Warehouse
from tests.support import brute_force
from tests.support.odd_tables import FUNDER, TAXONOMY
from tests.support.rows import (
    assert_same_rows,
    collect_rows,
    read_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def topics(spark, tmp_path) -> Callable[[str], FolderTopic]:
    return lambda name: FolderTopic(
        spark, str(tmp_path / name), 2, messages_per_file=40
    )


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def crash(monkeypatch):
    """Run a job with a failure injected just before or after its first call to a method."""

    def run(
        job: Callable[[], None], target_class: type, method_name: str, after: bool
    ) -> None:
        original_method = getattr(target_class, method_name)

        def inject_failure(*args, **kwargs):
            if after:
                original_method(*args, **kwargs)
            raise ConnectionError("crash made up for the test")

        with monkeypatch.context() as patch:
            patch.setattr(target_class, method_name, inject_failure)
            with pytest.raises(StreamingQueryException, match="made up"):
                job()

    return run


@pytest.fixture
def bumpy_run(spark, odd_dir, topics, crash):
    """Run a job on three batches of edge-case messages, failing on the second and restarting."""
    messages_df = FolderTopic(spark, f"{odd_dir}/project_messages.parquet").read()
    source = topics("source")

    def publish_batch(batch_id: int) -> None:
        batch_df = messages_df.filter(f"least(msg_offset div 1000, 2) = {batch_id}")
        source.forward(batch_df.repartition(2), str(batch_id))

    def run(
        job: Callable[[FolderTopic], None],
        target_class: type,
        method_name: str,
        after: bool = True,
    ):
        publish_batch(0)
        job(source)
        publish_batch(1)
        crash(lambda: job(source), target_class, method_name, after)
        publish_batch(2)
        job(source)

    return run


@pytest.mark.parametrize(
    "death", [(Table, "append", True), (FolderTopic, "forward", False)]
)
def test_consumer_output_is_exactly_once(
    warehouse, odd_dir, topics, checkpoint, bumpy_run, death
):
    tags_table = warehouse.table(tables.RAW_TAGS)
    dlq = topics("dead")

    def job(source):
        consume_projects(source, TAXONOMY, PINNED_SETTINGS, tags_table, dlq, checkpoint)

    bumpy_run(job, *death)
    consumed_df = consumed_tags(tags_table).drop("msg_partition", "fix_no")
    assert_same_rows(consumed_df, brute_force.stream_tag_messages(odd_dir))
    dead_letters_df = parse_dead_letters(dlq.read()).drop("msg_partition", "error_text")
    assert_same_rows(dead_letters_df, brute_force.stream_dead_letters(odd_dir))
    assert dead_letters_df.count() == dlq.read().count()


def test_live_signals_accumulate_across_restarts(
    warehouse, odd_dir, checkpoint, bumpy_run
):
    signals_table = warehouse.table(tables.LIVE_SIGNALS)

    def job(source):
        monitors.track_signals(source, TAXONOMY, FUNDER, signals_table, checkpoint)

    bumpy_run(job, Table, "upsert")
    assert_same_rows(signals_table.read(), brute_force.stream_signal_upsert(odd_dir))


def test_restarts_do_not_add_or_change_alerts(
    warehouse, odd_dir, checkpoint, bumpy_run
):
    alerts_table = warehouse.table(tables.PRIORITY_ALERTS)

    def job(source):
        monitors.raise_priority_alerts(
            source, TAXONOMY, FUNDER, alerts_table, checkpoint
        )

    bumpy_run(job, Table, "append")
    expected = list(brute_force.stream_priority_alerts(odd_dir))
    assert {alert["priority"] for alert in expected} == {"High", "Critical"}
    assert_same_rows(alerts_table.read(), expected)


def test_hourly_counts_include_messages_arriving_weeks_late(
    warehouse, odd_dir, checkpoint, bumpy_run
):
    health_table = warehouse.table(tables.HOURLY_HEALTH)

    def job(source):
        monitors.track_hourly_health(source, TAXONOMY, health_table, checkpoint)

    bumpy_run(job, Table, "upsert", after=False)
    assert_same_rows(health_table.read(), brute_force.stream_hourly_health(odd_dir))


@pytest.mark.parametrize(("after", "hot_key_rows"), [(False, 10), (True, 10_000)])
def test_deduplicates_replayed_messages_across_batches(
    warehouse, odd_dir, topics, checkpoint, bumpy_run, after, hot_key_rows
):
    changes_topic = topics("changes")
    state_table = warehouse.table(tables.LAST_MESSAGES)

    def job(source):
        drop_replays(source, changes_topic, state_table, checkpoint, hot_key_rows)

    bumpy_run(job, Table, "upsert", after)
    deduplicated_df = changes_topic.read().drop("msg_partition", "headers")
    assert_same_rows(deduplicated_df, brute_force.stream_drop_replays(odd_dir))


def test_routing_forwards_valid_messages_unchanged(
    odd_dir, topics, checkpoint, bumpy_run
):
    valid_topic, dlq = topics("valid"), topics("dead")
    bumpy_run(
        lambda source: route_messages(source, valid_topic, dlq, checkpoint),
        FolderTopic,
        "forward",
    )
    assert len(list(Path(valid_topic.path).glob("segment-*"))) > 3
    dead_letters_df = parse_dead_letters(dlq.read()).drop("msg_partition", "error_text")
    assert_same_rows(dead_letters_df, brute_force.stream_dead_letters(odd_dir))
    assert dead_letters_df.count() == dlq.read().count()
    rejected_offsets = {
        row["msg_offset"] for row in brute_force.stream_dead_letters(odd_dir)
    }
    valid_rows = [
        row
        for row in read_rows(odd_dir, "project_messages")
        if row["msg_offset"] not in rejected_offsets
    ]
    assert_same_rows(valid_topic.read().drop("msg_partition", "headers"), valid_rows)


def test_page_ingest_resumes_and_reads_backdated_files(
    spark, warehouse, odd_dir, tmp_path, crash
):
    cache_dir = tmp_path / "cache"
    records_table = warehouse.table(tables.PAGE_RECORDS)
    cache_dir.mkdir()

    def write_page_files(pages: list[dict], modified_at: datetime) -> None:
        for page in pages:
            file = cache_dir / f"page_{page['page_no']:04d}.json"
            file.write_text(page["body"], encoding="utf-8")
            utime(file, (modified_at.timestamp(),) * 2)

    def job() -> None:
        ingest_new_pages(
            spark,
            str(cache_dir),
            records_table,
            str(tmp_path / "progress"),
            files_per_batch=15,
        )

    pages = read_rows(odd_dir, "api_pages")
    write_page_files(pages[:30], datetime.now(UTC))
    crash(job, Table, "append", after=True)
    job()
    write_page_files(pages[30:], datetime(2001, 1, 1, tzinfo=UTC))
    job()
    job()
    assert_same_rows(records_table.read(), brute_force.parse_project_records(odd_dir))


@pytest.mark.parametrize("form", ["jsonl", "parquet"])
def test_page_ingest_reads_multi_page_files(spark, warehouse, odd_dir, tmp_path, form):
    cache_path = f"{tmp_path}/cache.{form}"
    records_table = warehouse.table(tables.PAGE_RECORDS)
    for predicate in ("page_no >= 40", "page_no < 40"):
        write_pages(
            Warehouse(spark, odd_dir).read(tables.API_PAGES).filter(predicate),
            cache_path,
        )
        ingest_new_pages(spark, cache_path, records_table, f"{tmp_path}/progress")
    assert_same_rows(records_table.read(), brute_force.parse_project_records(odd_dir))


def test_offsets_follow_record_order_and_increase_across_runs(
    spark, odd_dir, topics, many_partitions
):
    topic = topics("projects")
    pages_df = Warehouse(spark, odd_dir).read(tables.API_PAGES)
    sent_counts = [
        publish_projects(pages_df, topic, PINNED_SETTINGS).messages_sent
        for _ in range(2)
    ]
    expected = brute_force.publish_project_messages(odd_dir)
    expected_positions = [
        (message["page_no"], message["record_pos"]) for message in expected
    ]
    headers = [
        dict(row["headers"]) for row in collect_rows(topic.read().orderBy("msg_offset"))
    ]
    assert [
        (int(h["page_no"]), int(h["record_pos"])) for h in headers
    ] == expected_positions * 2
    assert sent_counts == [len(expected_positions)] * 2


def test_messages_round_trip_through_kafka_schema(spark):
    messages_df = spark.sql(
        """VALUES (2L, 7L, 'é', '{}', TIMESTAMP '2026-06-01', map('page_no', '3', 'a', '1')),
                  (2L, 7L, NULL, NULL, TIMESTAMP '2026-06-01', NULL)
           AS sent (msg_partition, msg_offset, msg_key, msg_value, sent_at, headers)"""
    )
    received_df = to_kafka(messages_df).selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "concat(headers, headers) AS headers",
        "2 AS partition",
        "7L AS offset",
        "TIMESTAMP '2026-06-01' AS timestamp",
    )
    assert collect_rows(from_kafka(received_df)) == collect_rows(messages_df)


def test_kafka_messages_with_same_key_are_sent_in_order_by_one_task(
    spark, odd_dir, monkeypatch, many_partitions
):
    def fake_save(writer, **options):
        assert options.items() >= {("format", "kafka"), ("topic", "projects")}
        sent_records.extend(
            collect_rows(writer._df.withColumn("task", spark_partition_id()))
        )

    sent_records = []
    messages_df = FolderTopic(spark, f"{odd_dir}/project_messages.parquet").read()
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    KafkaTopic(spark, "broker.example:9092", "projects").forward(messages_df, "batch")

    hot_key_records = [record for record in sent_records if record["key"] == "hot"]
    expected = collect_sorted_tuples(
        messages_df.filter("msg_key = 'hot'"), "msg_offset", "msg_value"
    )
    assert [record["value"] for record in hot_key_records] == [
        value for _, value in expected
    ]
    assert len({record["task"] for record in hot_key_records}) == 1
    assert hot_key_records[0]["headers"][1] == {
        "key": "source_offset",
        "value": b"%d" % expected[0][0],
    }
    assert len({record["task"] for record in sent_records if record["key"] is None}) > 1


def test_open_topic_parses_and_validates_addresses(spark, tmp_path):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/projects")
    assert isinstance(topic, KafkaTopic)
    assert topic.source_options().items() >= {
        ("kafka.bootstrap.servers", "one.example:9092,two.example:9092"),
        ("subscribe", "projects"),
        ("startingOffsets", "earliest"),
    }
    with pytest.raises(ValueError, match="expected kafka"):
        open_topic(spark, "kafka://one.example:9092")
    with pytest.raises(FileNotFoundError):
        open_topic(spark, str(tmp_path / "absent")).stream()


def test_processes_backlog_in_bounded_batches_and_cleans_up_scratch_files(
    spark, warehouse, odd_dir, topics, checkpoint, crash
):
    messages_df = FolderTopic(spark, f"{odd_dir}/project_messages.parquet").read()
    source = topics("source")
    for batch_index in range(5):
        source.forward(
            messages_df.filter(f"least(msg_offset div 500, 4) = {batch_index}"),
            str(9 - batch_index),
        )
    changes_topic = topics("changes")
    state_table = warehouse.table(tables.LAST_MESSAGES)
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    initial_paths = set(scratch_dir.iterdir())

    crash(
        lambda: drop_replays(source, changes_topic, state_table, checkpoint),
        Table,
        "upsert",
        after=False,
    )
    drop_replays(source, changes_topic, state_table, checkpoint)
    deduplicated_df = changes_topic.read().drop("msg_partition", "headers")
    assert_same_rows(deduplicated_df, brute_force.stream_drop_replays(odd_dir))
    assert len(state_table.folders()) >= messages_df.count() / 80 > 3
    assert set(scratch_dir.iterdir()) == initial_paths


def test_continuous_consumer_reads_new_messages_and_stops_after_current_batch(
    spark, warehouse, odd_dir, topics, checkpoint, tmp_path
):
    messages_df = FolderTopic(spark, f"{odd_dir}/partitioned_messages.parquet").read()
    source = FolderTopic(spark, f"{tmp_path}/source")
    tags_table = warehouse.table(tables.RAW_TAGS)
    batches = [
        messages_df.filter(predicate)
        for predicate in ("msg_offset <= 60", "msg_offset >= 50")
    ]
    source.forward(batches[0], "early")

    def consume(continuous_run: ContinuousRun) -> None:
        outputs = tags_table, topics("dead"), checkpoint
        consume_projects(
            source,
            TAXONOMY,
            PINNED_SETTINGS,
            *outputs,
            continuous_run,
            copies_within="1 day",
        )

    def publish_duplicates_and_request_stop() -> None:
        source.forward(batches[0], "copies")
        first_run.stop.set()

    consume(
        first_run := ContinuousRun(
            idle_seconds=600, after_batch=publish_duplicates_and_request_stop
        )
    )
    assert len(tags_table.folders()) == 1
    consume(
        ContinuousRun(
            idle_seconds=1, after_batch=lambda: source.forward(batches[1], "late")
        )
    )
    assert_same_rows(
        message_outcomes(tags_table, topics("dead")), brute_force.live_outcomes(odd_dir)
    )


def test_continuous_run_propagates_failure(
    spark, warehouse, odd_dir, topics, checkpoint, crash
):
    source = FolderTopic(spark, f"{odd_dir}/project_messages.parquet")
    consumer_args = (
        warehouse.table(tables.RAW_TAGS),
        topics("dead"),
        checkpoint,
        ContinuousRun(),
    )
    crash(
        lambda: consume_projects(source, TAXONOMY, PINNED_SETTINGS, *consumer_args),
        Table,
        "append",
        False,
    )


def test_replay_fixes_is_idempotent_after_partial_failure(
    spark, warehouse, odd_dir, topics, checkpoint, monkeypatch
):
    source = FolderTopic(spark, f"{odd_dir}/partitioned_messages.parquet")
    dlq = topics("dead")
    tags_table = warehouse.table(tables.RAW_TAGS)
    resolved_table = warehouse.table(tables.RESOLVED_LETTERS)
    consume_projects(
        source,
        TAXONOMY,
        PINNED_SETTINGS,
        tags_table,
        dlq,
        checkpoint,
        copies_within="1 day",
    )
    fixes_df = Warehouse(spark, odd_dir).read(tables.MESSAGE_FIXES)
    original_append = Table.append

    def fail_on_tags_append(table, *args):
        if table == tags_table:
            raise ConnectionError("crash made up for the test")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", fail_on_tags_append)
        replay_fixes(
            dlq,
            fixes_df.filter("fix_no < 400"),
            TAXONOMY,
            PINNED_SETTINGS,
            tags_table,
            resolved_table,
        )
    for retry_df in (fixes_df.filter("fix_no >= 400"), fixes_df):
        replay_fixes(
            dlq, retry_df, TAXONOMY, PINNED_SETTINGS, tags_table, resolved_table
        )
    assert_same_rows(consumed_tags(tags_table), brute_force.dead_letter_replay(odd_dir))
    unresolved_count = find_unresolved_dead_letters(dlq, resolved_table).count()
    resolved_count = resolved_table.read().count()
    assert (
        unresolved_count
        and resolved_count
        and unresolved_count + resolved_count == dlq.read().count()
    )
