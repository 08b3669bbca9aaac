"""Streaming job commands. Each exits after processing the available data unless --follow is set."""

import signal

from fundscope import tables
from fundscope.cli.command import (
    CATALOG,
    MAX_PAGES,
    PAGES,
    SETTINGS,
    WAREHOUSE,
    Command,
    Option,
    Run,
    option,
    print_report,
    table_option,
)
from fundscope.sources.topics import Topic, open_topic
from fundscope.streaming import consumer, fixes, monitors, replays
from fundscope.streaming.drain import ContinuousRun
from fundscope.streaming.page_ingest import ingest_new_pages
from fundscope.streaming.producer import publish_projects


def _open_topic_from_arg(run: Run, arg_name: str = "topic") -> Topic:
    return open_topic(run.spark, getattr(run.args, arg_name))


def ingest_pages(run: Run) -> None:
    """Append valid records from page files that have landed since the last run."""
    records_table = run.warehouse.table(tables.PAGE_RECORDS)
    ingest_new_pages(run.spark, run.args.pages, records_table, run.args.checkpoint)


def publish(run: Run) -> None:
    """Publish the watched funder's records from the cached pages as keyed JSON messages."""
    print_report(
        publish_projects(
            run.pages, _open_topic_from_arg(run), run.settings, run.args.max_pages
        )
    )


def consume(run: Run) -> None:
    """Write project message tags to the raw tag table and dead-letter invalid messages."""
    inputs = (_open_topic_from_arg(run), run.taxonomy, run.settings)
    outputs = (
        run.warehouse.table(run.args.table),
        _open_topic_from_arg(run, "dead_letters"),
    )
    continuous_run = (
        None if run.args.follow is None else ContinuousRun(idle_seconds=run.args.follow)
    )
    for signum in (signal.SIGTERM, signal.SIGINT) if continuous_run else ():
        signal.signal(signum, lambda *_: continuous_run.stop.set())
    stream_args = (run.args.checkpoint, continuous_run, run.args.copies_within)
    consumer.consume_projects(*inputs, *outputs, *stream_args)


def replay_fixes(run: Run) -> None:
    """Tag each dead letter with a valid fix once, and print how many remain unresolved."""
    dlq = _open_topic_from_arg(run, "dead_letters")
    resolved_table = run.warehouse.table(tables.RESOLVED_LETTERS)
    reader = run.spark.read.schema(tables.ddl(tables.MESSAGE_FIXES.columns))
    inputs = (dlq, reader.parquet(run.args.fixes), run.taxonomy, run.settings)
    fixes.replay_fixes(*inputs, run.warehouse.table(run.args.table), resolved_table)
    print(
        f"{fixes.find_unresolved_dead_letters(dlq, resolved_table).count()} dead letters stay open"
    )


def route(run: Run) -> None:
    """Forward valid project messages unchanged and send invalid ones to the dead-letter topic."""
    outputs = (
        _open_topic_from_arg(run, "output"),
        _open_topic_from_arg(run, "dead_letters"),
    )
    consumer.route_messages(_open_topic_from_arg(run), *outputs, run.args.checkpoint)


def drop_replays(run: Run) -> None:
    """Forward only messages that differ from the previous message with the same key."""
    state_table = run.warehouse.table(run.args.table)
    replays.drop_replays(
        _open_topic_from_arg(run),
        _open_topic_from_arg(run, "output"),
        state_table,
        run.args.checkpoint,
    )


def track_signals(run: Run) -> None:
    """Maintain each project's current score and priority in live_signals."""
    inputs = (_open_topic_from_arg(run), run.taxonomy, run.settings.funder)
    monitors.track_signals(
        *inputs, run.warehouse.table(tables.LIVE_SIGNALS), run.args.checkpoint
    )


def raise_alerts(run: Run) -> None:
    """Append to priority_alerts when a project first reaches High or Critical."""
    inputs = (_open_topic_from_arg(run), run.taxonomy, run.settings.funder)
    alerts_table = run.warehouse.table(tables.PRIORITY_ALERTS)
    monitors.raise_priority_alerts(*inputs, alerts_table, run.args.checkpoint)


def track_health(run: Run) -> None:
    """Maintain hourly counts of messages, dead letters and tags in hourly_health."""
    health_table = run.warehouse.table(tables.HOURLY_HEALTH)
    monitors.track_hourly_health(
        _open_topic_from_arg(run), run.taxonomy, health_table, run.args.checkpoint
    )


def _topic_option(flag: str, description: str) -> Option:
    help_text = f"{description}: a folder, or kafka://SERVERS/NAME"
    return option(flag, required=True, metavar="TOPIC", help=help_text)


_TOPIC = _topic_option("--topic", "the project messages")
_OUTPUT = _topic_option("--output", "where messages are passed on")
_DEAD_LETTERS = _topic_option("--dead-letters", "where bad messages go")
_CHECKPOINT = option(
    "--checkpoint",
    required=True,
    metavar="DIR",
    help="this job's own progress, in shared storage",
)
_PAGE_FILES = option(
    "--pages", required=True, metavar="DIR", help="folder where page files land"
)
_FOLLOW = option(
    "--follow",
    type=float,
    nargs="?",
    const=ContinuousRun.idle_seconds,
    metavar="SECONDS",
    help="keep running until stopped, or until idle for so long (default: %(const)s)",
)
_DEDUP_WINDOW = option(
    "--copies-within",
    metavar="TIME",
    help="drop copies that arrive within, say, '7 days'",
)
_FIXES = option(
    "fixes", help="Parquet rows of fix_no, msg_partition, msg_offset and fixed_value"
)
_TAGGING_OPTIONS = (
    _DEAD_LETTERS,
    table_option("--table", tables.RAW_TAGS),
    CATALOG,
    *SETTINGS,
)
_CONSUMER_OPTIONS = (WAREHOUSE, _TOPIC, _CHECKPOINT)

COMMANDS = (
    Command(ingest_pages, (WAREHOUSE, _PAGE_FILES, _CHECKPOINT)),
    Command(publish, (PAGES, _TOPIC, MAX_PAGES, *SETTINGS)),
    Command(consume, (*_CONSUMER_OPTIONS, *_TAGGING_OPTIONS, _FOLLOW, _DEDUP_WINDOW)),
    Command(replay_fixes, (_FIXES, WAREHOUSE, *_TAGGING_OPTIONS)),
    Command(route, (_TOPIC, _OUTPUT, _DEAD_LETTERS, _CHECKPOINT)),
    Command(
        drop_replays,
        (*_CONSUMER_OPTIONS, _OUTPUT, table_option("--table", tables.LAST_MESSAGES)),
    ),
    Command(track_signals, (*_CONSUMER_OPTIONS, *SETTINGS)),
    Command(raise_alerts, (*_CONSUMER_OPTIONS, *SETTINGS)),
    Command(track_health, _CONSUMER_OPTIONS),
)
