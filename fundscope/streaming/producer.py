"""Producer that publishes records from cached pages to the project topic."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fundscope.jobs.harvest import RecordCounts, extract_records
from fundscope.operators.pages import POSITION_COLUMNS, limit_pages
from fundscope.settings import Settings
from fundscope.sources.topics import Topic
from fundscope.streaming.messages import project_messages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Outcome of `publish_projects`."""

    records: RecordCounts
    messages_sent: int


def publish_projects(
    pages: DataFrame, topic: Topic, settings: Settings, max_pages: int | None = None
) -> PublishReport:
    """Publish the configured funder's valid records in listing order, with or without keywords."""
    to_messages = partial(project_messages, settings=settings)
    messages, counts = extract_records(
        limit_pages(pages, max_pages), settings.funder, to_messages
    )
    topic.publish(messages, POSITION_COLUMNS)
    log.info("sent %d messages", counts.selected)
    return PublishReport(counts, messages_sent=counts.selected)
