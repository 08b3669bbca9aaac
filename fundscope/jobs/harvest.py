"""Shared extract step for page-based jobs: validate, count and materialize records in one pass."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, isnotnull, isnull

from fundscope.operators.pages import explained_contents, is_skipped, page_contents
from fundscope.operators.records import is_funded_by, is_valid
from fundscope.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecordCounts:
    """Counts of valid, invalid and selected records, and of unreadable pages."""

    parsed: int = 0
    skipped: int = 0
    selected: int = 0
    unreadable_pages: int = 0


def extract_records(
    pages: DataFrame,
    funder: str | None,
    transform: Callable[[DataFrame], DataFrame],
    on_skipped: Callable[[DataFrame], object] | None = None,
) -> tuple[DataFrame, RecordCounts]:
    """Transform and materialize the valid records of `funder`, or of all funders if it is None.

    Page parsing dominates a job's cost. It runs once here, without a shuffle, and all of the job's
    outputs read the much smaller materialized result.

    `on_skipped` receives the invalid records and unreadable pages from the same pass. They are
    carried in the `skipped` column, which `transform` must preserve.
    """
    is_selected = is_valid() if funder is None else is_valid() & is_funded_by(funder)
    observation = Observation()
    records = (explained_contents if on_skipped else page_contents)(pages).observe(
        observation,
        count_if(is_valid()).alias("parsed"),
        count_if(is_skipped()).alias("skipped"),
        count_if(is_selected).alias("selected"),
        count_if(~col("readable")).alias("unreadable_pages"),
    )
    if on_skipped:
        materialized = materialize(
            transform(records.filter(is_selected | isnotnull("skipped")))
        )
        on_skipped(materialized.filter(isnotnull("skipped")).select("skipped.*"))
        selected = materialized.filter(isnull("skipped")).drop("skipped")
    else:
        selected = materialize(transform(records.filter(is_selected)))
    counts = RecordCounts(**observation.get)
    level = (
        logging.WARNING if counts.skipped or counts.unreadable_pages else logging.INFO
    )
    message = "parsed %d records; skipped %d invalid ones and %d unreadable pages"
    log.log(level, message, counts.parsed, counts.skipped, counts.unreadable_pages)
    return selected, counts
