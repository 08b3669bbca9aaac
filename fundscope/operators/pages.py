"""Parse listing pages into envelopes and records, and select the pages that a run reads.

A page is readable when its body is one JSON object whose four counters are integers and whose
`project` is an array or absent. An unreadable page yields no records and never fails a job.

No single record makes its page unreadable, but Spark cannot hold a parsed page of over 128 MiB.
Loads report the number of unreadable pages.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    shiftright,
    when,
)

from fundscope.functions.dates import FIRST_MS, LAST_MS, utc_midnight
from fundscope.functions.json_values import as_integer, integer_sql
from fundscope.operators.documents import (
    extract_json_value,
    with_column_computed_once,
    with_parsed_json,
)
from fundscope.operators.records import (
    RECORD_SCHEMA,
    is_valid,
    validate_records,
    link_list_sql,
)
from fundscope.operators.timeline import Timeline
from fundscope.storage import materialize
from fundscope.tables import ddl

# Maps output column names to the envelope's pagination counters.
ENVELOPE_FIELDS = {
    "stated_page": "page",
    "page_size": "size",
    "total_pages": "totalPages",
    "total_size": "totalSize",
}
ENVELOPE_SCHEMA = f"struct<{ddl(dict.fromkeys(ENVELOPE_FIELDS.values(), 'variant'))}>"

# Columns that identify a record's position in the listing.
POSITION_COLUMNS = ("page_no", "record_pos")

# Default cutoff date for an incremental run over the newest-first listing.
DEFAULT_SINCE = date(2025, 1, 1)


def parse_pages(pages: DataFrame, element_schema: str = RECORD_SCHEMA) -> DataFrame:
    """Return one row per page with page_no, readable, the four counters and the `elements` array.

    Unreadable pages have null counters and elements. Only they keep their body, in `unread_body`.
    """
    projects = extract_json_value(".project", f"array<{element_schema}>")
    empty_if_missing = when(extract_json_value(".project", "variant").isNull(), array())
    parsed = with_parsed_json(pages, "body").select(
        "page_no",
        "body",
        extract_json_value("", ENVELOPE_SCHEMA).alias("envelope"),
        coalesce(projects, empty_if_missing).alias("elements"),
    )
    counters = {
        name: as_integer(f"envelope.{field}") for name, field in ENVELOPE_FIELDS.items()
    }
    required_columns = [*counters, "elements"]
    readable = expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))
    masked_exprs = (
        f"IF(readable, {name}, NULL) AS {name}" for name in required_columns
    )
    return (
        parsed.withColumns(counters)
        .withColumn("readable", readable)
        .selectExpr(
            "page_no",
            "readable",
            *masked_exprs,
            "IF(readable, NULL, body) AS unread_body",
        )
    )


def scan_pages(pages: DataFrame) -> DataFrame:
    """Return each page's envelope and, in `records`, its number of elements, valid or not."""
    parsed = parse_pages(pages, element_schema="boolean").drop("unread_body")
    return parsed.withColumn("records", array_size("elements").cast("bigint")).drop(
        "elements"
    )


def page_contents(pages: DataFrame) -> DataFrame:
    """Return `page_records` with `readable`, plus a null-record_pos row per page with no records."""
    exploded = parse_pages(pages).select(
        "page_no", "readable", posexplode_outer("elements").alias("index", "record")
    )
    indexed = exploded.selectExpr(
        "page_no", "bigint(index + 1) AS record_pos", "readable", "record"
    )
    return validate_records(indexed)


def explained_contents(pages: DataFrame) -> DataFrame:
    """Return `page_contents` with `skipped`, the quarantine entry for a bad record or page."""
    parsed = parse_pages(pages, element_schema="variant")
    exploded = parsed.select(
        "*", posexplode_outer("elements").alias("index", "element")
    )
    indexed = exploded.selectExpr(
        "page_no",
        "bigint(index + 1) AS record_pos",
        "readable",
        "unread_body",
        "element",
    )
    records = with_column_computed_once(
        indexed, "record", col("element").try_cast(RECORD_SCHEMA)
    )
    quarantine_sql = """struct(
        page_no,
        nvl(record_pos, 0) AS record_pos,
        IF(reject_reason IN ('not_object', 'bad_id'), NULL, project_id) AS project_id,
        IF(readable, reject_reason, 'unreadable_page') AS reject_reason,
        bad_fields,
        IF(readable, nvl(to_json(element), 'null'), unread_body) AS original)"""
    skipped = when(is_skipped() | ~col("readable"), expr(quarantine_sql))
    validated = validate_records(records, explained=True).withColumn("skipped", skipped)
    return validated.drop("unread_body", "element", "bad_fields")


def is_skipped() -> Column:
    """Return whether a row of `page_contents` is a record that failed validation."""
    return isnotnull("record_pos") & ~is_valid()


def page_records(pages: DataFrame) -> DataFrame:
    """Return each element of each readable page with its validation result and 1-based record_pos."""
    return page_contents(pages).filter(isnotnull("record_pos")).drop("readable")


def valid_records(pages: DataFrame) -> DataFrame:
    """Return the `page_records` that passed validation, without deduplicating projects."""
    return page_contents(pages).filter(is_valid()).drop("readable", "reject_reason")


def page_timeline() -> Timeline:
    """Return a timeline ordered by page_no, in chunks of 65,536 page numbers."""
    return Timeline([], "page_no", shiftright("page_no", 16))


def limit_pages(pages: DataFrame, limit: int | None) -> DataFrame:
    """Return the `limit` lowest-numbered pages, readable or not; None or 0 returns all pages.

    The result is a plain range filter, so the bodies of later pages are not read.
    """
    if not limit:
        return pages
    first_pages = pages.select("page_no").orderBy("page_no").limit(limit)
    return pages.filter(
        col("page_no") <= lit(first_pages.agg(F.max("page_no")).first()[0])
    )


def earliest_fund_starts(pages: DataFrame) -> DataFrame:
    """Return each page's earliest start across the FUND links of all its records, valid or not.

    Starts that are 0 (a placeholder), not integers or outside the valid date range are ignored.
    """
    earliest_sql = f"""
        timestamp_millis(array_min(transform(elements, record -> array_min(filter(
            transform(filter({link_list_sql("record")}, link -> link.rel = 'FUND'),
                      link -> {integer_sql("link.start")}),
            start -> start != 0 AND start BETWEEN {FIRST_MS} AND {LAST_MS})))))"""
    parsed = parse_pages(pages, element_schema="struct<links variant>")
    return parsed.select("page_no", expr(earliest_sql).alias("earliest_start"))


def _find_stop_page(starts: DataFrame, since: date) -> int | None:
    before_cutoff = col("earliest_start") < utc_midnight(since)
    return starts.agg(F.min(when(before_cutoff, col("page_no")))).first()[0]


def recency_cutoff(pages: DataFrame, since: date) -> DataFrame:
    """Return each page's earliest start, with `kept` flagging the pages `recent_pages` reads."""
    starts = materialize(earliest_fund_starts(pages))
    stop = _find_stop_page(starts, since)
    return starts.withColumn(
        "kept", lit(True) if stop is None else col("page_no") <= stop
    )


def recent_pages(pages: DataFrame, since: date, first_span: int = 4096) -> DataFrame:
    """Return newest-first pages up to and including the first with a start before `since`.

    The stop page is usually near the beginning, so the search scans page ranges that grow
    eightfold, and most of a long listing is never parsed.
    """
    low, max_page = pages.agg(F.min("page_no"), F.max("page_no")).first()
    span = first_span
    while low is not None and low <= max_page:
        high = min(low + span - 1, max_page)
        candidates = pages.filter(col("page_no").between(low, high))
        stop = _find_stop_page(earliest_fund_starts(candidates), since)
        if stop is not None:
            return pages.filter(col("page_no") <= stop)
        low, span = high + 1, span * 8
    return pages
