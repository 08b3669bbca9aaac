"""The data dictionary: name, columns and key of every table that the jobs read or write."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

_SAFE_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def check_name(name: str) -> None:
    """Raise ValueError if the name is not safe to use in a path or a SQL statement."""
    if not _SAFE_NAME.fullmatch(name):
        raise ValueError(
            f"database or table name {name!r} must be ASCII letters, digits and underscores, "
            "and must not start with a digit"
        )


def ddl(columns: Mapping[str, str]) -> str:
    """Return a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and key of a table.

    `columns` is the public schema. `helpers` are extra columns stored for downstream jobs, and
    are null when a writer does not supply them. Upserts match on `key`.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    helpers: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        check_name(self.name)

    def named(self, name: str) -> "TableSpec":
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def _boolean_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "boolean")


_AWARD = _string_columns(
    "project_id", "title", "status", "lead_funder", "grant_category"
)
_DATES = {"start_date": "date", "end_date": "date"}
_LOAD = {"project_url": "string", "ingested_at": "timestamp"}
_SCORE = _bigint_columns("compute_score", "keyword_count") | _string_columns(
    "categories_flagged", "keywords_matched"
)
_TAG = _AWARD | _DATES | _string_columns("category", "keyword", "found_in") | _LOAD
_PROJECT = _AWARD | _string_columns("department") | _DATES | _LOAD

# The record's position in its source: page and position, or message offset. All rows of a run share
# one ingestion timestamp, so this is the tiebreaker for picking a project's latest record.
_SOURCE_POSITION = {"source_position": "array<bigint>"}

# The columns that identify a message. Tag rows written by the consumer store them, along with the
# number of the fix applied to the message, if any.
MESSAGE_ID = ("msg_partition", "msg_offset")
_SOURCE_MESSAGE = {
    "source_message": f"struct<{ddl(_bigint_columns(*MESSAGE_ID, 'fix_no'))}>"
}

# Inputs.
API_PAGES = TableSpec("api_pages", {"page_no": "bigint", "body": "string"})
RECENT_PAGES = API_PAGES.named("recent_pages")
PROJECT_RECORDS = TableSpec(
    "project_records",
    _bigint_columns("record_no")
    | _AWARD
    | _string_columns(
        "department", "abstract_text", "tech_abstract_text", "potential_impact"
    )
    | _bigint_columns("start_ms", "end_ms")
    | {
        "links": "array<struct<rel string, href string, start_ms bigint, end_ms bigint>>"
    },
)
PROJECT_MESSAGES = TableSpec(
    "project_messages",
    {
        "msg_offset": "bigint",
        "msg_key": "string",
        "msg_value": "string",
        "sent_at": "timestamp",
    },
)
PARTITIONED_MESSAGES = TableSpec(
    "partitioned_messages", _bigint_columns("msg_partition") | PROJECT_MESSAGES.columns
)
MESSAGE_FIXES = TableSpec(
    "message_fixes",
    _bigint_columns("fix_no", *MESSAGE_ID) | _string_columns("fixed_value"),
)
PROJECT_UPLOADS = TableSpec(
    "project_uploads", _bigint_columns("upload_no") | _string_columns(*_PROJECT)
)
TAXONOMY = TableSpec("taxonomy", _string_columns("category", "keyword"))
TAXONOMY_CSV = TableSpec("taxonomy_csv", {"line_no": "bigint", "line_text": "string"})

# Raw layer: ingested rows, including duplicates.
RAW_TAGS = TableSpec("raw_tags", _TAG, helpers=_SOURCE_POSITION | _SOURCE_MESSAGE)
RAW_ALL_TAGS = RAW_TAGS.named("raw_all_tags")
RAW_PROJECTS = TableSpec("raw_projects", _PROJECT, helpers=_SOURCE_POSITION)
RAW_TABLES = (RAW_TAGS, RAW_ALL_TAGS, RAW_PROJECTS)
REFUSED_UPLOADS = PROJECT_UPLOADS.named("refused_uploads")
SKIPPED_RECORDS = TableSpec(
    "skipped_records",
    _bigint_columns("page_no", "record_pos")
    | _string_columns("project_id", "reject_reason", "bad_fields", "original")
    | {"ingested_at": "timestamp"},
)
RESOLVED_LETTERS = TableSpec(
    "resolved_letters",
    _bigint_columns(*MESSAGE_ID, "fix_no") | _string_columns("msg_value"),
)
PAGE_RECORDS = TableSpec(
    "page_records",
    _bigint_columns("page_no", "record_pos")
    | _AWARD
    | _string_columns("department")
    | _DATES,
)

# Marts.
ALL_FUNDER_TAG_MART = TableSpec(
    "all_funder_tag_mart", _TAG | _boolean_columns("is_tech_abstract_signal")
)
KEYWORD_TAG_MART = TableSpec(
    "keyword_tag_mart", ALL_FUNDER_TAG_MART.columns | _bigint_columns("list_no")
)
PROJECT_SIGNAL_MART = TableSpec(
    "project_signal_mart",
    _AWARD
    | _DATES
    | _SCORE
    | _LOAD
    | {"priority": "string", "starting_soon": "boolean", "days_to_start": "bigint"},
    # Tags are denormalized into each project's row so that dashboard panels need no joins.
    helpers={
        "categories": "array<string>",
        "tags": "array<struct<category string, keyword string>>",
    },
)
FUNDING_LANDSCAPE_MART = TableSpec(
    "funding_landscape_mart",
    _PROJECT
    | _bigint_columns("start_year", "end_year", "duration_months")
    | _boolean_columns("started_last_2_years", "currently_active", "starting_soon"),
)
CATEGORY_GROWTH_MART = TableSpec(
    "category_growth_mart",
    {
        "category": "string",
        "quarter_start": "date",
        "projects_funded": "bigint",
        "trailing_baseline": "double",
        "baseline_quarters_available": "bigint",
        "growth_rate_pct": "double",
        "is_accelerating": "boolean",
    },
)
MARTS = (
    KEYWORD_TAG_MART,
    PROJECT_SIGNAL_MART,
    ALL_FUNDER_TAG_MART,
    CATEGORY_GROWTH_MART,
    FUNDING_LANDSCAPE_MART,
)

# Tables maintained by merges. merge_action is 'inserted' or 'updated' for a row written by a merge,
# or 'kept' for a row unchanged since the table was built.
CURRENT_PROJECTS = TableSpec(
    "current_projects", _PROJECT | _string_columns("merge_action"), ("project_id",)
)
CURRENT_SIGNALS = TableSpec(
    "current_signals",
    PROJECT_SIGNAL_MART.columns | _string_columns("merge_action"),
    ("project_id",),
    PROJECT_SIGNAL_MART.helpers,
)

# Tables maintained by streaming jobs.
LIVE_SIGNALS = TableSpec(
    "live_signals",
    _string_columns("project_id", "title")
    | _SCORE
    | {"priority": "string", "last_offset": "bigint"},
    ("project_id",),
)
PRIORITY_ALERTS = TableSpec(
    "priority_alerts",
    _string_columns("project_id", "priority")
    | {"msg_offset": "bigint", "sent_at": "timestamp", "title": "string"}
    | _bigint_columns("compute_score"),
)
HOURLY_HEALTH = TableSpec(
    "hourly_health",
    {"hour_start": "timestamp"}
    | _bigint_columns("messages", "dead_letters", "tagged_messages", "tag_rows"),
    ("hour_start",),
)
LAST_MESSAGES = TableSpec(
    "last_messages",
    {"msg_key": "string", "msg_offset": "bigint", "digest": "string"},
    ("msg_key",),
)

ALL_TABLES = (
    API_PAGES,
    RECENT_PAGES,
    PROJECT_RECORDS,
    PROJECT_MESSAGES,
    PARTITIONED_MESSAGES,
    MESSAGE_FIXES,
    PROJECT_UPLOADS,
    TAXONOMY,
    TAXONOMY_CSV,
    *RAW_TABLES,
    REFUSED_UPLOADS,
    SKIPPED_RECORDS,
    RESOLVED_LETTERS,
    PAGE_RECORDS,
    *MARTS,
    CURRENT_PROJECTS,
    CURRENT_SIGNALS,
    LIVE_SIGNALS,
    PRIORITY_ALERTS,
    HOURLY_HEALTH,
    LAST_MESSAGES,
)
