"""Validate project records and flatten them into typed rows.

Pages and stream messages carry the same records, so both go through these steps. Each record is
validated independently; an invalid record never fails its page or batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    forall,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from fundscope.functions.dates import epoch_ms_to_date
from fundscope.functions.json_values import (
    any_not_string,
    as_integer,
    is_set,
    is_string,
)
from fundscope.functions.keywords import TEXT_FIELDS
from fundscope.functions.text import decode_entities
from fundscope.settings import Settings
from fundscope.tables import ddl

# Maps output column names to the source's string fields.
STRING_FIELDS = {
    "project_id": "id",
    "title": "title",
    "status": "status",
    "lead_funder": "leadFunder",
    "grant_category": "grantCategory",
    "department": "leadOrganisationDepartment",
    **TEXT_FIELDS,
    "href": "href",
}
REQUIRED_FIELDS = ("id", "title")
OPTIONAL_FIELDS = tuple(
    name for name in STRING_FIELDS.values() if name not in REQUIRED_FIELDS
)
INTEGER_FIELDS = ("created", "start", "end")
DECLARED_FIELDS = (*STRING_FIELDS.values(), *INTEGER_FIELDS, "links")

# Under this schema, non-object values are read as null and unknown fields are dropped.
RECORD_SCHEMA = f"struct<{ddl(dict.fromkeys(DECLARED_FIELDS, 'variant'))}>"

# Reject reasons, in the order they are checked.
REJECT_REASONS = {
    "not_object": "the record is not a JSON object",
    "bad_id": "id is missing or not a string",
    "bad_title": "title is missing or not a string",
    "bad_text": "an optional text field is not a string",
    "bad_number": "created, start or end is not an integer",
    "bad_links": "a date has to come from links, which is malformed",
}


def link_list_sql(record: str) -> str:
    """Return SQL for a record's links: null if there is no array; non-objects become null."""
    link_schema = "struct<rel string, start variant, end variant>"
    return f"try_variant_get({record}.links, '$.link', 'array<{link_schema}>')"


def first_fund_link(links: str) -> Column:
    """Return the first link with rel 'FUND'. Only its dates are used, even when they are null."""
    return expr(f"get({links}, int(array_position({links}.rel, 'FUND')) - 1)")


def _is_bad_number(name: str) -> Column:
    return is_set(f"record.{name}") & isnull(f"_{name}")


def _has_bad_links() -> Column:
    container = col("record.links").try_cast("struct<link variant>")
    well_formed = when(isnotnull("_links"), forall("_links", isnotnull)).otherwise(
        container.isNotNull() & container["link"].isNull()
    )
    return (
        ~(is_set("record.start") & is_set("record.end"))
        & is_set("record.links")
        & ~well_formed
    )


def _reject_reason() -> Column:
    return (
        when(isnull("record"), "not_object")
        .when(~is_string("record.id"), "bad_id")
        .when(~is_string("record.title"), "bad_title")
        .when(
            any_not_string(*(f"record.{name}" for name in OPTIONAL_FIELDS)), "bad_text"
        )
        .when(greatest(*map(_is_bad_number, INTEGER_FIELDS)), "bad_number")
        .when(_has_bad_links(), "bad_links")
    )


def _bad_fields() -> Column:
    violations = {
        **{name: ~is_string(f"record.{name}") for name in REQUIRED_FIELDS},
        **{name: any_not_string(f"record.{name}") for name in OPTIONAL_FIELDS},
        **{name: _is_bad_number(name) for name in INTEGER_FIELDS},
        "links": _has_bad_links(),
    }
    field_names = concat_ws(
        ", ", *(when(violations[name], name) for name in sorted(violations))
    )
    return when(col("reject_reason") != "not_object", field_names)


def _with_fund_dates(df: DataFrame, start_ms: Column, end_ms: Column) -> DataFrame:
    return df.withColumns({"start_ms": start_ms, "end_ms": end_ms}).withColumns(
        {
            "start_date": epoch_ms_to_date(col("start_ms")),
            "end_date": epoch_ms_to_date(col("end_ms")),
        }
    )


def validate_records(df: DataFrame, explained: bool = False) -> DataFrame:
    """Replace a `record` column of RECORD_SCHEMA with reject_reason and the record's typed columns.

    reject_reason is null for a valid record; the other columns are meaningful only in that case.
    Text fields are left for downstream steps to decode as needed. If `explained`, bad_fields lists
    every invalid field.
    """
    integers = {f"_{name}": as_integer(f"record.{name}") for name in INTEGER_FIELDS}
    strings = {
        name: expr(f"string(record.{field})") for name, field in STRING_FIELDS.items()
    }
    validated = df.withColumns(
        {**integers, "_links": expr(link_list_sql("record"))}
    ).withColumns(
        {
            "reject_reason": _reject_reason(),
            **strings,
            "_fund": first_fund_link("_links"),
        }
    )
    with_dates = _with_fund_dates(
        validated.withColumn("bad_fields", _bad_fields()) if explained else validated,
        coalesce("_start", as_integer("_fund.start")),
        coalesce("_end", as_integer("_fund.end")),
    )
    return with_dates.drop("record", "href", "_links", "_fund", *integers)


def is_valid() -> Column:
    """Return whether a row of `validate_records` passed validation."""
    return isnull("reject_reason")


def is_funded_by(funder: str) -> Column:
    """Return whether lead_funder equals `funder`, including case and spaces; null never matches."""
    return col("lead_funder") == funder


def resolve_fund_dates(records: DataFrame) -> DataFrame:
    """Resolve typed records' start and end times and dates, each falling back to the FUND link."""
    fund = first_fund_link("links")
    return _with_fund_dates(
        records,
        coalesce("start_ms", fund["start_ms"]),
        coalesce("end_ms", fund["end_ms"]),
    )


def decode_texts(records: DataFrame) -> DataFrame:
    """Decode the HTML entities in the title and the three free-text fields."""
    return records.withColumns(
        {name: decode_entities(name) for name in ("title", *TEXT_FIELDS)}
    )


def project_url(settings: Settings) -> Column:
    """Return the URL of the project's detail page, or null if project_id is null."""
    return concat(lit(settings.url_prefix), "project_id")
