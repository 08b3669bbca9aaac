"""Type casting and validation for uploaded project rows with string dates and timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, least, year

from fundscope.functions.dates import format_month, parse_date, parse_timestamp
from fundscope.operators.records import project_url
from fundscope.settings import Settings


def _typed_columns() -> dict[str, Column]:
    return {
        "start_date": parse_date(col("start_date")),
        "end_date": parse_date(col("end_date")),
        "ingested_at": parse_timestamp(col("ingested_at")),
    }


def cast_uploads(uploads: DataFrame) -> DataFrame:
    """Cast the date columns and the ingestion timestamp. Unparseable values become null."""
    return uploads.withColumns(_typed_columns())


def is_loadable() -> Column:
    """Check that a raw upload has a project ID and ingestion time, and casts without data loss."""
    cast_checks = [
        isnull(name) | typed.isNotNull() for name, typed in _typed_columns().items()
    ]
    return isnotnull("project_id") & isnotnull("ingested_at") & least(*cast_checks)


def coerce_for_display(uploads: DataFrame, settings: Settings) -> DataFrame:
    """Cast uploads, add the start year and month, and rebuild project URLs, which may be stale."""
    return cast_uploads(uploads).withColumns(
        {
            "start_year": year("start_date").cast("bigint"),
            "start_month": format_month(col("start_date")),
            "project_url": project_url(settings),
        }
    )
