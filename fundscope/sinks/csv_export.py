"""CSV exports that provide a portable audit trail of each run's output.

An export is a directory of UTF-8 part files, each with a header. Sorting the files by name preserves
row order. Exports round-trip losslessly, except that CSV cannot distinguish empty strings from nulls.
"""

from collections.abc import Mapping
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fundscope import storage
from fundscope.plans.marts import listing_order
from fundscope.tables import RAW_PROJECTS, RAW_TAGS, ddl

# By default, Spark trims fields, escapes quotes with a backslash, writes empty strings as "" and
# skips lines starting with NUL. '#' is a safe comment character: the writer quotes a leading '#'.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "comment": "#",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def _unique_export_path(
    spark: SparkSession, folder: str, stem: str, run_at: datetime
) -> str:
    """Return an unused path so that a rerun in the same minute never overwrites the audit trail."""
    timestamp = f"{run_at.astimezone(UTC):%Y%m%d_%H%M}"
    names = (f"{stem}_rerun{attempt}" if attempt else stem for attempt in count())
    paths = (f"{folder}/{name}_{timestamp}" for name in names)
    return next(path for path in paths if not storage.exists(spark, path))


def export_csv(df: DataFrame, folder: str, stem: str, run_at: datetime) -> str:
    """Write `df` as CSV to <folder>/<stem>_YYYYMMDD_HHMM and return the path."""
    path = _unique_export_path(df.sparkSession, folder, stem, run_at)
    df.write.options(**_CSV_OPTIONS).csv(path)
    return path


def export_tags(tags: DataFrame, folder: str, stem: str, run_at: datetime) -> str:
    """Export tags to CSV in listing order and return the path."""
    # Equal sort keys share a partition, so break ties to avoid skew from heavily duplicated projects.
    tie_breakers = [name for name in RAW_TAGS.helpers if name in tags.columns]
    sorted_tags = tags.orderBy(*listing_order(), *tie_breakers).selectExpr(
        *RAW_TAGS.columns
    )
    return export_csv(sorted_tags, folder, stem, run_at)


def export_projects(projects: DataFrame, folder: str, run_at: datetime) -> str:
    """Export projects to CSV without sorting and return the path."""
    return export_csv(
        projects.selectExpr(*RAW_PROJECTS.columns), folder, "all_projects", run_at
    )


def read_export(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read an export with the given schema. Malformed records raise instead of becoming nulls."""
    reader = spark.read.schema(ddl(columns)).options(**_CSV_OPTIONS)
    # Without charToEscapeQuoteEscaping, the parser uses NUL to escape the escape character and drops it.
    return reader.csv(
        path, multiLine=True, mode="FAILFAST", charToEscapeQuoteEscaping='"'
    )
