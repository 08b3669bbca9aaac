"""Page cache audits: gap detection and source schema profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    when,
)

from fundscope.functions.json_values import json_type
from fundscope.functions.literals import literal_table
from fundscope.operators.pages import parse_pages, page_timeline, scan_pages
from fundscope.operators.records import DECLARED_FIELDS
from fundscope.storage import materialize


def find_cache_gaps(pages_df: DataFrame) -> DataFrame:
    """Return ranges of missing or unreadable pages, up to the highest reported page count.

    Gaps are derived from consecutive readable pages, so missing page numbers are never
    enumerated, however many pages the source reports.
    """
    scanned_df = materialize(
        scan_pages(pages_df).select("page_no", "readable", "total_pages")
    )
    max_page_no = lit(scanned_df.agg(F.max("total_pages")).first()[0]).cast("bigint")
    sentinel_df = literal_table(
        pages_df.sparkSession, [(0, True)], {"page_no": "bigint", "readable": "boolean"}
    )
    in_range_df = scanned_df.filter(col("page_no").between(1, max_page_no)).select(
        "page_no", "readable"
    )
    readable_page_no = when(col("readable"), col("page_no"))
    ranges_df = (
        page_timeline()
        .later(in_range_df.union(sentinel_df), next_readable=(F.min, readable_page_no))
        .groupBy(coalesce(col("next_readable") - 1, max_page_no).alias("last_page"))
        .agg(
            F.max(readable_page_no).alias("after"),
            count_if(~col("readable")).alias("unreadable"),
        )
    )
    return ranges_df.filter("after < last_page").selectExpr(
        "after + 1 AS first_page",
        "last_page",
        "last_page - after - unreadable AS missing_pages",
        "unreadable AS unreadable_pages",
    )


def profile_fields(pages_df: DataFrame) -> DataFrame:
    """Return the record count and page range per field and JSON type, including invalid records."""
    return (
        parse_pages(pages_df, element_schema="map<string, variant>")
        .select("page_no", explode_outer("elements").alias("record"))
        .select("page_no", explode("record").alias("field_name", "value"))
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("records"),
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
        )
        .withColumn("is_declared", col("field_name").isin(*DECLARED_FIELDS))
    )
