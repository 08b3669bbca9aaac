"""Transform valid records into rows for the raw project and tag tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, isnotnull, lit, when

from fundscope.functions.keywords import TEXT_FIELDS, Taxonomy, keyword_tags
from fundscope.functions.text import decode_entities
from fundscope.operators.records import project_url
from fundscope.settings import Settings


def tag_records(
    records: DataFrame, taxonomy: Taxonomy, only: Column | None = None
) -> DataFrame:
    """Decode each title and replace the free-text fields with a `tags` array of keyword matches.

    Both run in one round trip to the Arrow worker. Records that fail `only` are kept with no tags.
    """
    if only is not None:
        records = records.withColumns(
            {name: when(only, col(name)) for name in TEXT_FIELDS}
        )
    derived_columns = {
        "title": decode_entities("title"),
        "tags": keyword_tags(taxonomy),
    }
    return records.withColumns(derived_columns).drop(*TEXT_FIELDS)


def add_load_metadata(
    records: DataFrame, settings: Settings, position: Sequence[str]
) -> DataFrame:
    """Add the project URL, ingestion timestamp and source position to each row."""
    return records.withColumns(
        {
            "project_url": project_url(settings),
            "ingested_at": lit(settings.run_at),
            "source_position": array(*position),
        }
    )


def explode_tags(tagged: DataFrame) -> DataFrame:
    """Spread `tags` into category, keyword and found_in. A record without a match gives no row."""
    # A non-outer generator makes the optimizer add a size filter, which would scan the texts twice.
    return (
        tagged.select("*", inline_outer("tags"))
        .filter(isnotnull("keyword"))
        .drop("tags")
    )
