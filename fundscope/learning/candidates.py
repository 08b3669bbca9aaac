"""Candidate taxonomy keywords: words that occur mostly in the records of one category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    lit,
    map_from_arrays,
    regexp_extract_all,
)

from fundscope.functions.keywords import Taxonomy, labelled_text
from fundscope.functions.literals import literal_array
from fundscope.learning.features import ensure_min_partitions
from fundscope.operators.ranking import top_per_group
from fundscope.storage import materialize

CANDIDATES_PER_CATEGORY = 25
MIN_RECORDS = 5
MIN_PCT_OF_CATEGORY = 1

_WORD_PATTERN = "[a-z]{4,}"
# Sentinel token added to every record, so the same aggregation also yields each category's size.
_ANY_WORD = ""


def _word_counts(records: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return (word, category, records, category_records) for pairs in at least MIN_RECORDS records."""
    categories = sorted({category for category, _ in taxonomy})
    flags = {
        f"in_{n}": array_contains("read.categories", c)
        for n, c in enumerate(categories)
    }
    words = array_distinct(regexp_extract_all("read.text", lit(_WORD_PATTERN), 0))
    category_counts = map_from_arrays(
        literal_array(categories, "string"),
        array(*map(count_if, flags)).cast("array<bigint>"),
    )
    return (
        records.select(labelled_text(taxonomy).alias("read"))
        .withColumns(flags)
        .select(explode(concat(words, array(lit(_ANY_WORD)))).alias("word"), *flags)
        .groupBy("word")
        .agg(count("*").alias("records"), category_counts.alias("counts"))
        .select(
            "word", "records", explode("counts").alias("category", "category_records")
        )
        .filter(col("category_records") >= MIN_RECORDS)
    )


def suggest_keywords(
    records: DataFrame, taxonomy: Taxonomy, limit: int = CANDIDATES_PER_CATEGORY
) -> DataFrame:
    """Return the top words per category, ranked by the share of their records in that category.

    Words that contain an existing keyword, or are a substring of one, are excluded as redundant.
    """
    counts = materialize(_word_counts(ensure_min_partitions(records), taxonomy))
    word = col("word")
    category_records = col("category_records")
    # Safe to broadcast: one row per category, and the taxonomy's size is bounded.
    sizes = counts.filter(word == _ANY_WORD).select(
        "category", category_records.alias("category_size")
    )
    keywords = literal_array((keyword for _, keyword in taxonomy), "string")
    overlaps_keyword = exists(
        keywords, lambda keyword: word.contains(keyword) | keyword.contains(word)
    )
    candidates = (
        counts.filter(~overlaps_keyword)
        .join(broadcast(sizes), "category")
        .filter(category_records * 100 >= col("category_size") * MIN_PCT_OF_CATEGORY)
        .select("category", "word", "records", "category_records")
        .withColumn("category_share", category_records / col("records"))
    )
    order = [desc("category_share"), desc("category_records"), "word"]
    return top_per_group(candidates, ["category"], order, limit)
