"""Taxonomy audits: drift between keyword lists, change impact and match quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    lit,
    split,
)

from fundscope.functions.keywords import (
    TEXT_FIELDS,
    Taxonomy,
    keyword_mentions,
    keyword_tags,
)
from fundscope.functions.literals import literal_array
from fundscope.functions.scoring import LIST_SEPARATOR
from fundscope.operators.documents import with_column_computed_once
from fundscope.sources.taxonomy import collect_taxonomy


def keyword_list_drift(
    config_keywords: DataFrame, csv_keywords: DataFrame
) -> DataFrame:
    """The (category, keyword) pairs that two keyword lists hold a different number of times."""
    return (
        config_keywords.selectExpr("category", "keyword", "true AS configured")
        .union(csv_keywords.selectExpr("category", "keyword", "false AS configured"))
        .groupBy("category", "keyword")
        .agg(
            count_if("configured").alias("config_rows"),
            count_if(~col("configured")).alias("csv_rows"),
        )
        .filter("config_rows != csv_rows")
    )


def retagging_impact(
    records: DataFrame, current: Taxonomy, proposed: Taxonomy
) -> DataFrame:
    """Return records whose tags would change under a proposed taxonomy, with old and new scores.

    Each record is scanned once for the keywords of both taxonomies, with no shuffle.
    """

    def exclude_matches(pairs: set[tuple[str, str]]) -> Column:
        entries = (
            {"category": category, "keyword": keyword} for category, keyword in pairs
        )
        excluded = literal_array(entries, "struct<category string, keyword string>")
        return array_except("matched", excluded)

    old, new = set(current), set(proposed)
    return (
        with_column_computed_once(records, "tags", keyword_tags(sorted(old | new)))
        .withColumn(
            "matched", expr("transform(tags, tag -> (tag.category, tag.keyword))")
        )
        .withColumns(
            {"old": exclude_matches(new - old), "new": exclude_matches(old - new)}
        )
        .filter("old != new")
        .selectExpr(
            "record_no",
            "project_id",
            "bigint(size(array_except(new, old))) AS tags_gained",
            "bigint(size(array_except(old, new))) AS tags_lost",
            "bigint(size(array_distinct(old.category))) AS old_score",
            "bigint(size(array_distinct(new.category))) AS new_score",
        )
    )


def partial_word_match_rates(records: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute the fraction of each keyword's matched records that have no whole-word match.

    Matching ignores word boundaries, so a high rate for a short keyword indicates false positives.
    """
    match_counts = (
        records.select(inline_outer(keyword_mentions(collect_taxonomy(keywords))))
        .groupBy("keyword")
        .agg(count("*").alias("matched"), count_if("whole_word").alias("whole"))
    )
    return keywords.join(match_counts, "keyword", "left").selectExpr(
        "keyword",
        "category",
        "nvl(matched, 0) AS matched_records",
        "nvl(whole, 0) AS whole_word_records",
        "(matched - whole) / matched AS inside_word_share",
    )


def matches_by_field(tags: DataFrame) -> DataFrame:
    """Count each keyword's staged tags by the text field that matched."""
    abstract, tech_abstract, impact = TEXT_FIELDS.values()
    fields = split("found_in", LIST_SEPARATOR)
    return (
        tags.groupBy("category", "keyword")
        .agg(
            count("*").alias("projects"),
            count_if(array_contains(fields, abstract)).alias("in_abstract"),
            count_if(array_contains(fields, tech_abstract)).alias("in_tech_abstract"),
            count_if(array_contains(fields, impact)).alias("in_impact"),
            count_if(col("found_in") == tech_abstract).alias("tech_only"),
            count_if(coalesce("found_in", lit("")) == "").alias("no_field"),
        )
        .withColumn("tech_share", col("in_tech_abstract") / col("projects"))
    )
