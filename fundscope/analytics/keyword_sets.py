"""Frequent itemset mining over project keywords to identify common technology stacks."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    lit,
    product,
    size,
    sort_array,
)

from fundscope.functions.scoring import LIST_SEPARATOR
from fundscope.operators.joins import MAX_BROADCAST_KEYS
from fundscope.storage import materialize

MAX_SET_SIZE = 5
MIN_PROJECTS = 5
MIN_SUPPORT = Fraction(1, 200)


def _mine_itemsets_by_size(
    profiles: DataFrame, min_projects: int, max_size: int
) -> list[DataFrame]:
    """Return one DataFrame of frequent itemsets (members, projects) per size, starting at 1.

    By the Apriori property, an itemset can be frequent only if its prefix is (Agrawal and Srikant,
    1994). Each profile therefore extends only the frequent itemsets it contains, using its later
    keywords. Candidates are generated map-side, so only partial counts are shuffled. Unlike
    FP-growth, this stops at `max_size`, avoiding a combinatorial explosion on long shared profiles.
    """
    prefixes = profiles.withColumn("place", lit(0))
    item_columns, levels = [], []
    while len(item_columns) < max_size:
        item_columns.append(f"keyword_{len(item_columns) + 1}")
        candidates = (
            prefixes.filter("place < size(keywords)")
            .withColumn("place", explode(expr("sequence(place + 1, size(keywords))")))
            .withColumn(item_columns[-1], element_at("keywords", col("place")))
        )
        support_counts = candidates.groupBy(*item_columns).agg(
            F.sum("projects").alias("projects")
        )
        frequent = materialize(support_counts.filter(col("projects") >= min_projects))
        levels.append(
            frequent.select(array(*item_columns).alias("members"), "projects")
        )
        num_frequent = frequent.count()
        if not num_frequent:
            break
        frequent_keys = (
            broadcast(frequent) if num_frequent <= MAX_BROADCAST_KEYS else frequent
        )
        prefixes = candidates.join(frequent_keys, item_columns, "left_semi")
    return levels


def find_frequent_itemsets(
    raw_tags: DataFrame,
    min_projects: int = MIN_PROJECTS,
    min_support: Fraction = MIN_SUPPORT,
    max_size: int = MAX_SET_SIZE,
) -> DataFrame:
    """Find frequent itemsets of two or more keywords, using each project's full tag history.

    `lift` is the ratio of observed support to the support expected for independent keywords.
    """
    profiles = materialize(
        raw_tags.select("project_id", "keyword")
        .groupBy("project_id")
        .agg(sort_array(collect_set("keyword")).alias("keywords"))
        .groupBy("keywords")
        .agg(count("*").alias("projects"))
    )
    total_projects = profiles.agg(F.sum("projects")).first()[0] or 1
    min_count = max(min_projects, math.ceil(total_projects * min_support))
    levels = _mine_itemsets_by_size(profiles, min_count, max_size)
    support = col("projects") / total_projects
    keyword_support = levels[0].select(
        col("members")[0].alias("keyword"), support.alias("share")
    )
    return (
        reduce(DataFrame.union, levels)
        .filter("size(members) > 1")
        .withColumn("keyword", explode("members"))
        .join(keyword_support, "keyword")
        .groupBy("members", "projects")
        .agg(product("share").alias("by_chance"))
        .select(
            array_join("members", LIST_SEPARATOR).alias("keywords"),
            size("members").cast("bigint").alias("set_size"),
            "projects",
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )
