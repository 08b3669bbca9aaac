"""Approximate nearest-neighbour search for projects with similar keywords.

Projects with identical keywords share a profile, and the search runs over distinct profiles, so
large groups of identical projects do not increase its cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    size,
    sort_array,
)

from fundscope.operators.joins import lookup_join, salted_lookup
from fundscope.operators.ranking import number_rows, top_per_group
from fundscope.operators.set_neighbours import NeighbourConfig, find_set_neighbours
from fundscope.storage import materialize


def _build_project_profiles(raw_tags: DataFrame, min_keywords: int) -> DataFrame:
    """Encode each project's keywords as a sorted array of keyword ids."""
    keyword_ids = number_rows(raw_tags.select("keyword").distinct(), ["keyword"])
    return (
        lookup_join(
            raw_tags.select("project_id", "keyword"),
            keyword_ids,
            "keyword",
            "project_id",
        )
        .groupBy("project_id")
        .agg(sort_array(collect_set("list_no")).alias("members"))
        .filter(size("members") >= min_keywords)
    )


def _deduplicate_profiles(projects: DataFrame, max_examples: int) -> DataFrame:
    """Materialize the distinct profiles, each with an id and up to `max_examples` project ids."""
    profiles = (
        top_per_group(projects, ["members"], ["project_id"], max_examples)
        .groupBy("members")
        .agg(collect_list("project_id").alias("examples"))
    )
    return number_rows(profiles, ["members"]).withColumnRenamed("list_no", "set_no")


def _build_neighbour_candidates(
    profiles: DataFrame, neighbours: DataFrame, limit: int
) -> DataFrame:
    """List candidate projects per profile: its own first, then those of neighbouring profiles."""
    self_matches = profiles.selectExpr(
        "set_no",
        "set_no AS other_set_no",
        "bigint(size(members)) AS shared",
        "double(1) AS similarity",
        "bigint(0) AS list_no",
    )
    candidate = expr(
        "(list_no, similar_project_id, shared AS shared_keywords, similarity)"
    )
    return (
        neighbours.unionByName(self_matches)
        .join(profiles.selectExpr("set_no AS other_set_no", "examples"), "other_set_no")
        .withColumn("similar_project_id", explode("examples"))
        .groupBy("set_no")
        .agg(F.slice(sort_array(collect_list(candidate)), 1, limit).alias("offer"))
        .join(profiles, "set_no")
        .select("members", "offer")
    )


def find_similar_projects(
    raw_tags: DataFrame, closeness: NeighbourConfig = NeighbourConfig()
) -> DataFrame:
    """Find up to `closeness.neighbours` neighbours per project, using its full tag history.

    Reported values are exact, but the search is approximate: it may miss a few neighbours and does
    not always return the closest ones.
    """
    # Keep one extra candidate, since a project may appear in its own profile's candidate list.
    max_candidates = closeness.neighbours + 1
    projects = materialize(_build_project_profiles(raw_tags, closeness.min_size))
    profiles = _deduplicate_profiles(projects, max_candidates)
    candidates = _build_neighbour_candidates(
        profiles, find_set_neighbours(profiles, closeness), max_candidates
    )
    non_self_matches = expr(
        "filter(offer, other -> other.similar_project_id != project_id)"
    )
    top_matches = inline(F.slice(non_self_matches, 1, closeness.neighbours))
    with_candidates = salted_lookup(projects, candidates, "members", "project_id")
    return with_candidates.select("project_id", top_matches).drop("list_no")
