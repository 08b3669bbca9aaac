"""Group follow-on awards into families so a long-running programme can be planned as one unit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lit, pmod, xxhash64

from fundscope.operators.components import EDGES_PER_BLOCK, connected_components
from fundscope.operators.joins import lookup_join
from fundscope.storage import materialize

# Maximum salt buckets per family, used both to count its members and to join the result back.
_NUM_SALT_BUCKETS = 4096


def _with_family_stats(members: DataFrame) -> DataFrame:
    """Return each node with its component's minimum id and size, salting to handle skew."""
    salted = members.withColumn("slice", pmod(xxhash64("node"), lit(_NUM_SALT_BUCKETS)))
    family_window = Window.partitionBy("component")
    family_stats = salted.groupBy("component", "slice").agg(
        F.min(F.min("node")).over(family_window).alias("family_id"),
        F.sum(count("*")).over(family_window).alias("family_size"),
    )
    enriched = salted.join(family_stats, ["component", "slice"])
    return enriched.selectExpr("node AS project_id", "family_id", "family_size")


def find_award_families(
    records: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Assign each project to a family: its connected component in the graph of FOLLOWS links.

    Links are treated as undirected. Links to an id with no record are ignored, so two awards are
    not connected just because they follow the same missing id.
    """
    projects = materialize(records.select("project_id").distinct())
    follows_links = (
        records.select("project_id", inline("links"))
        .filter("rel = 'FOLLOWS'")
        .selectExpr("project_id AS a", "substring_index(href, '/', -1) AS b")
    )
    edges = lookup_join(follows_links.distinct(), projects.toDF("b"), "b", "a")
    families = _with_family_stats(connected_components(edges, edges_per_block))
    return projects.join(families, "project_id", "left").selectExpr(
        "project_id",
        "nvl(family_id, project_id) AS family_id",
        "nvl(family_size, 1) AS family_size",
    )
