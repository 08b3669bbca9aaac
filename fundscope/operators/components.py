"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, nodes are ranked randomly, every node picks the lowest-ranked node it is known to
reach as its leader, and edges are rewritten between leaders. Each iteration removes a constant
fraction of the nodes and never adds an edge, so even a long chain takes O(log n) iterations.

A node considers all nodes reachable within a block of edges, not just its neighbours. Blocks are
randomly assigned and bounded in size, so a high-degree node's edges are spread across all of them.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from fundscope.operators.joins import lookup_join
from fundscope.storage import materialize

EDGES_PER_BLOCK = 200_000


def _min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes 0 to num_nodes - 1."""
    parents = np.arange(num_nodes)
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def _find_block_leaders(block: pd.DataFrame) -> pd.DataFrame:
    endpoints = np.concatenate([block["a"], block["b"]])
    ranks = np.concatenate([block["a_rank"], block["b_rank"]])
    nodes = (
        pd.DataFrame({"node": endpoints, "rank": ranks})
        .drop_duplicates("node")
        .sort_values("rank")
    )
    left, right = np.split(pd.Index(nodes["node"]).get_indexer(endpoints), 2)
    leaders = nodes.iloc[_min_reachable_nodes(len(nodes), left, right)]
    return leaders.rename(columns={"node": "leader"}).assign(
        node=nodes["node"].to_numpy()
    )


def _find_leaders(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    ranked = edges.withColumns(
        {f"{end}_rank": xxhash64(lit(seed), end) for end in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    block_leaders = (
        ranked.withColumn("block", pmod(xxhash64("a_rank", "b_rank"), lit(num_blocks)))
        .groupBy("block")
        .applyInPandas(
            _find_block_leaders, f"node {node_type}, leader {node_type}, rank bigint"
        )
    )
    if num_blocks == 1:
        return block_leaders.drop("rank")
    min_rank_leader = F.min(struct("rank", "leader"))["leader"]
    return block_leaders.groupBy("node").agg(min_rank_leader.alias("leader"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _replace_with_leaders(
    df: DataFrame, column: str, salt_by: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its leader, if any, salting on `salt_by` to avoid skew."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    joined = lookup_join(df, lookup, column, salt_by, "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return (node, component) rows for undirected edges (a, b) between string or integer ids.

    Each component is identified by one of its nodes. Nodes with no edge to another node are
    omitted. The input should not contain heavily duplicated edges.
    """
    leader_history = []
    while True:
        edges = materialize(edges.where("a != b"))
        num_blocks = max(math.ceil(edges.count() / edges_per_block), 1)
        leaders = materialize(
            _find_leaders(edges, num_blocks, seed=len(leader_history))
        )
        if num_blocks == 1:
            break
        leader_history.append(leaders)
        half_relabeled = _replace_with_leaders(edges, "a", "b", leaders).distinct()
        edges = _normalize_edges(
            _replace_with_leaders(half_relabeled, "b", "a", leaders)
        )
    for previous_leaders in reversed(leader_history):
        leaders = materialize(
            _replace_with_leaders(previous_leaders, "leader", "node", leaders)
        )
    return leaders.selectExpr("node", "leader AS component")
