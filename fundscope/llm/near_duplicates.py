"""Near-duplicate document detection using MinHash LSH with tensored banding.

Documents with identical shingle sets are collapsed into one node. An LSH table key is a pair of
half-band hashes ("halves"), and nodes that share a key share a bucket. Links within a bucket are
found without enumerating all its pairs:

1. Each node is verified against one pivot, the most central node with which it shares a key. This
   connects a duplicate group of any size with about one comparison per member.
2. The LSH tables are built from only the halves that still span multiple components. Within each
   bucket, only nodes from different components are compared, in tiles of bounded size. Exact
   overlap bounds prune nearly all of these pairs, and the rest are verified.

Verification compares the full shingle sets. No bucket is capped or sampled.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fundscope.llm.frames import unnest_input_columns, nest_input_columns
from fundscope.llm.shingles import BandingConfig, shingle_array, shingle_sketch
from fundscope.llm.tiles import find_candidate_pairs, meets_similarity_threshold
from fundscope.operators.components import connected_components
from fundscope.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter,
    salted_lookup,
)
from fundscope.operators.ranking import top_per_group
from fundscope.storage import materialize

TILE = 2048
_CROWD = 64


def _row_key() -> Column:
    """Return a composite key that distinguishes rows even when doc_id is null or duplicated."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def _deduplicate_by_key(
    rows: DataFrame, key: str, *order_by: Column | str
) -> DataFrame:
    return top_per_group(rows, [key], order_by, 1).drop("list_no")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct shingle set, keeping the sketch with the lowest doc_id."""
    order_by = (asc_nulls_last("row_key.doc_id"), "row_key.text_hash")
    deduplicated = _deduplicate_by_key(
        sketches.filter("n_shingles > 0"), "set_key", *order_by
    )
    return materialize(deduplicated.withColumn("node", monotonically_increasing_id()))


def _filter_cross_component_halves(halves: DataFrame) -> DataFrame:
    """Keep the (half, place, node, label) rows that can form a key connecting two components.

    Both halves of such a key must span multiple components, which filters out most nodes. A node's
    `company` is a centrality score: the sum of the node counts (`holders`) of its halves.
    """
    is_cross_component = (F.min("label") != F.max("label")).alias("several")
    half_stats = halves.groupBy("half").agg(
        F.count("*").alias("holders"), is_cross_component
    )
    shared = materialize(half_stats.filter("several").drop("several"))
    by_node = Window.partitionBy("node")
    df = lookup_join(
        halves["half", "place", "node", "label"], shared, "half", "node"
    ).withColumns(
        {
            "company": F.sum("holders").over(by_node),
            "last_place": F.max("place").over(by_node),
        }
    )
    return materialize(df.filter("company > holders"))


def _filter_nodes_by_halves(rows: DataFrame, halves: DataFrame) -> DataFrame:
    """Filter `rows`, which has one row per node, to the nodes present in `halves`."""
    node_ids = materialize(halves.filter("place = last_place").select("node"))
    return rows.join(broadcast_if_small(node_ids), "node")


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return (node, shingles) rows for the given nodes."""
    keys = materialize(nodes["row_key", "node"])
    texts = prefilter(
        docs.select(_row_key().alias("row_key"), "text"), keys.select("row_key")
    )
    df = _deduplicate_by_key(texts, "row_key", "row_key").join(keys, "row_key")
    return materialize(
        df.select("node", shingle_array("text", shingle_words).alias("shingles"))
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the pairs (a, b) whose full shingle sets meet the similarity threshold."""
    joined = pairs
    for side, other_side in ("ab", "ba"):
        joined = salted_lookup(joined, sets.toDF(side, f"set_{side}"), side, other_side)
    overlap = size(array_intersect("set_a", "set_b")).cast("bigint")
    total_size = size("set_a").cast("bigint") + size("set_b")
    return materialize(
        joined.filter(
            meets_similarity_threshold(overlap, total_size, similarity)
        ).select("a", "b")
    )


def _pivot_pairs(halves: DataFrame, attempt: int) -> DataFrame:
    """Pair each node with its most frequent pivot from another component, given two or more votes.

    A half's pivot is its most central node (by `company`); later attempts add jitter to that score.
    """
    jitter = 64 + pmod(xxhash64(lit(attempt), "node"), lit(64 if attempt else 1))
    priority = struct((col("company") * jitter).alias("strength"), "node", "label")
    pivots = materialize(halves.groupBy("half").agg(F.max(priority).alias("pivot")))
    with_pivots = lookup_join(halves, pivots, "half", "node").filter(
        "label != pivot.label"
    )
    pairs = with_pivots.selectExpr("pivot.node AS a", "node AS b").repartition("b")
    votes = pairs.groupBy("a", "b").count()
    return materialize(
        _deduplicate_by_key(votes.filter("count > 1"), "b", desc("count"), "a")[
            "a", "b"
        ]
    )


def _link_to_pivots(
    halves: DataFrame, sets: DataFrame, similarity: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return verified links to pivots and the halves that still span multiple components.

    Hot halves are retried with new pivots while each attempt cuts their component count by half.
    """
    is_hot = col("holders") > _CROWD
    links, pending = None, halves
    remaining = halves.filter(is_hot).count()
    for attempt in count():
        new_links = _verified(_pivot_pairs(pending, attempt), sets, similarity)
        links = new_links if links is None else links.union(new_links)
        labelled = lookup_join(
            halves, connected_components(links), "node", "half", "left"
        )
        halves = _filter_cross_component_halves(
            labelled.withColumn("label", coalesce("component", "node"))
        )
        pending = halves.filter(is_hot)
        prev_remaining = remaining
        remaining = pending.filter("label = node").count()
        if remaining <= _CROWD or 2 * remaining > prev_remaining:
            return links, halves


def _prune_unlinkable_nodes(
    nodes: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the sketches of nodes that can still be linked, with an upper bound on their overlap.

    `shareable` counts a node's shingles that also occur in another node. This prunes, in linear
    time, large groups of documents that share only a template.
    """
    shingles = sets.select("node", explode("shingles"))
    doc_freq = shingles.groupBy("col").agg(
        F.min("node").alias("node"), F.count("*").alias("nodes")
    )
    unique_counts = (
        doc_freq.filter("nodes = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    bounded = nodes.join(unique_counts, "node", "left").selectExpr(
        "node",
        "n_shingles",
        "n_shingles - nvl(own, 0) AS shareable",
        "halves",
        "parity",
    )
    can_match = meets_similarity_threshold(
        col("shareable"), expr("n_shingles + shareable"), similarity
    )
    return materialize(bounded.filter(can_match))


def _build_lsh_buckets(halves: DataFrame) -> DataFrame:
    """Return (bucket, table, node, label) per pair of halves; `table` is the later half's index."""
    return (
        halves.groupBy("node", "label")
        .agg(sort_array(collect_list(struct("place", "half"))).alias("shared"))
        .selectExpr("*", "posexplode(shared) AS (place, one)")
        .withColumn("other", expr("explode(slice(shared, place + 2, size(shared)))"))
        .selectExpr("xxhash64(one.half, other.half)", "other.place", "node", "label")
        .toDF("bucket", "table", "node", "label")
    )


def _filter_cross_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the bucket's size and most frequent label."""
    label_counts = members.groupBy("bucket", "label").count()
    buckets = label_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        max_by("label", "count").alias("main_label"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return lookup_join(
        members, materialize(buckets.filter("outsiders > 0")), "bucket", "node"
    )


def _links(
    docs: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    similarity: Fraction,
    tile: int,
) -> DataFrame:
    """Return enough verified links (a, b) to connect any similar nodes that share a table key."""
    all_halves = nodes.selectExpr(
        "node", "node AS label", "posexplode(halves) AS (place, half)"
    )
    halves = _filter_cross_component_halves(all_halves)
    if halves.isEmpty():
        return halves.selectExpr("node AS a", "node AS b")
    sets = _build_shingle_sets(
        docs, _filter_nodes_by_halves(nodes, halves), shingle_words
    )
    links, halves = _link_to_pivots(halves, sets, similarity)
    if halves.isEmpty():
        return links

    candidates = _prune_unlinkable_nodes(
        _filter_nodes_by_halves(nodes, halves),
        _filter_nodes_by_halves(sets, halves),
        similarity,
    )
    members = _filter_cross_component_buckets(
        materialize(_build_lsh_buckets(halves.join(candidates, "node", "left_semi")))
    )
    pairs = materialize(
        find_candidate_pairs(members.join(candidates, "node"), similarity, tile)
    )
    return links.union(_verified(pairs, sets, similarity))


def _assign_group_ids(
    sketches: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return (set_key, group_id) for shingle sets that are linked or occur in several documents."""
    components = broadcast_if_small(connected_components(links))
    linked = materialize(nodes["node", "set_key", "row_key"].join(components, "node"))
    min_ids = linked.groupBy("component").agg(F.min("row_key.doc_id").alias("group_id"))
    by_link = lookup_join(linked, materialize(min_ids), "component", "node")[
        "set_key", "group_id"
    ]
    by_set = sketches.filter("n_shingles > 0").selectExpr(
        "set_key", "row_key.doc_id AS group_id"
    )
    candidate_ids = by_link.union(by_set).groupBy("set_key")
    groups = candidate_ids.agg(
        F.min("group_id").alias("group_id"), F.count("*").alias("offers")
    )
    return materialize(groups.filter("offers > 1").drop("offers"))


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    banding: BandingConfig,
    tile: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(10_000)
    sketch = shingle_sketch("text", shingle_words, banding).alias("sketch")
    sketches = materialize(
        docs.select(_row_key().alias("row_key"), sketch)["row_key", "sketch.*"]
    )
    nodes = _build_nodes(sketches)
    links = _links(docs, nodes, shingle_words, similarity, tile)
    grouped = lookup_join(
        sketches,
        _assign_group_ids(sketches, nodes, links),
        "set_key",
        "row_key",
        "left",
    )
    return grouped.selectExpr(
        "row_key",
        "row_key.doc_id",
        "n_shingles",
        "nvl(group_id, row_key.doc_id) AS component_id",
    ).withColumn("kept", expr("doc_id <=> component_id"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: BandingConfig = BandingConfig(),
    tile: int = TILE,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's lowest doc_id) and kept per row.

    Two documents are linked when the Jaccard similarity of their shingles is at least `threshold`.
    `banding.miss_chance(threshold)` bounds the false-negative rate; there are no false positives.

    Null texts and texts without words are never linked. Rows that share a doc_id are treated as
    separate documents, and all rows with a component's lowest id are kept. The component_id is null
    only if every doc_id in the component is null.
    """
    return _assign_duplicate_groups(docs, shingle_words, threshold, banding, tile).drop(
        "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return the input rows that `near_duplicates` marks as kept, with all columns unchanged."""
    grouped = _assign_duplicate_groups(docs, shingle_words, threshold, banding, TILE)
    duplicate_keys = materialize(
        grouped.filter("NOT kept").select("row_key").distinct()
    )
    hinted_keys = broadcast_if_small(duplicate_keys)
    return unnest_input_columns(
        nest_input_columns(docs, row_key=_row_key()).join(
            hinted_keys, "row_key", "left_anti"
        )
    )
