"""Discover research themes beyond the fixed categories by clustering project abstracts.

Placeholder text and taxonomy keywords are removed first so that neither can form a theme.
Projects are then clustered by cosine distance on hashed TF-IDF vectors (spherical k-means).
With one cluster per theme, k-means tends to split some topics and conflate others, so it runs
with several times as many clusters and the closest ones are merged. Each theme is labelled with
its most frequent words, weighted by inverse document frequency.
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    get,
    inline,
    lit,
    log,
    lower,
    regexp_replace,
    size,
    sort_array,
    struct,
    unwrap_udt,
    when,
    xxhash64,
    year,
)

from fundscope.functions.keywords import TEXT_FIELDS, Taxonomy, labelled_text
from fundscope.functions.literals import literal_array
from fundscope.functions.scoring import LIST_SEPARATOR
from fundscope.learning.features import (
    NUM_FEATURES,
    MAX_ITERATIONS,
    warn_unless_converged,
    tokenize,
)
from fundscope.operators.ranking import latest_per_key, top_per_group
from fundscope.operators.records import resolve_fund_dates
from fundscope.storage import materialize

NUM_THEMES = 12
TOP_WORDS_PER_THEME = 10

# Common placeholders for missing text, normalized to letters only. Any other text repeated
# across many projects is boilerplate and is also treated as a placeholder.
PLACEHOLDERS = (
    "na",
    "none",
    "notapplicable",
    "notavailable",
    "notprovided",
    "notsupplied",
    "tbc",
)
_BOILERPLATE_SHARE = 0.005
_BOILERPLATE_PROJECTS = 10

_CLUSTERS_PER_THEME = 4
_TOLERANCE = 0.01
_SEED = 7

_PROJECT_COLUMNS = ("project_id", "lead_funder", "start_year")


@dataclass(frozen=True)
class _DocumentFrequencies:
    """Document frequency limits that exclude words too common or too rare to define a theme."""

    projects: int

    @property
    def least(self) -> int:
        return min(1 + self.projects // 50, 3)

    @property
    def most(self) -> float:
        return max(0.4 * self.projects, 5)


def _nullify_placeholders(projects: DataFrame) -> DataFrame:
    def fingerprint(text: Column | str) -> Column:
        return xxhash64(regexp_replace(lower(text), r"\P{L}+", ""))

    min_count = max(_BOILERPLATE_SHARE * projects.count(), _BOILERPLATE_PROJECTS)
    text_hashes = projects.select(
        explode(array_distinct(array(*map(fingerprint, TEXT_FIELDS))))
    )
    # Safe to collect: _BOILERPLATE_SHARE limits the result to a few hundred rows.
    boilerplate_rows = (
        text_hashes.groupBy("col").count().filter(col("count") >= min_count).collect()
    )
    placeholder_hashes = array(*(xxhash64(lit(text)) for text in PLACEHOLDERS))
    excluded_hashes = concat(
        placeholder_hashes,
        literal_array((row.col for row in boilerplate_rows), "bigint"),
    )
    return projects.withColumns(
        {
            c: when(~array_contains(excluded_hashes, fingerprint(c)), col(c))
            for c in TEXT_FIELDS
        }
    )


def _tokenize_latest_records(records: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Tokenize only each project's latest record, so duplicate records cannot form a theme."""
    latest = latest_per_key(resolve_fund_dates(records), ["project_id"], ["record_no"])
    with_start_year = latest.withColumn("start_year", year("start_date").cast("bigint"))
    projects = _nullify_placeholders(
        materialize(with_start_year.select(*_PROJECT_COLUMNS, *TEXT_FIELDS))
    )
    words = array_distinct(tokenize(labelled_text(taxonomy, replacement=" ")["text"]))
    return projects.select(*_PROJECT_COLUMNS, words.alias("words"))


def _with_features(projects: DataFrame, freq_limits: _DocumentFrequencies) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="words", outputCol="flags"
    )
    hashed = hashing_tf.transform(projects)
    doc_freq = np.array(IDF(inputCol="flags", outputCol="features").fit(hashed).docFreq)
    within_limits = (doc_freq >= freq_limits.least) & (doc_freq <= freq_limits.most)
    idf_weights = within_limits * np.log(
        (freq_limits.projects + 1) / np.maximum(doc_freq, 1)
    )
    scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="flags", outputCol="features"
    )
    return materialize(scaler.transform(hashed).drop("flags"))


def _merge_clusters(cluster_sums: np.ndarray, themes: int) -> list[tuple[int, ...]]:
    """Greedily merge cluster sums (size * centroid), choosing the pair with the smallest loss of norm."""
    groups = [(cluster,) for cluster in range(len(cluster_sums))]
    gram_matrix = cluster_sums @ cluster_sums.T

    @cache
    def norm(group: tuple[int, ...]) -> float:
        return np.sqrt(gram_matrix[np.ix_(group, group)].sum())

    while len(groups) > themes:
        merge_costs = {
            (a, b): norm(a) + norm(b) - norm(a + b) for a, b in combinations(groups, 2)
        }
        left, right = min(merge_costs, key=merge_costs.get)
        groups = [group for group in groups if group not in (left, right)] + [
            left + right
        ]
    return sorted(groups, key=norm, reverse=True)


def _with_theme(featurized: DataFrame, themes: int) -> DataFrame:
    model = KMeans(
        k=themes * _CLUSTERS_PER_THEME,
        distanceMeasure="cosine",
        initMode="random",
        tol=_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        seed=_SEED,
    ).fit(featurized)
    warn_unless_converged("the themes", model.summary.numIter)
    centroids = np.array(model.clusterCenters())
    cluster_sums = (
        centroids * np.array(model.summary.clusterSizes)[: len(centroids), None]
    )
    cluster_to_theme = np.zeros(len(cluster_sums), int)
    for theme_id, group in enumerate(_merge_clusters(cluster_sums, themes), start=1):
        cluster_to_theme[list(group)] = theme_id
    theme_no = get(
        literal_array(cluster_to_theme.tolist(), "bigint"), col("prediction")
    )
    return model.transform(featurized).select(
        *_PROJECT_COLUMNS, "words", theme_no.alias("theme_no")
    )


def _top_words_per_theme(
    project_themes: DataFrame, freq_limits: _DocumentFrequencies
) -> DataFrame:
    """Return one row per theme with its top words by TF-IDF."""
    grouped = project_themes.select("theme_no", explode("words").alias("word")).groupBy(
        "word", "theme_no"
    )
    word_stats = (
        grouped.count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("holders"),
            collect_list(struct("theme_no", "count")).alias("uses"),
        )
    )
    candidate_words = word_stats.filter(col("holders") <= freq_limits.most).select(
        "*", inline("uses")
    )
    tf_idf = col("count") * log((freq_limits.projects + 1) / col("holders"))
    top_words = top_per_group(
        candidate_words, ["theme_no"], [tf_idf.desc(), "word"], TOP_WORDS_PER_THEME
    )
    ranked_words = sort_array(collect_list(struct("list_no", "word")))["word"]
    typical_words = array_join(ranked_words, LIST_SEPARATOR).alias("typical_words")
    return top_words.groupBy("theme_no").agg(typical_words)


def assign_project_themes(
    records: DataFrame, taxonomy: Taxonomy = (), themes: int = NUM_THEMES
) -> DataFrame:
    """Assign each project a theme_no and typical_words; both are null if it has no usable features.

    The number of themes is capped at the square root of the number of projects.
    """
    projects = materialize(_tokenize_latest_records(records, taxonomy))
    null_theme_exprs = (
        *_PROJECT_COLUMNS,
        "bigint(NULL) AS theme_no",
        "string(NULL) AS typical_words",
    )
    freq_limits = _DocumentFrequencies(projects.filter(size("words") > 0).count())
    if not freq_limits.projects:
        return projects.selectExpr(*null_theme_exprs)
    featurized = _with_features(projects, freq_limits)
    has_features = exists(unwrap_udt("features")["values"], lambda value: value > 0)
    if featurized.filter(has_features).isEmpty():
        return projects.selectExpr(*null_theme_exprs)

    num_themes = min(themes, math.isqrt(freq_limits.projects))
    clustered = materialize(_with_theme(featurized.filter(has_features), num_themes))
    labelled = clustered.join(
        broadcast(_top_words_per_theme(clustered, freq_limits)), "theme_no"
    ).drop("words")
    return (
        featurized.filter(~has_features)
        .selectExpr(*null_theme_exprs)
        .unionByName(labelled)
    )


def theme_portfolios(project_themes: DataFrame) -> DataFrame:
    """Count projects by theme, funder and start year. Every project is counted exactly once."""
    grouped = project_themes.groupBy(
        "theme_no", "typical_words", "lead_funder", "start_year"
    )
    return grouped.agg(count("*").alias("projects"))
