"""Column expressions for a project's compute score and priority tier.

The score is the number of distinct technology categories that a project matches, not the number
of keywords: ten machine-learning terms still score 1.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, get, lit, size, sort_array

from fundscope.functions.literals import literal_array

# Priority tiers and their scores, highest first. Any other score has no tier.
PRIORITY_SCORES = {"Critical": 4, "High": 3, "Medium": 2, "Low": 1}
NO_PRIORITY = "None"
LIST_SEPARATOR = ", "


def score_to_priority(score: Column) -> Column:
    """Map a score to the name of its priority tier."""
    tiers_asc = literal_array(
        sorted(PRIORITY_SCORES, key=PRIORITY_SCORES.get), "string"
    )
    return coalesce(get(tiers_asc, (score - 1).cast("int")), lit(NO_PRIORITY))


def score_columns(categories: Column, keywords: Column) -> dict[str, Column]:
    """Build score, priority and display columns from arrays of distinct categories and keywords."""
    score = size(categories).cast("bigint")
    return {
        "compute_score": score,
        "keyword_count": size(keywords).cast("bigint"),
        "categories_flagged": array_join(sort_array(categories), LIST_SEPARATOR),
        "keywords_matched": array_join(sort_array(keywords), LIST_SEPARATOR),
        "priority": score_to_priority(score),
    }
