"""The data tests and table audits in DuckDB SQL, as an independent check of the Spark code."""

from collections.abc import Iterable

from fundscope.plans.queries_sql import FUNDER, WITH_MODELS
from fundscope.tables import RAW_TABLES

_CATEGORIES = "'ML_AI', 'HPC_Simulation', 'Data_Intensive', 'Cloud_Infrastructure'"
_PRIORITIES = "'Critical', 'High', 'Medium', 'Low', 'None'"


def _union_all_sql(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(statements)


# Each test is (model, column, check, SQL clauses that select the violating values).
_TESTS = [
    *(
        (model, column, "not_null", f"WHERE {column} IS NULL GROUP BY {column}")
        for models, columns in (
            ("raw_tags raw_all_tags", "project_id keyword ingested_at"),
            ("raw_projects", "project_id lead_funder ingested_at"),
            ("stage_funder_tags stage_all_tags", "project_id keyword category"),
            ("keyword_tag_mart all_funder_tag_mart", "project_id keyword"),
            ("stage_projects funding_landscape_mart", "project_id lead_funder"),
            ("project_signal_mart", "project_id compute_score"),
            ("category_growth_mart", "category quarter_start"),
        )
        for model in models.split()
        for column in columns.split()
    ),
    *(
        (
            model,
            "project_id",
            "unique",
            "GROUP BY project_id HAVING count(project_id) > 1",
        )
        for model in ("stage_projects", "project_signal_mart", "funding_landscape_mart")
    ),
    *(
        (
            model,
            column,
            "accepted_values",
            f"WHERE {column} NOT IN ({values}) GROUP BY {column}",
        )
        for model, column, values in (
            ("stage_funder_tags", "category", _CATEGORIES),
            ("stage_all_tags", "category", _CATEGORIES),
            ("keyword_tag_mart", "category", _CATEGORIES),
            ("all_funder_tag_mart", "category", _CATEGORIES),
            ("category_growth_mart", "category", _CATEGORIES),
            ("project_signal_mart", "priority", _PRIORITIES),
        )
    ),
]

DATA_TEST_REPORT = WITH_MODELS + _union_all_sql(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name,
               coalesce(sum({"n" if check == "not_null" else 1}), 0)::BIGINT AS failures,
               failures = 0 AS passed
        FROM (SELECT count(*) AS n FROM {model} {violation_clauses})"""
    for model, column, check, violation_clauses in _TESTS
)

DATA_TEST_VIOLATIONS = WITH_MODELS + _union_all_sql(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name,
               {column}::VARCHAR AS value, count(*) AS row_count
        FROM {model} {violation_clauses}"""
    for model, column, check, violation_clauses in _TESTS
)

LOAD_HISTORY = _union_all_sql(
    f"""SELECT '{table.name}' AS model, load_day, count(*) AS row_count,
               count(DISTINCT project_id) AS projects,
               count(DISTINCT project_id) FILTER (is_first) AS new_projects
        FROM (SELECT project_id, make_timestamp(epoch_us(ingested_at))::DATE AS load_day,
                     ingested_at = min(ingested_at) OVER (PARTITION BY project_id) AS is_first
              FROM {table.name})
        GROUP BY load_day""" for table in RAW_TABLES
)

NULL_PROFILE = _union_all_sql(
    f"""SELECT '{table.name}' AS model, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_rows,
               count(DISTINCT project_id) FILTER ({column} IS NULL) AS projects
        FROM {table.name}"""
    for table in RAW_TABLES
    for column in table.columns
)

REPEATED_PROJECT_IDS = """
SELECT project_id, count(*) AS row_count, count(DISTINCT ingested_at) AS loads,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_projects GROUP BY project_id HAVING count(*) > 1"""

UNACCEPTED_CATEGORIES = WITH_MODELS + _union_all_sql(
    f"""SELECT '{raw_table}' AS model, category, count(*) AS row_count,
               count(DISTINCT project_id) AS projects,
               (SELECT count(*) FROM {view} WHERE {view}.category = loaded.category) AS staged_rows
        FROM {raw_table} AS loaded WHERE category NOT IN ({_CATEGORIES}) GROUP BY category"""
    for raw_table, view in (
        ("raw_tags", "stage_funder_tags"),
        ("raw_all_tags", "stage_all_tags"),
    )
)

TAG_GRAIN_CHECK = WITH_MODELS + _union_all_sql(
    f"""SELECT '{model}' AS model, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS pairs,
               count(*) FILTER (n > 1) AS repeated_pairs, coalesce(max(n), 0) AS most_rows,
               coalesce(max(n), 0) <= 1 AS passed
        FROM (SELECT count(*) AS n FROM {model} GROUP BY project_id, keyword)"""
    for model in ("raw_tags", "raw_all_tags", "keyword_tag_mart", "all_funder_tag_mart")
)

STALE_TAGS = f"""{WITH_MODELS}, loads AS (
    SELECT project_id, make_timestamp(epoch_us(max(ingested_at)))::DATE AS last_loaded
    FROM (SELECT project_id, ingested_at FROM raw_all_tags
          UNION ALL SELECT project_id, ingested_at FROM raw_projects)
    GROUP BY project_id
), seen AS (
    SELECT project_id, keyword, category, make_timestamp(epoch_us(ingested_at))::DATE AS last_seen
    FROM stage_all_tags
)
SELECT seen.*, last_loaded, last_loaded - last_seen AS days_stale
FROM seen JOIN loads USING (project_id) WHERE last_seen < last_loaded"""

_DIFFERING = ", ".join(
    f"CASE WHEN own.{column} IS DISTINCT FROM other.{column} THEN '{column}' END"
    for column in "title status grant_category start_date end_date category found_in".split()
)

TAG_TABLE_RECONCILIATION = f"""{WITH_MODELS}, other AS (
    SELECT DISTINCT ON (project_id, keyword) * FROM raw_all_tags
    WHERE lead_funder = {FUNDER} ORDER BY ingested_at DESC
)
SELECT project_id, keyword, 'differs' AS finding, concat_ws(', ', {_DIFFERING}) AS differing_columns
FROM stage_funder_tags AS own JOIN other USING (project_id, keyword) WHERE differing_columns != ''
UNION ALL
SELECT project_id, keyword, 'only_raw_tags', NULL
FROM stage_funder_tags ANTI JOIN other USING (project_id, keyword)
UNION ALL
SELECT project_id, keyword, 'only_raw_all_tags', NULL
FROM other ANTI JOIN stage_funder_tags USING (project_id, keyword)"""

FIELD_SIGNAL_QUALITY = f"""{WITH_MODELS}
SELECT category, keyword, count(*) AS projects,
       count(*) FILTER (list_contains(fields, 'abstractText')) AS in_abstract,
       count(*) FILTER (list_contains(fields, 'techAbstractText')) AS in_tech_abstract,
       count(*) FILTER (list_contains(fields, 'potentialImpact')) AS in_impact,
       count(*) FILTER (found_in = 'techAbstractText') AS tech_only,
       count(*) FILTER (found_in IS NULL OR found_in = '') AS no_field,
       in_tech_abstract / projects AS tech_share
FROM (SELECT *, string_split(found_in, ', ') AS fields FROM stage_all_tags)
GROUP BY category, keyword"""
