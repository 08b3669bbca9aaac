"""The staging views and marts in plain DuckDB SQL, as an independent check of the Spark code.

The statements use the pinned settings and expect the raw tables to be registered by name.
"""

TODAY = "DATE '2026-06-29'"
FUNDER = "'Enterprise Board'"


def priority(score: str) -> str:
    """Return a SQL expression that maps a score to its priority tier."""
    return f"""CASE {score} WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High'
                            WHEN 4 THEN 'Critical' ELSE 'None' END"""


def _growth_sql(quarterly_table: str) -> str:
    return f"""
    SELECT category, quarter_start, projects_funded,
           total / depth AS trailing_baseline,
           depth AS baseline_quarters_available,
           CASE WHEN depth >= 2 AND total > 0
                THEN round(1000 * (projects_funded * depth - total) / total) / 10
           END AS growth_rate_pct,
           coalesce(depth >= 2 AND total > 0 AND 4 * projects_funded * depth > 5 * total, false)
               AS is_accelerating
    FROM (SELECT *, sum(projects_funded) OVER past AS total, count(*) OVER past AS depth
          FROM {quarterly_table}
          WINDOW past AS (PARTITION BY category ORDER BY quarter_start
                          ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))"""


# Shared WITH clause that defines every model as a CTE.
WITH_MODELS = f"""
WITH stage_funder_tags AS (
    SELECT DISTINCT ON (project_id, keyword) * FROM raw_tags
    WHERE lead_funder = {FUNDER} ORDER BY ingested_at DESC
), stage_all_tags AS (
    SELECT DISTINCT ON (project_id, keyword) * FROM raw_all_tags ORDER BY ingested_at DESC
), stage_projects AS (
    SELECT DISTINCT ON (project_id) * FROM raw_projects
    WHERE lead_funder IS NOT NULL ORDER BY ingested_at DESC
), keyword_tag_mart AS (
    SELECT *, contains(found_in, 'techAbstractText') IS TRUE AS is_tech_abstract_signal,
           row_number() OVER (ORDER BY start_date DESC NULLS LAST, project_id, category, keyword)
               AS list_no
    FROM stage_funder_tags
), all_funder_tag_mart AS (
    SELECT *, contains(found_in, 'techAbstractText') IS TRUE AS is_tech_abstract_signal
    FROM stage_all_tags
), project_signal_mart AS (
    SELECT *, {priority("compute_score")} AS priority,
           (start_date - {TODAY} BETWEEN -365 AND 90) IS TRUE AS starting_soon,
           start_date - {TODAY} AS days_to_start
    FROM (SELECT project_id,
                 max(COLUMNS('^(title|status|lead_funder|grant_category|start_date|end_date)$')),
                 count(DISTINCT category) AS compute_score,
                 count(*) AS keyword_count,
                 array_to_string(list_sort(list(DISTINCT category)), ', ') AS categories_flagged,
                 array_to_string(list_sort(list(keyword)), ', ') AS keywords_matched,
                 max(COLUMNS('^(project_url|ingested_at)$'))
          FROM stage_funder_tags GROUP BY project_id)
), funding_landscape_mart AS (
    SELECT *, year(start_date) AS start_year, year(end_date) AS end_year,
           date_diff('month', start_date, end_date) AS duration_months,
           ({TODAY} - start_date BETWEEN 0 AND 730) IS TRUE AS started_last_2_years,
           ({TODAY} BETWEEN start_date AND end_date) IS TRUE AS currently_active,
           (start_date - {TODAY} BETWEEN 0 AND 180) IS TRUE AS starting_soon
    FROM stage_projects
), funded_quarters AS (
    SELECT category, date_trunc('quarter', start_date)::DATE AS quarter_start,
           count(DISTINCT project_id) AS projects_funded
    FROM stage_all_tags WHERE start_date IS NOT NULL GROUP BY ALL
), category_growth_mart AS ({_growth_sql("funded_quarters")}
)"""

STAGE_FUNDER_TAGS = f"{WITH_MODELS} SELECT * FROM stage_funder_tags"
STAGE_ALL_TAGS = f"{WITH_MODELS} SELECT * FROM stage_all_tags"
STAGE_PROJECTS = f"{WITH_MODELS} SELECT * FROM stage_projects"
KEYWORD_TAG_MART = f"{WITH_MODELS} SELECT * FROM keyword_tag_mart"
ALL_FUNDER_TAG_MART = f"{WITH_MODELS} SELECT * FROM all_funder_tag_mart"
PROJECT_SIGNAL_MART = f"{WITH_MODELS} SELECT * FROM project_signal_mart"
FUNDING_LANDSCAPE_MART = f"{WITH_MODELS} SELECT * FROM funding_landscape_mart"
CATEGORY_GROWTH_MART = f"{WITH_MODELS} SELECT * FROM category_growth_mart"

CATEGORY_GROWTH_CALENDAR = f"""{WITH_MODELS}, calendar AS (
    SELECT category,
           unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE
               AS quarter_start
    FROM funded_quarters GROUP BY category
), all_quarters AS (
    SELECT category, quarter_start, coalesce(projects_funded, 0) AS projects_funded
    FROM calendar LEFT JOIN funded_quarters USING (category, quarter_start)
) {_growth_sql("all_quarters")}"""

BUILD_MARTS = f"""{WITH_MODELS}
SELECT 'category_growth_mart' AS model, 'table' AS stored_as, count(*) AS row_count,
       NULL::BIGINT AS projects
FROM category_growth_mart
""" + "\n".join(
    f"UNION ALL SELECT '{model}', '{stored_as}', count(*), count(DISTINCT project_id) FROM {model}"
    for model, stored_as in (
        ("stage_funder_tags", "view"),
        ("stage_all_tags", "view"),
        ("stage_projects", "view"),
        ("keyword_tag_mart", "table"),
        ("all_funder_tag_mart", "table"),
        ("project_signal_mart", "table"),
        ("funding_landscape_mart", "table"),
    )
)
