"""DuckDB reference queries that independently verify the dashboard panels with preset filters."""

from fundscope.plans.queries_sql import TODAY, WITH_MODELS

_WITH_SHOWN = f"""{WITH_MODELS}, shown_signals AS (
    SELECT * FROM project_signal_mart
    WHERE compute_score <= 4 AND status IS NOT NULL AND grant_category IS NOT NULL
      AND start_date IS NOT NULL
), shown_tags AS (
    SELECT * FROM stage_funder_tags SEMI JOIN shown_signals USING (project_id)
), shown_projects AS (
    SELECT * FROM funding_landscape_mart WHERE grant_category IS NOT NULL AND start_date IS NOT NULL
)"""

_BY_SCORE = (
    "row_number() OVER (ORDER BY compute_score DESC, start_date DESC, project_id)"
)

SIGNAL_PROJECT_LIST = f"""{WITH_MODELS}
SELECT project_id, {_BY_SCORE} AS list_no, priority, compute_score, title, status, grant_category,
       start_date, end_date, categories_flagged, keywords_matched,
       'https://grants.example/project/' || project_id AS project_url
FROM project_signal_mart
WHERE priority IN ('Critical', 'High', 'Medium') AND status IN ('Active', 'Closed')
  AND grant_category IN ('Joint Development', 'Scoping Study', 'Skills Exchange', 'Pilot Voucher',
                         'Prototype Award', 'R&D Alliance')
  AND start_date BETWEEN DATE '2010-01-01' AND {TODAY}
  AND project_id IN (SELECT project_id FROM stage_funder_tags
                     WHERE category IN ('ML_AI', 'Cloud_Infrastructure'))"""

SIGNAL_ALERT_LIST = f"""{_WITH_SHOWN}
SELECT project_id, {_BY_SCORE} AS list_no, priority, compute_score, title, status, start_date,
       days_to_start, categories_flagged
FROM shown_signals WHERE starting_soon"""

SIGNAL_KPIS = f"""{_WITH_SHOWN}
SELECT count(*) AS projects_matched,
       count(*) FILTER (starting_soon) AS active_alerts,
       count(*) FILTER (compute_score >= 3) AS high_or_critical,
       count(*) FILTER (ingested_at >= TIMESTAMPTZ '2026-05-30 00:00:00+00')
           AS ingested_last_30_days,
       (SELECT count(*) FROM project_signal_mart) AS projects_total
FROM shown_signals"""

CATEGORY_BREAKDOWN = f"""{_WITH_SHOWN}
SELECT category, count(DISTINCT project_id) AS projects FROM shown_tags GROUP BY ALL"""

PRIORITY_DISTRIBUTION = f"""{_WITH_SHOWN}
SELECT priority, place::BIGINT AS list_no, count(project_id) AS projects
FROM (VALUES ('Critical', 1), ('High', 2), ('Medium', 3), ('Low', 4)) AS tiers (priority, place)
LEFT JOIN shown_signals USING (priority)
GROUP BY ALL"""

START_MONTH_TIMELINE = f"""{_WITH_SHOWN}
SELECT strftime(start_date, '%Y-%m') AS start_month, count(*) AS projects
FROM shown_signals GROUP BY ALL"""

CATEGORY_COOCCURRENCE = f"""{_WITH_SHOWN}, kept AS (
    SELECT list(category) AS categories FROM shown_tags GROUP BY project_id
    HAVING bool_or(category IN ('ML_AI', 'Data_Intensive'))
), axis AS (
    SELECT list(DISTINCT category) AS labels FROM stage_funder_tags
), cells AS (
    SELECT category_a, unnest(labels) AS category_b
    FROM (SELECT unnest(labels) AS category_a, labels FROM axis)
)
SELECT *, (SELECT count(*) FROM kept WHERE list_has_all(categories, [category_a, category_b]))
          AS projects
FROM cells"""

TOP_KEYWORDS = f"""{_WITH_SHOWN}
SELECT category, keyword, count(*) AS projects,
       row_number() OVER (ORDER BY count(*) DESC, category, keyword) AS list_no
FROM shown_tags WHERE category IN ('ML_AI', 'HPC_Simulation')
GROUP BY category, keyword QUALIFY list_no <= 30"""

FILTER_FACETS = f"""{WITH_MODELS}
SELECT * FROM (
    SELECT 'category' AS facet, category AS facet_value FROM stage_funder_tags
    UNION SELECT 'status', status FROM project_signal_mart
    UNION SELECT 'grant_category', grant_category FROM project_signal_mart
    UNION SELECT 'first_start', min(start_date)::VARCHAR FROM project_signal_mart
    UNION SELECT 'last_start', max(start_date)::VARCHAR FROM project_signal_mart
    UNION SELECT 'last_ingested',
                 strftime(make_timestamp(epoch_us(max(ingested_at))), '%Y-%m-%d %H:%M')
          FROM project_signal_mart
    UNION SELECT 'funder', lead_funder FROM funding_landscape_mart
    UNION SELECT 'landscape_grant_category', grant_category FROM funding_landscape_mart
    UNION SELECT 'start_year', start_year::VARCHAR FROM funding_landscape_mart
) WHERE facet_value IS NOT NULL"""

LANDSCAPE_PROJECT_LIST = f"""{WITH_MODELS}
SELECT project_id, row_number() OVER (ORDER BY start_date DESC, project_id) AS list_no,
       lead_funder, grant_category, title, status, start_date, end_date, project_url
FROM stage_projects
WHERE lead_funder IN ('Machines Board', 'Medicine Board', 'Enterprise Board')
  AND grant_category IN ('Standard Award', 'Doctoral Place', 'Joint Development')
  AND year(start_date) BETWEEN 2015 AND 2026"""

LANDSCAPE_KPIS = f"""{_WITH_SHOWN}
SELECT count(*) AS projects_matched,
       count(*) FILTER (currently_active) AS active_projects,
       count(DISTINCT lead_funder) AS funders,
       count(*) FILTER (started_last_2_years) AS recent_projects,
       (SELECT count(*) FROM stage_projects) AS projects_total
FROM shown_projects"""

PROJECTS_BY_FUNDER = f"""{_WITH_SHOWN}
SELECT lead_funder, count(*) AS projects FROM shown_projects GROUP BY ALL"""

TOP_GRANT_CATEGORIES = f"""{_WITH_SHOWN}
SELECT grant_category, count(*) AS projects,
       row_number() OVER (ORDER BY count(*) DESC, grant_category) AS list_no
FROM shown_projects GROUP BY grant_category QUALIFY list_no <= 12"""

FUNDER_YEAR_TREND = f"""{_WITH_SHOWN}
SELECT start_year, lead_funder, count(*) AS projects FROM shown_projects GROUP BY ALL"""
