"""DuckDB reference queries that independently validate the planning reports with exact results.

These queries favour clarity over performance and are only suitable for small datasets.
"""

from fundscope.plans.queries_sql import FUNDER, TODAY, WITH_MODELS, priority

_WITH_CATEGORIES = f"""{WITH_MODELS}, project_categories AS (
    SELECT DISTINCT project_id, category FROM stage_all_tags
)"""

FUNDER_RANK_BY_GRANT = f"""{WITH_MODELS}
SELECT grant_category, lead_funder, count(*) AS projects,
       count(*) / sum(count(*)) OVER (PARTITION BY grant_category) AS project_share,
       rank() OVER (PARTITION BY grant_category ORDER BY count(*) DESC) AS funder_rank
FROM stage_projects WHERE grant_category IS NOT NULL GROUP BY grant_category, lead_funder"""

TAG_COVERAGE_BY_FUNDER = f"""{_WITH_CATEGORIES}
SELECT lead_funder, count(DISTINCT project_id) AS projects,
       count(DISTINCT project_id) FILTER (category IS NOT NULL) AS tagged_projects,
       tagged_projects / projects AS tagged_share,
       count(*) FILTER (category = 'ML_AI') AS ml_ai,
       count(*) FILTER (category = 'HPC_Simulation') AS hpc_simulation,
       count(*) FILTER (category = 'Data_Intensive') AS data_intensive,
       count(*) FILTER (category = 'Cloud_Infrastructure') AS cloud_infrastructure
FROM stage_projects LEFT JOIN project_categories USING (project_id) GROUP BY lead_funder"""

TOP_DEPARTMENTS = f"""{_WITH_CATEGORIES}
SELECT category, department, count(*) AS projects,
       row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, department) AS list_no
FROM funding_landscape_mart JOIN project_categories USING (project_id)
WHERE currently_active AND department IS NOT NULL
GROUP BY category, department QUALIFY list_no <= 10"""

ACTIVE_PROJECTS_BY_MONTH = f"""{_WITH_CATEGORIES}, spans AS (
    SELECT category, date_trunc('month', start_date) AS first_month,
           date_trunc('month', end_date) AS last_month
    FROM stage_projects JOIN project_categories USING (project_id) WHERE start_date <= end_date
)
SELECT category, month_start, count(*) AS running_projects,
       count(*) FILTER (month_start = first_month) AS starting_projects,
       count(*) FILTER (month_start = last_month) AS ending_projects
FROM (SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE
                AS month_start
      FROM spans)
GROUP BY ALL"""

EMERGING_KEYWORDS = f"""{WITH_MODELS}
SELECT keyword,
       count(*) FILTER ({TODAY} - start_date <= 730) AS recent_projects,
       count(*) FILTER ({TODAY} - start_date >= 731) AS earlier_projects,
       (recent_projects - earlier_projects) / nullif(earlier_projects, 0) * 100 AS growth_pct,
       coalesce(growth_pct > 25, false) AS is_accelerating
FROM stage_all_tags WHERE {TODAY} - start_date BETWEEN 0 AND 1461 GROUP BY keyword"""

CATEGORY_DEMAND_FORECAST = f"""{WITH_MODELS}, quarters AS (
    SELECT *, (DATE '2023-01-01' + to_months(3 * quarter_no::INTEGER))::DATE AS quarter_start
    FROM (SELECT category, unnest(range(1, 17)) AS quarter_no
          FROM (SELECT DISTINCT category FROM funded_quarters))
), fits AS (
    SELECT category, avg(coalesce(projects_funded, 0)) AS history_mean,
           regr_slope(coalesce(projects_funded, 0), quarter_no) AS slope,
           regr_intercept(coalesce(projects_funded, 0), quarter_no) AS intercept
    FROM quarters LEFT JOIN funded_quarters USING (category, quarter_start)
    WHERE quarter_no <= 12 GROUP BY category
)
SELECT category, quarter_start, greatest(intercept + slope * quarter_no, 0) AS forecast_projects,
       history_mean
FROM quarters JOIN fits USING (category) WHERE quarter_no > 12 AND history_mean > 0"""

_TRACKED = (
    "title, status, lead_funder, grant_category, department, start_date, end_date"
)

PROJECT_CHANGE_HISTORY = f"""
WITH loads AS (
    SELECT DISTINCT * FROM raw_projects WHERE lead_funder IS NOT NULL
), marked AS (
    SELECT *, struct_pack({_TRACKED}) IS DISTINCT FROM lag(struct_pack({_TRACKED}))
              OVER (PARTITION BY project_id ORDER BY ingested_at) AS changed
    FROM loads
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY project_id ORDER BY ingested_at)
              AS version_no
    FROM marked
)
SELECT project_id, version_no, {_TRACKED}, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY project_id ORDER BY version_no) AS valid_to,
       count(*) AS loads
FROM numbered GROUP BY project_id, version_no, {_TRACKED}"""

PRIORITY_TRANSITIONS = f"""
WITH loads AS (
    SELECT *, make_timestamp(epoch_us(ingested_at))::DATE AS loaded_on
    FROM raw_tags WHERE lead_funder = {FUNDER}
), held AS (
    SELECT project_id, load_day, keyword, arg_max(category, ingested_at) AS category
    FROM (SELECT DISTINCT project_id, loaded_on AS load_day FROM loads)
    JOIN loads USING (project_id)
    WHERE loaded_on <= load_day GROUP BY ALL
), scores AS (
    SELECT project_id, load_day,
           lag(count(DISTINCT category), 1, 0) OVER (PARTITION BY project_id ORDER BY load_day)
               AS old_score,
           count(DISTINCT category) AS new_score
    FROM held GROUP BY project_id, load_day
)
SELECT *, {priority("new_score")} AS priority FROM scores WHERE old_score != new_score"""

PROJECT_FAMILIES = """
WITH RECURSIVE follows AS (
    SELECT project_id AS a, string_split(link.href, '/')[-1] AS b
    FROM (SELECT project_id, unnest(links) AS link FROM project_records)
    WHERE link.rel = 'FOLLOWS' AND b IN (SELECT project_id FROM project_records)
), reached (project_id, kin) AS (
    SELECT project_id, project_id FROM project_records
    UNION
    SELECT project_id, b
    FROM reached JOIN (SELECT a, b FROM follows UNION SELECT b, a FROM follows) ON kin = a
)
SELECT project_id, min(kin) AS family_id, count(*) AS family_size
FROM reached GROUP BY project_id"""

FREQUENT_KEYWORD_SETS = """
WITH RECURSIVE held AS (
    SELECT *, count(DISTINCT project_id) OVER () AS total,
           count(*) OVER (PARTITION BY keyword) / total AS keyword_share
    FROM (SELECT DISTINCT project_id, keyword FROM raw_all_tags)
), subsets (project_id, members, total, by_chance) AS (
    SELECT project_id, [keyword], total, keyword_share FROM held
    UNION ALL
    SELECT project_id, list_append(members, keyword), held.total, by_chance * keyword_share
    FROM subsets JOIN held USING (project_id) WHERE keyword > members[-1] AND len(members) < 5
)
SELECT array_to_string(members, ', ') AS keywords, len(members) AS set_size, count(*) AS projects,
       count(*) / total AS support, count(*) / total / min(by_chance) AS lift
FROM subsets WHERE len(members) > 1 GROUP BY members, total
HAVING count(*) >= 5 AND count(*) * 200 >= total"""
