"""DuckDB reference queries that independently verify the output of the table-to-table jobs."""

from fundscope.plans.queries_sql import FUNDER, WITH_MODELS

_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]"
_INSTANT = f"{_DAY}T{_CLOCK}:[0-5][0-9]([.][0-9]{{1,6}})?(Z|[+-]{_CLOCK})"


def _validated_cast_sql(column: str, pattern: str, kind: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'
                    THEN try_cast({column} AS {kind}) END AS {column}"""


_WITH_UPLOADS = f"""{WITH_MODELS}, typed_uploads AS (
    SELECT * REPLACE ({_validated_cast_sql("start_date", _DAY, "DATE")}, {_validated_cast_sql("end_date", _DAY, "DATE")},
                      {_validated_cast_sql("ingested_at", _INSTANT, "TIMESTAMPTZ")})
    FROM project_uploads
)"""

COERCE_UPLOAD_TYPES = f"""{_WITH_UPLOADS}
SELECT upload_no, project_id, start_date, end_date, ingested_at, year(start_date) AS start_year,
       strftime(start_date, '%Y-%m') AS start_month,
       'https://grants.example/project/' || project_id AS project_url
FROM typed_uploads"""

APPEND_PROJECT_UPLOADS = f"""{_WITH_UPLOADS}
SELECT * FROM raw_projects
UNION ALL
SELECT typed.* EXCLUDE (upload_no)
FROM typed_uploads AS typed JOIN project_uploads AS sent ON typed.upload_no = sent.upload_no
WHERE typed.project_id IS NOT NULL AND typed.ingested_at IS NOT NULL
  AND (typed.start_date IS NULL) = (sent.start_date IS NULL)
  AND (typed.end_date IS NULL) = (sent.end_date IS NULL)"""

MERGE_PROJECT_UPLOADS = f"""{_WITH_UPLOADS}, contenders AS (
    SELECT NULL::BIGINT AS upload_no, * FROM stage_projects
    UNION ALL
    SELECT * FROM typed_uploads
    WHERE project_id IS NOT NULL AND lead_funder IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT * EXCLUDE (upload_no),
       CASE WHEN upload_no IS NULL THEN 'kept'
            WHEN project_id IN (SELECT project_id FROM stage_projects) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (SELECT DISTINCT ON (project_id) * FROM contenders
      ORDER BY ingested_at DESC, upload_no DESC NULLS FIRST)"""

INCREMENTAL_SIGNAL_MERGE = f"""{WITH_MODELS}, actions AS (
    SELECT project_id, CASE WHEN bool_and(is_new) THEN 'inserted'
                            WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
    FROM (SELECT project_id, ingested_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AS is_new
          FROM raw_tags WHERE lead_funder = {FUNDER})
    GROUP BY project_id
)
SELECT * FROM project_signal_mart JOIN actions USING (project_id)"""

TAG_CSV_EXPORT = f"""{WITH_MODELS}
SELECT nullif(project_id, '') AS project_id, nullif(title, '') AS title,
       nullif(status, '') AS status, lead_funder, nullif(grant_category, '') AS grant_category,
       start_date, end_date, nullif(category, '') AS category, nullif(keyword, '') AS keyword,
       nullif(found_in, '') AS found_in, nullif(project_url, '') AS project_url, ingested_at
FROM stage_funder_tags"""

PROJECT_CSV_EXPORT = f"""{WITH_MODELS}
SELECT nullif(project_id, '') AS project_id, nullif(title, '') AS title,
       nullif(status, '') AS status, nullif(lead_funder, '') AS lead_funder,
       nullif(grant_category, '') AS grant_category, nullif(department, '') AS department,
       start_date, end_date, nullif(project_url, '') AS project_url, ingested_at
FROM stage_projects"""

ARCHIVE_SUPERSEDED_LOADS = """
    WITH loaded AS (
        SELECT 'raw_tags' AS raw_table, * FROM raw_tags
        UNION ALL BY NAME SELECT 'raw_all_tags' AS raw_table, * FROM raw_all_tags
        UNION ALL BY NAME SELECT 'raw_projects' AS raw_table, * FROM raw_projects),
    judged AS (
        SELECT *, ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
                  AND ingested_at < max(ingested_at) OVER same AS moves
        FROM loaded WINDOW same AS (PARTITION BY raw_table, project_id, lead_funder, keyword))
    SELECT raw_table, project_id,
           count(*) FILTER (NOT moves) AS kept_rows,
           count(*) FILTER (moves) AS archived_rows,
           min(ingested_at) FILTER (NOT moves) AS oldest_kept
    FROM judged GROUP BY raw_table, project_id"""
