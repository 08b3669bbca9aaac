"""DuckDB SQL implementation of date resolution, used as an independent check of the Spark code."""


def _epoch_ms_to_date_sql(millis: str) -> str:
    return f"""CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999
                    THEN DATE '1970-01-01' + floor({millis} / 86400000)::INTEGER END"""


RESOLVE_FUND_DATES = f"""
SELECT *, {_epoch_ms_to_date_sql("start_ms")} AS start_date, {_epoch_ms_to_date_sql("end_ms")} AS end_date
FROM (SELECT record_no, project_id, coalesce(start_ms, fund.start_ms) AS start_ms,
             coalesce(end_ms, fund.end_ms) AS end_ms
      FROM (SELECT *, list_filter(links, lambda link: link.rel = 'FUND')[1] AS fund
            FROM project_records))"""
