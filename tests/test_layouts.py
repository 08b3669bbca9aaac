"""Output schema contract tests for queries that have no reference SQL."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from fundscope.catalog import discover_queries
from tests.test_queries_against_sql import SQL_STATEMENTS

EXPECTED_SCHEMAS = {
    "page_scan": """page_no bigint, readable boolean, stated_page bigint, page_size bigint,
        total_pages bigint, total_size bigint, records bigint""",
    "validate_records": """page_no bigint, record_pos bigint, is_valid boolean,
        reject_reason string""",
    "parse_project_records": """page_no bigint, record_pos bigint, project_id string, title string,
        status string, lead_funder string, grant_category string, department string,
        abstract_text string, tech_abstract_text string, potential_impact string, start_ms bigint,
        end_ms bigint, start_date date, end_date date, project_url string""",
    "page_cap_trial": """page_no bigint, record_pos bigint, project_id string, title string,
        status string, lead_funder string, grant_category string, department string,
        start_date date, end_date date, project_url string""",
    "recent_page_cutoff": """page_no bigint, earliest_start timestamp, kept boolean""",
    "decode_entities": """record_no bigint, title string, abstract_text string,
        tech_abstract_text string, potential_impact string""",
    "tag_keywords": """record_no bigint, project_id string, category string, keyword string,
        found_in string""",
    "funder_tag_load": """project_id string, title string, status string, lead_funder string,
        grant_category string, start_date date, end_date date, category string, keyword string,
        found_in string, project_url string, ingested_at timestamp""",
    "funder_tag_backfill": """project_id string, title string, status string, lead_funder string,
        grant_category string, start_date date, end_date date, category string, keyword string,
        found_in string, project_url string, ingested_at timestamp""",
    "recent_tag_load": """project_id string, title string, status string, lead_funder string,
        grant_category string, start_date date, end_date date, category string, keyword string,
        found_in string, project_url string, ingested_at timestamp""",
    "all_funder_project_load": """project_id string, title string, status string,
        lead_funder string, grant_category string, department string, start_date date,
        end_date date, project_url string, ingested_at timestamp""",
    "all_funder_tag_load": """project_id string, title string, status string, lead_funder string,
        grant_category string, start_date date, end_date date, category string, keyword string,
        found_in string, project_url string, ingested_at timestamp""",
    "skipped_record_log": """page_no bigint, record_pos bigint, project_id string,
        reject_reason string, bad_fields string, original string, ingested_at timestamp""",
    "publish_warehouse": """layer string, object_name string, row_count bigint, projects bigint,
        last_ingested_at timestamp""",
    "landscape_reload": """project_id string, title string, status string, lead_funder string,
        grant_category string, department string, start_date date, end_date date,
        project_url string, ingested_at timestamp, start_year bigint, end_year bigint,
        duration_months bigint, started_last_2_years boolean, currently_active boolean,
        starting_soon boolean""",
    "weekly_refresh": """project_id string, title string, status string, lead_funder string,
        grant_category string, start_date date, end_date date, compute_score bigint,
        keyword_count bigint, categories_flagged string, keywords_matched string,
        project_url string, ingested_at timestamp, priority string, starting_soon boolean,
        days_to_start bigint""",
    "run_counters": """page_no bigint, parsed bigint, skipped bigint, funder_matches bigint,
        tag_rows bigint, parsed_so_far bigint, funder_matches_so_far bigint,
        tag_rows_so_far bigint""",
    "tag_run_summary": """category string, projects bigint, total_projects bigint,
        total_tag_rows bigint""",
    "project_run_summary": """lead_funder string, records bigint, list_no bigint,
        total_records bigint, total_funders bigint""",
    "taxonomy_csv_load": """category string, keyword string""",
    "page_cache_gaps": """first_page bigint, last_page bigint, missing_pages bigint,
        unreadable_pages bigint""",
    "record_schema_drift": """field_name string, json_type string, records bigint,
        first_page bigint, last_page bigint, is_declared boolean""",
    "taxonomy_drift": """category string, keyword string, config_rows bigint, csv_rows bigint""",
    "taxonomy_change_impact": """record_no bigint, project_id string, tags_gained bigint,
        tags_lost bigint, old_score bigint, new_score bigint""",
    "whole_word_audit": """keyword string, category string, matched_records bigint,
        whole_word_records bigint, inside_word_share double""",
    "publish_project_messages": """page_no bigint, record_pos bigint, msg_key string,
        msg_value string""",
    "stream_tag_messages": """msg_offset bigint, project_id string, title string, status string,
        lead_funder string, grant_category string, start_date date, end_date date, category string,
        keyword string, found_in string, project_url string, ingested_at timestamp""",
    "dead_letter_replay": """msg_partition bigint, msg_offset bigint, fix_no bigint,
        project_id string, title string, status string, lead_funder string, grant_category string,
        start_date date, end_date date, category string, keyword string, found_in string,
        project_url string, ingested_at timestamp""",
    "stream_page_relay": """project_id string, title string, status string, lead_funder string,
        grant_category string, start_date date, end_date date, category string, keyword string,
        found_in string, project_url string, ingested_at timestamp""",
    "stream_dead_letters": """msg_offset bigint, dead_key string, original string,
        error_type string, error_text string""",
    "stream_signal_upsert": """project_id string, title string, compute_score bigint,
        keyword_count bigint, categories_flagged string, keywords_matched string, priority string,
        last_offset bigint""",
    "stream_priority_alerts": """project_id string, priority string, msg_offset bigint,
        sent_at timestamp, title string, compute_score bigint""",
    "stream_hourly_health": """hour_start timestamp, messages bigint, dead_letters bigint,
        tagged_messages bigint, tag_rows bigint""",
    "stream_drop_replays": """msg_offset bigint, msg_key string, msg_value string,
        sent_at timestamp""",
    "approx_duration_quantiles": """lead_funder string, grant_category string, projects bigint,
        p25_days bigint, p50_days bigint, p75_days bigint, p95_days bigint""",
    "approx_keyword_reach": """keyword string, month_start date, row_count bigint,
        projects_in_month bigint, projects_so_far bigint""",
    "similar_projects": """project_id string, similar_project_id string, shared_keywords bigint,
        similarity double""",
    "keyword_candidates": """category string, word string, records bigint, category_records bigint,
        category_share double, list_no bigint""",
    "missed_signal_scores": """record_no bigint, category string, has_keyword boolean,
        held_out boolean, score double""",
    "missed_signal_shortlist": """category string, project_id string, list_no bigint, score double,
        record_no bigint, title string, lead_funder string, department string, end_date date,
        tagged_before boolean""",
    "predict_missing_funder": """record_no bigint, project_id string, lead_funder string,
        held_out boolean, predicted_funder string""",
    "research_themes": """theme_no bigint, typical_words string, lead_funder string,
        start_year bigint, projects bigint""",
}


def test_every_query_without_reference_sql_has_expected_schema():
    assert EXPECTED_SCHEMAS.keys() == discover_queries().keys() - SQL_STATEMENTS.keys()


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_matches_expected_schema(name, result):
    schema = from_arrow_schema(result.schema)
    actual = [[field.name, field.dataType.simpleString()] for field in schema]
    assert actual == [column.split() for column in EXPECTED_SCHEMAS[name].split(",")]
