"""Tests that JSON and free-text queries match their pure-Python reference implementations."""

import json

import pytest

from fundscope.catalog import discover_queries
from fundscope.plans.queries_sql import (
    BUILD_MARTS,
    FUNDING_LANDSCAPE_MART,
    PROJECT_SIGNAL_MART,
)
from tests.support import brute_force
from tests.support.odd_tables import write_tables
from tests.support.rows import (
    assert_same_rows,
    run_sql,
    read_rows,
    collect_sorted_tuples,
)

FREE_TEXT_QUERIES = {
    "publish_project_messages",
    "stream_dead_letters",
    "skipped_record_log",
}
EXACT_MATCH_QUERIES = sorted(
    (discover_queries().keys() & vars(brute_force).keys()) - FREE_TEXT_QUERIES
)
EMPTY_RAW_TABLES = dict.fromkeys(["raw_tags", "raw_all_tags", "raw_projects"], ())


@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_query_matches_brute_force(data_dir, name, result):
    assert_same_rows(result, getattr(brute_force, name)(data_dir))


@pytest.mark.parametrize("name", ["publish_project_messages"])
def test_published_messages_match_expected_keys_and_payloads(data_dir, result):
    def index_by_position(messages, parse):
        return {
            (message["page_no"], message["record_pos"]): (
                message["msg_key"],
                parse(message["msg_value"]),
            )
            for message in messages
        }

    published = result.to_pylist()
    expected = index_by_position(brute_force.publish_project_messages(data_dir), dict)
    assert index_by_position(published, json.loads) == expected
    assert len(published) == len(expected)


@pytest.mark.parametrize("name", ["stream_dead_letters"])
def test_dead_letters_include_original_payload_and_error_text(data_dir, result):
    assert_same_rows(
        result.drop_columns("error_text"), brute_force.stream_dead_letters(data_dir)
    )
    assert all(result["error_text"].to_pylist())


@pytest.mark.parametrize("name", ["weekly_refresh"])
def test_weekly_refresh_scores_existing_and_deduplicated_new_tags(
    data_dir, result, tmp_path
):
    last_tag_by_key = {
        (tag["project_id"], tag["keyword"], tag["ingested_at"]): tag
        for tag in brute_force.funder_tag_load(data_dir)
    }
    reference_dir = write_tables(
        tmp_path, EMPTY_RAW_TABLES | {"raw_tags": last_tag_by_key.values()}
    )
    expected = run_sql(reference_dir, PROJECT_SIGNAL_MART).to_pylist()
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", ["landscape_reload"])
def test_landscape_reload_keeps_last_record_with_non_null_funder(
    data_dir, result, tmp_path
):
    records = brute_force.parse_project_records(data_dir)
    last_record_by_project = {
        row["project_id"]: row for row in records if row["lead_funder"] is not None
    }
    projects = (
        last_record_by_project.values()
        if records
        else read_rows(data_dir, "raw_projects")
    )
    reference_dir = write_tables(
        tmp_path, EMPTY_RAW_TABLES | {"raw_projects": projects}
    )
    expected = run_sql(reference_dir, FUNDING_LANDSCAPE_MART).to_pylist()
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", ["skipped_record_log"])
def test_quarantine_includes_original_values_and_all_validation_errors(
    data_dir, result
):
    expected = list(brute_force.skipped_record_log(data_dir))
    assert_same_rows(result.drop_columns("original"), expected)
    originals = {
        (row["page_no"], row["record_pos"]): row["original"] for row in expected
    }
    for row in result.to_pylist():
        parse = json.loads if row["record_pos"] else str
        assert parse(row["original"]) == originals[row["page_no"], row["record_pos"]]


@pytest.mark.parametrize("name", ["publish_warehouse"])
def test_later_loads_appear_in_published_tables_and_views_but_not_marts(
    data_dir, result
):
    def compute_stats(rows: list[dict], *key_columns: str) -> tuple:
        row_count = (
            len({tuple(row[name] for name in key_columns) for row in rows})
            if key_columns
            else len(rows)
        )
        last_ingested_at = max((row["ingested_at"] for row in rows), default=None)
        return row_count, len({row["project_id"] for row in rows}), last_ingested_at

    tags = brute_force.funder_tag_load(data_dir)
    projects = brute_force.all_funder_project_load(data_dir)
    all_tags = read_rows(data_dir, "raw_all_tags") + brute_force.all_funder_tag_load(
        data_dir
    )
    funder_tags = [tag for tag in tags if tag["lead_funder"] == brute_force.FUNDER]
    projects_with_funder = [
        project for project in projects if project["lead_funder"] is not None
    ]
    rows = collect_sorted_tuples(result)
    assert rows[5:] == [
        ("raw", "raw_all_tags", *compute_stats(all_tags)),
        ("raw", "raw_projects", *compute_stats(projects)),
        ("raw", "raw_tags", *compute_stats(tags)),
        (
            "staging",
            "stage_all_tags",
            *compute_stats(all_tags, "project_id", "keyword"),
        ),
        (
            "staging",
            "stage_funder_tags",
            *compute_stats(funder_tags, "project_id", "keyword"),
        ),
        (
            "staging",
            "stage_projects",
            *compute_stats(projects_with_funder, "project_id"),
        ),
    ]
    stats_before_load = collect_sorted_tuples(
        run_sql(data_dir, BUILD_MARTS), "model", "row_count", "projects"
    )
    assert [row[:4] for row in rows[:5]] == [
        ("marts", *mart) for mart in stats_before_load[:5]
    ]
