"""Tests for batch job reports, exports, quarantine handling and reruns."""

import csv
import random
import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from fundscope import storage, tables
from fundscope.jobs import archive, signal_merge, uploads, weekly
from fundscope.jobs.harvest import RecordCounts
from fundscope.jobs.page_loads import (
    EmptyRunError,
    LoadOptions,
    load_all_funders,
    load_funder_tags,
)
from fundscope.jobs.queries_sql import MERGE_PROJECT_UPLOADS
from fundscope.operators.joins import MAX_BROADCAST_KEYS_SETTING
from fundscope.operators.timeline import HOT_KEY_ROWS
from fundscope.plans.marts import project_signals
from fundscope.plans.models import Staged
from fundscope.session import scoped_conf
from fundscope.settings import PINNED_SETTINGS, Settings
from fundscope.sinks.csv_export import export_csv, export_tags, read_export
from fundscope.sources.page_cache import read_pages
from fundscope.warehouse import Table, Warehouse
from tests.support import brute_force
from tests.support.odd_tables import TAXONOMY
from tests.support.rows import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    run_sql,
    read_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def branch(spark, odd_dir) -> Warehouse:
    return Warehouse(spark, odd_dir).branch()


@pytest.fixture
def pages(branch):
    return branch.read(tables.API_PAGES)


def csv_rows(path: str) -> list[dict]:
    """Read an export with the standard csv module, as a non-Spark consumer would."""
    rows = []
    for part_file in sorted(Path(path).glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_funder_load_reports_counts_and_exports_sorted_rows(
    pages, odd_dir, tmp_path, many_partitions
):
    report = load_funder_tags(pages, TAXONOMY, PINNED_SETTINGS, str(tmp_path))

    valid_flags = [row["is_valid"] for row in brute_force.validate_records(odd_dir)]
    summary = list(brute_force.tag_run_summary(odd_dir))
    assert report.records.parsed == valid_flags.count(True)
    assert report.records.skipped == valid_flags.count(False)
    readable_flags = [page["readable"] for page in brute_force.page_scan(odd_dir)]
    assert report.records.unreadable_pages == readable_flags.count(False)
    assert report.projects_per_category == {
        row["category"]: row["projects"] for row in summary
    }
    assert report.tagged_projects == summary[0]["total_projects"]
    assert report.export == f"{tmp_path}/funder_tags_20260629_0600"

    exported_rows = csv_rows(report.export)
    sorted_by_tag = sorted(
        exported_rows,
        key=lambda row: (row["project_id"], row["category"], row["keyword"]),
    )
    assert exported_rows == sorted(
        sorted_by_tag, key=lambda row: row["start_date"], reverse=True
    )
    assert len(exported_rows) == report.tag_rows == summary[0]["total_tag_rows"]
    assert list(exported_rows[0]) == list(tables.RAW_TAGS.columns)
    assert exported_rows[0]["ingested_at"] == "2026-06-29T06:00:00.000000+00:00"


def test_empty_run_raises_without_target_and_leaves_target_unchanged(
    branch, pages, odd_dir, tmp_path
):
    bad_settings = Settings(PINNED_SETTINGS.run_at, funder="Enterprize")
    table = branch.table(tables.RAW_TAGS)
    with pytest.raises(EmptyRunError, match="Enterprize"):
        load_funder_tags(pages, TAXONOMY, bad_settings, str(tmp_path))
    load_funder_tags(
        pages, TAXONOMY, bad_settings, str(tmp_path), table, LoadOptions(overwrite=True)
    )
    assert_same_rows(table.read(), read_rows(odd_dir, "raw_tags"))
    assert not list(tmp_path.iterdir())


def test_limited_run_on_empty_cache_reports_zero_counts(spark, tmp_path):
    options = LoadOptions(max_pages=5, since=date(2025, 1, 1))
    empty_df = read_pages(spark, str(tmp_path))
    report = load_all_funders(
        empty_df, TAXONOMY, PINNED_SETTINGS, str(tmp_path), options=options
    )
    assert (report.records, report.exports) == (RecordCounts(), ())


def test_all_funder_load_populates_and_exports_both_tables(
    branch, pages, odd_dir, tmp_path
):
    targets = branch.table(tables.RAW_PROJECTS), branch.table(tables.RAW_ALL_TAGS)
    report = load_all_funders(pages, TAXONOMY, PINNED_SETTINGS, str(tmp_path), *targets)

    expected_tags = brute_force.all_funder_tag_load(odd_dir)
    summary = list(brute_force.project_run_summary(odd_dir))
    assert_same_rows(
        targets[1].read(), read_rows(odd_dir, "raw_all_tags") + expected_tags
    )
    assert [len(csv_rows(path)) for path in report.exports] == [
        report.records.parsed,
        len(expected_tags),
    ]
    expected_top_funders = [(row["lead_funder"], row["records"]) for row in summary]
    assert list(report.largest_funders.items()) == expected_top_funders
    assert report.funders == summary[0]["total_funders"]


def test_overwrite_skips_table_with_no_incoming_rows(branch, pages, odd_dir, tmp_path):
    projects = branch.table(tables.RAW_PROJECTS)
    tags = branch.table(tables.RAW_ALL_TAGS)
    unmatched_taxonomy = [("ML_AI", "occurs nowhere")]
    options = LoadOptions(overwrite=True)
    load_all_funders(
        pages,
        unmatched_taxonomy,
        PINNED_SETTINGS,
        str(tmp_path),
        projects,
        tags,
        options,
    )
    assert_same_rows(projects.read(), brute_force.parse_project_records(odd_dir))
    assert_same_rows(tags.read(), read_rows(odd_dir, "raw_all_tags"))


def test_refresh_retry_builds_same_mart_and_keeps_both_exports(branch, pages, tmp_path):
    first_report = weekly.refresh_warehouse(
        branch, pages, TAXONOMY, PINNED_SETTINGS, str(tmp_path)
    )
    mart_rows = collect_rows(branch.read(tables.PROJECT_SIGNAL_MART))
    retry_report = weekly.refresh_warehouse(
        branch, pages, TAXONOMY, PINNED_SETTINGS, str(tmp_path)
    )
    assert_same_rows(branch.read(tables.PROJECT_SIGNAL_MART), mart_rows)
    assert (len(first_report.models), first_report.tests_run) == (8, 36)
    assert first_report.failed_tests == retry_report.failed_tests != ()
    assert Path(retry_report.load.export).name == "funder_tags_rerun1_20260629_0600"


def test_initial_refresh_without_matches_builds_empty_marts(warehouse, pages, tmp_path):
    report = weekly.refresh_warehouse(
        warehouse, pages, [], PINNED_SETTINGS, str(tmp_path)
    )
    assert (report.load.tag_rows, report.failed_tests) == (0, ())
    assert warehouse.read(tables.PROJECT_SIGNAL_MART).isEmpty()


def test_no_mart_is_built_after_a_failed_load(branch, pages, tmp_path):
    unreadable_df = pages.withColumn(
        "body", raise_error("made up for the test").cast("string")
    )
    with pytest.raises(Exception, match="made up for the test"):
        weekly.refresh_warehouse(
            branch, unreadable_df, TAXONOMY, PINNED_SETTINGS, str(tmp_path)
        )
    assert not any(branch.table(mart).exists() for mart in tables.MARTS)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random strings from characters that CSV dialects treat specially.
    rng = random.Random(5)
    alphabet = "\",\\\n\r \t#'\0\ufeff\u2028é😀a"
    spec = tables.TableSpec(
        "texts", dict.fromkeys(["first", "middle", "last"], "string")
    )
    rows = [
        {
            name: "".join(rng.choices(alphabet, k=rng.randrange(5)))
            for name in spec.columns
        }
        for _ in range(3000)
    ]
    path = export_csv(
        make_dataframe(spark, spec, rows),
        str(tmp_path),
        "texts",
        PINNED_SETTINGS.run_at,
    )
    empty_as_null = [{name: text or None for name, text in row.items()} for row in rows]
    assert csv_rows(path) == rows
    assert_same_rows(read_export(spark, path, spec.columns), empty_as_null)


def test_csv_round_trip_preserves_boundary_dates_and_timestamps(spark, tmp_path):
    dates = [date.min, date(1582, 10, 10), date.max]
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        PINNED_SETTINGS.run_at,
        None,
    ]
    rows = [
        {"start_date": start_date, "ingested_at": ts}
        for start_date, ts in zip(dates, timestamps)
    ]
    path = export_tags(
        make_dataframe(spark, tables.RAW_TAGS, rows),
        str(tmp_path),
        "tags",
        PINNED_SETTINGS.run_at,
    )
    assert_same_rows(
        read_export(spark, path, tables.RAW_TAGS.columns).select(*rows[0]), rows
    )


def test_each_upload_is_appended_or_quarantined_unchanged_exactly_once(
    branch, warehouse, odd_dir
):
    projects, quarantine = map(
        warehouse.table, (tables.RAW_PROJECTS, tables.REFUSED_UPLOADS)
    )
    for _ in range(2):
        uploads.append_uploads(
            branch.read(tables.PROJECT_UPLOADS), projects, quarantine, "june"
        )
    uploaded_rows = read_rows(odd_dir, "project_uploads")
    rejected_rows = collect_rows(quarantine.read())
    assert rejected_rows and all(row in uploaded_rows for row in rejected_rows)
    assert projects.read().count() + len(rejected_rows) == len(uploaded_rows)


def test_merge_uploads_is_idempotent(branch, odd_dir):
    current_projects = branch.table(tables.CURRENT_PROJECTS)
    uploads.init_current_projects(
        Staged(branch, PINNED_SETTINGS).projects(), current_projects
    )
    for _ in range(2):
        uploads.merge_uploads(branch.read(tables.PROJECT_UPLOADS), current_projects)
    assert_same_rows(
        current_projects.read(), run_sql(odd_dir, MERGE_PROJECT_UPLOADS).to_pylist()
    )


def test_overlapping_signal_merges_on_different_days_match_full_rebuild(branch):
    raw_df = branch.read(tables.RAW_TAGS)
    signals = branch.table(tables.CURRENT_SIGNALS)
    may = datetime(2026, 5, 25, tzinfo=UTC)
    june = datetime(2026, 6, 1, tzinfo=UTC)
    signal_merge.init_current_signals(
        raw_df.filter(raw_df.ingested_at < may), signals, Settings(may)
    )
    signal_merge.merge_new_tags(
        raw_df.filter(raw_df.ingested_at < june), may, signals, Settings(june)
    )
    with scoped_conf(branch.spark, {MAX_BROADCAST_KEYS_SETTING: "0"}):
        signal_merge.merge_new_tags(
            raw_df, june - timedelta(days=3), signals, PINNED_SETTINGS
        )
    merged_df = signal_merge.read_current_signals(signals, PINNED_SETTINGS.today).drop(
        "merge_action"
    )
    rebuilt_df = project_signals(
        Staged(branch, PINNED_SETTINGS).funder_tags(), PINNED_SETTINGS.today
    )
    assert_same_rows(merged_df, collect_rows(rebuilt_df))


def test_archive_preserves_all_rows_after_crash_and_reload(branch, monkeypatch):
    table, archive_table = archive.raw_tables_with_archives(branch)[0]
    initial_rows = collect_sorted_tuples(table.read())
    staged_rows = collect_sorted_tuples(Staged(branch, PINNED_SETTINGS).funder_tags())

    def simulate_crash(*_):
        raise ConnectionError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", simulate_crash)
        archive.archive_superseded(
            table, archive_table, datetime(2026, 5, 1, tzinfo=UTC)
        )
    reloaded_df = archive_table.read()
    table.append(reloaded_df)
    for _ in range(2):
        archive.archive_superseded(
            table, archive_table, datetime(2026, 6, 1, tzinfo=UTC)
        )
    assert (
        len(archive_table.folders()) == 2
        and archive_table.read().count() > 2 * reloaded_df.count() > 0
    )
    assert (
        collect_sorted_tuples(
            table.read().union(archive_table.read()).exceptAll(reloaded_df)
        )
        == initial_rows
    )
    assert (
        collect_sorted_tuples(Staged(branch, PINNED_SETTINGS).funder_tags())
        == staged_rows
    )


def test_archive_shuffles_only_pre_cutoff_rows_of_non_hot_keys_once(
    spark, warehouse, many_partitions, monkeypatch, capsys
):
    def loads(project_id, *months, funder="Council"):
        timestamps = (
            month and datetime(2026, month, 1, tzinfo=UTC) for month in months
        )
        tag = {"project_id": project_id, "lead_funder": funder, "keyword": "gpu"}
        return [tag | {"title": f"as of {ts}", "ingested_at": ts} for ts in timestamps]

    superseded = (
        loads("a", 1, 1, 2) + loads("b", 3) + loads("c", 1) + loads("c", 1, funder=None)
    )
    latest = (
        loads("a", 3, 3) + loads("a", 1, funder="Trust") + loads("c", 2, funder=None)
    )
    recent_or_undated = loads("b", 4, 5) + loads("c", 6, None)
    hot_superseded = loads("reloaded", 1, 2) * HOT_KEY_ROWS
    hot_latest = loads("reloaded", 3) + loads("copied", 1) * (HOT_KEY_ROWS + 1)
    expected_archived = superseded + hot_superseded
    expected_retained = latest + recent_or_undated + hot_latest
    table, archive_table = archive.raw_tables_with_archives(warehouse)[0]
    table.append(
        make_dataframe(spark, table.spec, expected_archived + expected_retained)
    )
    shuffled_row_counts = []
    original_write = storage.write_parquet

    def write_parquet_spy(df, folder):
        df.explain("formatted")
        for _ in re.findall(r"\) Exchange\nInput .*title#", capsys.readouterr().out):
            shuffled_row_counts.append(df.count())
        original_write(df, folder)

    monkeypatch.setattr(storage, "write_parquet", write_parquet_spy)
    with scoped_conf(spark, {MAX_BROADCAST_KEYS_SETTING: "2"}):
        for _ in range(2):
            archive.archive_superseded(
                table, archive_table, datetime(2026, 4, 1, tzinfo=UTC)
            )
    assert_same_rows(
        archive_table.read(),
        collect_rows(make_dataframe(spark, table.spec, expected_archived)),
    )
    assert_same_rows(
        table.read(), collect_rows(make_dataframe(spark, table.spec, expected_retained))
    )
    assert len(archive_table.folders()) == 1
    assert shuffled_row_counts == [len(superseded + latest)]
