"""End-to-end CLI tests, from ingesting page files to querying the dashboards."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fundscope import tables
from fundscope.catalog import discover_queries
from fundscope.cli import main
from tests.support.odd_tables import page, record
from tests.support.rows import collect_sorted_tuples

JUNE_2026 = 1_780_272_000_000
JUNE_2020 = 1_590_969_600_000


def make_award(project_id: str, abstract: str, start_ms: int, **fields) -> dict:
    fields |= {
        "abstractText": abstract,
        "links": {"link": [{"rel": "FUND", "start": start_ms}]},
    }
    return record(project_id, status="Active", grantCategory="Pilot", **fields)


@pytest.fixture
def run(spark, warehouse, tmp_path, capsys):
    """Provide a CLI runner that replaces {} with tmp_path, checks the exit status and returns stdout."""
    pages = [
        [
            make_award("wide", "llm, cuda and genomics on azure", JUNE_2026),
            {"title": "no id"},
        ],
        [
            make_award("old", "docker", JUNE_2020),
            make_award("other", "slurm", JUNE_2020, leadFunder="Earth"),
        ],
        [make_award("older", "pytorch", JUNE_2020)],
    ]
    (tmp_path / "cache").mkdir()
    for page_no, records in enumerate(pages, 1):
        (tmp_path / "cache" / f"page_{page_no:04d}.json").write_text(page(records))

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("{}", str(tmp_path)) for arg in command.split()])
            == status
        )
        return capsys.readouterr().out

    return run_command


WAREHOUSE_ARGS = "--warehouse {}/warehouse"
PAGE_SOURCE_ARGS = f"{WAREHOUSE_ARGS} --pages {{}}/cache --export-dir {{}}/exports --run-at 2026-06-29T06:00"


def test_page_limit_recent_mode_and_overwrite(run, warehouse):
    assert (
        json.loads(run(f"load-funder-tags {PAGE_SOURCE_ARGS}"))["tagged_projects"] == 3
    )
    assert not warehouse.table(tables.RAW_TAGS).exists()

    report = json.loads(
        run(f"load-funder-tags {PAGE_SOURCE_ARGS} --load --max-pages 1")
    )
    assert report["records"] == {
        "parsed": 1,
        "skipped": 1,
        "selected": 1,
        "unreadable_pages": 0,
    }
    run(f"load-funder-tags {PAGE_SOURCE_ARGS} --load --recent")
    assert warehouse.read(tables.RAW_TAGS).count() == 4 + 5

    run(
        f"load-funder-tags {PAGE_SOURCE_ARGS} --load --overwrite --recent --since 2019-01-01"
    )
    assert len(run(f"compact raw_tags {WAREHOUSE_ARGS}").splitlines()) == 3
    assert warehouse.read(tables.RAW_TAGS).count() == 6


def test_failures_exit_with_nonzero_status(run):
    run(f"load-funder-tags {PAGE_SOURCE_ARGS} --funder Nobody", status=1)
    run(f"build {WAREHOUSE_ARGS}", status=1)
    with pytest.raises(SystemExit, match="2"):
        run(f"load-funder-tags {PAGE_SOURCE_ARGS} --load --table raw.tags")


def test_pipeline_from_pages_to_dashboards(run, tmp_path):
    report = json.loads(run(f"refresh {PAGE_SOURCE_ARGS} --strict"))
    assert report["models"] == [
        "stage_funder_tags",
        "keyword_tag_mart",
        "project_signal_mart",
    ]
    assert "Earth" not in run(f"landscape funders {WAREHOUSE_ARGS}")

    run(f"load-all-funders {PAGE_SOURCE_ARGS} --load")
    run(f"build {WAREHOUSE_ARGS} --run-at 2026-06-29")
    assert "36 of 36 data tests passed" in run(f"check {WAREHOUSE_ARGS}")
    assert "Earth" in run(f"landscape funders {WAREHOUSE_ARGS} --last-year 2020")
    assert "Earth" in run(f"query projects_by_funder {WAREHOUSE_ARGS}")

    run(f"signals projects {WAREHOUSE_ARGS} --categories ML_AI --output {{}}/list")
    projects = pq.read_table(tmp_path / "list").sort_by("list_no").to_pydict()
    assert (projects["project_id"], projects["priority"]) == (
        ["wide", "older"],
        ["Critical", "Low"],
    )
    assert "pytorch" not in run(f"signals keywords {WAREHOUSE_ARGS} --alerts-only")


def test_catalog_reflects_each_load_rebuild_and_backfill(spark, run):
    table_names = (
        "raw.raw_tags",
        "staging.stage_funder_tags",
        "marts.project_signal_mart",
    )
    counts_by_options = {
        "--max-pages 1": [4, 4, 1],
        "": [10, 6, 3],
        "--overwrite": [6, 6, 3],
    }
    for options, expected_counts in counts_by_options.items():
        run(f"load-funder-tags {PAGE_SOURCE_ARGS} --load --catalog grants {options}")
        run(f"build {WAREHOUSE_ARGS} --catalog grants")
        assert [
            spark.newSession().table(f"grants_{name}").count() for name in table_names
        ] == expected_counts


def test_keeps_skipped_records_and_archives_superseded_rows(run, warehouse):
    for run_date in ("2026-01-01", "2026-02-01"):
        run(
            f"load-funder-tags {PAGE_SOURCE_ARGS} --load --keep-skipped --run-at {run_date}"
        )
    skipped_df = warehouse.read(tables.SKIPPED_RECORDS)
    assert (
        collect_sorted_tuples(skipped_df, "bad_fields", "original")
        == [("id", '{"title":"no id"}')] * 2
    )
    run(f"archive-superseded {WAREHOUSE_ARGS} --before 2026-06-01")
    assert warehouse.read(tables.RAW_TAGS).count() == 6


def test_list_queries_describes_every_query(run):
    descriptions = dict(
        line.split(maxsplit=1) for line in run("list-queries").splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_loaded_keywords_replace_default_taxonomy(run, tmp_path):
    Path(tmp_path, "keywords.csv").write_text('category,keyword\nTools,"llm, cuda"\n')
    run(f"load-keywords {{}}/keywords.csv {WAREHOUSE_ARGS}")
    report = json.loads(run(f"load-funder-tags {PAGE_SOURCE_ARGS}"))
    assert report["projects_per_category"] == {"Tools": 1}


def test_event_driven_mode_feeds_the_same_marts(run, warehouse):
    for _ in range(2):
        assert (
            json.loads(run("publish --pages {}/cache --topic {}/all"))["messages_sent"]
            == 3
        )
    run(
        "route --topic {}/all --output {}/valid --dead-letters {}/dead --checkpoint {}/c0"
    )
    run(
        f"drop-replays {WAREHOUSE_ARGS} --topic {{}}/valid --output {{}}/changes --checkpoint {{}}/c1"
    )
    consumer_args = f"{WAREHOUSE_ARGS} --topic {{}}/changes"
    run(f"consume {consumer_args} --dead-letters {{}}/dead --checkpoint {{}}/c2")
    run(f"track-signals {consumer_args} --checkpoint {{}}/c3")
    run(f"raise-alerts {consumer_args} --checkpoint {{}}/c4")
    run(f"track-health {consumer_args} --checkpoint {{}}/c5")
    run(f"merge-signals {WAREHOUSE_ARGS} --since 2026-06-01")

    expected_scores = [("old", 1), ("older", 1), ("wide", 4)]
    for table in (tables.LIVE_SIGNALS, tables.CURRENT_SIGNALS):
        assert (
            collect_sorted_tuples(warehouse.read(table), "project_id", "compute_score")
            == expected_scores
        )
    alerts_df = warehouse.read(tables.PRIORITY_ALERTS)
    assert collect_sorted_tuples(alerts_df, "project_id", "priority") == [
        ("wide", "Critical"),
        ("wide", "High"),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.HOURLY_HEALTH), "messages", "tag_rows"
    ) == [(3, 6)]


def test_page_ingestion_uploads_and_ad_hoc_sql(run, warehouse, odd_dir, capsys):
    run(f"ingest-pages {WAREHOUSE_ARGS} --pages {{}}/cache --checkpoint {{}}/progress")
    assert warehouse.read(tables.PAGE_RECORDS).count() == 4

    run(f"append-uploads {odd_dir}/project_uploads.parquet {WAREHOUSE_ARGS}")
    run(f"merge-uploads {odd_dir}/project_uploads.parquet {WAREHOUSE_ARGS}")
    assert (
        warehouse.read(tables.CURRENT_PROJECTS).filter("project_id = 'hot'").count()
        == 1
    )
    assert "not_null on raw_projects.lead_funder" in run(
        f"check {WAREHOUSE_ARGS}", status=1
    )

    statement = "SELECT count(*) > 0 FROM stage_projects JOIN current_projects USING (project_id)"
    assert main(["sql", statement, "--warehouse", warehouse.root]) == 0
    assert "true" in capsys.readouterr().out
