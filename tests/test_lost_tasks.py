"""Tests that a task failing after partial output, as on executor loss, does not affect results."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fundscope import tables
from fundscope.jobs.page_loads import load_all_funders
from fundscope.operators.pages import scan_pages
from fundscope.operators.ranking import number_rows
from fundscope.settings import PINNED_SETTINGS
from fundscope.sources.page_cache import read_pages, restore_pages
from tests.support import brute_force
from tests.support.odd_tables import TAXONOMY
from tests.support.rows import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def unreliable(tmp_path_factory):
    """Yield a DataFrame wrapper that fails each task's first attempt after it emits its rows."""
    failure_marker_dir: Path = tmp_path_factory.mktemp("deaths")

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (failure_marker_dir / str(task_context.taskAttemptId())).touch()
            raise ConnectionError("loss made up for the test")

    def inject_task_failures(df: DataFrame) -> DataFrame:
        return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)

    yield inject_task_failures
    assert any(failure_marker_dir.iterdir())


def test_load_writes_and_counts_each_record_exactly_once(
    spark, odd_dir, warehouse, tmp_path, unreliable
):
    pages_df = unreliable(read_pages(spark, f"{odd_dir}/api_pages.parquet"))
    tag_table = warehouse.table(tables.RAW_ALL_TAGS)
    report = load_all_funders(
        pages_df, TAXONOMY, PINNED_SETTINGS, str(tmp_path), tag_table=tag_table
    )
    assert report.records.parsed == len(brute_force.parse_project_records(odd_dir))
    assert_same_rows(tag_table.read(), brute_force.all_funder_tag_load(odd_dir))


def test_restored_cache_contains_each_page_exactly_once(spark, odd_dir, unreliable):
    restored_df = restore_pages(
        unreliable(read_pages(spark, f"{odd_dir}/api_pages.parquet"))
    )
    assert_same_rows(scan_pages(restored_df), brute_force.page_scan(odd_dir))


def test_row_numbers_have_no_gaps_or_duplicates(spark, unreliable, many_partitions):
    numbered_df = number_rows(unreliable(spark.range(1, 2001)), ["id"])
    assert collect_sorted_tuples(numbered_df) == [
        (number, number) for number in range(1, 2001)
    ]
