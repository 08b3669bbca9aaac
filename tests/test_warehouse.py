"""Tests for table names, appends, overwrites, upserts, failed writes, branches and scratch space."""

from functools import partial
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest
from pyspark.sql.functions import col

from fundscope import storage
from fundscope import warehouse as warehouse_module
from fundscope.operators.joins import MAX_BROADCAST_KEYS_SETTING
from fundscope.session import scoped_conf
from fundscope.tables import TableSpec
from fundscope.warehouse import Table
from tests.support.rows import make_dataframe, collect_sorted_tuples

UNKEYED_SPEC = TableSpec("plain", {"name": "string", "size": "bigint"})
KEYED_SPEC = TableSpec("keyed", UNKEYED_SPEC.columns, ("name",))


def rows(spark, **sizes):
    return make_dataframe(
        spark,
        UNKEYED_SPEC,
        [{"name": name, "size": size} for name, size in sizes.items()],
    )


@pytest.mark.parametrize("name", ["RAW_TAGS", "raw_tags", "table_v2", "_hidden"])
def test_accepts_valid_table_names(spark, warehouse, name):
    assert (
        warehouse.table(UNKEYED_SPEC.named(name))
        .replace(rows(spark, a=1))
        .read()
        .count()
        == 1
    )


# The injection attempts are synthetic test inputs.
@pytest.mark.parametrize(
    "name", ["a; DROP TABLE b", "a b", "1a", "", "a.b", "../a", "é", "a\n"]
)
def test_rejects_invalid_table_names(name):
    with pytest.raises(ValueError, match="table name"):
        UNKEYED_SPEC.named(name)


def test_missing_table_reads_as_empty_but_warehouse_read_raises(warehouse):
    assert warehouse.table(UNKEYED_SPEC).read().dtypes == list(
        UNKEYED_SPEC.columns.items()
    )
    assert warehouse.table(UNKEYED_SPEC).read().count() == 0
    with pytest.raises(FileNotFoundError):
        warehouse.read(UNKEYED_SPEC)


def test_append_casts_to_schema_keeps_duplicates_and_skips_committed_load_id(
    spark, warehouse
):
    table = warehouse.table(UNKEYED_SPEC)
    assert table.append(
        spark.sql("SELECT '1' AS size, 'a' AS name, 0 AS extra"), "first"
    )
    assert table.append(rows(spark, a=1))
    table.compact()
    assert not table.append(rows(spark, z=9), "first")
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 1)]
    with pytest.raises(ValueError, match="load id"):
        table.append(rows(spark, a=1), "../elsewhere")


def test_load_id_persists_after_compaction_and_folder_cleanup(
    spark, warehouse, tmp_path
):
    table = warehouse.table(UNKEYED_SPEC)
    table.append(rows(spark, a=1), "first")
    table.compact()
    [superseded_folder] = table.superseded_folders()
    copytree(
        table.folder,
        tmp_path / "tidied",
        ignore=ignore_patterns(Path(superseded_folder).name),
    )
    vacuumed_table = Table(spark, str(tmp_path / "tidied"), UNKEYED_SPEC)
    assert not vacuumed_table.append(rows(spark, a=1), "first")
    assert collect_sorted_tuples(vacuumed_table.read()) == [("a", 1)]


@pytest.mark.parametrize("limit", ["1", "100"])
def test_looks_up_rows_by_key_using_list_or_bitmap(spark, warehouse, limit):
    table = warehouse.table(KEYED_SPEC).replace(rows(spark, a=1, b=1, c=1))
    table.upsert(rows(spark, b=2, d=2))
    with scoped_conf(spark, {MAX_BROADCAST_KEYS_SETTING: limit}):
        matched_df = table.rows_for(rows(spark, a=0, b=0, z=0).select("name"))
    assert collect_sorted_tuples(matched_df) == [("a", 1), ("b", 2)]


def test_self_overwrite_preserves_existing_reader_snapshot(spark, warehouse):
    table = warehouse.table(UNKEYED_SPEC).replace(rows(spark, a=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("size", col("size") + 1))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 1)], [("a", 2)])


def test_upserts_replace_whole_rows_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPSERTS", 3)
    table = warehouse.table(KEYED_SPEC).replace(rows(spark, a=1, b=1))
    expected = {"a": 1, "b": 1}
    for changes in ({"b": 5, "c": 5}, {"b": None}, {"c": 2}, {"a": 0}):
        table.upsert(rows(spark, **changes))
        table.tidy()
        expected |= changes
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert len(list(Path(table.folder).glob("*.replace.*"))) == 2


@pytest.mark.parametrize(
    ("spec", "write", "outcome"),
    [
        (UNKEYED_SPEC, partial(Table.append, load_id="retried"), [("a", 1), ("a", 2)]),
        (UNKEYED_SPEC, Table.replace, [("a", 2)]),
        (KEYED_SPEC, partial(Table.upsert, load_id="retried"), [("a", 2)]),
    ],
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, warehouse, monkeypatch, spec, write, outcome
):
    def fail_before_success_marker(df, folder):
        marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
        df.write.option(marker_option, False).parquet(folder)
        raise ConnectionError("made up for the test")

    table = warehouse.table(spec).replace(rows(spark, a=1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "write_parquet", fail_before_success_marker)
        write(table, rows(spark, a=2))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]

    write(table, rows(spark, a=2))
    assert collect_sorted_tuples(table.read()) == outcome


def test_branch_inherits_tables_and_isolates_writes(spark, warehouse):
    warehouse.table(UNKEYED_SPEC).append(rows(spark, a=1))
    branch = warehouse.branch()
    branch.table(UNKEYED_SPEC).append(rows(spark, b=2))
    assert collect_sorted_tuples(branch.read(UNKEYED_SPEC)) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(warehouse.read(UNKEYED_SPEC)) == [("a", 1)]


def test_scratch_space_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = storage.materialize(session.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert collect_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
