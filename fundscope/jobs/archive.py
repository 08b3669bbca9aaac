"""Maintenance of the append-only raw tables: archiving old, superseded rows."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)

from fundscope.operators.joins import lookup_join
from fundscope.operators.timeline import HOT_KEY_ROWS
from fundscope.storage import materialize, short_lived_scratch
from fundscope.tables import RAW_TABLES
from fundscope.warehouse import Table, Warehouse

# Staging filters by funder before selecting the latest row, so a row can only supersede rows of
# the same funder.
_KEY_COLUMNS = ("project_id", "lead_funder", "keyword")


def raw_tables_with_archives(warehouse: Warehouse) -> list[tuple[Table, Table]]:
    """Return each raw table paired with the <name>_archive table for its superseded rows."""
    pairs = ((raw, raw.named(f"{raw.name}_archive")) for raw in RAW_TABLES)
    return [(warehouse.table(raw), warehouse.table(archive)) for raw, archive in pairs]


def _recover_interrupted_archive(table: Table, archive: Table) -> None:
    load_id, archived = archive.last_load() or (None, None)
    if load_id and not table.has_load(load_id):
        table.replace(table.read(helpers=True).exceptAll(archived), load_id)


def _flag_rows_to_archive(
    df: DataFrame, key: Column, is_old: Column, key_stats: DataFrame
) -> DataFrame:
    """Add the archive flag `moves` to `df`, so that both downstream writes share one shuffle.

    Recent rows and rows with hot keys are flagged without a shuffle. The number of other keys grows
    with the table, so they are not broadcast, and each has too few rows to need salting.
    """
    hot_keys, regular_keys = (
        key_stats.filter(cond)["identity", "kept_from"] for cond in ("hot", "NOT hot")
    )
    hot_joined = lookup_join(
        df.withColumn("identity", key), hot_keys, "identity", "ingested_at", "left"
    )
    is_pending = is_old & isnull("kept_from")
    pending = hot_joined.filter(is_pending).select(df.columns)
    regular_joined = pending.join(
        regular_keys.hint("merge"), key == col("identity"), "left"
    )
    output_cols = [*df.columns, expr("(ingested_at < kept_from) IS TRUE AS moves")]
    return (
        hot_joined.filter(~is_pending)
        .select(output_cols)
        .union(materialize(regular_joined.select(output_cols)))
    )


def archive_superseded(table: Table, archive: Table, cut_off: datetime) -> None:
    """Archive rows ingested before `cut_off` that are superseded by a later row with the same key.

    Staging output is unaffected. Rows are appended to the archive and then deleted under the same
    load id, so the next run completes an interrupted one, even after further loads. No other job
    may write to the table concurrently.
    """
    _recover_interrupted_archive(table, archive)
    key = struct(*(name for name in _KEY_COLUMNS if name in table.spec.columns))
    df = table.read(helpers=True)
    is_old = isnotnull("ingested_at") & (col("ingested_at") < lit(cut_off))
    retention_start = least(F.max("ingested_at"), lit(cut_off))
    key_stats = df.groupBy(key.alias("identity")).agg(
        retention_start.alias("kept_from"),
        (F.min("ingested_at") < retention_start).alias("shrinks"),
        (count_if(is_old) > HOT_KEY_ROWS).alias("hot"),
    )
    with short_lived_scratch(table.spark):
        key_stats = materialize(key_stats.filter("shrinks OR hot"))
        if key_stats.filter("shrinks").isEmpty():
            return
        flagged = _flag_rows_to_archive(df, key, is_old, key_stats)
        load_id = f"move-{uuid.uuid4().hex}"
        archive.append(flagged.filter("moves"), load_id)
        table.replace(flagged.filter("NOT moves"), load_id)


def summarize_archive(table: Table, archive: Table) -> DataFrame:
    """Return retained and archived row counts and the oldest retained timestamp per project."""
    retained = table.read().selectExpr("project_id", "ingested_at", "true AS kept")
    archived = archive.read().selectExpr("project_id", "NULL", "false")
    return (
        retained.union(archived)
        .groupBy(lit(table.spec.name).alias("raw_table"), "project_id")
        .agg(
            count_if("kept").alias("kept_rows"),
            count_if(~col("kept")).alias("archived_rows"),
            F.min("ingested_at").alias("oldest_kept"),
        )
    )
