"""Publish a warehouse to the Spark catalog so other tools can query it by name.

    <prefix>_raw       tables partitioned by load
    <prefix>_staging   persistent views over the raw tables
    <prefix>_marts     tables that point to the latest build

The catalog only references the warehouse's directories, so republishing cannot lose or duplicate
rows, and a load is visible as soon as it completes.
"""

import re
from dataclasses import dataclass
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from fundscope import storage, tables
from fundscope.settings import Settings
from fundscope.tables import TableSpec, check_name, ddl
from fundscope.warehouse import Table, Warehouse

LAYERS = ("raw", "staging", "marts")


def _quote_sql_string(text: str) -> str:
    """Return a SQL string literal, escaping quotes, backslashes and `$` (variable substitution)."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


@dataclass(frozen=True, kw_only=True)
class PublishedTable(Table):
    """A raw table or mart whose catalog entry `name` is updated after every write."""

    name: str

    def publish(self) -> None:
        """Create the catalog entry if missing, and point it to the table's current directories."""
        folders = [
            storage.qualify_path(self.spark, folder) for folder in self.folders()
        ]
        if any(storage.is_file(self.spark, folder) for folder in folders):
            # Catalog locations must be directories, so single-file data is rewritten once.
            self.compact()
        elif self.spec in tables.RAW_TABLES:
            self._publish_loads({basename(folder): folder for folder in folders})
        elif folders:
            self._create(ddl(self.spec.columns), folders[-1])
            self._alter(f"SET LOCATION {_quote_sql_string(folders[-1])}")

    def _publish_loads(self, load_paths: dict[str, str]) -> None:
        schema_ddl = ddl({**self.spec.columns, **self.spec.helpers, "load": "string"})
        self._create(
            schema_ddl,
            storage.qualify_path(self.spark, self.folder),
            "PARTITIONED BY (load)",
        )
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        registered = {row.partition.removeprefix("load=") for row in partitions}
        for load in load_paths.keys() - registered:
            location = _quote_sql_string(load_paths[load])
            self._alter(
                f"ADD IF NOT EXISTS PARTITION (load = '{load}') LOCATION {location}"
            )
        if stale := [
            f"PARTITION (load = {_quote_sql_string(load)})"
            for load in registered - load_paths.keys()
        ]:
            self._alter(f"DROP IF EXISTS {', '.join(stale)}")

    def _create(self, schema_ddl: str, folder: str, partition_clause: str = "") -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING parquet {partition_clause} "
            f"LOCATION {_quote_sql_string(folder)}"
        )
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} exists, and is not a table that this library published"
            )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _write(self, df: DataFrame, mode: str, load_id: str | None) -> bool:
        written = super()._write(df, mode, load_id)
        self.publish()
        return written


@dataclass(frozen=True, kw_only=True)
class PublishedWarehouse(Warehouse):
    """A warehouse that keeps its catalog entries in sync. Create one with `publish`."""

    prefix: str

    def table(self, spec: TableSpec) -> Table:
        base_table = super().table(spec)
        if spec not in (*tables.RAW_TABLES, *tables.MARTS):
            return base_table
        layer = "marts" if spec in tables.MARTS else "raw"
        return PublishedTable(
            **vars(base_table), name=f"{self.prefix}_{layer}.{spec.name}"
        )


def _define_staging_views(spark: SparkSession, prefix: str, funder: str) -> None:
    tag_key = "project_id, keyword"
    definitions = {
        "stage_funder_tags": (
            tables.RAW_TAGS,
            tag_key,
            f"lead_funder = {_quote_sql_string(funder)}",
        ),
        "stage_all_tags": (tables.RAW_ALL_TAGS, tag_key, "true"),
        "stage_projects": (
            tables.RAW_PROJECTS,
            "project_id",
            "lead_funder IS NOT NULL",
        ),
    }
    for name, (raw_spec, key, condition) in definitions.items():
        spark.sql(f"""CREATE OR REPLACE VIEW {prefix}_staging.{name} AS
                SELECT {", ".join(raw_spec.columns)}
                FROM (SELECT *, row_number() OVER (
                          PARTITION BY {key} ORDER BY ingested_at DESC, source_position DESC) AS age
                      FROM {prefix}_raw.{raw_spec.name} WHERE {condition})
                WHERE age = 1""")


def publish(
    warehouse: Warehouse, prefix: str, settings: Settings
) -> PublishedWarehouse:
    """Create or update the raw, staging and marts databases and their tables and views.

    Writes through the returned warehouse keep the catalog in sync.
    """
    check_name(prefix)
    spark = warehouse.spark
    for layer in LAYERS:
        location = _quote_sql_string(
            storage.qualify_path(spark, f"{warehouse.root}/_catalog/{prefix}_{layer}")
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}_{layer} LOCATION {location}")
    published = PublishedWarehouse(
        spark, warehouse.root, warehouse.parent, prefix=prefix
    )
    for spec in (*tables.RAW_TABLES, *tables.MARTS):
        published.table(spec).publish()
    _define_staging_views(spark, prefix, settings.funder)
    return published


def published_sizes(spark: SparkSession, prefix: str) -> DataFrame:
    """Return each object's row count, project count and last ingestion time, via the catalog only."""

    def compute_stats(layer: str, name: str) -> DataFrame:
        df = spark.table(f"{prefix}_{layer}.{name}")
        project_count = count_distinct("project_id")
        last_ingested_at = F.max("ingested_at")
        if "project_id" not in df.columns:
            project_count = last_ingested_at = lit(None)
        return df.agg(
            lit(layer).alias("layer"),
            lit(name).alias("object_name"),
            count("*").alias("row_count"),
            project_count.cast("bigint").alias("projects"),
            last_ingested_at.cast("timestamp").alias("last_ingested_at"),
        )

    stats_dfs = (
        compute_stats(layer, table.tableName)
        for layer in LAYERS
        for table in spark.sql(f"SHOW TABLES IN {prefix}_{layer}").collect()
        if not table.isTemporary
    )
    return reduce(DataFrame.union, stats_dfs)
