"""A warehouse is a directory of Parquet tables with atomic writes.

    <root>/<table>.parquet                                optional seed data
    <root>/<table>/00000001.append.<attempt>.<load id>/   one directory per write
    <root>/<table>/00000002.replace.<attempt>/
    <root>/<table>/_loaded/<load id>                      load ids of superseded writes

A write is committed once Spark puts its success marker in the directory, and a table consists of
the writes from its last overwrite onward. As a result, a failed write leaves the table unchanged,
a table can be rebuilt from itself, and files are never deleted while a reader is using them.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from fundscope import storage
from fundscope.functions.literals import literal_table
from fundscope.operators.joins import prefilter
from fundscope.operators.ranking import latest_per_key
from fundscope.tables import TableSpec, ddl

MAX_PENDING_UPSERTS = 24

_LOAD_ID = re.compile(r"[A-Za-z0-9_-][A-Za-z0-9_.-]*")


class Load(NamedTuple):
    """A committed write."""

    path: str
    number: int
    mode: str
    load_id: str = ""


@dataclass(frozen=True)
class Table:
    """A warehouse table. On a branch, it inherits its initial contents from `parent`."""

    spark: SparkSession
    folder: str
    spec: TableSpec
    parent: "Table | None" = None

    def exists(self) -> bool:
        """Return whether the table has a committed write, even an empty one."""
        return bool(self._current_loads())

    def read(self, helpers: bool = False) -> DataFrame:
        """Read the current rows, optionally with helper columns. A missing table reads as empty."""
        columns = {**self.spec.columns, **(self.spec.helpers if helpers else {})}
        loads = self._current_loads()
        base_loads = [load for load in loads if load.mode != "upsert"]
        upsert_loads = [load for load in loads if load.mode == "upsert"]
        if not upsert_loads:
            return self._scan(base_loads, columns)
        changes_df = self._latest_changes(upsert_loads, columns)
        if not base_loads:
            return changes_df
        unchanged_df = self._scan(base_loads, columns).join(
            changes_df, list(self.spec.key), "left_anti"
        )
        return changes_df.unionByName(unchanged_df)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up a keyed table's current rows for the keys in a materialized DataFrame.

        The table is prefiltered to avoid shuffling unmatched rows.
        """
        loads = self._current_loads()
        if not loads:
            return self.read()
        candidates_df = prefilter(self._with_load(loads, self.spec.columns), keys_df)
        latest_df = latest_per_key(candidates_df, self.spec.key, ["_load"]).drop(
            "_load"
        )
        return latest_df.join(keys_df, list(self.spec.key), "left_semi")

    def last_load(self) -> tuple[str, DataFrame] | None:
        """Return the load id and rows of the latest write, so an interrupted job can resume."""
        load = next(self._loads(), None)
        return load and (
            load.load_id,
            self._scan([load], self.spec.columns | self.spec.helpers),
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether this load id was ever committed, even if its directory was deleted."""
        return (
            any(load.load_id == load_id for load in self._current_loads())
            or storage.exists(self.spark, f"{self.folder}/_loaded/{load_id}")
            or bool(self.parent and self.parent.has_load(load_id))
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Append rows, creating the table if needed. Return False if `load_id` is already committed."""
        if self.spec.key:
            raise ValueError(f"{self.spec.name} has a key; upsert into it")
        return self._write(rows, "append", load_id)

    def upsert(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Insert or replace whole rows, one per key; only these rows are written.

        Upserts are merged on read until `tidy` compacts them into the base data. A keyed table must
        have a single writer. Return False if `load_id` is already committed.
        """
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key to upsert on")
        return self._write(rows, "upsert", load_id)

    def tidy(self) -> None:
        """Compact the table if too many writes have accumulated. Call once at the end of a job."""
        if len(self._current_loads()) > MAX_PENDING_UPSERTS:
            self.compact()

    def replace(self, rows: DataFrame, load_id: str | None = None) -> "Table":
        """Overwrite the table with `rows`."""
        self._write(rows, "replace", load_id)
        return self

    def compact(self) -> None:
        """Compact the current writes into one. Not safe with concurrent writers."""
        self.replace(self.read(helpers=True))

    def folders(self) -> list[str]:
        """Return the directories of the current snapshot; there is only one after an overwrite."""
        return [load.path for load in self._current_loads()]

    def superseded_folders(self) -> list[str]:
        """Return superseded directories, which can be deleted once no reader has them open."""
        return sorted({load.path for load in self._loads()} - set(self.folders()))

    def _write(self, rows: DataFrame, mode: str, load_id: str | None) -> bool:
        if load_id is not None and not _LOAD_ID.fullmatch(load_id):
            raise ValueError(
                f"load id {load_id!r} must be letters, digits, '_', '-' and '.'"
            )
        if load_id and self.has_load(load_id):
            return False
        loads = self._current_loads()
        if mode == "replace":
            for superseded_id in filter(None, (load.load_id for load in loads)):
                storage.touch(self.spark, f"{self.folder}/_loaded/{superseded_id}")
        helper_columns = {
            name: data_type
            for name, data_type in self.spec.helpers.items()
            if name in rows.columns
        }
        schema = {**self.spec.columns, **helper_columns}
        typed_df = rows.selectExpr(
            *(f"CAST({name} AS {schema[name]}) AS {name}" for name in schema)
        )
        load_number = max((load.number for load in loads), default=0) + 1
        name = ".".join(
            filter(None, [f"{load_number:08d}", mode, uuid.uuid4().hex[:12], load_id])
        )
        storage.write_parquet(typed_df, f"{self.folder}/{name}")
        return True

    def _loads(self) -> Iterator[Load]:
        """Lazily yield every committed write, newest first."""
        for name in storage.iter_committed_folders(self.spark, self.folder):
            load_number, mode, _, *load_id = name.split(".", 3)
            yield Load(f"{self.folder}/{name}", int(load_number), mode, *load_id)
        if self.parent:
            yield from self.parent._loads()
        elif storage.exists(self.spark, f"{self.folder}.parquet"):
            yield Load(f"{self.folder}.parquet", 0, "replace")

    def _current_loads(self) -> list[Load]:
        """Return the writes from the last overwrite onward, oldest first."""
        loads = []
        for load in self._loads():
            loads.append(load)
            if load.mode == "replace":
                break
        return loads[::-1]

    def _latest_changes(
        self, upsert_loads: list[Load], columns: dict[str, str]
    ) -> DataFrame:
        if len(upsert_loads) == 1:
            return self._scan(upsert_loads, columns)
        versioned_df = self._with_load(upsert_loads, columns)
        return latest_per_key(versioned_df, self.spec.key, ["_load"]).drop("_load")

    def _with_load(self, loads: list[Load], columns: dict[str, str]) -> DataFrame:
        load_number = regexp_extract(
            "_metadata.file_path", r"/([0-9]{8})\.[a-z]+\.[^/]+/[^/]+$", 1
        )
        return self._scan(loads, columns).withColumn("_load", load_number)

    def _scan(self, loads: list[Load], columns: dict[str, str]) -> DataFrame:
        if not loads:
            return literal_table(self.spark, [], columns)
        return self.spark.read.schema(ddl(columns)).parquet(
            *(load.path for load in loads)
        )


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under `root`."""

    spark: SparkSession
    root: str
    parent: "Warehouse | None" = None

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table, which may not exist yet."""
        parent_table = self.parent.table(spec) if self.parent else None
        return Table(self.spark, f"{self.root}/{spec.name}", spec, parent_table)

    def read(self, spec: TableSpec, helpers: bool = False) -> DataFrame:
        """Read a table, raising if it is missing so a mistyped path cannot yield an empty report."""
        table = self.table(spec)
        if not table.exists():
            raise FileNotFoundError(f"no table {spec.name} in {self.root}")
        return table.read(helpers)

    def branch(self) -> "Warehouse":
        """Create a temporary, zero-copy branch of this warehouse.

        Jobs can run end to end on the branch without their writes affecting this warehouse.
        """
        return Warehouse(
            self.spark, storage.scratch_path(self.spark, "warehouse"), self
        )
