"""Helpers for converting and comparing rows across Python, Spark and DuckDB."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fundscope.tables import TableSpec

_LINK_TYPE = pa.struct(
    {
        "rel": pa.string(),
        "href": pa.string(),
        "start_ms": pa.int64(),
        "end_ms": pa.int64(),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<struct<rel string, href string, start_ms bigint, end_ms bigint>>": pa.list_(
        _LINK_TYPE
    ),
}


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the spec's schema, filling missing columns with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in spec.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = _to_arrow(result)
    return _to_sorted_tuples(table.to_pylist(), list(columns) or table.column_names)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(values: Iterable) -> list:
    return [
        (value is not None, value) for value in values if not isinstance(value, float)
    ]


def _to_sorted_tuples(rows: Iterable[Mapping], columns: list[str]) -> list[tuple]:
    def normalize(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return sorted(
        (tuple(normalize(row[name]) for name in columns) for row in rows), key=_sort_key
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[Mapping]) -> None:
    """Assert multiset equality on the result's columns, comparing floats with a tolerance."""
    table = _to_arrow(result)
    columns = table.column_names
    actual_rows = _to_sorted_tuples(table.to_pylist(), columns)
    expected_rows = _to_sorted_tuples(expected, columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}\ngot    {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"
