"""Tests that each query with reference SQL returns the same schema and rows as that SQL."""

import pyarrow as pa
import pytest

from fundscope.analytics import queries_sql as analytics
from fundscope.catalog import discover_queries
from fundscope.dashboards import queries_sql as dashboards
from fundscope.jobs import queries_sql as jobs
from fundscope.operators import queries_sql as operators
from fundscope.plans import queries_sql as plans
from fundscope.quality import queries_sql as quality
from tests.support.rows import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (operators, plans, jobs, dashboards, quality, analytics)
    for name in discover_queries()
    if hasattr(module, name.upper())
}


def get_normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring the time zone of timestamp types."""
    return [(field.name, str(field.type).partition("tz=")[0]) for field in table.schema]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(data_dir, name, result):
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert get_normalized_schema(result) == get_normalized_schema(expected)
    assert_same_rows(result, expected.to_pylist())
