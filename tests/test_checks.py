"""Test that each data quality check fails on invalid data, which the built models rarely contain."""

from fundscope.quality.checks import CheckRun, accepted_values, not_null, unique
from fundscope.tables import TAXONOMY
from tests.support.rows import make_dataframe, collect_sorted_tuples


def test_counts_nulls_by_row_and_other_violations_by_distinct_value(spark):
    values = [None, None, None, "a", "a", "a", "A", "", "", "b"]
    df = make_dataframe(
        spark, TAXONOMY, [{"category": value, "keyword": "k"} for value in values]
    )
    checks = not_null("category", "keyword")
    checks += [unique("category"), accepted_values("category", ["a"])]
    check_run = CheckRun(
        {"words": df, "untested": df}, {"words": checks, "unbuilt": checks}
    )

    assert collect_sorted_tuples(check_run.results().drop("model")) == [
        ("category", "accepted_values", 3, False),
        ("category", "not_null", 3, False),
        ("category", "unique", 2, False),
        ("keyword", "not_null", 0, True),
    ]
    assert collect_sorted_tuples(
        check_run.violations(), "check_name", "value", "row_count"
    ) == [
        ("accepted_values", "", 2),
        ("accepted_values", "A", 1),
        ("accepted_values", "b", 1),
        ("not_null", None, 3),
        ("unique", "", 2),
        ("unique", "a", 3),
    ]
