"""Not-null, uniqueness and accepted-value checks, evaluated in a single pass per model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    when,
)

from fundscope.functions.literals import literal_table


@dataclass(frozen=True)
class Check:
    """A column-level check. Create one with `not_null`, `unique` or `accepted_values`."""

    name: str
    column: str
    accepted: tuple[str, ...] = ()

    def suspects(self) -> Column:
        """Return a predicate for rows that fail the check or, for uniqueness, may be duplicates."""
        if self.name == "accepted_values":
            return isnotnull(self.column) & ~col(self.column).isin(*self.accepted)
        return (
            isnull(self.column) if self.name == "not_null" else isnotnull(self.column)
        )


def not_null(*columns: str) -> list[Check]:
    """Create one check per column that counts each null row as a failure."""
    return [Check("not_null", column) for column in columns]


def unique(column: str) -> Check:
    """Create a check that counts each duplicated non-null value as a failure."""
    return Check("unique", column)


def accepted_values(column: str, accepted: Sequence[str]) -> Check:
    """Create a check that counts each distinct non-null value outside `accepted` as a failure."""
    return Check("accepted_values", column, tuple(accepted))


class CheckRun:
    """A suite of checks, keyed by model name, applied to whichever models are provided."""

    def __init__(
        self, models: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Check]]
    ):
        self._models = {name: df for name, df in models.items() if suite.get(name)}
        self._checks = [(name, check) for name in self._models for check in suite[name]]
        if not self._checks:
            raise ValueError("no check applies to these models")

    def violations(self) -> DataFrame:
        """Return each check's failing values as strings, with their row counts."""
        violations_df = self._offending_values().join(self._descriptions(), "check_no")
        return violations_df.select(
            "model", "column_name", "check_name", "value", "row_count"
        )

    def results(self) -> DataFrame:
        """Return one row per check with its failure count. All checks run even if some fail."""
        failure_counts_df = (
            self._offending_values()
            .groupBy("check_no")
            .agg(expr("sum(IF(value IS NULL, row_count, 1)) AS found"))
        )
        return (
            self._descriptions()
            .join(failure_counts_df, "check_no", "left")
            .withColumns({"failures": expr("nvl(found, 0)"), "passed": isnull("found")})
            .drop("check_no", "found")
        )

    def _descriptions(self) -> DataFrame:
        return literal_table(
            next(iter(self._models.values())).sparkSession,
            [
                (check_no, model, check.column, check.name)
                for check_no, (model, check) in enumerate(self._checks)
            ],
            {
                "check_no": "int",
                "model": "string",
                "column_name": "string",
                "check_name": "string",
            },
        )

    def _suspect_values(self, model: str) -> DataFrame:
        def build_candidate(check_no: int, check: Check) -> Column:
            max_count = 1 if check.name == "unique" else 0
            struct_sql = f"({check_no} AS check_no, string({check.column}) AS value, {max_count} AS allowed)"
            return when(check.suspects(), expr(struct_sql))

        model_checks = {
            check_no: check
            for check_no, (name, check) in enumerate(self._checks)
            if name == model
        }
        # This filter is pushed down, so Parquet statistics can skip row groups with no candidates.
        is_candidate = reduce(
            or_, (check.suspects() for check in model_checks.values())
        )
        candidates = inline(array(*starmap(build_candidate, model_checks.items())))
        return (
            self._models[model]
            .filter(is_candidate)
            .select(candidates)
            .filter("check_no IS NOT NULL")
        )

    def _offending_values(self) -> DataFrame:
        return (
            reduce(DataFrame.union, map(self._suspect_values, self._models))
            .groupBy("check_no", "value", "allowed")
            .agg(count("*").alias("row_count"))
            .filter("row_count > allowed")
        )
