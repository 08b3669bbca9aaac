"""Strict type checks for JSON values stored as VARIANT.

Spark's JSON readers coerce types: 5 becomes '5' and 1.5 becomes 1. Validation needs the original
values, so they stay VARIANT until their JSON type is checked. A missing field is SQL null, and a
JSON null is a VARIANT of type VOID. Each function takes a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_set(expr: str) -> Column:
    """Check whether the field is present and not JSON null."""
    return F.expr(f"{expr} IS NOT NULL AND NOT is_variant_null({expr})")


def is_string(expr: str) -> Column:
    """Check whether the field is a JSON string."""
    return F.expr(f"schema_of_variant({expr}) <=> 'STRING'")


def any_not_string(*exprs: str) -> Column:
    """Check whether any of the optional fields has a non-null, non-string value."""
    type_exprs = (f"nvl(schema_of_variant({expr}), 'VOID')" for expr in exprs)
    return F.expr(
        " OR ".join(
            f"{type_expr} NOT IN ('STRING', 'VOID')" for type_expr in type_exprs
        )
    )


def integer_sql(expr: str) -> str:
    """Return the SQL expression for `as_integer`, for use inside a SQL lambda."""
    return rf"""
        IF(CASE schema_of_variant({expr})
             WHEN 'BIGINT' THEN true
             WHEN 'BOOLEAN' THEN true
             WHEN 'DOUBLE' THEN try_cast({expr} AS double) % 1 = 0
                                AND try_cast({expr} AS double) < pow(2, 63)
             ELSE try_cast({expr} AS string) RLIKE r'\A[+-]?[0-9]+\z'
           END,
           try_cast({expr} AS bigint), NULL)"""


def as_integer(expr: str) -> Column:
    """Cast the field to a 64-bit integer, or return null if it cannot be converted.

    Accepts whole numbers (12, 12.0), digit strings with an optional sign, and booleans.
    """
    return F.expr(integer_sql(expr))


def json_type(expr: str) -> Column:
    """Return a present field's type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    return F.expr(f"""
        nvl(try_element_at(
              map('STRING', 'string', 'BOOLEAN', 'boolean', 'OBJECT', 'object',
                  'ARRAY', 'array', 'VOID', 'null'),
              substring_index(schema_of_variant({expr}), '<', 1)),
            'number')""")
