"""Strict parsing of a JSON string column, evaluated once per row."""

from collections.abc import Callable
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    explode,
    expr,
    from_json,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fundscope.session import apply_required_conf

# The fast parser rejects long numbers, strings and field names, and deep nesting. Input shorter
# than this cannot exceed any of those limits.
_MIN_OVERSIZED_LENGTH = 1000

# Lift the number and string length limits of Spark's JSON reader, keeping it otherwise as strict.
_UNLIMITED_JSON_OPTIONS = {
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_MAX_DEPTH = 200
_MAX_NAME_LENGTH = 20_000
_CHARACTER_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\u\p{XDigit}{4}|\\["\\/bfnrt])"""
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_LONG_NAME_PATTERN = rf'("{_CHARACTER_PATTERN}{{{_MAX_NAME_LENGTH}}}+){_CHARACTER_PATTERN}++("\s*+:)|({_STRING_PATTERN})'
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[\[\]{{}}]|[^"\[\]{{}}]++'


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    The optimizer inlines a projected expression into each filter that uses it, but never inlines
    the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    return transform(array(value), func)[0]


def _truncate_nesting(tokens: Column) -> Column:
    """Join JSON tokens back into a string, emptying the arrays and objects at depth _MAX_DEPTH."""

    def track_depth(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        crosses_limit = depth + acc.depth == 2 * _MAX_DEPTH - 1
        boundary = acc.place + (depth > acc.depth).cast("int")
        bounds = when(crosses_limit, array_append(acc.edges, boundary)).otherwise(
            acc.edges
        )
        return struct(
            (acc.place + 1).alias("place"), depth.alias("depth"), bounds.alias("edges")
        )

    def drop_deep_tokens(bounds: Column) -> Column:
        return F.filter(
            tokens, lambda _, i: size(F.filter(bounds, lambda b: b <= i)) % 2 == 0
        )

    initial = expr(
        "struct(0 AS place, 0 AS depth, CAST(array() AS array<int>) AS edges)"
    )
    return array_join(
        _let(aggregate(tokens, initial, track_depth).edges, drop_deep_tokens), ""
    )


def _parse_oversized(text: Column) -> Column:
    """Parse JSON that the fast parser rejected, truncating only deep nesting and long field names.

    No validation rule reads that deep or uses such a name, so each record is still validated.
    """
    tokens = regexp_extract_all(
        regexp_replace(text, _LONG_NAME_PATTERN, "$1$2$3"), lit(_TOKEN_PATTERN), 0
    )
    wrapped = concat(lit('{"value":'), _let(tokens, _truncate_nesting), lit("}"))
    return from_json(wrapped, "value variant", _UNLIMITED_JSON_OPTIONS)["value"]


@cache
def _framed(context: SparkContext, text_column: str) -> Column:
    """Build the parse expression, cached per application as it takes hundreds of JVM calls."""
    text = expr(f"concat('[', {text_column}, ',', string(_seal), ']')")
    fallback = when(
        octet_length(text_column) >= _MIN_OVERSIZED_LENGTH, _parse_oversized(text)
    )
    return coalesce(try_parse_json(text), fallback)


def with_parsed_json(df: DataFrame, text_column: str) -> DataFrame:
    """Parse a JSON string column for use with `extract_json_value`.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array, followed by its own hash as a sentinel. The
    hash is the second element only if the text is exactly one complete JSON value.

    Parsing is retried only on failure, in case an oversized value was the sole cause. For duplicate
    field names the last value is used; see `REQUIRED_SESSION_CONF`.
    """
    apply_required_conf(df.sparkSession)
    hashed = df.withColumn("_seal", xxhash64(text_column))
    return with_column_computed_once(
        hashed, "_framed", _framed(df.sparkSession.sparkContext, text_column)
    )


def is_valid_json() -> Column:
    """Return whether the text passed to `with_parsed_json` is exactly one JSON value."""
    return expr("try_variant_get(_framed, '$[1]', 'bigint') <=> _seal")


def extract_json_value(path: str, schema: str) -> Column:
    """Return the value at `path` ('' for the root, or '.field'); null if missing or mistyped."""
    return when(is_valid_json(), try_variant_get("_framed", f"$[0]{path}", schema))
