"""HTML entity decoding, for which Spark has no built-in function."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, when
from pyspark.sql.types import StringType

_LONG_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def unescape(text: str) -> str:
    """Decode HTML5 entities once: '&amp;lt;' becomes '&lt;'. Unknown entities are left unchanged."""
    try:
        return html.unescape(text)
    except ValueError:
        # int() rejects thousands of digits. Truncate to eight, which is still outside the Unicode range.
        return html.unescape(_LONG_DECIMAL_ENTITY.sub(r"&#\1", text))


@arrow_udf(StringType())
def _unescape_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unescape(text) for text in texts.to_pylist()], pa.string()
    )


@arrow_udf(StringType())
def plain_text(texts: pa.Array) -> pa.Array:
    """Decode and lower-case a text column, matching the normalization used for tagging."""
    return pa.array(
        [text and unescape(text).lower() for text in texts.to_pylist()], pa.string()
    )


def decode_entities(column: str) -> Column:
    """Decode HTML entities in a text column. Only values with an ampersand are sent to Python."""
    text = col(column)
    return coalesce(_unescape_texts(when(text.contains("&"), text)), text)
