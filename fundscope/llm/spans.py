"""Find, format and redact text spans, stored as arrays of structs starting with kind, start, end.

Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, isnotnull, transform, when
from pyspark.sql.pandas.types import from_arrow_type

from fundscope.llm.batches import sliced_udf, sanitize_text

SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}


def find_spans(
    text: Column | str,
    prefilter_pattern: str,
    detector: Callable[[list[str]], list[list]],
    span_type: pa.StructType,
) -> Column:
    """Return a column of the spans found by `detector`, which maps a list of texts to their spans.

    `prefilter_pattern` is a regex that must match every text with a finding. It is evaluated in
    Arrow over the whole batch, so texts that do not match skip the Python detector.
    """

    def scan(texts: pa.Array) -> pa.Array:
        is_candidate = pc.match_substring_regex(texts, prefilter_pattern).to_numpy(
            zero_copy_only=False
        )
        span_lists = pa.array(
            [[], *detector(texts.filter(is_candidate).to_pylist())], pa.list_(span_type)
        )
        return span_lists.take(np.cumsum(is_candidate) * is_candidate)

    return sliced_udf(scan, from_arrow_type(pa.list_(span_type)))(sanitize_text(text))


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of kind:start:end entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[f] for f in SPAN_FIELDS))
    )
    return array_join(formatted, ",")


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a placeholder such as [EMAIL], merging overlapping spans."""

    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(span_lists), 0).fill_null(False)
        redacted = map(
            _redact,
            texts.filter(has_spans).to_pylist(),
            span_lists.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))

    return when(
        isnotnull(text), sliced_udf(redact, "string")(sanitize_text(text), spans)
    )
