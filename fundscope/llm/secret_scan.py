"""Detect credentials in text, including those obfuscated by nested encodings.

The rules run on the original text and on every layer that `decoding.decode_layers` extracts: URL
encoding, Unicode escapes and homoglyphs, base64, hex and compressed streams. Matches in a decoded
layer are mapped back to offsets in the original text. The scan is a single pass with no shuffle.
"""

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from fundscope.llm.decoding import ENCODING_HINT, decode_layers
from fundscope.llm.spans import SPAN_FIELDS, find_spans

# Maps kind to (pattern, minimum length of the `value` group). A finding spans the whole match.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
OPAQUE = "opaque"
KINDS = (*RULES, OPAQUE)

_COMPILED_RULES = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in RULES.items()
}
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern.replace("?P<value>", "?:") for pattern, _ in RULES.values()),
        ENCODING_HINT,
    ]
)
_SECRET_TYPE = pa.struct({**SPAN_FIELDS, "encodings": pa.list_(pa.string())})


class Secret(NamedTuple):
    """A detected secret. `encodings` is ordered outermost first, and is empty for plain text."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def find_secrets_in_text(text: str, budget: int) -> list[Secret]:
    """Return a text's secrets sorted by start and kind, each with its shortest encoding chain."""
    findings: dict[tuple[int, int, int], Secret] = {}
    for layer in decode_layers(text, budget):
        matches = (
            (kind, match.span())
            for kind, (pattern, min_length) in _COMPILED_RULES.items()
            for match in pattern.finditer(layer.text)
            if len(match["value"]) >= min_length
        )
        for kind, span in [(OPAQUE, (0, len(layer.text)))] if layer.opaque else matches:
            start, end = layer.in_document(*span)
            secret = Secret(kind, start, end, layer.encodings())
            findings.setdefault((start, KINDS.index(kind), end), secret)
    return [findings[key] for key in sorted(findings)]


def find_secrets(
    docs: DataFrame, decode_budget: int = 16 << 20, expansion_factor: int = 16
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end, encodings) for use with `spans.redact_spans`.

    A text's decoded layers are limited to `decode_budget` characters plus `expansion_factor` times
    its length. A segment that would exceed this limit, such as a decompression bomb, is reported
    in full with kind 'opaque'.

    Null or empty text has no findings, and duplicate rows get the same ones. Findings may overlap.
    """

    def scan_texts(texts: list[str]) -> list[list[Secret]]:
        return [
            find_secrets_in_text(text, decode_budget + expansion_factor * len(text))
            for text in texts
        ]

    return docs.withColumn(
        "secrets", find_spans("text", _PREFILTER_PATTERN, scan_texts, _SECRET_TYPE)
    )
