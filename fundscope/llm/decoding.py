"""Decode nested encodings in a text, tracking the source span of each decoded layer.

Binary data is stored as strings with one character per byte, so all decoders share one input type.
"""

import base64
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace

import zstandard

SpanMapper = Callable[[int, int], tuple[int, int]]

_HEX, _B64 = "[0-9A-Fa-f]", "[A-Za-z0-9+/_-]"
_PERCENT_ENCODED = re.compile(f"%{_HEX}{{2}}")
_FORM_ENCODED = re.compile(rf"%{_HEX}{{2}}|\+")
_ESCAPE = re.compile(
    rf"[\\%]u{_HEX}{{4}}|\\U{_HEX}{{8}}|\\x{_HEX}{{2}}|\\u\{{{_HEX}{{1,6}}\}}|\\[\"'/\\]"
    r"|\\[0-3][0-7]{2}"
    rf"|&#[xX]{_HEX}{{1,6}};|&#[0-9]{{1,7}};|&(?:amp|apos|colon|equals|lowbar|percnt|quot);"
)
# Invisible characters, wide spaces, and the full-width and mathematical forms of ASCII.
_OBFUSCATED_CHAR = re.compile(
    "[\x00\xa0\xad\u2000-\u200f\u2060\u3000\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
_UTF8 = re.compile(
    "[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}"
)
_TEXT_RUN = re.compile(f"(?:[\t\n\r -~]\x00?|{_UTF8.pattern}){{12,}}+")
_BASE64 = re.compile(rf"({_B64}{{16,}}(?:(?<={_B64}{{60}})\r?\n{_B64}+)*+)={{0,2}}")
_LINE_BREAK = re.compile(r"\r?\n")
# A secret never spans a line break or the space between two plain words. The pattern is
# symmetric, so it also works on reversed text.
_PHRASE_END = re.compile(r"(\n)| [^\W\d_]{1,15}( )[^\W\d_]{1,15} ")
_HEX_RUN = re.compile(f"(?:{_HEX}{{2}}){{12,}}+")

# Header signature of each compression format.
_MAGIC_BYTES = {
    "gzip": "\x1f\x8b\x08",
    "zlib": "x[\x01^\x9c\xda]",
    "bzip2": "BZh[1-9]",
    "xz": "\xfd7zXZ",
    "zstd": "[(]\xb5/\xfd",
}
_COMPRESSED = re.compile(
    "|".join(f"(?P<{name}>{magic})" for name, magic in _MAGIC_BYTES.items())
)
_DECOMPRESSION_ERRORS = (
    zlib.error,
    lzma.LZMAError,
    zstandard.ZstdError,
    OSError,
    EOFError,
)
_INPUT_CHUNK_SIZE = 256
_DECODER_MEMORY_LIMIT = 1 << 27
_STEP_COST = 64

# Matches any text that a decoder would change. A non-initial capital distinguishes Base64 from a word.
ENCODING_HINT = "|".join(
    [
        *(
            pattern.pattern
            for pattern in (_PERCENT_ENCODED, _ESCAPE, _OBFUSCATED_CHAR, _UTF8)
        ),
        *_MAGIC_BYTES.values(),
        f"{_HEX}{{24}}|{_B64}{{8}}[A-Z0-9]|{_B64}[A-Z0-9]{_B64}{{8}}",
    ]
)


@dataclass(frozen=True, eq=False)
class Origin:
    """One step in a layer's lineage: its encoding and a span mapping to the parent layer."""

    encoding: str
    locate: SpanMapper
    outer: "Origin | None"


@dataclass(frozen=True, eq=False)
class Layer:
    """A document or a decoded part of one. An `opaque` layer exceeded the decoding budget."""

    text: str
    origin: Origin | None = None
    binary: bool = False
    opaque: bool = False

    def steps(self) -> Iterator[Origin]:
        """Yield the decoding steps from this layer back to the original document."""
        origin = self.origin
        while origin:
            yield origin
            origin = origin.outer

    def in_document(self, start: int, end: int) -> tuple[int, int]:
        """Map a span in this layer to its source span in the original document."""
        for step in self.steps():
            start, end = step.locate(start, end)
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings decoded to reach this layer, outermost first."""
        return [step.encoding for step in self.steps() if step.encoding][::-1]

    def inner(
        self, text: str, encoding: str, span_mapper: SpanMapper, binary: bool = False
    ) -> "Layer":
        """Create a child layer decoded from this one."""
        return Layer(text, Origin(encoding, span_mapper, self.origin), binary)


def _decode_matches(
    text: str, start: int, end: int, pattern: re.Pattern, decode: Callable[[str], str]
) -> tuple[str, SpanMapper]:
    """Decode each match in `text[start:end]` and return the result with a mapper to source spans."""
    parts, edits = [], [(0, 0, start, start)]
    for match in pattern.finditer(text, start, end):
        _, new_end, _, old_end = edits[-1]
        parts += text[old_end : match.start()], decode(match[0])
        new_start = new_end + len(parts[-2])
        edits.append((new_start, new_start + len(parts[-1]), *match.span()))

    def get_source_span(position: int) -> tuple[int, int]:
        edit_index = bisect_right(edits, position, key=lambda edit: edit[0]) - 1
        _, new_end, old_start, old_end = edits[edit_index]
        offset = position - new_end
        return (
            (old_start, old_end)
            if offset < 0
            else (old_end + offset, old_end + offset + 1)
        )

    decoded = "".join(parts) + text[edits[-1][3] : end]
    return decoded, lambda span_start, span_end: (
        get_source_span(span_start)[0],
        get_source_span(span_end - 1)[1],
    )


def _find_phrase_spans(sign: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Yield spans containing a `sign` match, expanded to phrase boundaries that a secret cannot cross."""
    reversed_text, end = "", 0
    while match := sign.search(text, end):
        reversed_text = reversed_text or text[::-1]
        left_boundary = _PHRASE_END.search(reversed_text, len(text) - match.start())
        right_boundary = _PHRASE_END.search(text, match.end())
        end = (
            right_boundary.end(right_boundary.lastindex)
            if right_boundary
            else len(text)
        )
        yield (
            len(text) - left_boundary.start(left_boundary.lastindex)
            if left_boundary
            else 0
        ), end


def _make_phrase_decoder(
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[str], str],
    sign: re.Pattern | None = None,
) -> Callable[[Layer], Iterator[Layer]]:
    """Build a character decoder that yields whole phrases, since plain and encoded text may be mixed."""

    def decode_phrases(layer: Layer) -> Iterator[Layer]:
        for start, end in _find_phrase_spans(sign or pattern, layer.text):
            phrase, span_mapper = _decode_matches(
                layer.text, start, end, pattern, decode
            )
            yield layer.inner(phrase, encoding, span_mapper)

    return decode_phrases


def _unquote(code: str) -> str:
    return " " if code == "+" else chr(int(code[1:], 16))


def _unescape(code: str) -> str:
    if code[0] == "&":
        return html.unescape(code)
    if code[1].isdigit():
        return chr(int(code[1:], 8))
    return (
        code[1] if len(code) == 2 else chr(min(int(code[2:].strip("{}"), 16), 0x10FFFF))
    )


def _deobfuscate(character: str) -> str:
    is_invisible = unicodedata.category(character) in ("Cc", "Cf")
    return "" if is_invisible else unicodedata.normalize("NFKC", character)


def _make_span_mapper(
    source_start: int, source_end: int, num_bytes: int, bits_per_char: int
) -> SpanMapper:
    """Build a mapper from decoded byte spans to encoded character spans, including padding."""
    return lambda start, end: (
        source_start + 8 * start // bits_per_char,
        source_end if end == num_bytes else source_start - (-8 * end // bits_per_char),
    )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    for match in _BASE64.finditer(layer.text):
        blob, blob_mapper = _decode_matches(
            layer.text, *match.span(), _LINE_BREAK, lambda _: ""
        )
        if blob[1:].isalpha() and blob[1:].islower():
            continue
        blob_layer = layer.inner(blob, "", blob_mapper)
        # The match may include a leading path or name, so try all four Base64 alignments.
        for offset in range(4):
            payload = blob.rstrip("=")[offset:]
            data = base64.urlsafe_b64decode(
                payload[: len(payload) - (len(payload) % 4 == 1)] + "=="
            )
            span_mapper = _make_span_mapper(offset, len(blob), len(data), 6)
            yield blob_layer.inner(
                data.decode("latin-1"), "base64", span_mapper, binary=True
            )


def _decode_hex(layer: Layer) -> Iterator[Layer]:
    for match in _HEX_RUN.finditer(layer.text):
        data = bytes.fromhex(match[0]).decode("latin-1")
        yield layer.inner(
            data, "hex", _make_span_mapper(*match.span(), len(data), 4), binary=True
        )


def _extract_text_runs(layer: Layer) -> Iterator[Layer]:
    for match in _TEXT_RUN.finditer(layer.text):
        yield layer.inner(
            match[0], "", _make_span_mapper(*match.span(), len(match[0]), 8)
        )


def _decompress_stream(
    text: str, start: int, encoding: str, limit: int
) -> tuple[bytearray, int]:
    """Decompress from `start`, stopping on error or just past `limit`; return the data and end offset."""
    decompressor = {
        "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
        "zlib": zlib.decompressobj,
        "bzip2": bz2.BZ2Decompressor,
        "xz": lambda: lzma.LZMADecompressor(memlimit=_DECODER_MEMORY_LIMIT),
        "zstd": lambda: zstandard.ZstdDecompressor(
            max_window_size=_DECODER_MEMORY_LIMIT
        ).decompressobj(),
    }[encoding]()
    data, end = bytearray(), start
    with suppress(*_DECOMPRESSION_ERRORS):
        while end < len(text) and not decompressor.eof and len(data) <= limit:
            chunk = text[end : end + _INPUT_CHUNK_SIZE].encode("latin-1", "replace")
            end += len(chunk)
            max_length_args = () if encoding == "zstd" else (limit + 1 - len(data),)
            data += decompressor.decompress(chunk, *max_length_args)
    return data, end - len(decompressor.unused_data)


def _decompress_layers(layer: Layer, limit: int) -> Iterator[Layer]:
    position = 0
    while match := _COMPRESSED.search(layer.text, position):
        data, end = _decompress_stream(
            layer.text, match.start(), match.lastgroup, limit
        )
        position = end if data else match.end()
        if data:
            stream_span = match.start(), end
            text = data.decode("latin-1")
            yield layer.inner(
                text, match.lastgroup, lambda *_, span=stream_span: span, binary=True
            )


_TEXT_DECODERS = (
    _make_phrase_decoder("url", _PERCENT_ENCODED, _unquote),
    _make_phrase_decoder("url", _FORM_ENCODED, _unquote, sign=_PERCENT_ENCODED),
    _make_phrase_decoder("escape", _ESCAPE, _unescape),
    _make_phrase_decoder("unicode", _OBFUSCATED_CHAR, _deobfuscate),
    _make_phrase_decoder(
        "utf8", _UTF8, lambda code: code.encode("latin-1").decode(errors="replace")
    ),
    _decode_base64,
    _decode_hex,
)


def _decode_inner_layers(layer: Layer, limit: int) -> Iterator[Layer]:
    yield from _decompress_layers(layer, limit)
    for decoder in (_extract_text_runs,) if layer.binary else _TEXT_DECODERS:
        yield from decoder(layer)


def decode_layers(
    text: str,
    budget: int,
    decode: Callable[[Layer, int], Iterator[Layer]] = _decode_inner_layers,
) -> Iterator[Layer]:
    """Yield the text and its decoded layers breadth-first, until no decoder produces a new layer.

    Layers are deduplicated by content and source span, which breaks cycles such as an archive that
    contains itself. Depth is unlimited, but the layers' total size is capped at `budget` characters.
    A layer that would exceed the budget is yielded as opaque.
    """
    queue, seen = deque([Layer(text)]), set()
    while queue:
        yield (layer := queue.popleft())
        for child in decode(layer, budget):
            if not child.text:
                continue
            source_span = child.in_document(0, len(child.text))
            content_hash = hashlib.blake2b(
                child.text.encode(errors="surrogatepass")
            ).digest()
            if (key := (source_span, content_hash, child.binary)) in seen:
                continue
            seen.add(key)
            cost = len(child.text) + _STEP_COST * sum(1 for _ in child.steps())
            if cost > budget:
                yield replace(child, opaque=True)
            else:
                budget -= cost
                queue.append(child)
