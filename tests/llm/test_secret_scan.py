"""Secrets are detected under arbitrarily nested encodings. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from itertools import product
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from fundscope.llm import queries
from fundscope.llm.decoding import decode_layers
from fundscope.llm.secret_scan import find_secrets, find_secrets_in_text
from fundscope.llm.spans import redact_spans
from tests.llm.corpora import corpus, generate_prose
from tests.support.rows import collect_sorted_tuples

SECRET = "password = 'made-up-42"
KEY = "AKIA" + "MADEUP42" * 2
BUDGET = 1 << 20
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"=: \"'\n%+é𝒜\0",
    "ToKen",
    "to\u212aen",
    "ſecret",
    "api_key",
    "0123456789ab",
    KEY,
]
FRAGMENTS += ["%3D", "x^", "\\u0041", "BZh1"]


def make_base64_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = [
    quote_plus,
    lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    lambda text: "".join(f"\\{byte:03o}" for byte in text.encode()),
    lambda text: "".join(f"&#{ord(character)};" for character in text),
    lambda text: re.sub("[!-~]", lambda match: chr(ord(match[0]) + 0xFEE0), text),
    "\u200b".join,
    lambda text: text.encode().hex().upper(),
    lambda text: base64.urlsafe_b64encode(text.encode()).decode().rstrip("="),
    lambda text: base64.encodebytes(text.encode()).decode().strip(),
    lambda text: quote(zlib.compress(text.encode())),
    *(
        make_base64_encoder(codec.compress)
        for codec in (gzip, zlib, bz2, lzma, zstandard)
    ),
]


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def check_report(report_df, texts: dict[int, str], find_spans, kinds) -> None:
    rows = collect_sorted_tuples(report_df)
    assert [row[0] for row in rows] == list(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = find_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in kinds
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_report_matches_reference_patterns(spark, corpus_dir, texts):
    check_report(
        queries.secret_report(spark, corpus_dir), texts, plain_spans, REFERENCE_RULES
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_plaintext_findings_match_reference_patterns(fragments):
    text = "".join(fragments)
    findings = find_secrets_in_text(text, BUDGET)
    assert [secret[:3] for secret in findings if not secret.encodings] == plain_spans(
        text
    )
    assert all(0 <= secret.start < secret.end <= len(text) for secret in findings)


def test_redacts_only_the_secret_under_any_two_encodings(spark):
    encoded_secrets = [
        outer(inner(SECRET)) for outer, inner in product([str, *ENCODERS], ENCODERS)
    ]
    findings_df = find_secrets(
        corpus(spark, [f"𝔘ber 😀 {blob} and on" for blob in encoded_secrets])
    )
    for doc_id, text in collect_sorted_tuples(
        findings_df.select("doc_id", redact_spans("text", "secrets"))
    ):
        assert text == "𝔘ber 😀 [ASSIGN] and on", encoded_secrets[doc_id]


@pytest.mark.parametrize("prefix", ["", "a/", "ab/", "abc/", "abcd/"])
def test_span_covers_only_the_secret_within_base64_blob(prefix):
    blob = base64.b64encode(f"{'. ' * 15}{KEY} {'. ' * 15}".encode()).decode()
    [secret] = find_secrets_in_text(prefix + blob, BUDGET)
    assert secret == ("access", len(prefix) + 40, len(prefix) + 67, ["base64"])


def test_decoding_has_no_depth_limit():
    text = KEY.encode("utf-16-le")
    for _ in range(25):
        text = base64.b64encode(zlib.compress(text))
    [secret] = find_secrets_in_text(text.decode(), BUDGET)
    assert secret == ("access", 0, len(text), ["base64", "zlib"] * 25 + ["unicode"])


def test_cyclic_decoding_terminates():
    def reverse_layer(layer, _):
        yield layer.inner(layer.text[::-1], "mirror", lambda *_: (0, 3))

    assert [layer.text for layer in decode_layers("abc", 10**9, reverse_layer)] == [
        "abc",
        "cba",
        "abc",
    ]


def test_decompression_bomb_is_reported_without_losing_other_findings():
    bomb = make_base64_encoder(gzip.compress)(" " * 50 * BUDGET)
    truncated = make_base64_encoder(lambda data: gzip.compress(data)[:-8])(
        f"{KEY} and more"
    )
    findings = find_secrets_in_text(f"{bomb} {truncated}", BUDGET)
    assert [secret[:2] for secret in findings] == [
        ("opaque", 0),
        ("access", len(bomb) + 1),
    ]


def test_unrelated_encodings_in_long_line_do_not_exhaust_budget():
    encoded_text = "my%20note pass%77ord  %3d  made-up-42"
    text = f" {generate_prose(0, 5000)} ".join(
        ["a%20b c+d", "\\u0041", "\xa0", "Ã©", encoded_text, ""]
    )
    [secret] = find_secrets_in_text(text, budget=len(text) // 10)
    assert text[secret.start : secret.end] == encoded_text.partition(" ")[2]
