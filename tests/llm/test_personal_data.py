"""Test rule-based ("certain") and model-based PII detection. All values here are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundscope.llm import boosting, queries
from fundscope.llm.personal_data import (
    find_personal_data,
    detect_findings,
    fit_personal_data_model,
)
from fundscope.llm.pii_candidates import (
    CERTAIN_KINDS,
    find_candidates,
    find_certain_spans,
)
from fundscope.llm.pii_examples import generate_synthetic_examples
from fundscope.llm.spans import redact_spans
from tests.llm.corpora import corpus
from tests.llm.test_secret_scan import check_report
from tests.support.rows import collect_rows, collect_sorted_tuples

REDACTION_CASES = {
    "Write to jo [at] nowhere [dot] org soon": "Write to [EMAIL] soon",
    "é😀 jo.doe@nowhere.example, thanks": "é😀 [EMAIL], thanks",
    "You can call (415) 555-0134 after six": "You can call [PHONE] after six",
    "My phone is 4155550134": "My phone is [PHONE]",
    "ring +1 (415) 555-0134.": "ring [PHONE].",
    "her card 4111 1111 1111 1112 was refused": "her card [CARD] was refused",
    "SSN 219-09-9999": "SSN [NATIONAL_ID]",
    "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
    "seen from 2001:db8:85a3::8a2e:7334 today": "seen from [IP] today",
}
NON_PII_TEXTS = [
    "Your order 4155550134 has shipped",
    "The total was 12 500 000 euros in 2019-2023",
    "Released on 2021-03-04 12:30:45 as version 10.2.1",
    "We met at noon. Look at nowhere.org for more",
    "ISBN 978-3-161-48410-1 and pi is 3.14159265",
    "",
    None,
]


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in "0123456789"]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data_model(generate_synthetic_examples(spark))


def test_report_matches_reference_rules(spark, corpus_dir, texts):
    check_report(
        queries.personal_data_report(spark, corpus_dir),
        texts,
        plain_spans,
        CERTAIN_KINDS,
    )


def test_certain_spans_match_reference_rules(spark, model):
    generated_texts = []
    fragments = [
        *"@.-+ ()aé٣0\n",
        "a@b.c",
        "0000",
        "4242 ",
        "255.",
        "256",
        "0001.",
        "+49",
        "1.2",
    ]

    @settings(max_examples=2000, deadline=None, database=None)
    @given(st.lists(st.sampled_from(fragments), min_size=6).map("".join))
    def assert_matches_reference(text):
        assert sorted(
            find_certain_spans(text), key=lambda span: span.start
        ) == plain_spans(text)
        generated_texts.append(text)

    assert_matches_reference()
    for row in find_personal_data(corpus(spark, generated_texts), model).collect():
        assert [
            finding[:3] for finding in row.personal_data if finding.certain
        ] == plain_spans(row.text)


def test_redacts_based_on_format_and_context(spark, model):
    findings_df = find_personal_data(
        corpus(spark, [*REDACTION_CASES, *NON_PII_TEXTS]), model
    )
    redacted = dict(
        collect_sorted_tuples(
            findings_df.select("text", redact_spans("text", "personal_data"))
        )
    )
    assert redacted == REDACTION_CASES | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))


def test_high_precision_and_recall_on_held_out_examples(spark, model):
    expected, predicted = set(), set()
    held_out_df = generate_synthetic_examples(spark, 3000, first_seed=10**6)
    for row in collect_rows(find_personal_data(held_out_df, model)):
        certain_offsets = {
            (span["start"], span["end"])
            for span in row["personal_data"]
            if span["certain"]
        }
        for spans, target_set in (
            (row["spans"], expected),
            (row["personal_data"], predicted),
        ):
            span_offsets = {
                (span["start"], span["end"]) for span in spans
            } - certain_offsets
            target_set.update((row["text"], offsets) for offsets in span_offsets)
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted)) > 700


def test_scans_long_character_runs_in_linear_time(model):
    text = f"{'a' * 200_000} @ {'1' * 200_000} {'0' * 5000}1.2.3.4 {'a.' * 100_000}"
    assert [finding.kind for finding in detect_findings([text], model)[0]] == ["ip"]


def test_numeric_table_yields_candidates_only_at_boundaries_and_pattern_breaks():
    text = f"{'12 ' * 20_000}415-555-0134{' 12' * 20_000}"
    candidates = find_candidates(text)
    assert len(candidates) < 60 and ("phone", 60_000, 60_012) in candidates


def test_trees_learn_feature_interaction_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 100, (4000, 3))
    labels = (features[:, 0] > 20) ^ (features[:, 1] > 45)
    trees = boosting.fit_trees(features[:3000], labels[:3000], trees=20)
    assert ((trees.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.99
    margins = rng.normal(0, 4, 20_000)
    sampled_labels = rng.random(20_000) < boosting.sigmoid(0.5 * margins - 1)
    assert boosting.fit_platt_scaling(margins, sampled_labels) == pytest.approx(
        (0.5, -1), abs=0.06
    )


def test_fit_rejects_empty_training_data(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_personal_data_model(generate_synthetic_examples(spark, 0))
