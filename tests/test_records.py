"""Validation, flattening and tagging, case by case. The malformed input is made up for the test."""

import json
from datetime import date

import pytest

from fundscope.operators import pages
from fundscope.operators.records import decode_texts
from fundscope.operators.tagging import explode_tags, tag_records
from fundscope.sources.page_cache import Layout, read_pages, restore_pages
from fundscope.sources.taxonomy import DEFAULT_KEYWORDS, collect_taxonomy, keyword_table
from fundscope.streaming.messages import tag_messages
from fundscope.tables import API_PAGES, PROJECT_RECORDS
from tests.support.odd_tables import TAXONOMY, make_funded_record, page, record
from tests.support.rows import make_dataframe, collect_rows, collect_sorted_tuples


def make_api_pages_df(spark, *bodies):
    return make_dataframe(
        spark, API_PAGES, [{"page_no": n, "body": b} for n, b in enumerate(bodies, 1)]
    )


def test_assigns_first_matching_reject_reason(spark):
    cases = [
        (record(), None),
        (record("", title="", unknownField=[1]), None),
        (record(created="+12", start=12.0, end=True), None),
        (record(start=0, end=0, links="never looked at"), None),
        ("text", "not_object"),
        (None, "not_object"),
        ({"title": 5}, "bad_id"),
        (record(5), "bad_id"),
        (record(title=None, status=5), "bad_title"),
        (record(href=False, start="x"), "bad_text"),
        (record(start=1.5, links=[]), "bad_number"),
        (record(end=2**63), "bad_number"),
        (record(links={"link": None}), "bad_links"),
        (record(start=0, links={"link": [{}, "x"]}), "bad_links"),
    ]
    validated_df = pages.page_records(
        make_api_pages_df(spark, page([value for value, _ in cases]))
    )
    expected = [(position, reason) for position, (_, reason) in enumerate(cases, 1)]
    assert (
        collect_sorted_tuples(validated_df, "record_pos", "reject_reason") == expected
    )


def test_page_must_be_single_json_object_with_pagination_fields(spark):
    valid_body = page([record(), 5])
    bodies = [
        valid_body,
        valid_body + "{}",
        valid_body[:-1],
        page(None),
        page([], size="x"),
        page([]),
        "",
    ]
    scanned = collect_sorted_tuples(
        pages.scan_pages(make_api_pages_df(spark, *bodies)), "page_no", "records"
    )
    assert [record_count for _, record_count in scanned] == [
        2,
        None,
        None,
        None,
        None,
        0,
        None,
    ]


def test_record_dates_fall_back_to_first_fund_link_only(spark):
    day_ms = 86_400_000
    links = [
        {"rel": "HOST", "start": 1},
        {"rel": "FUND", "start": day_ms},
        {"rel": "FUND", "end": day_ms},
    ]
    records = [
        record(links={"link": links}),
        record(start=0, links={"link": links}),
        record(start=-1, end=10**17),
        record(),
    ]
    valid_df = pages.valid_records(make_api_pages_df(spark, page(records)))
    assert collect_sorted_tuples(
        valid_df, "record_pos", "start_date", "end_date", "end_ms"
    ) == [
        (1, date(1970, 1, 2), None, None),
        (2, date(1970, 1, 1), None, None),
        (3, date(1969, 12, 31), None, 10**17),
        (4, None, None, None),
    ]


def test_decodes_html_entities_once_and_preserves_other_text(spark):
    cases = {
        "&amp;lt;": "&lt;",
        "&copy 2020 &notit; &NotEqualTilde;": "© 2020 ¬it; \u2242\u0338",
        "&#150; &#x3B2; &#128300; &#0;": "– β 🔬 \ufffd",
        "R&D &nosuch; <b> & ": "R&D &nosuch; <b> & ",
        f"&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
        "a&#1;&#11;&#127;&#xFDD0;&#xFFFE;b \x01\x7f &#12;&#129;": "ab \x01\x7f \x0c\x81",
        "": "",
        None: None,
    }
    records = [{"record_no": n, "abstract_text": text} for n, text in enumerate(cases)]
    decoded_df = decode_texts(make_dataframe(spark, PROJECT_RECORDS, records))
    assert collect_sorted_tuples(decoded_df, "record_no", "abstract_text") == list(
        enumerate(cases.values())
    )


def test_tags_records_with_default_keywords(spark):
    texts = [
        ("a water treatment plant", None, ""),
        ("Deep Learning on Kubernetes", "more deep learning", None),
        (None, "CUDA", "slurm &amp; Robert"),
        ("built on machine", "", "learning"),
        ("filler " * 100_000 + "genomics", None, None),
    ]
    fields = ("abstract_text", "tech_abstract_text", "potential_impact")
    records = [
        dict(zip(fields, row), record_no=n, title="aws") for n, row in enumerate(texts)
    ]
    taxonomy = collect_taxonomy(keyword_table(spark, DEFAULT_KEYWORDS))
    tags_df = explode_tags(
        tag_records(make_dataframe(spark, PROJECT_RECORDS, records), taxonomy)
    )
    assert collect_sorted_tuples(
        tags_df, "record_no", "category", "keyword", "found_in"
    ) == [
        (1, "Cloud_Infrastructure", "kubernetes", "abstractText"),
        (1, "ML_AI", "deep learning", "abstractText, techAbstractText"),
        (2, "HPC_Simulation", "cuda", "techAbstractText"),
        (2, "HPC_Simulation", "slurm", "potentialImpact"),
        (2, "ML_AI", "bert", "potentialImpact"),
        (3, "ML_AI", "machine learning", ""),
        (4, "Data_Intensive", "genomics", "abstractText"),
    ]


def test_matches_all_overlapping_keywords_in_large_taxonomy(spark):
    taxonomy = [(f"group {n % 7}", f"term-{n}") for n in range(50_000)]
    records_df = make_dataframe(
        spark, PROJECT_RECORDS, [{"potential_impact": "see TERM-49999"}]
    )
    actual = collect_sorted_tuples(
        explode_tags(tag_records(records_df, taxonomy)), "keyword"
    )
    assert actual == [
        ("term-4",),
        ("term-49",),
        ("term-499",),
        ("term-4999",),
        ("term-49999",),
    ]


def test_rejects_oversized_taxonomy(spark):
    with pytest.raises(ValueError, match="at most 10"):
        collect_taxonomy(keyword_table(spark, DEFAULT_KEYWORDS), limit=10)


@pytest.mark.parametrize(("limit", "kept"), [(None, 3), (0, 3), (2, 2), (9, 3)])
def test_page_limit_counts_unreadable_pages(spark, limit, kept):
    limited_df = pages.limit_pages(
        make_api_pages_df(spark, "", page([]), page([])), limit
    )
    assert collect_sorted_tuples(limited_df, "page_no") == [
        (page_no,) for page_no in range(1, kept + 1)
    ]


@pytest.mark.parametrize(
    ("since", "kept"), [(date(1970, 1, 1), 12), (date(1970, 1, 4), 11)]
)
def test_recent_pages_end_with_first_page_older_than_cutoff(spark, since, kept):
    newest_first_df = make_api_pages_df(
        spark,
        *(page([make_funded_record(day * 86_400_000)]) for day in range(12, 0, -1)),
    )
    assert pages.recent_pages(newest_first_df, since, first_span=1).count() == kept


def test_parses_page_numbers_from_file_names_and_ignores_other_files(spark, tmp_path):
    for name in (
        "page_0007.json",
        "page_12345.json",
        "page_x.json",
        "page_0001.json.part",
    ):
        (tmp_path / name).write_text(
            page([record(title="é")], page=1), encoding="utf-8"
        )
    records = collect_rows(pages.valid_records(read_pages(spark, str(tmp_path))))
    assert sorted((row["page_no"], row["title"]) for row in records) == [
        (7, "é"),
        (12345, "é"),
    ]
    with pytest.raises(FileNotFoundError):
        read_pages(spark, str(tmp_path / "absent"))


def test_all_layouts_preserve_long_truncated_and_empty_pages(spark, tmp_path):
    long_body = page([record(abstractText="long " * 4_200_000)])
    short_body = page([record(title="é")])
    bodies = [long_body, short_body, short_body[:-9], "", f"\r\n{short_body}\n"]
    for page_no, body in enumerate(bodies, 1):
        (tmp_path / f"page_{page_no:04d}.json").write_bytes(body.encode())
    restored_dfs = [
        restore_pages(make_api_pages_df(spark, *bodies), layout) for layout in Layout
    ]
    for pages_df in (*restored_dfs, read_pages(spark, str(tmp_path))):
        assert collect_sorted_tuples(pages_df) == list(enumerate(bodies, 1))
    scanned = collect_sorted_tuples(pages.scan_pages(pages_df), "page_no", "readable")
    assert [readable for _, readable in scanned] == [True, True, False, False, True]


def test_corrupt_jsonl_line_yields_unreadable_page(spark, tmp_path):
    lines = [json.dumps({"page_no": page_no, "body": page([])}) for page_no in (1, 2)]
    (tmp_path / "cache.jsonl").write_text(f"{lines[0][:-5]}\nnoise\n{lines[1]}\n")
    scanned_df = pages.scan_pages(read_pages(spark, f"{tmp_path}/cache.jsonl"))
    assert collect_sorted_tuples(scanned_df, "page_no", "readable") == [
        (1, False),
        (2, True),
    ]


def test_oversized_values_do_not_break_page_parsing_or_validation(spark):
    nested_json = '[{"a":"]",  "b":' * 2500 + "1" + "}]" * 2500
    cases = {
        f'"start": {"7" * 1001}': "bad_number",
        f'"extra": {"7" * 5000}': None,
        f'"status": {nested_json}': "bad_text",
        f'"extra": {nested_json}, "end": 5': None,
        f'"{"n" * 50_001}": 1': None,
        f'"abstractText": "{"x" * 20_100_000} k9"': None,
    }
    payloads = [f'{{"id": "odd", "title": "t", {field}}}' for field in cases]
    bodies = [
        page([record(), "slot"]).replace('"slot"', payload) for payload in payloads
    ]
    validated_df = pages.page_records(
        make_api_pages_df(spark, *bodies, bodies[0] + "]", bodies[2][:-1])
    )
    assert collect_sorted_tuples(
        validated_df, "page_no", "record_pos", "reject_reason"
    ) == [
        (page_no, *record_result)
        for page_no, reason in enumerate(cases.values(), 1)
        for record_result in ((1, None), (2, reason))
    ]
    messages_df = make_api_pages_df(
        spark, *payloads, payloads[0] + ","
    ).withColumnRenamed("body", "msg_value")
    tagged_df = tag_messages(messages_df, TAXONOMY).selectExpr(
        "page_no", "reject_reason", "size(tags)"
    )
    reasons = enumerate([*cases.values(), "not_json"], 1)
    assert collect_sorted_tuples(tagged_df) == [
        (page_no, reason, int(page_no == 6)) for page_no, reason in reasons
    ]
