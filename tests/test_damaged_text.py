"""Thousands of randomly damaged texts, made up for the test, parse as Python's own parsers say."""

import json
import random
import re
from datetime import date, datetime

from fundscope import tables
from fundscope.settings import PINNED_SETTINGS
from fundscope.sources.uploads import cast_uploads
from fundscope.streaming.queries import stream_dead_letters, stream_tag_messages
from tests.support import brute_force
from tests.support.odd_tables import record, write_tables
from tests.support.rows import assert_same_rows, make_dataframe


def damaged(text: str, fuzz_tokens: list[str], rng: random.Random) -> str:
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(fuzz_tokens)
            + text[position + rng.choice([0, 1, 1, 3]) :]
        )
    return text


def test_fuzzed_messages_match_reference_implementation(spark, tmp_path):
    rng = random.Random(6)
    links = {"link": [{"rel": "FUND", "start": 86_400_000, "end": "172800000"}]}
    valid_json = json.dumps(
        record(abstractText="a K9 &amp; more", created=12, start=None, links=links)
    )
    fuzz_tokens = [
        *"{}[]\",:\\/'-+.eE019 \t\n\r\f\0\x7f\xa0\ufeffé😀",
        *("", "null", "true", "NaN", "\\u0041", "\\u00", "\\n", "/**/"),
        *("e2", "e-2", ".0", "0" * 30),
    ]
    messages = [
        {
            "msg_offset": offset,
            "msg_value": damaged(valid_json, fuzz_tokens, rng),
            "sent_at": PINNED_SETTINGS.run_at,
        }
        for offset in range(20_000)
    ]
    taxonomy = [{"category": "ML_AI", "keyword": "k9"}]
    data_dir = write_tables(
        tmp_path, {"project_messages": messages, "taxonomy": taxonomy}
    )
    dead_letters_df = stream_dead_letters(spark, data_dir).drop("error_text")
    assert_same_rows(dead_letters_df, brute_force.stream_dead_letters(data_dir))
    assert_same_rows(
        stream_tag_messages(spark, data_dir), brute_force.stream_tag_messages(data_dir)
    )


def test_fuzzed_dates_and_timestamps_match_python_parser(spark):
    def parse_strict(target_type: type, pattern: str, text: str):
        try:
            return (
                target_type.fromisoformat(text)
                if re.fullmatch(pattern, text, re.ASCII)
                else None
            )
        except ValueError:
            return None

    rng = random.Random(7)
    fuzz_tokens = [*"0123456789" * 3, *"-+:.TZz \n٣", ""]
    valid_timestamps = ["2024-02-29T23:59:59.123456-05:30", "2026-10-31T00:00:00Z"]
    uploads = [
        {
            "upload_no": upload_no,
            "start_date": damaged("2024-02-29", fuzz_tokens, rng),
            "ingested_at": damaged(rng.choice(valid_timestamps), fuzz_tokens, rng),
        }
        for upload_no in range(20_000)
    ]
    date_pattern = r"\d{4}-\d\d-\d\d"
    timestamp_pattern = (
        rf"{date_pattern}T(?!24)\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:[0-5]\d)"
    )
    expected = [
        {
            "upload_no": upload["upload_no"],
            "start_date": parse_strict(date, date_pattern, upload["start_date"]),
            "ingested_at": parse_strict(
                datetime, timestamp_pattern, upload["ingested_at"]
            ),
        }
        for upload in uploads
    ]
    typed_df = cast_uploads(make_dataframe(spark, tables.PROJECT_UPLOADS, uploads))
    assert_same_rows(typed_df.select(*expected[0]), expected)
