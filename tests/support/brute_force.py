"""Brute-force Python reference implementations of queries that cannot be expressed in SQL.

Each public function is named after a query, takes the data directory and returns the expected rows.
They share no logic with the library.
"""

import csv
import html
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby
from operator import itemgetter

from tests.support.rows import read_rows

FUNDER = "Enterprise Board"
RUN_AT = datetime(2026, 6, 29, 6, tzinfo=UTC)
NOT_JSON = object()

_TEXTS = {
    "abstract_text": "abstractText",
    "tech_abstract_text": "techAbstractText",
    "potential_impact": "potentialImpact",
}
_LABELS = {
    "status": "status",
    "lead_funder": "leadFunder",
    "grant_category": "grantCategory",
    "department": "leadOrganisationDepartment",
}
_OPTIONAL_STRINGS = [*_TEXTS.values(), *_LABELS.values(), "href"]
_COUNTERS = ["page", "size", "totalPages", "totalSize"]
_TIMES = ["created", "start", "end"]
_TIERS = {1: "Low", 2: "Medium", 3: "High", 4: "Critical"}


def _group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups.values()


def _load_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return NOT_JSON


def _parse_long(value):
    is_integral = isinstance(value, (int, float)) and value % 1 == 0
    is_int_string = isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value)
    return (
        int(value)
        if (is_integral or is_int_string) and -(2**63) <= int(value) < 2**63
        else None
    )


def _millis_to_timestamp(millis):
    try:
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=millis)
    except (OverflowError, TypeError):
        return None


def _get_field_errors(value):
    """Map each invalid field of a JSON object to its reject reason, in validation order."""
    non_null = {name: field for name, field in value.items() if field is not None}
    links = non_null.get("links", {})
    link_list = links.get("link", []) if isinstance(links, dict) else None
    has_valid_links = isinstance(link_list, list) and all(
        isinstance(link, dict) for link in link_list
    )
    return {
        **{
            name: f"bad_{name}"
            for name in ("id", "title")
            if not isinstance(non_null.get(name), str)
        },
        **{
            name: "bad_text"
            for name in _OPTIONAL_STRINGS
            if not isinstance(non_null.get(name, ""), str)
        },
        **{
            name: "bad_number"
            for name in _TIMES
            if _parse_long(non_null.get(name, 0)) is None
        },
        **(
            {}
            if has_valid_links or {"start", "end"} <= non_null.keys()
            else {"links": "bad_links"}
        ),
    }


def _get_error_type(value):
    if not isinstance(value, dict):
        return "not_json" if value is NOT_JSON else "not_object"
    return next(iter(_get_field_errors(value).values()), None)


def _get_fund_links(value):
    links = value.get("links") if isinstance(value, dict) else None
    link_list = links.get("link") if isinstance(links, dict) else None
    if not isinstance(link_list, list):
        return []
    return [
        link
        for link in link_list
        if isinstance(link, dict) and link.get("rel") == "FUND"
    ]


def _unescape_html_fields(row):
    return row | {
        name: row[name] and html.unescape(row[name]) for name in ("title", *_TEXTS)
    }


def _flatten_record(value):
    row = {name: value.get(field) for name, field in (_TEXTS | _LABELS).items()}
    fund_link = (_get_fund_links(value) or [{}])[0]
    for bound in ("start", "end"):
        millis = _parse_long(
            (fund_link if value.get(bound) is None else value).get(bound)
        )
        row |= {
            f"{bound}_ms": millis,
            f"{bound}_date": _millis_to_timestamp(millis)
            and _millis_to_timestamp(millis).date(),
        }
    row |= {"project_id": value["id"], "title": value["title"], "ingested_at": RUN_AT}
    return _unescape_html_fields(
        row | {"project_url": "https://grants.example/project/" + value["id"]}
    )


def _build_search_text(row):
    return " ".join(row[name].lower() for name in _TEXTS if row[name])


def _generate_tags(rows, taxonomy):
    for row in rows:
        text = _build_search_text(row)
        for entry in taxonomy:
            if (keyword := entry["keyword"]) in text:
                fields = [
                    _TEXTS[name]
                    for name in _TEXTS
                    if keyword in (row[name] or "").lower()
                ]
                yield row | entry | {"found_in": ", ".join(fields)}


def _tag_with_stored_taxonomy(data_dir, rows):
    return list(_generate_tags(rows, read_rows(data_dir, "taxonomy")))


def _filter_by_funder(rows):
    return [row for row in rows if row["lead_funder"] == FUNDER]


# API page parsing and record validation.


def page_scan(data_dir, table_name="api_pages"):
    envelope_columns = (
        "stated_page",
        "page_size",
        "total_pages",
        "total_size",
        "records",
    )
    for page in sorted(
        read_rows(data_dir, table_name), key=lambda page: page["page_no"]
    ):
        body = _load_json(page["body"])
        body = body if isinstance(body, dict) else {}
        counters = [_parse_long(body.get(name)) for name in _COUNTERS]
        elements = body.get("project", [])
        if None in counters or not isinstance(elements, list):
            yield page | dict.fromkeys(envelope_columns) | {
                "readable": False,
                "elements": [],
            }
        else:
            envelope = dict(zip(envelope_columns, [*counters, len(elements)]))
            yield page | envelope | {"readable": True, "elements": elements}


def validate_records(data_dir, table_name="api_pages"):
    for page in page_scan(data_dir, table_name):
        for record_pos, value in enumerate(page["elements"], start=1):
            reason = _get_error_type(value)
            position = {"page_no": page["page_no"], "record_pos": record_pos}
            yield position | {
                "is_valid": not reason,
                "reject_reason": reason,
                "value": value,
            }


def parse_project_records(data_dir, table_name="api_pages"):
    validation_results = validate_records(data_dir, table_name)
    return [
        row | _flatten_record(row["value"])
        for row in validation_results
        if row["is_valid"]
    ]


def page_cap_trial(data_dir):
    first_pages = [page["page_no"] for page in page_scan(data_dir)][:5]
    return [
        row for row in parse_project_records(data_dir) if row["page_no"] in first_pages
    ]


def recent_page_cutoff(data_dir):
    keep_page = True
    for page in page_scan(data_dir, "recent_pages"):
        links = [link for value in page["elements"] for link in _get_fund_links(value)]
        starts = [
            _millis_to_timestamp(_parse_long(link.get("start")) or None)
            for link in links
        ]
        earliest = min(filter(None, starts), default=None)
        yield {
            "page_no": page["page_no"],
            "earliest_start": earliest,
            "kept": keep_page,
        }
        keep_page = keep_page and not (earliest and earliest.year < 2025)


def page_cache_gaps(data_dir):
    pages = list(page_scan(data_dir))
    readable_by_page = {page["page_no"]: page["readable"] for page in pages}
    page_numbers = range(
        1, max((page["total_pages"] or 0 for page in pages), default=0) + 1
    )
    for is_readable, page_range in groupby(
        page_numbers, key=lambda page_no: readable_by_page.get(page_no, False)
    ):
        if not is_readable:
            page_range = list(page_range)
            yield {
                "first_page": page_range[0],
                "last_page": page_range[-1],
                "missing_pages": sum(
                    page_no not in readable_by_page for page_no in page_range
                ),
                "unreadable_pages": sum(
                    page_no in readable_by_page for page_no in page_range
                ),
            }


def record_schema_drift(data_dir):
    json_types = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    pages_by_field_and_type = defaultdict(list)
    for row in validate_records(data_dir):
        for name, field in (
            row["value"].items() if isinstance(row["value"], dict) else ()
        ):
            pages_by_field_and_type[name, json_types.get(type(field), "number")].append(
                row["page_no"]
            )
    for (name, json_type), pages in pages_by_field_and_type.items():
        yield {
            "field_name": name,
            "json_type": json_type,
            "records": len(pages),
            "first_page": min(pages),
            "last_page": max(pages),
            "is_declared": name
            in ("id", "title", "links", *_OPTIONAL_STRINGS, *_TIMES),
        }


# Batch loads.


def all_funder_tag_load(data_dir):
    return _tag_with_stored_taxonomy(data_dir, parse_project_records(data_dir))


def all_funder_project_load(data_dir):
    return read_rows(data_dir, "raw_projects") + parse_project_records(data_dir)


def funder_tag_load(data_dir):
    return read_rows(data_dir, "raw_tags") + _filter_by_funder(
        all_funder_tag_load(data_dir)
    )


def funder_tag_backfill(data_dir):
    return _filter_by_funder(all_funder_tag_load(data_dir)) or read_rows(
        data_dir, "raw_tags"
    )


def recent_tag_load(data_dir):
    included_pages = {
        page["page_no"] for page in recent_page_cutoff(data_dir) if page["kept"]
    }
    records = _filter_by_funder(parse_project_records(data_dir, "recent_pages"))
    return _tag_with_stored_taxonomy(
        data_dir, [row for row in records if row["page_no"] in included_pages]
    )


def skipped_record_log(data_dir):
    """Yield skipped pages and records. A record's `original` is parsed, as JSON formatting may vary."""
    defaults = {"project_id": None, "bad_fields": None, "ingested_at": RUN_AT}
    for page in page_scan(data_dir):
        if not page["readable"]:
            page_error = {
                "record_pos": 0,
                "reject_reason": "unreadable_page",
                "original": page["body"],
            }
            yield page | defaults | page_error
    for row in validate_records(data_dir):
        value = row["value"]
        entry = row | defaults | {"original": row["value"]}
        if isinstance(value, dict):
            entry["bad_fields"] = ", ".join(sorted(_get_field_errors(value)))
            entry["project_id"] = (
                None if "id" in _get_field_errors(value) else value["id"]
            )
        if not row["is_valid"]:
            yield entry


def run_counters(data_dir):
    valid_records = parse_project_records(data_dir)
    rows_by_counter = {
        "parsed": valid_records,
        "skipped": [row for row in validate_records(data_dir) if not row["is_valid"]],
        "funder_matches": _filter_by_funder(valid_records),
        "tag_rows": _tag_with_stored_taxonomy(
            data_dir, _filter_by_funder(valid_records)
        ),
    }
    for page in filter(lambda page: page["readable"], page_scan(data_dir)):
        for name, rows in rows_by_counter.items():
            page[name] = sum(row["page_no"] == page["page_no"] for row in rows)
            page[f"{name}_so_far"] = sum(
                row["page_no"] <= page["page_no"] for row in rows
            )
        yield page


def tag_run_summary(data_dir):
    tags = _filter_by_funder(all_funder_tag_load(data_dir))
    totals = {
        "total_projects": len(_group_rows(tags, "project_id")),
        "total_tag_rows": len(tags),
    }
    for rows in _group_rows(tags, "category"):
        yield rows[0] | totals | {"projects": len(_group_rows(rows, "project_id"))}


def project_run_summary(data_dir):
    records = parse_project_records(data_dir)
    funder_counts = Counter(
        row["lead_funder"] for row in records if row["lead_funder"] is not None
    )
    totals = {"total_records": len(records), "total_funders": len(funder_counts)}
    for rank, funder in enumerate(
        sorted(funder_counts, key=lambda name: (-funder_counts[name], name))[:10], 1
    ):
        yield totals | {
            "lead_funder": funder,
            "records": funder_counts[funder],
            "list_no": rank,
        }


# Ingested records and keyword taxonomies.


def decode_entities(data_dir):
    return [
        _unescape_html_fields(row) for row in read_rows(data_dir, "project_records")
    ]


def tag_keywords(data_dir):
    return _tag_with_stored_taxonomy(data_dir, decode_entities(data_dir))


def taxonomy_csv_load(data_dir):
    lines = sorted(
        read_rows(data_dir, "taxonomy_csv"), key=lambda line: line["line_no"]
    )
    reader = csv.reader(line["line_text"] for line in lines[1:])
    return [
        dict(zip(("category", "keyword"), row))
        for row in reader
        if len(row) == 2 and all(row)
    ]


def _count_category_keyword_pairs(rows):
    return Counter((row["category"], row["keyword"]) for row in rows)


def taxonomy_drift(data_dir):
    config_counts = _count_category_keyword_pairs(read_rows(data_dir, "taxonomy"))
    csv_counts = _count_category_keyword_pairs(taxonomy_csv_load(data_dir))
    for pair in config_counts | csv_counts:
        if config_counts[pair] != csv_counts[pair]:
            counts = {"config_rows": config_counts[pair], "csv_rows": csv_counts[pair]}
            yield dict(zip(("category", "keyword"), pair)) | counts


def taxonomy_change_impact(data_dir):
    taxonomies = read_rows(data_dir, "taxonomy"), taxonomy_csv_load(data_dir)
    for row in decode_entities(data_dir):
        old_tags, new_tags = (
            set(_count_category_keyword_pairs(_generate_tags([row], taxonomy)))
            for taxonomy in taxonomies
        )
        if old_tags != new_tags:
            changes = {
                "tags_gained": len(new_tags - old_tags),
                "tags_lost": len(old_tags - new_tags),
            }
            yield row | changes | {
                "old_score": len(dict(old_tags)),
                "new_score": len(dict(new_tags)),
            }


def whole_word_audit(data_dir):
    texts = [_build_search_text(row) for row in decode_entities(data_dir)]

    def has_whole_word_match(keyword, text):
        padded = f" {text} "
        offsets = (
            offset for offset in range(len(text)) if text.startswith(keyword, offset)
        )
        adjacent_chars = (
            padded[offset] + padded[offset + len(keyword) + 1] for offset in offsets
        )
        return any(
            not any(char.isalpha() or char.isdecimal() for char in pair)
            for pair in adjacent_chars
        )

    for entry in read_rows(data_dir, "taxonomy"):
        whole_word_flags = [
            has_whole_word_match(entry["keyword"], text)
            for text in texts
            if entry["keyword"] in text
        ]
        counts = {
            "matched_records": len(whole_word_flags),
            "whole_word_records": whole_word_flags.count(True),
        }
        share = (
            whole_word_flags.count(False) / len(whole_word_flags)
            if whole_word_flags
            else None
        )
        yield entry | counts | {"inside_word_share": share}


def keyword_candidates(data_dir):
    keywords = [entry["keyword"] for entry in read_rows(data_dir, "taxonomy")]
    words_by_record = {
        row["record_no"]: {
            word
            for word in re.findall("[a-z]+", _build_search_text(row))
            if len(word) >= 4
        }
        for row in decode_entities(data_dir)
    }
    doc_frequencies = Counter(
        word for words in words_by_record.values() for word in words
    )
    for tags in _group_rows(tag_keywords(data_dir), "category"):
        category_records = {tag["record_no"] for tag in tags}
        ranked = sorted(
            (-count / doc_frequencies[word], -count, word)
            for word, count in Counter(
                word
                for record_no in category_records
                for word in words_by_record[record_no]
            ).items()
            if count >= 5 and count * 100 >= len(category_records)
            if not any(word in keyword or keyword in word for keyword in keywords)
        )
        for rank, (share, count, word) in enumerate(ranked[:25], start=1):
            yield {
                "category": tags[0]["category"],
                "word": word,
                "records": doc_frequencies[word],
                "category_records": -count,
                "category_share": -share,
                "list_no": rank,
            }


# Streaming queries.


def _read_messages(data_dir):
    return _validate_messages(
        sorted(read_rows(data_dir, "project_messages"), key=itemgetter("msg_offset"))
    )


def _read_partitioned_messages(data_dir):
    offset_groups = _group_rows(
        read_rows(data_dir, "partitioned_messages"), "msg_partition", "msg_offset"
    )
    return _validate_messages(
        duplicates[0] | {"fix_no": None} for duplicates in offset_groups
    )


def _validate_messages(messages):
    parsed = [
        message | {"value": _load_json(message["msg_value"])} for message in messages
    ]
    return [
        message | {"error_type": _get_error_type(message["value"])}
        for message in parsed
    ]


def publish_project_messages(data_dir):
    """Yield project messages with `msg_value` parsed, as JSON whitespace and escaping may vary."""
    fields = {
        "project_id": "id",
        "title": "title",
        "start_ms": "start",
        "end_ms": "end",
    }
    fields |= {
        name: field
        for name, field in (_TEXTS | _LABELS).items()
        if name != "department"
    }
    for row in _filter_by_funder(parse_project_records(data_dir)):
        value = {field: row[name] for name, field in fields.items()}
        yield row | {"msg_key": row["project_id"], "msg_value": value}


def stream_page_relay(data_dir):
    published = publish_project_messages(data_dir)
    return _tag_with_stored_taxonomy(
        data_dir, [_flatten_record(message["msg_value"]) for message in published]
    )


def stream_tag_messages(data_dir):
    valid_messages = [
        message for message in _read_messages(data_dir) if not message["error_type"]
    ]
    return _tag_with_stored_taxonomy(
        data_dir,
        [message | _flatten_record(message["value"]) for message in valid_messages],
    )


def dead_letter_replay(data_dir):
    fixes = sorted(read_rows(data_dir, "message_fixes"), key=itemgetter("fix_no"))
    versions = _read_partitioned_messages(data_dir)
    versions += _validate_messages(
        fix | {"msg_value": fix["fixed_value"]} for fix in fixes
    )
    accepted = []
    for attempts in _group_rows(versions, "msg_partition", "msg_offset"):
        if attempts[0]["fix_no"] is None:
            accepted += [
                attempt | _flatten_record(attempt["value"])
                for attempt in attempts
                if not attempt["error_type"]
            ][:1]
    return _tag_with_stored_taxonomy(data_dir, accepted)


def live_outcomes(data_dir):
    defaults = dict.fromkeys(["project_id", "dead_key", "error_type"])
    for tags in _group_rows(
        dead_letter_replay(data_dir), "msg_partition", "msg_offset"
    ):
        if tags[0]["fix_no"] is None:
            yield defaults | tags[0] | {"tag_rows": len(tags), "dead_letters": 0}
    for dead_letter in stream_dead_letters(data_dir, _read_partitioned_messages):
        yield defaults | dead_letter | {"tag_rows": 0, "dead_letters": 1}


def stream_dead_letters(data_dir, message_reader=_read_messages):
    """Yield dead-letter records, omitting `error_text` because its wording is unspecified."""
    for message in message_reader(data_dir):
        if message["error_type"]:
            key = (
                message["value"].get("id")
                if isinstance(message["value"], dict)
                else None
            )
            dead_key = key if isinstance(key, str) and key else "unknown"
            yield message | {"dead_key": dead_key, "original": message["msg_value"]}


def stream_signal_upsert(data_dir):
    for tags in _group_rows(
        _filter_by_funder(stream_tag_messages(data_dir)), "project_id"
    ):
        categories = sorted({tag["category"] for tag in tags})
        keywords = sorted({tag["keyword"] for tag in tags})
        yield tags[-1] | {
            "compute_score": len(categories),
            "keyword_count": len(keywords),
            "categories_flagged": ", ".join(categories),
            "keywords_matched": ", ".join(keywords),
            "priority": _TIERS.get(len(categories), "None"),
            "last_offset": tags[-1]["msg_offset"],
        }


def stream_priority_alerts(data_dir):
    for tags in _group_rows(
        _filter_by_funder(stream_tag_messages(data_dir)), "project_id"
    ):
        categories = set()
        for message_tags in _group_rows(tags, "msg_offset"):
            previous_score = len(categories)
            categories |= {tag["category"] for tag in message_tags}
            for score in {3, 4} & set(range(previous_score + 1, len(categories) + 1)):
                yield message_tags[0] | {
                    "priority": _TIERS[score],
                    "compute_score": len(categories),
                }


def stream_drop_replays(data_dir):
    last_value_by_key = {}
    for message in _read_messages(data_dir):
        key = message["msg_key"]
        value = message["msg_value"]
        if (
            key is None
            or key not in last_value_by_key
            or last_value_by_key[key] != value
        ):
            yield message
        last_value_by_key[key] = value


def stream_hourly_health(data_dir):
    tag_counts = Counter(tag["msg_offset"] for tag in stream_tag_messages(data_dir))
    messages = _read_messages(data_dir)
    for message in messages:
        message["hour_start"] = message["sent_at"].replace(
            minute=0, second=0, microsecond=0
        )
    for hourly_messages in _group_rows(messages, "hour_start"):
        yield hourly_messages[0] | {
            "messages": len(hourly_messages),
            "dead_letters": sum(
                bool(message["error_type"]) for message in hourly_messages
            ),
            "tagged_messages": sum(
                message["msg_offset"] in tag_counts for message in hourly_messages
            ),
            "tag_rows": sum(
                tag_counts[message["msg_offset"]] for message in hourly_messages
            ),
        }
