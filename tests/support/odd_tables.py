"""Small input tables covering edge cases. All data, including malformed values, is synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fundscope import tables
from fundscope.settings import PINNED_SETTINGS
from tests.support.rows import make_arrow_table

FUNDER = PINNED_SETTINGS.funder
MAX_LONG = 2**63 - 1

KEYWORDS = {
    "ML_AI": ["neural net", "deep neural net", "naïve ranker", "teach & test", "οδος"],
    "HPC_Simulation": ["mpl", "zeta++", "net solver"],
    "Data_Intensive": ["trace (raw)", "aa", "cell census"],
    "Cloud_Infrastructure": ["k9", "vapor.grid"],
}
TAXONOMY = sorted(
    (category, keyword)
    for category, keywords in KEYWORDS.items()
    for keyword in keywords
)

# U+FFEE and U+1F600 sort differently by code point and by UTF-16 code unit.
IDS = [
    "",
    " ",
    "p",
    "P",
    "p ",
    "#1",
    "a/b",
    "é",
    "\uffee",
    "😀",
    *(f"id-{n}" for n in range(70)),
]
OTHER_FUNDERS = [
    "Machines Board",
    "Medicine Board",
    FUNDER + " ",
    FUNDER.lower(),
    "",
    None,
]
FUNDERS = [FUNDER] * 8 + OTHER_FUNDERS
STATUSES = ["Active", "Active", "Closed", "", None]
GRANT_CATEGORIES = [
    "Joint Development",
    "Standard Award",
    "R&D Alliance",
    "joint development",
    "",
    None,
]
DEPARTMENTS = [
    "Physics",
    "physics",
    "Physics ",
    "",
    None,
    *(f"Unit {n}" for n in range(12)),
]
TITLES = [
    "Plain",
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "N/A",
    "null",
    '""',
    "R&amp;amp;D &lt;1",
    "数据 🌊",
    "tab\t",
]
PHRASES = [
    "a DEEP NEURAL NET solver",
    "neural",
    "net",
    "NA&Iuml;VE ranker",
    "teach &amp; test",
    "teach &amp;amp; test",
    "simple",
    "_mpl_",
    "émpl",
    "٣mpl",
    "²mpl",
    "zeta++",
    "trace (raw)",
    "aaa",
    "aa",
    "K9.",
    "vaporxgrid",
    "vapor.grid",
    "cell&#32;census",
    "cell\ncensus",
    "ΟΔΟΣ",
    "İstanbul",
    "&copy &notit; &nosuch; &#150; &#x1F52C; &#0; &",
    "guest image here",
    "sort, merge",
    "ordinary words about water",
    " ",
    "",
]
DAY_OFFSETS = [-1462, -1461, -731, -730, -366, -365, -200, -1, 0, 1, 90, 91, 180, 181]
DATES = [
    *(PINNED_SETTINGS.today + timedelta(days=offset) for offset in DAY_OFFSETS),
    *(
        date(2023, 3, 31),
        date(2023, 4, 1),
        date(2026, 3, 31),
        date(2026, 4, 1),
        date(2024, 1, 31),
    ),
    *(
        date(2010, 1, 1),
        date(1900, 1, 1),
        date(1970, 1, 1),
        date(2099, 12, 31),
        None,
        None,
    ),
]
EPOCH_MILLIS = [
    0,
    -1,
    1,
    1_767_225_600_000,
    1_767_225_599_999,
    1_767_225_600,
    -62_135_596_800_000,
    -62_135_596_800_001,
    253_402_300_799_999,
    253_402_300_800_000,
    MAX_LONG,
    -MAX_LONG - 1,
    None,
]
EDGE_CASE_INTEGERS = [
    "12",
    "+12",
    "-12",
    "012",
    " 12",
    "12\n",
    "12.0",
    "1e3",
    "",
    "١٢",
    12.0,
    1.5,
    1e18,
    1e19,
    1e-30,
    1_830_297_600_000.0,
    True,
    False,
    MAX_LONG + 1,
    str(MAX_LONG + 1),
    float(2**63),
    [],
    [1],
    {},
]
EDGE_CASE_LINKS = [
    None,
    {},
    [],
    "",
    0,
    False,
    "FUND",
    [{"rel": "FUND"}],
    {"link": None},
    {"link": "x"},
    {"link": "[]"},
    {"link": {}},
    {"link": []},
    {"link": [None]},
    {"link": [[]]},
    {"Link": 5},
    {"link": [{}]},
    {"link": [{"rel": "FUND", "start": 5}, "x"]},
    {
        "link": [
            {"rel": "fund", "start": 5},
            {"rel": ["FUND"]},
            {"rel": "FUND", "start": 10**8},
        ]
    },
    {"link": [{"rel": "FUND"}, {"rel": "FUND", "start": 5, "end": 6}]},
]
MALFORMED_JSON = [
    "",
    " ",
    "ping",
    '{"id": "cut',
    "{} {}",
    "{},{}",
    "{}]",
    "1,2",
    "{'id': 'x'}",
    "NaN",
]


def page(records, **envelope_overrides) -> str:
    """Build the JSON body of an API page, optionally overriding envelope fields."""
    pagination = {"page": 1, "size": 20, "totalPages": 90, "totalSize": 1800}
    return json.dumps(
        {**pagination, "project": records, **envelope_overrides}, indent=1
    )


def record(project_id="p", **fields) -> dict:
    """Build a valid API project record for the configured funder."""
    return {"id": project_id, "title": "Plain", "leadFunder": FUNDER, **fields}


def make_funded_record(start) -> dict:
    """Build a record whose only date is the start of its FUND link."""
    return record(abstractText="k9", links={"link": [{"rel": "FUND", "start": start}]})


def _random_text(rng: random.Random) -> str | None:
    return (
        None
        if rng.random() < 0.25
        else " ".join(rng.sample(PHRASES, rng.randint(1, 2)))
    )


def _random_record(rng: random.Random) -> dict:
    return record(
        rng.choice(IDS[:25]),
        title=rng.choice(TITLES),
        status=rng.choice(STATUSES),
        leadFunder=rng.choice(FUNDERS),
        grantCategory=rng.choice(GRANT_CATEGORIES),
        leadOrganisationDepartment=rng.choice(DEPARTMENTS),
        abstractText=_random_text(rng),
        techAbstractText=_random_text(rng),
        potentialImpact=_random_text(rng),
        start=rng.choice([None, None, rng.choice(EPOCH_MILLIS)]),
        links={
            "link": [
                {
                    "rel": "FUND",
                    "start": rng.choice(EPOCH_MILLIS),
                    "end": rng.choice(EPOCH_MILLIS),
                }
            ]
        },
    )


def _make_edge_case_records() -> list:
    text_fields = [
        "id",
        "title",
        "status",
        "leadFunder",
        "abstractText",
        "potentialImpact",
        "href",
    ]
    return [
        *(None, 5, "text", True, [], [record()], {}, json.dumps(record())),
        {"ID": "x", "Title": "x", "": 1, "a.b": {"id": 1}},
        record(**{f"extra{n}": n / 2 for n in range(40)}),
        *(
            {**record(), field: value}
            for field in text_fields
            for value in (None, 5, True, ["k9"], {})
        ),
        *(
            record(**{field: value})
            for field in ("created", "start", "end")
            for value in EDGE_CASE_INTEGERS
        ),
        *(make_funded_record(start) for start in EDGE_CASE_INTEGERS),
        *(
            record(links=links, start=1, end=end)
            for links in EDGE_CASE_LINKS
            for end in (None, 0)
        ),
        record(title=5, status=5, start="x", links=[]),
        record(abstractText="deep neural", techAbstractText="", potentialImpact="net"),
    ]


def _make_edge_case_pages() -> list[str]:
    valid_page = page([record(abstractText="k9")])
    return [
        *MALFORMED_JSON,
        *(
            "null",
            "[]",
            '"text"',
            '{"error": "busy"}',
            f"[{valid_page}]",
            valid_page[:-1],
            valid_page + "x",
        ),
        *(page(records) for records in (None, [], {}, "[]")),
        *(
            page([record()], totalPages=value)
            for value in ("95", 96.0, True, 1.5, None, "x")
        ),
        valid_page.replace('"project"', '"Project"'),
        valid_page.replace('"size"', '"Size"'),
        valid_page.replace('"page": 1', '"page": "x", "page": 7'),
        valid_page.replace('"page": 1', '"page": 7, "page": null'),
        valid_page.replace('"id": "p"', '"id": 5, "id": "last"'),
        f"\n {valid_page}\r\n",
    ]


def _make_api_pages(rng: random.Random) -> list[dict]:
    bodies = [page([_random_record(rng) for _ in range(12)]) for _ in range(10)]
    bodies += [page(_make_edge_case_records()), *_make_edge_case_pages()]
    rng.shuffle(bodies)
    page_numbers = [
        -3,
        0,
        *sorted(rng.sample(range(2, 90), len(bodies) - 4)),
        70_000,
        10**15,
    ]
    return [
        {"page_no": page_no, "body": body}
        for page_no, body in zip(page_numbers, bodies)
    ]


def _make_recent_pages() -> list[dict]:
    cutoff_ms = 1_735_689_600_000
    bodies = {
        2: page(
            [
                make_funded_record(cutoff_ms),
                make_funded_record(0),
                make_funded_record(1.5),
                record(start=5, abstractText="aa"),
            ]
        ),
        3: page(
            [
                make_funded_record(-MAX_LONG),
                *(record(links=links) for links in EDGE_CASE_LINKS[:12]),
                None,
            ]
        ),
        5: page([make_funded_record(5)], size=None),
        9: page([]),
        90_000: page(
            [
                make_funded_record(cutoff_ms + 1),
                {"links": make_funded_record(str(cutoff_ms - 1))["links"]},
            ]
        ),
        90_001: page([make_funded_record(cutoff_ms * 2)]),
        10**12: page([record(links=links) for links in EDGE_CASE_LINKS]),
    }
    return [{"page_no": page_no, "body": body} for page_no, body in bodies.items()]


def _make_project_records(rng: random.Random) -> list[dict]:
    def random_link() -> dict | None:
        href = rng.choice([None, "absent", rng.choice(IDS), f"x/y/{rng.choice(IDS)}"])
        timestamps = {
            "start_ms": rng.choice(EPOCH_MILLIS),
            "end_ms": rng.choice(EPOCH_MILLIS),
        }
        rel = rng.choice(["FUND", "fund", "FOLLOWS", "FOLLOWS", None])
        return None if rng.random() < 0.1 else {"rel": rel, "href": href, **timestamps}

    return [
        {
            "record_no": index * 3 - 20,
            "project_id": rng.choice(IDS),
            "title": rng.choice(TITLES),
            "lead_funder": rng.choice(FUNDERS),
            "abstract_text": _random_text(rng),
            "tech_abstract_text": _random_text(rng),
            "potential_impact": _random_text(rng),
            "start_ms": rng.choice([None, rng.choice(EPOCH_MILLIS)]),
            "end_ms": rng.choice([None, rng.choice(EPOCH_MILLIS)]),
            "links": rng.choice(
                [
                    None,
                    [],
                    [random_link()],
                    [random_link(), random_link(), random_link()],
                ]
            ),
        }
        for index in range(200)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    midnight = datetime(2026, 5, 30, tzinfo=UTC) + timedelta(
        days=rng.choice([-40, -7, 0, 2, 9])
    )
    return midnight + timedelta(
        microseconds=rng.choice([-1, 0, 1, rng.randrange(8 * 10**10)])
    )


def _make_messages(rng: random.Random) -> list[dict]:
    records = _make_edge_case_records() + [_random_record(rng) for _ in range(90)]
    values = [json.dumps(payload) for payload in records]
    messages = [
        (rng.choice([None, *IDS[:6]]), value) for value in (*values, *MALFORMED_JSON)
    ]
    messages += [
        ("hot", rng.choice([None, "", values[-1], values[-2]])) for _ in range(120)
    ]
    messages += [(None, values[-1])] * 2
    rng.shuffle(messages)
    return [
        {
            "msg_offset": index * 7,
            "msg_key": key,
            "msg_value": value,
            "sent_at": _random_timestamp(rng),
        }
        for index, (key, value) in enumerate(messages)
    ]


def _make_partitioned_message_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Build a message log with duplicates and offsets reused across partitions, plus assorted fixes."""
    messages = [
        message
        | {"msg_partition": index % (2 if index < 150 else 3), "msg_offset": index // 2}
        for index, message in enumerate(_make_messages(rng))
    ]
    values = [message["msg_value"] for message in messages]
    null_message = next(message for message in messages if message["msg_value"] is None)
    fix_targets = [
        *rng.choices(messages, k=400),
        *[null_message] * 60,
        {"msg_partition": 9, "msg_offset": 0},
    ]
    fixes = [
        message | {"fix_no": 900 - 2 * index, "fixed_value": rng.choice(values)}
        for index, message in enumerate(fix_targets)
    ]
    return {
        "partitioned_messages": messages + rng.sample(messages, 60),
        "message_fixes": fixes,
    }


def _load(rng: random.Random, dates: list) -> dict:
    """Generate a raw project row. About a third share a hot key; most repeat their project's values."""
    project_id = "hot" if rng.random() < 1 / 3 else rng.choice(IDS)
    version_rng = random.Random(f"{project_id}/{rng.choice([0, 0, 0, 1, 2])}")
    return {
        "project_id": project_id,
        "title": version_rng.choice(TITLES),
        "status": version_rng.choice(STATUSES),
        "lead_funder": FUNDER if project_id == "hot" else version_rng.choice(FUNDERS),
        "grant_category": version_rng.choice(GRANT_CATEGORIES),
        "department": version_rng.choice(DEPARTMENTS),
        "start_date": version_rng.choice(dates),
        "end_date": version_rng.choice(dates),
        "project_url": rng.choice(["", f"old?ref={project_id}"]),
        "ingested_at": _random_timestamp(rng),
    }


def _random_tag(rng: random.Random, dates: list) -> dict:
    category, keyword = rng.choice([*TAXONOMY, ("Retired, twice", "a, b"), ("", "")])
    found_in = [
        "",
        None,
        "techAbstractText",
        "abstractText, techAbstractText",
        "techabstracttext",
    ]
    return {
        **_load(rng, dates),
        "category": rng.choice([category] * 9 + ["ml_ai", "ML_AI"]),
        "keyword": keyword,
        "found_in": rng.choice([*found_in, "potentialImpact"]),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_by_key = {
        (row["project_id"], row.get("keyword"), row["ingested_at"]): row for row in rows
    }
    unique_rows = list(rows_by_key.values())
    return unique_rows + rng.sample(unique_rows, len(unique_rows) // 8)


def _make_uploads(rng: random.Random) -> list[dict]:
    date_strings = ["2025-03-01"] * 14 + [
        "2024-02-29",
        "2025-02-29",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "2025-3-1",
        " 2025-03-01",
        "2025-03-01\n",
        "2025-03-01T00:00:00",
        "٢٠٢٥-03-01",
        "",
        None,
    ]
    timestamp_strings = [
        "2026-06-25T09:01:07+00:00",
        "2026-06-25T14:31:07+05:30",
    ] * 3 + [
        "2026-06-08T00:00:00Z",
        "2026-01-01T00:00:00.5Z",
        "2026-06-25T09:01:07.436454-23:59",
        "2026-06-25T09:01:07.1234567Z",
        "2026-06-25T09:01:07",
        "2026-06-25 09:01:07Z",
        "2026-06-25T24:00:00Z",
        "2026-06-25T09:01:60Z",
        "2026-02-30T09:01:07Z",
        "2026-06-25T09:01:07+24:00",
        "2026-06-25T09:01:07.Z",
        "pending",
        "",
        None,
    ]
    return [
        {
            **_load(rng, DATES),
            "upload_no": upload_no,
            "project_id": rng.choice([None, "new-1", "new-2", "hot", *IDS[:30]]),
            "start_date": rng.choice(date_strings),
            "end_date": rng.choice(date_strings),
            "ingested_at": rng.choice(timestamp_strings),
        }
        for upload_no in range(250)
    ]


def _make_keyword_lines() -> list[dict]:
    lines = [
        "category,keyword",
        *(f"{category},{keyword}" for category, keyword in TAXONOMY[2:]),
        *(
            "ML_AI,k9",
            "HPC_Simulation,k9",
            "ML_AI,Upper",
            "ML_AI,guest image ",
            " ML_AI, ",
            "",
        ),
        *(
            '"ML_AI","neural net"',
            'ML_AI,"sort, merge"',
            'ML_AI,"12"" disc"',
            "ML_AI,back\\",
        ),
        *(
            "category,keyword",
            "ML_AI,",
            ",aa",
            'ML_AI,""',
            "ML_AI",
            "a,b,c",
            "a,b,",
            "#ML_AI,null",
        ),
    ]
    return [
        {"line_no": 5 + 2 * index, "line_text": line}
        for index, line in enumerate(lines)
    ]


def build(seed: int = 0) -> dict[str, list[dict]]:
    """Generate randomly ordered rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    funder_tags = [_random_tag(rng, [*DATES, date.min, date.max]) for _ in range(600)]
    all_tags = [_random_tag(rng, DATES) for _ in range(900)]
    all_tags += [
        tag
        for tag in funder_tags[:200]
        if {tag["start_date"], tag["end_date"]} <= {*DATES}
    ]
    rows_by_table = {
        "api_pages": _make_api_pages(rng),
        "recent_pages": _make_recent_pages(),
        "project_records": _make_project_records(rng),
        "project_messages": _make_messages(rng),
        "project_uploads": _make_uploads(rng),
        "raw_tags": _add_duplicates(rng, funder_tags),
        "raw_all_tags": _add_duplicates(rng, all_tags),
        "raw_projects": _add_duplicates(rng, [_load(rng, DATES) for _ in range(300)]),
        "taxonomy": [
            {"category": category, "keyword": keyword} for category, keyword in TAXONOMY
        ],
        "taxonomy_csv": _make_keyword_lines(),
        **_make_partitioned_message_tables(random.Random(seed)),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def write_tables(folder: Path, rows_by_table: dict) -> str:
    """Write each table as <name>.parquet and return the directory path."""
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(getattr(tables, name.upper()), rows),
            folder / f"{name}.parquet",
        )
    return str(folder)
