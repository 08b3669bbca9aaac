"""Synthetic labeled sentences for bootstrapping a PII model when no annotated data is available.

All names and numbers are randomly generated. Half of the values are PII in common real-world
formats, and half are hard negatives that only resemble PII.
"""

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fundscope.llm.pii_candidates import UNITS, iban_remainder, passes_luhn
from fundscope.llm.spans import SPAN_FIELDS

# Template syntax: # is any digit, N is 2-9, and {name} is filled in by `_render_random_template`.
# Each kind maps to (standalone templates, templates that need a context keyword, keywords).
PII_TEMPLATES = {
    "email": (
        "{word}@{word}.{tld}|{word}.##@{word}#.{word}.{tld}|{word} [at] {word} [dot] {tld}"
        "|{word}(at){word}.{tld}|{word} at {word} dot {tld}|{word}.{word} @ {word}.{tld}"
        "|{word} dot {word} at {word} dot {tld}|{word} AT {word} DOT {tld}",
        "{word}.{word} at {word}.{tld}",
        "email|e-mail:|contact|write to|mail me:",
    ),
    "ip": (
        "{octet}.{octet}.{octet}.{octet}|2###:{hex}:{hex}::{hex}:{hex}|2###:{hex}::{hex}"
        "|2###:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
        "#.#.#.{octet}",
        "ip|client address|host|login from",
    ),
    "card": (
        "{issuer}###############|{issuer}### #### #### ####|{issuer}###-####-####-####"
        "|{issuer}###.####.####.####|3### ###### #####|3##############",
        "{issuer}###/####/####/####",
        "card|credit card number:|visa|paid by debit card",
    ),
    "phone": (
        "(N##) N##-####|N##-N##-####|N##.N##.####|+1 (N##) N##-####|+N# ## #### ####|1-8##-N##-####"
        "|0N ## ## ## ##|0N# #### ####|0N### ######|+N##########|00N# ## #######|0N#/#######",
        "N##N######|N## N## ####|N##-####|0N#########|N## ### ###",
        "phone|tel.|call me on|mobile:|fax|reach us at",
    ),
    "national_id": ("{area}-##-####", "{area} ## ####", "ssn|social security number"),
    "iban": (
        "DE00 #### #### #### #### ##|GB00 BANK #### #### #### ##|FR00#######################",
        "NL00BANK##########",
        "iban|account:",
    ),
}
NON_PII_TEMPLATES = (
    (
        "{date}|{date} 1#:3#:4#|{day}.0N.{year}|0N/{day}/{year}|{year}-{year}|{year} {year} {year}"
        "|{date} - {date}|{date} ####|({year}) ###-###|0#:1#:2#|1############|1#########",
        "{year}0N{day}1#3#4#",
        "date|timestamp|release date:",
    ),
    (
        "N######|N#######|N########|#.######|##.########|# ### ###|##.###.###|$N######.##"
        "|N######## {unit}|N## ### ### {unit}|## ## ## ## ## ## ## ##|# # # # # # # # # # # #"
        "|### ### ### ### ### ###|##.# ##.# ##.# ##.#|#### #### #### #### #### #### ####"
        "|N####-####|N###-N###|## ### #### ## ##### ###",
        "N## ### ###|N#########",
        "total|amount:|population of|score|price",
    ),
    (
        "978-#-###-#####-#|978##########|10.####/#######|{hex}#########{hex}|{word}_N#########"
        "|{word}/N#########/{word}|###-#######-#######|AB##CDEF####GH##|{word}-N##-###-####",
        "N###############|N##-N##-####|N### #### #### ####|N##-##-####|N#############",
        "order|order no.|invoice|tracking number|serial|sku|ref|part no.|isbn|ticket",
    ),
    (
        "#.#.#.####|N##.N##.N##.N##|v#.#.#.#|#.#.#.#.#|{word}@#.##.#|{word} at {word}.{tld}"
        "|{word} at #.##|{hex}:{hex}:{hex}",
        "#.#.#.#|#.##.#.##",
        "version|build|section|firmware|install",
    ),
)
_FILLER_WORDS = """about after all and are as before by can for from has here if in is it more new not of
    on or our see so that the then this to was we when will with you your""".split()
_ANNOTATED_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": pa.list_(pa.struct(SPAN_FIELDS))}
)


def _render_random_template(templates: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "{issuer}": lambda: rng.choice("4456"),
        "{area}": lambda: f"{rng.randrange(1, 900):03d}",
        "{octet}": lambda: rng.randrange(256),
        "{hex}": lambda: f"{rng.randrange(0xA0, 0x10000):x}",
        "{year}": lambda: rng.randrange(1950, 2035),
        "{day}": lambda: f"{rng.randrange(1, 29):02d}",
        "{date}": lambda: _render_random_template(
            "{year}-0N-{day}|{year}-11-{day}|{year}/0N/{day}", rng
        ),
        "{word}": lambda: "".join(rng.choices("aeioubdklmnrs", k=rng.randrange(3, 10))),
        "{tld}": lambda: rng.choice(["com", "org", "net", "de", "co.uk", "example"]),
        "{unit}": lambda: rng.choice(sorted(UNITS)),
    }
    template = rng.choice(templates.split("|"))
    return re.sub(
        r"#|N(?![A-Z])|\{\w+\}", lambda match: str(generators[match[0]]()), template
    )


def _fix_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        digits = re.sub("[^0-9]", "", value)[:-1]
        return value[:-1] + next(
            digit for digit in "0123456789" if passes_luhn(digits + digit)
        )
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value


def example(seed: int) -> dict:
    """Generate one labeled sentence as text and spans, deterministically for a given seed."""
    rng = random.Random(seed)
    kind = rng.choice([*PII_TEMPLATES, "phone"]) if rng.random() < 0.5 else None
    standalone, contextual, keywords = (
        PII_TEMPLATES[kind] if kind else rng.choice(NON_PII_TEMPLATES)
    )
    keyword = rng.choice(keywords.split("|")) if rng.random() < 0.5 else ""
    value = _render_random_template(
        contextual if keyword and rng.random() < 0.4 else standalone, rng
    )
    # A number after a PII keyword is still PII if it has a typo, so leave some checksums invalid.
    if not keyword or rng.random() < 0.7:
        value = _fix_check_digits(kind, value)

    def sample_filler_words() -> list[str]:
        words = [*_FILLER_WORDS, "{word}", "{word}", "##", "{year}"]
        return [
            _render_random_template(word, rng)
            for word in rng.choices(words, k=rng.randrange(7))
        ]

    prefix = " ".join([*sample_filler_words(), *keyword.split(), ""])
    suffix = " ".join([rng.choice(["", "", ",", "."]), *sample_filler_words()])
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 12_000, first_seed: int = 0
) -> DataFrame:
    """Generate a training DataFrame of (text, spans) rows."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [example(seed) for seed in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_pylist(examples, _ANNOTATED_SCHEMA)

    seeds_df = spark.range(first_seed, first_seed + count)
    return seeds_df.mapInArrow(generate_batches, from_arrow_schema(_ANNOTATED_SCHEMA))
