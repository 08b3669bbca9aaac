"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundscope.storage import materialize

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_COMMON_WORDS = {
    "en": "the of and to in a is that it for",
    "de": "der die und in den von zu das mit im",
}
_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en",
    "de": "en er ch ei ie ge sch ü ung be ä",
}


def words(seed: int, count: int, lang: str = "en") -> list[str]:
    """Generate synthetic words, about a third of which are stop words."""
    rng = random.Random(seed)
    common_words = _COMMON_WORDS[lang].split()
    syllables = _SYLLABLES[lang].split()
    rare_words = ("".join(rng.choices(syllables, k=4)) for _ in range(count))
    return [
        rng.choice(common_words) if rng.random() < 1 / 3 else word
        for word in rare_words
    ]


def generate_prose(seed: int, count: int = 150, lang: str = "en") -> str:
    """Generate `count` synthetic words grouped into sentences."""
    tokens = words(seed, count, lang)
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def table(rows) -> pa.Table:
    """Build an Arrow table of documents from texts or row dicts. Ids default to the row index."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    defaults = {"lang": "en", "source": "web"}
    return pa.Table.from_pylist(
        [{"doc_id": i, **defaults, **row} for i, row in enumerate(records)],
        CORPUS_SCHEMA,
    )


def corpus(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Return `table(rows)` as a DataFrame materialized across multiple files."""
    return materialize(spark.createDataFrame(table(rows)).repartition(partitions))


EDGE_CASE_TEXTS = [
    None,
    "",
    None,
    " \t\r\n\v\f",
    "x",
    "X",
    "\x00\x00",
    "İ ſ K ẞ 𝒜 👩\u200d👩\u200d👧 e\u0301 \u00a0\u2003\x85\x1c 日本語のテキスト",
    "a" * 3_000,
    "one two three " * 200,
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "<|endoftext|> it's <|startoftext|>",
    generate_prose(1),
    generate_prose(1),
    generate_prose(2, 12_000),
]
