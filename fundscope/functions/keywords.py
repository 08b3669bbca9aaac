"""Taxonomy keyword matching on a record's free-text fields.

The search text of a record is its abstract, technical abstract and impact statement, each decoded
once and lower-cased, with the non-empty fields joined by a space. A keyword matches wherever it is
a literal substring of that text, including inside a word or across two fields.

Decoding already requires an Arrow UDF, so matching runs in the same UDF: one Aho-Corasick scan per
record, regardless of the number of keywords, with no join or shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fundscope.functions.text import unescape

# Columns to search, in search order, mapped to the names reported in found_in.
TEXT_FIELDS = {
    "abstract_text": "abstractText",
    "tech_abstract_text": "techAbstractText",
    "potential_impact": "potentialImpact",
}

# Distinct (category, keyword) pairs.
Taxonomy = Sequence[tuple[str, str]]

# A record's non-empty texts, decoded and lower-cased, keyed by field name.
_Fields = dict[str, str]


def _normalize_fields(texts: Sequence[str | None]) -> _Fields:
    named_texts = zip(TEXT_FIELDS.values(), texts)
    return {
        name: normalized
        for name, text in named_texts
        if text and (normalized := unescape(text).lower())
    }


class _KeywordMatcher:
    """Aho-Corasick matcher for a taxonomy, with one method for each public function below."""

    def __init__(self, taxonomy: Taxonomy) -> None:
        self._categories: dict[str, list[str]] = {}
        self._automaton = ahocorasick.Automaton()
        for category, keyword in taxonomy:
            self._categories.setdefault(keyword, []).append(category)
            self._automaton.add_word(keyword, keyword)
        self._automaton.make_automaton()

    def tags(self, fields: _Fields) -> list[tuple[str, str, str]]:
        keywords = {keyword for _, keyword in self._hits(" ".join(fields.values()))}
        return [
            (
                category,
                keyword,
                ", ".join([name for name in fields if keyword in fields[name]]),
            )
            for keyword in sorted(keywords)
            for category in self._categories[keyword]
        ]

    def mentions(self, fields: _Fields) -> list[tuple[str, bool]]:
        text = " ".join(fields.values())
        whole_word: dict[str, bool] = {}
        for last, keyword in self._hits(text):
            first = last + 1 - len(keyword)
            adjacent_chars = text[max(first - 1, 0) : first] + text[last + 1 : last + 2]
            is_whole_word = not any(
                char.isalpha() or char.isdecimal() for char in adjacent_chars
            )
            whole_word[keyword] = is_whole_word or whole_word.get(keyword, False)
        return list(whole_word.items())

    def labelled(
        self, fields: _Fields, replacement: str | None
    ) -> tuple[str, list[str]]:
        text = " ".join(fields.values())
        matches = list(self._hits(text))
        categories = sorted(
            {name for _, keyword in matches for name in self._categories[keyword]}
        )
        return (
            text
            if replacement is None
            else replacement.join(_split_around_matches(text, matches))
        ), categories

    def _hits(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield (last index, keyword) for every match, including nested and overlapping ones."""
        if "" in self._categories:
            yield from ((last, "") for last in range(-1, len(text)))
        if len(self._automaton):
            yield from self._automaton.iter(text)


def _split_around_matches(text: str, matches: list[tuple[int, str]]) -> list[str]:
    segments, offset = [], 0
    for start, end in sorted(
        (last + 1 - len(keyword), last + 1) for last, keyword in matches
    ):
        segments.append(text[offset:start])
        offset = max(offset, end)
    return [*segments, text[offset:]]


def _scan(
    taxonomy: Taxonomy,
    match_fn: Callable[[_KeywordMatcher, _Fields], object],
    result_type: str,
) -> Column:
    """Apply a matcher method to the text columns, which must not be decoded yet."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    # Initialized once per task. An iterator UDF could not share a Python round trip with the title UDF.
    matcher_cache: list[_KeywordMatcher] = []

    @arrow_udf(spark_type)
    def scan_texts(
        abstract: pa.Array, technical: pa.Array, impact: pa.Array
    ) -> pa.Array:
        if not matcher_cache:
            matcher_cache.append(_KeywordMatcher(taxonomy))
        records = zip(abstract.to_pylist(), technical.to_pylist(), impact.to_pylist())
        return pa.array(
            [match_fn(matcher_cache[0], _normalize_fields(texts)) for texts in records],
            arrow_type,
        )

    return scan_texts(*TEXT_FIELDS)


def keyword_tags(taxonomy: Taxonomy) -> Column:
    """The record's matches as an array of (category, keyword, found_in).

    found_in lists the fields that hold the keyword by themselves; it is empty when the keyword only
    spans two of them.
    """
    tag_type = "struct<category string, keyword string, found_in string>"
    return _scan(taxonomy, _KeywordMatcher.tags, f"array<{tag_type}>")


def keyword_mentions(taxonomy: Taxonomy) -> Column:
    """Return the record's matches as an array of (keyword, whole_word).

    whole_word is true if at least one occurrence has no adjacent letter or digit.
    """
    return _scan(
        taxonomy,
        _KeywordMatcher.mentions,
        "array<struct<keyword string, whole_word boolean>>",
    )


def labelled_text(taxonomy: Taxonomy, replacement: str | None = None) -> Column:
    """Return the record's search text and matched categories as a (text, categories) struct.

    If given, `replacement` replaces every keyword occurrence. The surrounding text is preserved.
    """
    match_fn = partial(_KeywordMatcher.labelled, replacement=replacement)
    return _scan(taxonomy, match_fn, "struct<text string, categories array<string>>")
