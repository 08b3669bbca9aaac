"""Prefix-free parsing yields sorted suffixes, and passage removal matches a brute-force scan."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from fundscope.llm import prefix_free, queries
from fundscope.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import corpus, generate_prose
from tests.support.rows import collect_rows, collect_sorted_tuples


def brute_force_remove_repeats(texts, length: int):
    """Yield the removed byte spans and the remaining bytes for each text."""
    seen = set()
    for data in (text.encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_overlapping_texts(seed: int, length: int) -> list[str]:
    """Generate texts mixing overlapping slices, periodic runs, null bytes and a shared line."""
    rng = random.Random(seed)
    source = "".join(rng.choices("ab\0é", k=12 * length))
    shared_line = generate_prose(0)[: 3 * length // 4]

    def make_fragment() -> str:
        start = rng.randrange(len(source))
        size = rng.randrange(2 * length)
        periodic = (source[start : start + rng.randint(1, 5)] * size)[:size]
        random_text = "".join(rng.choices("ab\0", k=size))
        return rng.choice(
            [source[start : start + size], periodic, random_text, shared_line]
        )

    return [
        "".join(make_fragment() for _ in range(rng.randrange(6))) for _ in range(150)
    ]


def test_phrases_cover_each_position_once_in_suffix_order():
    config = prefix_free.ParseConfig(24)
    raw = "".join(make_overlapping_texts(0, 24)).encode()
    data = np.frombuffer(raw * 4, np.uint8)
    phrases = np.concatenate(
        list(prefix_free.parse_phrases(data, np.array([0, len(data)]), config))
    )
    contexts = prefix_free.extract_phrase_contexts(
        prefix_free.context_windows(data, config), phrases, config
    )
    positions, offset_by_suffix = [], {}
    for offset, sorted_indices, is_new_suffix in prefix_free.iter_sorted_suffixes(
        phrases, contexts, config
    ):
        starts = (phrases["at"][sorted_indices] - offset).tolist()
        suffixes = [data[start : start + 24].tobytes() for start in starts]
        assert suffixes == sorted(suffixes)
        assert is_new_suffix.tolist() == [
            current != previous
            for current, previous in zip(suffixes, [None, *suffixes])
        ]
        assert all(
            offset_by_suffix.setdefault(suffix, offset) == offset for suffix in suffixes
        )
        positions += starts
    assert sorted(positions) == list(range(len(data) - 23))


def test_report_matches_brute_force(spark, corpus_dir, texts):
    expected = []
    for doc_id, (spans, remaining) in zip(
        texts, brute_force_remove_repeats(texts.values(), 100)
    ):
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append((doc_id, size, size - len(remaining), len(spans), digest))
    assert (
        collect_sorted_tuples(queries.repeated_passage_report(spark, corpus_dir))
        == expected
    )


@pytest.mark.parametrize("common_trigger", [3, 50_000])
@pytest.mark.parametrize("length", [12, 33, 100, 300])
def test_spans_match_brute_force_across_lengths_and_trigger_thresholds(
    spark, length, common_trigger
):
    texts = make_overlapping_texts(length, length)
    deduplicated_df = remove_repeated_passages(
        corpus(spark, texts), length, 20 * length, common_trigger
    )
    actual = [
        ([(span["start"], span["end"]) for span in row["removed"]], row["kept"])
        for row in sorted(collect_rows(deduplicated_df), key=lambda row: row["doc_id"])
    ]
    assert actual == list(brute_force_remove_repeats(texts, length))


def test_handles_length_boundary_and_duplicate_or_null_ids(spark):
    text = generate_prose(1)
    pairs = [
        (0, text[:200]),
        (1, text[:99]),
        (2, text[99:198]),
        (3, "»" + text[100:200]),
    ]
    pairs += [(4, generate_prose(2)[:100])] * 2 + [
        (None, generate_prose(3)[:100]),
        (5, generate_prose(3)[:100]),
    ]
    docs_df = corpus(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    )
    remaining_lengths = collect_sorted_tuples(
        remove_repeated_passages(docs_df).selectExpr("doc_id", "length(text)")
    )
    assert remaining_lengths == [
        (None, 0),
        (0, 200),
        (1, 99),
        (2, 99),
        (3, 1),
        (4, 0),
        (4, 100),
        (5, 100),
    ]


def test_report_scans_source_once(spark, sample_dir):
    report_df = queries.repeated_passage_report(spark, sample_dir)
    report_df.collect()
    plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_do_not_skew_partitions(spark, many_partitions, doc_id):
    docs_df = corpus(spark, [{"doc_id": doc_id, "text": generate_prose(1)}] * 600)
    deduplicated_df = remove_repeated_passages(docs_df, block_bytes=20_000)
    text_counts, partition_sizes = map(
        Counter,
        zip(*deduplicated_df.selectExpr("text", "spark_partition_id()").collect()),
    )
    assert (
        text_counts == {generate_prose(1): 1, "": 599}
        and max(partition_sizes.values()) < 250
    )
