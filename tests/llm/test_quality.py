"""Quality counts match the SQL, and divergence from a language reference separates junk from prose."""

import random

import numpy as np
import pytest

from fundscope.llm import quality, queries, queries_sql
from tests.llm.corpora import corpus, generate_prose, words
from tests.support.rows import assert_same_rows, run_sql, collect_sorted_tuples

PROSE_DOCUMENTS = [
    {"text": generate_prose(seed, 200, lang), "lang": lang}
    for seed in range(60)
    for lang in ("en", "de")
]


@pytest.fixture(scope="module")
def references(spark):
    return quality.build_language_references(
        corpus(spark, [*PROSE_DOCUMENTS, {"text": generate_prose(0), "lang": "rare"}])
    )


def test_quality_counts_match_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.QUALITY_COUNTS)
    report = queries.quality_report(spark, corpus_dir).toArrow()
    assert_same_rows(report.select(expected.column_names), expected.to_pylist())
    assert (True, True) not in collect_sorted_tuples(report, "base_failed", "kept")


def test_jensen_shannon_matches_known_distances():
    distances = quality.jensen_shannon(
        np.array([[5, 0], [0, 3], [1, 1], [0, 0]]), np.array([9, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923, np.nan], abs=1e-6, nan_ok=True)


def test_references_count_all_words_for_languages_with_enough_data(references):
    german, english = references.orderBy("lang").collect()
    assert (german.lang, english.lang) == ("de", "en") and sum(
        english.word_counts
    ) == 60 * 200
    word_counts = dict(zip(english.common_words, english.word_counts))
    assert word_counts["the"] == sum(
        words(seed, 200).count("the") for seed in range(60)
    )


def test_junk_passing_base_rules_is_rejected_by_distance(spark, references):
    rng = random.Random(0)
    prose_words = words(999, 400)
    junk_texts = [
        generate_prose(999, 400).upper(),
        "$$$ ".join(prose_words),
        " | ".join(prose_words),
        " ".join(str(rng.randrange(10**5)) for _ in prose_words),
        " ".join(word for word in generate_prose(999, 1200).split() if len(word) > 6),
        " ".join("".join(rng.choices("bcdfgxz", k=6)) for _ in prose_words),
    ]
    quality_df = quality.judge_quality(corpus(spark, junk_texts), references)
    assert collect_sorted_tuples(quality_df, "base_failed", "kept") == [
        (False, False)
    ] * len(junk_texts)


def test_prose_meeting_min_length_is_kept_regardless_of_language_label(
    spark, references
):
    rows = [
        generate_prose(seed, count)
        for seed in range(500, 520)
        for count in (50, 100, 3000)
    ]
    rows += [
        {"text": generate_prose(7, 2000, "de"), "lang": lang}
        for lang in ("en", None, "xx")
    ]
    quality_df = quality.judge_quality(
        corpus(spark, [*rows, generate_prose(0, 49)]), references
    )
    expected = [(False, "en")] + [(True, "de")] * 3 + [(True, "en")] * 60
    assert collect_sorted_tuples(quality_df, "kept", "reference_lang") == expected


def test_distance_filter_agrees_with_sample_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_df = queries.quality_report(spark, sample_dir).join(labels_df, "doc_id")
    base_passed_df = labeled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rates = dict(base_passed_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_language_without_reference_keeps_prose_and_drops_junk(spark):
    cyrillic = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопщрстувшжыз")
    rare_texts = [generate_prose(seed, 300, "de") for seed in range(5)] + [
        generate_prose(5, 300).translate(cyrillic)
    ]
    rare_texts += [rare_texts[0].upper(), "$$$ ".join(words(6, 300, "de"))]
    rows = [{"text": text, "lang": "small"} for text in rare_texts] + PROSE_DOCUMENTS[
        ::2
    ]
    filtered_df = quality.drop_low_quality(corpus(spark, rows))
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(rows)) if doc_id not in (6, 7)
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_each_language_is_scored_against_its_own_reference(
    spark, references, request, shuffled
):
    keywords = " ".join(word for word in words(999, 600, "de") if len(word) > 6)
    docs_df = corpus(spark, [*PROSE_DOCUMENTS, {"text": keywords, "lang": "de"}])
    expected = collect_sorted_tuples(quality.judge_quality(docs_df, references))
    if shuffled:
        request.getfixturevalue("nothing_broadcast")
    quality_df = quality.judge_quality(
        docs_df, references, quality.QualityRules(rival_languages=0)
    )
    assert collect_sorted_tuples(quality_df)[:-1] == expected[:-1]
    assert collect_sorted_tuples(
        quality_df.filter("NOT kept"), "doc_id", "reference_lang"
    ) == [(len(PROSE_DOCUMENTS), "de")]
