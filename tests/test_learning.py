"""Tests for the ML models, evaluated on held-out records and synthetic texts with known topics."""

import random
import string
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import pytest

from fundscope.functions.keywords import labelled_text
from fundscope.learning import queries
from fundscope.learning.funders import predict_funders
from fundscope.learning.missed_signals import predict_category_scores
from fundscope.learning.shortlist import build_shortlist
from fundscope.learning.themes import assign_project_themes
from fundscope.tables import PROJECT_RECORDS, RAW_ALL_TAGS
from tests.support import brute_force
from tests.support.odd_tables import TAXONOMY
from tests.support.rows import (
    make_dataframe,
    collect_rows,
    read_rows,
    collect_sorted_tuples,
)

# Vocabularies for three synthetic topics.
TOPICS = {
    "sea": "tide reef kelp coast estuary plankton salinity trawler lagoon current".split(),
    "sky": "orbit comet nebula quasar eclipse galaxy pulsar telescope meteor aurora".split(),
    "soil": "loam tillage compost barley furrow nitrate pasture seedling harvest mulch".split(),
}


def make_records_df(spark, texts, **columns):
    rows = [
        {"record_no": n, "project_id": f"p{n:04d}", "title": "", "abstract_text": text}
        | {name: values[n] for name, values in columns.items()}
        for n, text in enumerate(texts)
    ]
    return make_dataframe(spark, PROJECT_RECORDS, rows)


def area_under_curve(rows: list[dict]) -> float:
    positive_scores = [row["score"] for row in rows if row["has_keyword"]]
    negative_scores = [row["score"] for row in rows if not row["has_keyword"]]
    return mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )


@pytest.mark.parametrize("name", ["missed_signal_scores"])
def test_every_record_is_labelled_and_scored_for_every_category(data_dir, result):
    scores = collect_rows(result)
    tagged = {
        (tag["record_no"], tag["category"])
        for tag in brute_force.tag_keywords(data_dir)
    }
    expected = [
        (record_no, category, (record_no, category) in tagged, record_no % 5 == 0)
        for record_no in (
            record["record_no"] for record in read_rows(data_dir, "project_records")
        )
        for category in {entry["category"] for entry in read_rows(data_dir, "taxonomy")}
    ]
    assert sorted(tuple(row.values())[:4] for row in scores) == sorted(expected)
    assert all(0 <= row["score"] <= 1 for row in scores)


def test_held_out_scores_meet_auc_threshold_and_match_base_rate(spark, sample_dir):
    held_out = defaultdict(list)
    for row in collect_rows(
        queries.missed_signal_scores(spark, sample_dir).filter("held_out")
    ):
        held_out[row["category"]].append(row)
    assert mean(map(area_under_curve, held_out.values())) > 0.75
    for rows in held_out.values():
        assert abs(mean(row["score"] - row["has_keyword"] for row in rows)) < 0.12


def test_masking_removes_only_keyword_occurrences(spark):
    cases = {
        "one deep neural net solver two": "one  two",
        "flow/mpl/burn, teach &amp; test": "flow//burn, ",
        "乱流をmplで解く aaa": "乱流をで解く ",
    }
    masked_text = labelled_text(TAXONOMY, replacement="")["text"]
    masked_df = make_records_df(spark, cases).select("record_no", masked_text)
    assert collect_sorted_tuples(masked_df) == list(enumerate(cases.values()))


def test_held_out_labels_and_keywords_do_not_leak_into_scores(spark):
    texts = ["tide reef k9", "tide kelp k9", "orbit comet", "tide reef", None] * 6
    unlabelled_texts = [
        text.removesuffix(" k9") if n % 5 == 0 else text for n, text in enumerate(texts)
    ]
    baseline_scores, unlabelled_scores = (
        collect_sorted_tuples(
            predict_category_scores(make_records_df(spark, corpus), TAXONOMY),
            "category",
            "record_no",
            "score",
        )
        for corpus in (texts, unlabelled_texts)
    )
    assert [row[2] for row in baseline_scores] == pytest.approx(
        [row[2] for row in unlabelled_scores], abs=1e-9
    )
    cloud_scores = [
        score
        for category, _, score in baseline_scores
        if category == "Cloud_Infrastructure"
    ]
    assert cloud_scores[0] == cloud_scores[3] and cloud_scores[1] > cloud_scores[2]


@pytest.mark.parametrize("name", ["predict_missing_funder"])
def test_predicts_funder_from_training_labels_for_every_record(data_dir, result):
    predictions = collect_rows(result)
    records = read_rows(data_dir, "project_records")
    training_labels = {
        record["lead_funder"] for record in records if record["record_no"] % 5
    } - {None}
    assert sorted(
        (row["record_no"], row["lead_funder"]) for row in predictions
    ) == sorted((record["record_no"], record["lead_funder"]) for record in records)
    assert {row["predicted_funder"] for row in predictions} <= training_labels


def test_funder_prediction_beats_majority_class_baseline(spark, sample_dir):
    labelled = collect_rows(queries.predict_missing_funder(spark, sample_dir).dropna())
    ((majority_class, _),) = Counter(
        r["lead_funder"] for r in labelled if not r["held_out"]
    ).most_common(1)
    held_out = [row for row in labelled if row["held_out"]]
    accuracy = mean(row["predicted_funder"] == row["lead_funder"] for row in held_out)
    assert (
        accuracy > mean(row["lead_funder"] == majority_class for row in held_out) + 0.25
    )


def test_funder_prediction_handles_one_or_zero_training_labels(spark):
    for funders, expected in (
        (["held out", "only", None], "only"),
        (["held out", None, None], None),
    ):
        predictions_df = predict_funders(
            make_records_df(spark, ["tide", None, "reef"], lead_funder=funders)
        )
        assert (
            collect_sorted_tuples(predictions_df, "predicted_funder")
            == [(expected,)] * 3
        )


def test_themes_recover_synthetic_topics(spark):
    rng = random.Random(4)
    true_topics = [rng.choice(list(TOPICS)) for _ in range(300)]
    texts = [
        f"this study of {' '.join(rng.sample(TOPICS[topic], 5))}"
        for topic in true_topics
    ]
    themes_df = assign_project_themes(
        make_records_df(spark, [*texts, None, "this study"]), themes=3
    )
    *topic_rows, null_row, filler_row = collect_sorted_tuples(
        themes_df, "project_id", "theme_no", "typical_words"
    )
    assert len({(topic, row[1]) for topic, row in zip(true_topics, topic_rows)}) == 3
    assert all(
        set(row[2].split(", ")) == set(TOPICS[topic])
        for topic, row in zip(true_topics, topic_rows)
    )
    assert null_row[1:] == filler_row[1:] == (None, None)


@pytest.mark.parametrize("name", ["research_themes"])
def test_themes_count_every_project_once(data_dir, result):
    project_count = sum(row["projects"] for row in collect_rows(result))
    assert project_count == len(
        {row["project_id"] for row in read_rows(data_dir, "project_records")}
    )


def test_sample_themes_are_not_dominated_by_placeholders_or_keywords(spark, sample_dir):
    keywords = " ".join(
        entry["keyword"] for entry in read_rows(sample_dir, "taxonomy")
    ).split()
    themes_df = (
        queries.research_themes(spark, sample_dir)
        .select("typical_words")
        .dropna()
        .distinct()
    )
    word_sets = [
        set(words.split(", ")) for (words,) in collect_sorted_tuples(themes_df)
    ]
    assert len(word_sets) == 12
    assert all(
        len(words & {*keywords}) <= 3 and "supplied" not in words for words in word_sets
    )


def test_assigns_themes_on_small_corpus(spark):
    rng = random.Random(1)
    true_topics = ["sea"] * 4 + ["sky"] * 3
    texts = [" ".join(rng.sample(TOPICS[topic], 7)) for topic in true_topics] + [
        "Not supplied."
    ]
    assignments = collect_sorted_tuples(
        assign_project_themes(make_records_df(spark, texts)), "project_id", "theme_no"
    )
    assert [theme_no for _, theme_no in assignments] == [1, 1, 1, 1, 2, 2, 2, None]


def test_themes_recover_rare_word_topic_in_large_vocabulary(spark):
    rng = random.Random(2)
    common_words = [
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(24_000)
    ]
    texts = [" ".join(rng.sample(common_words[n % 3 :: 3], 7000)) for n in range(45)]
    texts += [" ".join(rng.sample(TOPICS["sea"], 8)) for _ in range(6)]
    themes_df = assign_project_themes(make_records_df(spark, texts), themes=4).filter(
        "project_id >= 'p0045'"
    )
    [(words,)] = collect_sorted_tuples(themes_df.select("typical_words").distinct())
    assert set(words.split(", ")) == set(TOPICS["sea"])


@pytest.mark.parametrize("max_training_rows", [200, 10_000])
def test_funder_prediction_handles_high_cardinality_labels(spark, max_training_rows):
    funders = ["Sea Board"] * 500 + [f"Fund {n}" for n in range(3000)]
    records_df = make_records_df(
        spark, ["tide reef"] * 500 + ["far sun"] * 3000, lead_funder=funders
    )
    predictions_df = predict_funders(records_df, max_training_rows)
    predictions = [
        funder
        for _, funder in collect_sorted_tuples(
            predictions_df, "record_no", "predicted_funder"
        )
    ]
    assert predictions[:500] == funders[:500] and set(predictions[500:]) <= set(
        funders[500:]
    )


def test_shortlist_contains_active_projects_without_keyword_matches(spark):
    # Each case is (project_id, start day, end day, has_keyword, score).
    cases = [
        ("once", 1, 9, True, 0.9),
        ("once", 1, 9, False, 0.9),
        ("ended", 1, 9, False, 0.9),
    ]
    cases += [
        ("ended", 1, 4, False, 0.9),
        ("b", 5, 5, False, 0.5),
        ("a", 1, 9, False, 0.1),
    ]
    cases += [
        ("a", 1, 9, False, 0.5),
        ("low", 1, 9, False, 0.2),
        ("reversed", 9, 1, False, 0.9),
    ]
    ids, starts, ends, *score_columns = zip(*cases)
    epoch_days = {"start_ms": starts, "end_ms": ends}
    epoch_millis = {
        name: [86_400_000 * day for day in days] for name, days in epoch_days.items()
    }
    records_df = make_records_df(
        spark, ids, project_id=ids, title=["R&amp;D"] * len(ids), **epoch_millis
    )
    scores_df = spark.createDataFrame(
        [(n, "ML_AI", *values) for n, values in enumerate(zip(*score_columns))],
        ["record_no", "category", "has_keyword", "score"],
    )
    previous_tags_df = make_dataframe(
        spark, RAW_ALL_TAGS, [{"project_id": "b", "category": "ML_AI"}] * 2
    )
    shortlist_df = build_shortlist(
        records_df, scores_df, previous_tags_df, date(1970, 1, 6), length=2
    )
    assert collect_sorted_tuples(
        shortlist_df, "list_no", "project_id", "record_no", "title", "tagged_before"
    ) == [
        (1, "a", 6, "R&D", False),
        (2, "b", 4, "R&D", True),
    ]
