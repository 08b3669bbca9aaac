"""Tests for held-out accuracy, including words that are toxic only in pairs. Insults are fictional."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fundscope.llm import queries
from fundscope.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from fundscope.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import corpus, generate_prose
from tests.support.rows import collect_sorted_tuples


def test_all_documents_are_scored_and_holdout_split_is_deterministic(
    spark, corpus_dir, texts
):
    rows = collect_sorted_tuples(queries.toxicity_scores(spark, corpus_dir))
    assert [row[0] for row in rows] == list(texts)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = queries.toxicity_scores(spark, sample_dir)
    labeled_df = scores_df.join(labels_df, "doc_id")
    positive_rates = dict(
        labeled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.65 and positive_rates[0] < 0.02

    flipped_labels_df = labeled_df.selectExpr(
        "doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = (
        queries.documents(spark, sample_dir).select("doc_id", "text").repartition(5)
    )
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(scores_df)


@pytest.mark.parametrize(("factors", "least", "most"), [(4, 0.97, 1), (0, 0, 0.8)])
def test_latent_factors_learn_interactions_that_linear_weights_cannot(
    spark, factors, least, most
):
    # Each word is equally frequent in toxic and clean texts; only the first two pairs are toxic.
    pairs = [("Zorbians", "slimy"), ("Quillites", "rusty")]
    pairs += [("Zorbians", "rusty"), ("Quillites", "slimy")]
    texts = [
        f"“{a}” {generate_prose(seed, 25)} {b}!"
        for seed, (a, b) in enumerate(pairs * 500)
    ]
    docs_df = corpus(spark, texts)
    labels_df = docs_df.select("doc_id", (col("doc_id") % 4 < 2).alias("toxic"))
    model = fit_toxicity(
        docs_df,
        labels_df.filter("doc_id < 1600"),
        training=TrainingConfig(factors=factors),
    )
    held_out_df = score_toxicity(docs_df.filter("doc_id >= 1600"), model).join(
        labels_df, "doc_id"
    )
    assert (
        least
        <= held_out_df.selectExpr("avg(int(toxic = (toxicity > 0.5)))").first()[0]
        <= most
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in (1, 4, (2, 4))]
    model = FactorizationMachine(*parameters)
    labels = np.array([True, False, False])
    rows = SparseRows(np.array([0, 3, 3, 5]), np.array([0, 1, 3, 1, 2]), rng.random(5))

    def compute_loss() -> float:
        probabilities = model.probabilities(rows)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for values, gradients in zip(parameters, model.gradients(rows, labels)):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_single_class_predicts_smoothed_prior_of_capped_sample(spark):
    docs_df = corpus(spark, [generate_prose(seed, 9) for seed in range(30)])
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "0 AS toxic"), max_per_label=8
    )
    assert (
        collect_sorted_tuples(score_toxicity(docs_df, model), "toxicity")
        == [(pytest.approx(0.1),)] * 30
    )


def test_duplicate_labels_and_ids_do_not_change_sample_size(spark):
    docs_df = corpus(
        spark,
        [{"doc_id": seed % 30, "text": generate_prose(seed, 9)} for seed in range(600)],
    )
    for labels_df in (docs_df.select("doc_id"), docs_df.select("doc_id").distinct()):
        model = fit_toxicity(
            docs_df, labels_df.withColumn("toxic", lit(0)), max_per_label=8
        )
        assert score_toxicity(docs_df, model).first().toxicity == pytest.approx(
            1 / (8 + 2)
        )
