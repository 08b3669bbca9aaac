"""Find projects that belong to a category but match none of its keywords.

Keyword matches are used as weak labels and removed from the text, so each model must learn its
category from context. A high score without a keyword match indicates a signal that tagging missed.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    count_if,
    exp,
    inline,
    lit,
    struct,
    unwrap_udt,
)

from fundscope.functions.keywords import Taxonomy, labelled_text
from fundscope.learning.features import (
    MAX_ITERATIONS,
    is_held_out,
    ensure_min_partitions,
    warn_unless_converged,
    with_word_flags,
)
from fundscope.session import run_concurrently
from fundscope.storage import materialize

# L2 penalty relative to the summed loss, so regularization weakens as the training set grows.
_REG_PARAM = 0.5
_TOLERANCE = 1e-3


def _has_keyword(category: str) -> Column:
    return array_contains("categories", category)


def _build_examples(records: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    labelled = records.select(
        "record_no", labelled_text(taxonomy, replacement="").alias("read")
    )
    normalizer = Normalizer(inputCol="word_flags", outputCol="features")
    return (
        normalizer.transform(with_word_flags(labelled, "read.text"))
        .select("record_no", "read.categories", "features")
        .withColumn("held_out", is_held_out())
    )


def _fit(training: DataFrame, size: int, category: str) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        family="binomial",
        regParam=_REG_PARAM / size,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(
        training.withColumn("label", _has_keyword(category).cast("double"))
    )
    warn_unless_converged(category, model.summary.totalIterations)
    return model


def _with_probability(
    examples: DataFrame, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Add the predicted probability, computed directly from the model coefficients.

    `model.transform` would also serialize the training summary and the session it references.
    Spark 4.1 cannot serialize the session once any job has used an Observation.
    """
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol=output_col
    )
    margin = aggregate(
        unwrap_udt(output_col)["values"], lit(model.intercept), lambda acc, x: acc + x
    )
    return scaler.transform(examples).withColumn(output_col, 1 / (1 + exp(-margin)))


def predict_category_scores(records: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return a keyword match flag and its predicted probability for each record and category.

    A category with only one class in the training set falls back to its smoothed base rate.
    """
    categories = sorted({category for category, _ in taxonomy})
    examples = materialize(_build_examples(ensure_min_partitions(records), taxonomy))
    training = examples.filter("NOT held_out")
    count_exprs = (count_if(_has_keyword(category)) for category in categories)
    train_size, *positive_counts = training.agg(F.count("*"), *count_exprs).first()
    scores = {
        c: lit((count + 1) / (train_size + 2))
        for c, count in zip(categories, positive_counts)
    }

    trainable = [
        category
        for category, count in zip(categories, positive_counts)
        if 0 < count < train_size
    ]
    fit_tasks = (
        partial(_fit, training, train_size, category) for category in trainable
    )
    models = run_concurrently(records.sparkSession, *fit_tasks)
    for index, (category, model) in enumerate(zip(trainable, models)):
        examples = _with_probability(examples, model, f"chance_{index}")
        scores[category] = col(f"chance_{index}")

    score_structs = (
        struct(lit(c), _has_keyword(c), scores[c].alias("score")) for c in categories
    )
    score_schema = "struct<category string, has_keyword boolean, score double>"
    score_array = array(*score_structs).cast(f"array<{score_schema}>")
    return examples.select("record_no", "held_out", inline(score_array)).select(
        "record_no", "category", "has_keyword", "held_out", "score"
    )
