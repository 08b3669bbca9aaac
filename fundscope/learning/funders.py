"""Predict a record's funder from its text, since staging drops projects without a funder.

The model is a sparse naive Bayes that stores weights only for observed (funder, feature) pairs.
Spark's implementation uses a dense matrix, which would not scale to thousands of funder spellings.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat_ws, explode, unwrap_udt, xxhash64

from fundscope.functions.keywords import TEXT_FIELDS
from fundscope.functions.text import plain_text
from fundscope.learning.features import (
    NUM_FEATURES,
    is_held_out,
    ensure_min_partitions,
    with_word_flags,
)
from fundscope.storage import materialize

MAX_TRAINING_ROWS = 200_000
# Kept small: most hashed features never occur, so more smoothing would dominate rare funders' counts.
_SMOOTHING = 0.02


@dataclass(frozen=True)
class _NaiveBayesModel:
    """Log-likelihoods in CSR layout. The entries for feature f are at bounds[f]:bounds[f + 1]."""

    names: pa.Array
    priors: np.ndarray
    unseen_word: np.ndarray
    bounds: np.ndarray
    funders: np.ndarray
    gains: np.ndarray

    def likeliest(self, features: np.ndarray) -> int:
        starts = self.bounds[features]
        ends = self.bounds[features + 1]
        offsets = np.repeat(ends - np.cumsum(ends - starts), ends - starts)
        entry_indices = offsets + np.arange(len(offsets))
        gains = np.bincount(
            self.funders[entry_indices], self.gains[entry_indices], len(self.names)
        )
        return int(np.argmax(self.priors + len(features) * self.unseen_word + gains))


def _fit(training: DataFrame) -> _NaiveBayesModel:
    class_counts = (
        training.groupBy("lead_funder").count().toArrow().sort_by("lead_funder")
    )
    exploded = training.select("lead_funder", explode("features").alias("feature"))
    feature_counts = (
        exploded.groupBy("lead_funder", "feature").count().toArrow().sort_by("feature")
    )
    names = class_counts["lead_funder"].combine_chunks()
    counts = feature_counts["count"].to_numpy()
    funder_indices = pc.index_in(feature_counts["lead_funder"], names).to_numpy()
    smoothed_totals = (
        np.bincount(funder_indices, counts, len(names)) + _SMOOTHING * NUM_FEATURES
    )
    return _NaiveBayesModel(
        names=names,
        priors=np.log(class_counts["count"].to_numpy()),
        unseen_word=np.log(_SMOOTHING / smoothed_totals),
        bounds=np.searchsorted(
            feature_counts["feature"].to_numpy(), np.arange(NUM_FEATURES + 1)
        ),
        funders=funder_indices,
        gains=np.log1p(counts / _SMOOTHING),
    )


def predict_funders(
    records: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Predict each record's most likely funder, or null if there is no training data.

    Trains on labelled records outside the holdout set, sampling at most `max_training_rows` of them
    by lowest hash. The cap also bounds the model size.
    """
    text = plain_text(concat_ws(" ", "title", *TEXT_FIELDS))
    featurized = with_word_flags(ensure_min_partitions(records), text).withColumn(
        "held_out", is_held_out()
    )
    record_columns = ["record_no", "project_id", "lead_funder", "held_out"]
    features = unwrap_udt("word_flags")["indices"].alias("features")
    examples = materialize(featurized.select(*record_columns, features))
    labelled = examples.filter("NOT held_out AND lead_funder IS NOT NULL")
    sample_hash = xxhash64("record_no").alias("draw")
    sample = labelled.select(sample_hash).orderBy("draw").limit(max_training_rows)
    (hash_cutoff,) = sample.agg(F.max("draw")).first()
    if hash_cutoff is None:
        return examples.selectExpr(*record_columns, "string(NULL) AS predicted_funder")
    model = _fit(labelled.filter(sample_hash <= hash_cutoff))

    @arrow_udf("string")
    def predict(features: pa.Array) -> pa.Array:
        rows = features.to_numpy(zero_copy_only=False)
        return model.names.take(pa.array(map(model.likeliest, rows), pa.int64()))

    return examples.select(
        *record_columns, predict("features").alias("predicted_funder")
    )
