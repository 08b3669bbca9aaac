"""Bag-of-words features and the train/holdout split."""

import logging

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract_all

# Feature hashing needs no vocabulary and keeps model size independent of corpus size.
NUM_FEATURES = 1 << 15
HOLD_OUT_EVERY = 5
# Training normally stops at its tolerance. This cap only stops a non-converging fit, with a warning.
MAX_ITERATIONS = 300

log = logging.getLogger(__name__)


def warn_unless_converged(model_name: str, iterations: int) -> None:
    """Log a warning if training stopped at MAX_ITERATIONS."""
    if iterations >= MAX_ITERATIONS:
        log.warning(
            "the fit of %s had not converged after %d iterations",
            model_name,
            iterations,
        )


def ensure_min_partitions(records: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism, if needed, before expensive text processing."""
    min_partitions = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= min_partitions:
        return records
    return records.repartition(min_partitions, "record_no")


def tokenize(text: Column | str) -> Column:
    """Extract tokens of three or more consecutive letters."""
    return regexp_extract_all(text, lit(r"\p{L}{3,}"), 0)


def is_held_out() -> Column:
    """Return whether a record is held out of training for evaluation. All records are still scored."""
    return col("record_no") % HOLD_OUT_EVERY == 0


def with_word_flags(df: DataFrame, text: Column | str) -> DataFrame:
    """Add `word_flags`, a sparse binary vector of the text's hashed tokens."""
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="_words", outputCol="word_flags"
    )
    return hashing_tf.transform(df.withColumn("_words", tokenize(text))).drop("_words")
