"""Toxicity scoring with a factorization machine over hashed term features.

The terms of a text are its lowercased words and their stems. Linear weights capture terms that are
toxic alone; latent factors capture pairs that are toxic only together, such as an insult and the
mention of a group. The model is fitted on a bounded sample; scoring is one pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    sqrt,
    xxhash64,
)

from fundscope.llm import batches
from fundscope.llm.batches import hash_spans, sanitize_text
from fundscope.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from fundscope.operators.ranking import top_per_group
from fundscope.storage import materialize

HASH_BITS = 24
STEM_BYTES = (4, 6)

_PRIOR_TEXTS = 10
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed terms in ascending order, and the fitted factorization machine."""

    terms: np.ndarray
    machine: FactorizationMachine


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, excluding ASCII, Latin-1 and general punctuation and spaces."""
    in_word = _IS_WORD_BYTE[data]
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
        False
    )
    return in_word


def hash_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> SparseRows:
    """Return each text's hashed terms as a sparse feature vector.

    If `vocabulary` is given, terms are mapped to their index in it and unknown terms are dropped.
    Values are the square root of the relative term frequency, which normalizes for text length.
    """
    data, offsets = batches.raw_bytes(pc.utf8_lower(texts))
    starts, ends = batches.word_spans(_word_byte_mask(data), offsets)
    word_offsets = np.searchsorted(starts, offsets)
    text_ids = batches.offsets_to_segment_ids(word_offsets)
    keys = []
    for stem in (0, *STEM_BYTES):
        words = np.flatnonzero(ends - starts > stem)
        hashes = hash_spans(
            data, starts[words], starts[words] + stem if stem else ends[words]
        )
        terms = ((hashes + stem) % (1 << HASH_BITS)).view(np.int64)
        if vocabulary is not None:
            terms = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
        keys.append((text_ids[words] << HASH_BITS | terms)[terms >= 0])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, terms = np.divmod(keys, 1 << HASH_BITS)
    values = np.sqrt(counts / np.diff(word_offsets)[rows])
    return SparseRows(np.searchsorted(rows, np.arange(len(texts) + 1)), terms, values)


def _term_features(vocabulary: np.ndarray | None = None) -> Column:
    def vectorize(texts: pa.Array) -> pa.Array:
        rows = hash_terms(texts, vocabulary)
        return batches.struct_array(
            features=pa.ListArray.from_arrays(
                rows.bounds, rows.features.astype(np.int32)
            ),
            values=pa.ListArray.from_arrays(
                rows.bounds, rows.values.astype(np.float32)
            ),
        )

    return batches.sliced_udf(vectorize, "features array<int>, values array<float>")(
        "text"
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample (text, toxic) rows, deduplicated by text. A text is toxic if any duplicate is."""
    labeled = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = labeled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, clean = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (True, False)
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    texts = top_per_group(sampled, ["doc_id"], [desc("text")], 1)
    return materialize(
        texts.groupBy(sanitize_text().alias("text")).agg(F.max("toxic").alias("toxic"))
    )


def _select_features(
    sample: DataFrame, toxic_rate: float, max_terms: int
) -> np.ndarray:
    """Return (term, toxic text count, clean text count) for the terms selected as features.

    Half are the terms most strongly associated with toxic texts. The rest are the most frequent in
    those texts, which covers terms that are neutral alone but matter in pairwise interactions.
    """
    exploded = sample.select(
        "toxic", explode(_term_features()["features"]).alias("term")
    )
    totals = exploded.groupBy("term").agg(
        count_if("toxic").alias("hits"), count("*").alias("n")
    )
    candidates = materialize(totals.filter("hits > 0 AND n > 1"))
    association = (col("hits") - toxic_rate * col("n")) / sqrt(col("n") + _PRIOR_TEXTS)
    most_associated, most_frequent = (
        candidates.orderBy(metric.desc(), "term").limit(max_terms // 2)
        for metric in (association, col("hits"))
    )
    selected = (
        most_associated.union(most_frequent)
        .selectExpr("term", "hits", "n - hits")
        .collect()
    )
    return np.array(sorted(set(selected)), np.int64).reshape(-1, 3)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 8_000,
    max_terms: int = 4_096,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on the (doc_id, toxic) rows in `labels`, ignoring rows with nulls.

    The sample is the `max_per_label` ids with the lowest hashes for each label. At most `max_terms`
    features per text are collected to the driver. Ids are deduplicated: an id is toxic if any of
    its labels is, and uses the text that sorts last if it has several. If either class has no
    examples, the model predicts a constant score, the smoothed fraction of toxic examples.
    """
    sample = _sample_training_texts(docs, labels, max_per_label)
    num_toxic, num_clean = sample.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    if not num_toxic or not num_clean:
        bias = np.log([(num_toxic + 1) / (num_clean + 1)])
        bias_only = FactorizationMachine(bias, np.zeros(0), np.zeros((1, 0)))
        return ToxicityModel(np.zeros(0, int), bias_only)

    toxic_rate = num_toxic / (num_toxic + num_clean)
    terms, toxic_freq, clean_freq = _select_features(sample, toxic_rate, max_terms).T
    vectorized = sample.withColumns(
        {"draw": xxhash64("text"), "terms": _term_features(terms)}
    )
    table = vectorized.select("draw", "toxic", "terms.*").toArrow().sort_by("draw")
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    offsets = batches.lengths_to_offsets(
        pc.list_value_length(table["values"]).to_numpy()
    )

    # Regularize a weight less the more its term's counts differ between labels (Wang and Manning,
    # ACL 2012), so that a rare slur is not outweighed by thousands of ordinary words.
    odds = (toxic_freq / toxic_rate + _PRIOR_TEXTS) / (
        clean_freq / (1 - toxic_rate) + _PRIOR_TEXTS
    )
    prior_scales = 0.1 + np.abs(np.log(odds)) ** 3
    rows = SparseRows(offsets, features, values)
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            rows, table["toxic"].to_numpy(), prior_scales, training
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 that assumes balanced classes.

    The score depends only on the text, so duplicate rows get the same score. A null or empty text
    scores the same as a text with no terms in the vocabulary.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.machine.probabilities(hash_terms(texts, model.terms)))

    return docs.withColumn(
        "toxicity", batches.sliced_udf(score, "double")(sanitize_text())
    )
