"""PII detection using gradient boosting over candidate spans.

Spans that pass strict format rules are always reported. In addition, high-recall generators propose
overlapping candidates, boosted trees score each on its format and context, and a per-kind threshold
on the calibrated probability selects the spans to redact. Detection is one pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from fundscope.llm.batches import sanitize_text
from fundscope.llm.boosting import BoostedTrees, fit_trees, fit_platt_scaling, sigmoid
from fundscope.llm.pii_candidates import (
    CANDIDATE_HINT,
    KINDS,
    find_candidates,
    find_certain_spans,
    features,
)
from fundscope.llm.spans import SPAN_FIELDS, find_spans

_FINDING_TYPE = pa.struct(
    {**SPAN_FIELDS, "certain": pa.bool_(), "probability": pa.float64()}
)
_LABELLED_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "kind": pa.string(),
        "label": pa.bool_(),
        "features": pa.list_(pa.int16()),
    }
)
_CANDIDATES_PER_STEP = 4096


class Finding(NamedTuple):
    """A span to redact. `certain` is true for rule matches and false for model predictions."""

    kind: str
    start: int
    end: int
    certain: bool
    probability: float


@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted trees with Platt scaling coefficients and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, feature_rows: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each feature row."""
        return sigmoid(self.slope * self.trees.margins(feature_rows) + self.intercept)


def _best_threshold(
    probs: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold that maximizes the F-score, breaking ties by proximity to 0.5."""
    grid = np.array(sorted(np.arange(1, 100) / 100, key=lambda value: abs(value - 0.5)))
    predictions = probs[:, None] >= grid
    true_pos = predictions[labels].sum(axis=0)
    predicted_pos = predictions.sum(axis=0)
    return float(
        grid[
            np.argmax(true_pos / (recall_weight**2 * labels.sum() + predicted_pos + 1))
        ]
    )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_document(
        text: str, spans: list[dict] | None, draw: int
    ) -> Iterator[dict]:
        gold_spans = {(span["start"], span["end"]) for span in spans or ()}
        for candidate in find_candidates(text):
            row = list(map(int, features(text, candidate)))
            yield {
                "draw": draw,
                "kind": candidate.kind,
                "label": candidate[1:] in gold_spans,
                "features": row,
            }

    rows = (
        row
        for batch in batches
        for doc in batch.to_pylist()
        for row in label_document(**doc)
    )
    for row_batch in batched(rows, _CANDIDATES_PER_STEP):
        yield pa.RecordBatch.from_pylist(list(row_batch), _LABELLED_SCHEMA)


def fit_personal_data_model(
    annotated: DataFrame, max_candidates: int = 50_000, recall_weight: float = 1.0
) -> PersonalDataModel:
    """Train on (text, spans) rows, such as those from `pii_examples.generate_synthetic_examples`.

    A candidate is positive if it exactly matches an annotated span. At most `max_candidates` are
    collected, from the texts with the lowest hashes. The trees are fitted on 75% of the texts; the
    rest are held out for calibration and threshold tuning, with `recall_weight` as F-score beta.
    """
    texts = annotated.select(
        sanitize_text().alias("text"), "spans", xxhash64("text").alias("draw")
    )
    labelled = texts.mapInArrow(_label_candidates, from_arrow_schema(_LABELLED_SCHEMA))
    sample = (
        labelled.orderBy("draw", "features", "label").limit(max_candidates).toArrow()
    )
    feature_rows = np.array(sample["features"].to_pylist(), np.int16)
    labels, kinds = sample["label"].to_numpy(), sample["kind"].to_numpy()
    held_out = sample["draw"].to_numpy() % 4 == 0
    if len(set(zip(held_out, labels))) < 4:
        raise ValueError(
            "too few annotated texts: both parts need right and wrong candidates"
        )

    trees = fit_trees(feature_rows[~held_out], labels[~held_out])
    feature_rows, labels, kinds = (
        feature_rows[held_out],
        labels[held_out],
        kinds[held_out],
    )
    model = PersonalDataModel(
        trees, *fit_platt_scaling(trees.margins(feature_rows), labels), {}
    )
    probs = model.probabilities(feature_rows)
    thresholds = {
        kind: _best_threshold(
            probs[kinds == kind], labels[kinds == kind], recall_weight
        )
        for kind in KINDS
    }
    return replace(model, thresholds=thresholds)


def _resolve_overlaps(text: str, accepted: list[Finding]) -> list[Finding]:
    """Return all rule matches, plus the accepted spans not fully contained in another span."""
    rule_matches = [Finding(*span, True, 1.0) for span in find_certain_spans(text)]
    selected, max_end = [], 0
    for finding in sorted(
        rule_matches + accepted, key=lambda f: (f.start, -f.end, not f.certain)
    ):
        if finding.certain or finding.end > max_end:
            selected.append(finding)
        max_end = max(max_end, finding.end)
    return sorted(selected, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def detect_findings(texts: list[str], model: PersonalDataModel) -> list[list[Finding]]:
    """Return the PII findings for each text, sorted by start offset and then kind."""
    accepted: list[list[Finding]] = [[] for _ in texts]
    candidates = (
        (i, span) for i, text in enumerate(texts) for span in find_candidates(text)
    )
    for batch in batched(candidates, _CANDIDATES_PER_STEP):
        probs = model.probabilities(
            np.array([features(texts[i], span) for i, span in batch])
        )
        for (i, span), prob in zip(batch, probs.tolist()):
            if prob >= model.thresholds[span.kind]:
                accepted[i].append(Finding(*span, False, prob))
    return list(map(_resolve_overlaps, texts, accepted))


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add `personal_data`, an array of (kind, start, end, certain, probability).

    Use `spans.redact_spans` to redact them. Null and empty texts have no findings, and duplicate
    rows have identical findings.
    """
    findings = find_spans(
        "text",
        CANDIDATE_HINT,
        lambda texts: detect_findings(texts, model),
        _FINDING_TYPE,
    )
    return docs.withColumn("personal_data", findings)
