"""Quality filtering by count-based rules, then Jensen-Shannon distance from a language reference.

Each reference holds two histograms over all documents in that language that pass the base rules:
the most frequent words (plus one bin for all others), and character classes. The latter uses each
class's median share so that low-quality documents do not skew it. All-caps text, symbol spam,
tables and keyword lists are all far from the reference, so none needs a dedicated rule.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    desc,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fundscope.llm import batches
from fundscope.llm.batches import sanitize_text
from fundscope.llm.frames import unnest_input_columns, nest_input_columns
from fundscope.llm.text_profile import TextProfiles, class_table, in_any_script
from fundscope.operators.joins import lookup_join
from fundscope.operators.ranking import top_per_group
from fundscope.storage import materialize

_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "kind": pa.int8(), "item": pa.string(), "n": pa.int64()}
)
# _TOTAL rows count all words and _WORD rows count a single word. Any other kind is a character
# class, whose rows count the documents in which that class has a share of `item` / _SHARE_BINS.
_TOTAL, _WORD = -2, -1
_SHARE_BINS = 200
_COUNT_ROWS_PER_MERGE = 500_000

_QUALITY_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reference_lang string, class_distance double,
    word_distance double"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. Distances range from 0 to 1.

    `class_guard` and `word_guard` are minimum sample sizes; below them a histogram is too sparse
    and its check is skipped. Otherwise, the threshold is relaxed by `noise_allowance` times the
    divergence expected from sampling noise at that size. A text that does not match its declared
    language may still pass by matching one of the `rival_languages` largest languages.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.26
    max_word_distance: float = 0.3
    class_guard: int = 200
    word_guard: int = 50
    noise_allowance: float = 2.0
    rival_languages: int = 256

    def fails_base(self, n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
        """Return a mask of the texts that are too short or too repetitive."""
        is_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive


@dataclass(frozen=True)
class LanguageReference:
    """Reference histograms for one language. The last `word_counts` bin counts all other words."""

    lang: str
    n_words: int
    class_counts: list[int]
    common_words: list[str]
    word_counts: list[int]


def _lang_column() -> Column:
    return sanitize_text(col("lang").cast("string"))


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's base-2 Jensen-Shannon distance from `reference`, or NaN for empty rows."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.maximum(probs, 1e-300))).sum(axis=-1)

    totals = counts.sum(axis=1, keepdims=True)
    p = counts / np.where(totals, totals, np.nan)
    q = reference / reference.sum()
    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def _compute_partial_counts(
    profiles: TextProfiles, langs: pa.Array, rules: QualityRules
) -> Iterator[pa.Table]:
    passes_base = ~rules.fails_base(profiles.n_words, profiles.repeated_words())
    for lang in pc.unique(langs.filter(passes_base)):
        text_mask = passes_base & pc.equal(langs, lang).to_numpy(zero_copy_only=False)
        word_counts = np.bincount(profiles.words[text_mask[profiles.text_of_word]])
        word_ids = np.flatnonzero(word_counts)
        class_counts = profiles.class_counts[text_mask].T
        shares = np.rint(
            _SHARE_BINS * class_counts / np.maximum(class_counts.sum(axis=0), 1)
        )
        histograms = (
            np.unique(share.astype(int), return_counts=True) for share in shares
        )
        for kind, items, counts in (
            (_TOTAL, [""], [word_counts.sum()]),
            (_WORD, profiles.plain_spellings.take(word_ids), word_counts[word_ids]),
            *(
                (kind, bins.astype(str), n_docs)
                for kind, (bins, n_docs) in enumerate(histograms)
            ),
        ):
            keys = pa.repeat(lang, len(items)), np.full(len(items), kind, np.int8)
            yield pa.table([*keys, items, counts], schema=_COUNTS_SCHEMA)


def _merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(partial_counts).group_by(
        ["lang", "kind", "item"], use_threads=False
    )
    return (
        grouped.aggregate([("n", "sum")])
        .rename_columns(_COUNTS_SCHEMA.names)
        .to_batches()
    )


def _median_shares(counts_df: DataFrame) -> DataFrame:
    """Return the median share of each character class per language as (lang, kind, n) rows."""
    window = Window.partitionBy("lang", "kind")
    shares_df = counts_df.where("kind >= 0").withColumn(
        "share", col("item").try_cast("bigint")
    )
    reaches_median = 2 * F.sum("n").over(window.orderBy("share")) >= F.sum("n").over(
        window
    )
    upper_half_df = shares_df.withColumn("past_half", reaches_median).where("past_half")
    return upper_half_df.groupBy("lang", "kind").agg(F.min("share").alias("n"))


def _aggregate_references(entries_df: DataFrame) -> DataFrame:
    """Aggregate each language's small set of histogram entries into one `LanguageReference` row."""
    aggregated_df = entries_df.groupBy("lang").agg(
        F.max(when(col("kind") == _TOTAL, col("n"))).alias("n_words"),
        collect_list(when(col("kind") >= 0, struct("kind", "n"))).alias("classes"),
        collect_list(when(col("kind") == _WORD, struct("item", "n"))).alias("words"),
    )
    n_other_words = aggregate("words.n", col("n_words"), lambda acc, n: acc - n)
    return aggregated_df.select(
        "lang",
        "n_words",
        sort_array("classes")["n"].alias("class_counts"),
        sort_array("words")["item"].alias("common_words"),
        array_append(sort_array("words")["n"], n_other_words).alias("word_counts"),
    )


def build_language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_common_words: int = 24,
    min_words: int = 5_000,
) -> DataFrame:
    """Materialize one `LanguageReference` row per `lang`, from exact counts over its documents.

    A null `lang` is treated as ''. Languages with fewer than `min_words` words have too little data
    for a reference and are omitted.
    """
    class_table_bc = docs.sparkSession.sparkContext.broadcast(class_table())

    def count_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [_COUNTS_SCHEMA.empty_table()]
        for batch in input_batches:
            for row_slice in batches.row_slices(batch["text"]):
                profiles = TextProfiles(batch["text"][row_slice], class_table_bc.value)
                buffer += _compute_partial_counts(
                    profiles, batch["lang"][row_slice], rules
                )
                if sum(map(len, buffer)) >= _COUNT_ROWS_PER_MERGE:
                    yield from _merge_counts(buffer)
                    del buffer[1:]
        yield from _merge_counts(buffer)

    texts_df = docs.select(sanitize_text().alias("text"), _lang_column().alias("lang"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, from_arrow_schema(_COUNTS_SCHEMA)
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    )
    words_df, totals_df = (
        counts_df.where(col("kind") == kind) for kind in (_WORD, _TOTAL)
    )
    top_words_df = top_per_group(
        words_df, ["lang"], [desc("n"), "item"], n_common_words
    ).drop("list_no")
    entries_df = totals_df.union(top_words_df).unionByName(
        _median_shares(counts_df), allowMissingColumns=True
    )
    return materialize(
        _aggregate_references(entries_df).where(col("n_words") >= max(min_words, 1))
    )


def _score_distances(
    counts: np.ndarray,
    reference_counts: np.ndarray,
    threshold: float,
    min_samples: int,
    rules: QualityRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distance and the ratio of that distance to the noise-adjusted threshold."""
    distance = jensen_shannon(counts, reference_counts)
    n_samples = counts.sum(axis=1)
    sampling_noise = (len(reference_counts) - 1) / (
        8 * np.log(2) * np.maximum(n_samples, 1)
    )
    ratio = distance / np.sqrt(threshold**2 + rules.noise_allowance * sampling_noise)
    return distance, np.where(n_samples >= max(min_samples, 1), ratio, 0)


def _compare_to_reference(
    profiles: TextProfiles,
    texts: np.ndarray,
    reference: LanguageReference,
    rules: QualityRules,
) -> np.ndarray:
    """Return (class distance, word distance, max threshold ratio) for each index in `texts`."""
    n_bins = len(reference.word_counts)
    word_bins = pc.index_in(profiles.plain_spellings, pa.array(reference.common_words))
    n_words = profiles.n_words[texts]
    word_ids = profiles.words[
        batches.ranges(batches.lengths_to_offsets(profiles.n_words)[texts], n_words)
    ]
    flat_idx = np.repeat(np.arange(len(texts)) * n_bins, n_words)
    flat_idx += word_bins.fill_null(n_bins - 1).to_numpy()[word_ids]
    word_counts = np.bincount(flat_idx, minlength=len(texts) * n_bins).reshape(
        -1, n_bins
    )

    class_histograms = profiles.class_counts[texts], np.array(reference.class_counts)
    class_distance, class_ratio = _score_distances(
        *class_histograms, rules.max_class_distance, rules.class_guard, rules
    )
    word_histograms = word_counts, np.array(reference.word_counts)
    word_distance, word_ratio = _score_distances(
        *word_histograms, rules.max_word_distance, rules.word_guard, rules
    )
    return np.column_stack(
        [class_distance, word_distance, np.maximum(class_ratio, word_ratio)]
    )


def _compare_to_foreign_reference(
    profiles: TextProfiles,
    texts: np.ndarray,
    reference: LanguageReference,
    rules: QualityRules,
) -> np.ndarray:
    """Like `_compare_to_reference`, but ignore words and scripts, which are language-specific."""
    class_histograms = map(
        in_any_script, (profiles.class_counts[texts], np.array(reference.class_counts))
    )
    distance, ratio = _score_distances(
        *class_histograms, rules.max_class_distance, rules.class_guard, rules
    )
    return np.column_stack([distance, np.full(len(texts), np.nan), ratio])


def _distinct_references(joined_refs: pa.StructArray) -> list[LanguageReference]:
    non_null_refs = joined_refs.drop_null()
    lang_ids = pc.dictionary_encode(non_null_refs.field("lang")).indices.to_numpy()
    unique_idx = np.unique(lang_ids, return_index=True)[1]
    return [
        LanguageReference(**fields)
        for fields in non_null_refs.take(unique_idx).to_pylist()
    ]


def _evaluate_profiles(
    profiles: TextProfiles,
    langs: pa.Array,
    candidate_refs: list[LanguageReference],
    other_refs: list[LanguageReference],
    rules: QualityRules,
) -> pa.StructArray:
    references = candidate_refs + other_refs
    ref_langs = pa.array([reference.lang for reference in references], pa.string())
    declared_idx = pc.index_in(langs, ref_langs).fill_null(-1).to_numpy()
    best_idx = np.full(len(langs), -1)
    best_scores = np.tile([np.nan, np.nan, np.inf], (len(langs), 1))

    def update_best_match(ref_idx: int, texts: np.ndarray, compare: Callable) -> None:
        if len(texts):
            scores = compare(profiles, texts, references[ref_idx], rules)
            improved = scores[:, 2] < best_scores[texts, 2]
            best_scores[texts[improved]], best_idx[texts[improved]] = (
                scores[improved],
                ref_idx,
            )

    for ref_idx in np.unique(declared_idx[declared_idx >= 0]):
        update_best_match(
            ref_idx, np.flatnonzero(declared_idx == ref_idx), _compare_to_reference
        )
    for compare, eligible in (
        (_compare_to_reference, True),
        (_compare_to_foreign_reference, declared_idx < 0),
    ):
        unmatched_idx = np.flatnonzero(eligible & (best_scores[:, 2] > 1))
        for ref_idx in range(len(candidate_refs)):
            update_best_match(ref_idx, unmatched_idx, compare)

    n_repeat_words = profiles.repeated_words()
    base_failed = rules.fails_base(profiles.n_words, n_repeat_words)
    return batches.struct_array(
        n_words=profiles.n_words,
        word_chars=profiles.class_counts.sum(axis=1) - profiles.count_of("space"),
        n_symbols=profiles.count_of("symbol"),
        n_dup_lines=profiles.repeated_lines(),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & ((best_idx < 0) | (best_scores[:, 2] <= 1)),
        reference_lang=ref_langs.take(pa.array(best_idx, mask=best_idx < 0)),
        class_distance=pa.array(best_scores[:, 0], from_pandas=True),
        word_distance=pa.array(best_scores[:, 1], from_pandas=True),
    )


def _evaluate_documents(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    """Evaluate each document and return (row, verdict) rows.

    References for the largest languages are sent to every task; the rest are joined on `lang`.
    """
    refs_df = (
        build_language_references(docs, rules) if references is None else references
    )
    top_refs_df = refs_df.orderBy(desc("n_words"), "lang").limit(rules.rival_languages)
    candidate_refs = [
        LanguageReference(**row.asDict()) for row in top_refs_df.collect()
    ]
    other_refs_df = refs_df.where(
        ~col("lang").isin([ref.lang for ref in candidate_refs])
    )
    class_table_bc = docs.sparkSession.sparkContext.broadcast(class_table())

    def evaluate_batch(
        texts: pa.Array, langs: pa.Array, joined_refs: pa.Array
    ) -> pa.Array:
        profiles = TextProfiles(texts, class_table_bc.value)
        return _evaluate_profiles(
            profiles, langs, candidate_refs, _distinct_references(joined_refs), rules
        )

    nested_df = nest_input_columns(docs, doc_id=col("doc_id"), lang=_lang_column())
    nested_df = lookup_join(
        nested_df,
        other_refs_df.select("lang", struct("*").alias("own")),
        "lang",
        "doc_id",
        "left",
    )
    verdict = batches.sliced_udf(evaluate_batch, _QUALITY_RESULT_SCHEMA)(
        sanitize_text("row.text"), "lang", "own"
    )
    return nested_df.select("row", verdict.alias("verdict"))


def judge_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality counts, reference distances and a `kept` flag to each document.

    The counts are n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; base_failed is
    true if the counts alone reject the document. class_distance and word_distance are measured
    against reference_lang: the declared language if the document matches it, otherwise the closest
    one, so a good document is not dropped for a wrong or null `lang`. If `references` is omitted,
    it is built from `docs`.

    A document that matches no reference, and whose language has too little data for one, is scored
    on script-agnostic character classes only; its word_distance is null.

    Null or empty text gets zero counts and null distances, and is rejected. Duplicate rows get
    identical results. If there are no references, distances are null and only the base rules apply.
    """
    results_df = _evaluate_documents(docs, references, rules).select("row", "verdict.*")
    return unnest_input_columns(results_df, *results_df.columns[1:])


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the input rows that `judge_quality` marks as `kept`, with all columns unchanged."""
    return unnest_input_columns(
        _evaluate_documents(docs, references, rules).where("verdict.kept")
    )
