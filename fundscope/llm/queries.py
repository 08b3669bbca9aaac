"""Named queries that each apply one operator to the full `documents` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2, size

from fundscope.llm import secret_scan
from fundscope.llm.exact_duplicates import find_exact_duplicates
from fundscope.llm.mixing import mix_sources
from fundscope.llm.near_duplicates import near_duplicates
from fundscope.llm.packing import pack_sequences
from fundscope.llm.personal_data import find_personal_data, fit_personal_data_model
from fundscope.llm.pii_candidates import CERTAIN_KINDS
from fundscope.llm.pii_examples import generate_synthetic_examples
from fundscope.llm.quality import judge_quality
from fundscope.llm.repeated_passages import remove_repeated_passages
from fundscope.llm.spans import format_spans
from fundscope.llm.token_matrices import pack_matrices, write_matrices
from fundscope.llm.tokens import byte_vocabulary, word_vocabulary
from fundscope.llm.toxicity import fit_toxicity, score_toxicity
from fundscope.storage import scratch_path

TOXICITY_THRESHOLD = 0.7


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, the input to every query in this module."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _span_report(
    findings_df: DataFrame, spans_col: str, base_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return findings_df.select("doc_id", spans_col, base_spans.alias("base")).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed matrices of byte-level token IDs and read them back."""
    matrices = pack_matrices(documents(spark, data_dir), byte_vocabulary())
    return write_matrices(matrices, scratch_path(spark, "matrices"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by its size to the power 0.7."""
    return mix_sources(documents(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's plaintext secret counts and digest, and all spans, encoded or not."""
    findings_df = secret_scan.find_secrets(documents(spark, data_dir))
    plaintext_spans = F.filter("secrets", lambda secret: size(secret["encodings"]) == 0)
    return _span_report(
        findings_df, "secrets", plaintext_spans, tuple(secret_scan.RULES)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and digest of `certain` PII, and all spans to redact."""
    model = fit_personal_data_model(generate_synthetic_examples(spark))
    findings_df = find_personal_data(documents(spark, data_dir), model)
    certain_spans = F.filter("personal_data", lambda finding: finding["certain"])
    return _span_report(findings_df, "personal_data", certain_spans, CERTAIN_KINDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained with a third of the labels held out."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group: the retained ID, group size and text digest."""
    groups_df = find_exact_duplicates(documents(spark, data_dir))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the repeats of 100+ bytes removed per document, and hash the remaining text."""
    return remove_repeated_passages(
        documents(spark, data_dir), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a 2,048-token sequence and its token ID checksum."""
    chunks_df = pack_sequences(documents(spark, data_dir), word_vocabulary())
    return chunks_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality counts, language reference distances and `kept` flag."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    return judge_quality(docs).drop("text", "lang")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster, linking pairs with word-bigram Jaccard similarity >= 0.8."""
    return near_duplicates(documents(spark, data_dir), shingle_words=2, threshold=0.8)
