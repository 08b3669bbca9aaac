"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a Spark session, the previous stage's output and the input data directory.
Its result is written to Parquet and read back, so losing an executor recomputes at most part of
one stage.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from fundscope import storage
from fundscope.llm.exact_duplicates import drop_exact_duplicates
from fundscope.llm.mixing import mix_sources
from fundscope.llm.near_duplicates import drop_near_duplicates
from fundscope.llm.packing import pack_sequences
from fundscope.llm.quality import drop_low_quality
from fundscope.llm.queries import documents
from fundscope.llm.tokens import word_vocabulary
from fundscope.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, upsampling small sources. Copies keep the original document id."""
    return mix_sources(docs, numbered=False)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return segments with token ids and positions."""
    return pack_sequences(docs, word_vocabulary()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage writes to a subdirectory of `output_dir`, which defaults to scratch space. Rerunning
    with the same directory resumes after the last committed stage.
    """
    base_dir = output_dir or storage.scratch_path(spark, "corpus")
    stage_dirs = {
        name.partition(".")[0]: name
        for name in storage.iter_committed_folders(spark, base_dir)
    }
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in stage_dirs:
            stage_dirs = {name: f"{name}.{uuid.uuid4().hex[:12]}"}
            with storage.short_lived_scratch(spark):
                storage.write_parquet(
                    stage(spark, docs, sf_dir), f"{base_dir}/{stage_dirs[name]}"
                )
        docs = spark.read.parquet(f"{base_dir}/{stage_dirs[name]}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="gets one subfolder per stage")
    args = parser.parse_args()
    segments = run(build_session(), args.data_dir, args.output_dir)
    segments.selectExpr(
        "count_if(offset = 0) AS sequences", "sum(length) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
