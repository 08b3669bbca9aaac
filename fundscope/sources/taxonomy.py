"""Keyword lists: the built-in one, tables of (category, keyword), and hand-kept CSV files."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_csv, inline

from fundscope.functions.keywords import Taxonomy
from fundscope.functions.literals import literal_table
from fundscope.tables import TAXONOMY
from fundscope.warehouse import Warehouse

# The taxonomy is configuration sent to every executor, so this setting caps its size.
MAX_KEYWORDS = 200_000
MAX_KEYWORDS_SETTING = "spark.fundscope.maxKeywords"

# Default technology keywords by category, used when the warehouse has no taxonomy table.
DEFAULT_KEYWORDS = {
    "ML_AI": (
        "machine learning",
        "deep learning",
        "neural network",
        "artificial intelligence",
        "large language model",
        "llm",
        "gpt",
        "transformer",
        "pytorch",
        "tensorflow",
        "keras",
        "reinforcement learning",
        "computer vision",
        "nlp",
        "natural language processing",
        "generative ai",
        "foundation model",
        "diffusion model",
        "bert",
        "gpu training",
        "image recognition",
        "object detection",
        "semantic segmentation",
        "automl",
        "federated learning",
        "stable diffusion",
        "text-to-image",
        "vision model",
    ),
    "HPC_Simulation": (
        "slurm",
        "mpi",
        "parallel computing",
        "high performance computing",
        "hpc",
        "cluster computing",
        "computational fluid dynamics",
        "cfd",
        "molecular dynamics",
        "finite element",
        "monte carlo",
        "distributed computing",
        "supercomputer",
        "petascale",
        "exascale",
        "openmp",
        "cuda",
        "gpu computing",
        "grid computing",
        "lattice boltzmann",
        "ab initio",
        "density functional theory",
        "dft",
        "quantum chemistry",
        "multiscale modelling",
        "numerical simulation",
    ),
    "Data_Intensive": (
        "big data",
        "genomics",
        "sequencing",
        "rna-seq",
        "whole genome",
        "large-scale",
        "petabyte",
        "terabyte",
        "high-throughput",
        "bioinformatics",
        "proteomics",
        "metabolomics",
        "data pipeline",
        "real-time data",
        "streaming data",
        "remote sensing",
        "satellite imagery",
        "sensor data",
        "internet of things",
        "time series",
        "image analysis",
        "data lake",
    ),
    "Cloud_Infrastructure": (
        "aws",
        "azure",
        "google cloud",
        "gcp",
        "kubernetes",
        "docker",
        "containerisation",
        "containerization",
        "cloud computing",
        "cloud storage",
        "serverless",
        "microservices",
        "infrastructure as code",
        "terraform",
        "cloud-native",
        "hybrid cloud",
        "object storage",
        "s3",
        "ec2",
        "lambda",
        "managed service",
        "virtual machine",
    ),
}

# The accepted categories.
CATEGORIES = tuple(DEFAULT_KEYWORDS)

# The corrupt record column captures the raw text of any line without exactly two fields.
_CSV_SCHEMA = "category string, keyword string, malformed string"
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}


def keyword_table(
    spark: SparkSession, keywords: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Keywords configured by category, as rows of (category, keyword)."""
    pairs = [
        (category, keyword) for category in keywords for keyword in keywords[category]
    ]
    return literal_table(spark, pairs, TAXONOMY.columns)


def configured_keywords(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's taxonomy table, falling back to the default keywords if it is missing."""
    table = warehouse.table(TAXONOMY)
    return (
        table.read()
        if table.exists()
        else keyword_table(warehouse.spark, DEFAULT_KEYWORDS)
    )


def collect_taxonomy(keywords: DataFrame, limit: int | None = None) -> Taxonomy:
    """Fetch a table of (category, keyword) for tagging, refusing one beyond `limit` rows."""
    limit = limit or int(
        keywords.sparkSession.conf.get(MAX_KEYWORDS_SETTING, str(MAX_KEYWORDS))
    )
    pairs = keywords.select("category", "keyword").dropna().limit(limit + 1).collect()
    if len(pairs) > limit:
        raise ValueError(
            f"a taxonomy holds at most {limit} keywords; see {MAX_KEYWORDS_SETTING}"
        )
    return sorted({tuple(pair) for pair in pairs})


def configured_taxonomy(warehouse: Warehouse) -> Taxonomy:
    """Return the taxonomy used by the warehouse's tagging jobs."""
    return collect_taxonomy(configured_keywords(warehouse))


def _filter_complete_pairs(parsed: DataFrame) -> DataFrame:
    is_complete = "malformed IS NULL AND category != '' AND keyword != ''"
    return parsed.filter(is_complete).select("category", "keyword")


def read_keyword_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyword CSV with a header, keeping rows that have exactly two non-empty fields.

    Whitespace, case and duplicates are preserved.
    """
    return _filter_complete_pairs(
        spark.read.csv(path, _CSV_SCHEMA, header=True, **_CSV_OPTIONS)
    )


def parse_keyword_lines(lines: DataFrame) -> DataFrame:
    """Parse a CSV stored as (line_no, line_text) rows, using the same rules as `read_keyword_csv`."""
    header_line_no = lines.agg(F.min("line_no")).scalar()
    fields = from_csv("line_text", _CSV_SCHEMA, _CSV_OPTIONS)
    parsed = lines.filter(col("line_no") > header_line_no).select(inline(array(fields)))
    return _filter_complete_pairs(parsed)


def write_keyword_csv(lines: DataFrame, path: str) -> None:
    """Reconstruct the original keyword CSV as a single file from (line_no, line_text) rows."""
    lines.coalesce(1).sortWithinPartitions("line_no").select("line_text").write.text(
        path
    )
