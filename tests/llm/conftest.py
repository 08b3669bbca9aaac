"""Fixtures that provide the document datasets for corpus query tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundscope.operators.joins import MAX_BROADCAST_KEYS_SETTING
from fundscope.session import scoped_conf
from tests.llm import corpora


def _write_corpus_dir(path: Path, texts: list) -> str:
    docs = corpora.table(texts)
    pq.write_table(docs, path / "documents.parquet")
    toxic_labels = pa.array(
        [(None, 0, 1)[i % 3] for i in range(len(texts))], pa.int32()
    )
    pq.write_table(
        docs.select(["doc_id"]).append_column("toxic", toxic_labels),
        path / "labels.parquet",
    )
    return str(path)


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    null_metadata_doc = {
        "text": corpora.generate_prose(3),
        "lang": None,
        "source": None,
    }
    texts = (
        [*corpora.EDGE_CASE_TEXTS, null_metadata_doc] if request.param == "odd" else []
    )
    return _write_corpus_dir(tmp_path_factory.mktemp("corpus"), texts)


@pytest.fixture(scope="session")
def texts(corpus_dir) -> dict[int, str]:
    """Map each doc_id to its text in ascending id order, replacing null text with an empty string."""
    rows = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture
def nothing_broadcast(spark, many_partitions):
    """Force the code paths used for tables that are too large to broadcast."""
    with scoped_conf(spark, {MAX_BROADCAST_KEYS_SETTING: "-1"}):
        yield
