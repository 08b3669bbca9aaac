"""Chunk tokenized documents into pieces that fit a training sequence. Shared by both packers."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundscope.llm.batches import sanitize_text
from fundscope.llm.tokens import Encoder

SEQUENCE_LENGTH = 2048


class Piece(NamedTuple):
    """A chunk of token ids at offset `start`. `row` is the document's index in its partition."""

    doc_id: int | None
    row: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def select_packing_columns(docs: DataFrame) -> DataFrame:
    """Select the doc_id and text columns that `chunk_documents` reads."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def chunk_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, length: int
) -> Iterator[Piece]:
    """Tokenize each document and yield pieces of `length` tokens; its last piece may be shorter."""
    documents = (
        document
        for batch in batches
        for document in zip(
            batch["doc_id"].to_pylist(), encoder.documents(batch["text"])
        )
    )
    for row_index, (doc_id, ids) in enumerate(documents):
        for start in range(0, len(ids), length):
            # Copy the slice so that a buffered remainder does not keep the whole document in memory.
            yield Piece(
                doc_id, row_index, len(ids), start, ids[start : start + length].copy()
            )
