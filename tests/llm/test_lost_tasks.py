"""Test that operators return the same rows when tasks fail midway, as on executor loss."""

import pytest
from pyspark import TaskContext

from fundscope.llm.exact_duplicates import drop_exact_duplicates
from fundscope.llm.mixing import mix_sources
from fundscope.llm.near_duplicates import near_duplicates
from fundscope.llm.packing import pack_sequences
from fundscope.llm.quality import judge_quality
from fundscope.llm.repeated_passages import remove_repeated_passages
from fundscope.llm.token_matrices import pack_matrices
from fundscope.llm.tokens import word_vocabulary
from tests.llm.corpora import corpus, generate_prose
from tests.support.rows import collect_sorted_tuples

OPERATORS = {
    "quality": judge_quality,
    "exact": drop_exact_duplicates,
    "near": near_duplicates,
    "passages": remove_repeated_passages,
    "mixing": mix_sources,
    "packing": lambda docs_df: pack_sequences(docs_df, word_vocabulary()),
    "matrices": lambda docs_df: pack_matrices(docs_df, word_vocabulary()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_result(spark, tmp_path, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            raise ConnectionError("loss made up for the test")

    docs_df = corpus(
        spark,
        [generate_prose(seed % 30) + " More." * (seed > 45) for seed in range(60)],
        2,
    )
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    assert collect_sorted_tuples(OPERATORS[name](flaky_df)) == collect_sorted_tuples(
        OPERATORS[name](docs_df)
    )
    assert (tmp_path / "died").exists()
