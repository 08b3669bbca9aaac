"""Test the output schemas that users of the named queries rely on."""

import pytest

from fundscope.llm import queries
from tests.llm.corpora import corpus

EXPECTED_SCHEMAS = {
    queries.secret_report: """n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,
        spans string""",
    queries.personal_data_report: """n_email bigint, n_ip bigint, n_card bigint, n_phone bigint,
        base_sha256 string, spans string""",
    queries.toxicity_scores: "held_out boolean, score double, predicted int",
    queries.exact_duplicate_groups: """keep_id bigint, group_size bigint, kept boolean,
        text_sha256 string""",
    queries.near_duplicate_groups: "n_shingles bigint, component_id bigint, kept boolean",
    queries.repeated_passage_report: """n_bytes bigint, n_removed bigint, n_spans bigint,
        kept_sha256 string""",
    queries.packed_pieces: """start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,
        sequence_id bigint, offset bigint""",
    queries.quality_report: """n_words bigint, word_chars bigint, n_symbols bigint,
        n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean,
        reference_lang string, class_distance double, word_distance double""",
    queries.source_mixture: """text string, lang string, source string, n_chars bigint,
        copy_no bigint, shuffle_key bigint""",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_returns_expected_schema(spark, tmp_path, query):
    docs_df = corpus(spark, ["one text"], partitions=1)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr("doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = [
        tuple(column.split())
        for column in f"doc_id bigint, {EXPECTED_SCHEMAS[query]}".split(",")
    ]
    assert query(spark, str(tmp_path)).dtypes == expected
