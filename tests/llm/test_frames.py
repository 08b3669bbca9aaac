"""Test that duplicate keys are made unique and unique keys are left unchanged."""

import pytest

from fundscope.llm.frames import disambiguate_keys
from fundscope.operators.joins import MAX_BROADCAST_KEYS_SETTING
from fundscope.session import scoped_conf
from tests.support.rows import collect_sorted_tuples


@pytest.mark.parametrize("broadcast_keys", ["1000", "3"])
def test_only_duplicate_keys_change_regardless_of_broadcast_limit(
    spark, broadcast_keys
):
    df = spark.range(900).selectExpr(
        "id", "IF(id < 600, greatest(id, 400) DIV 2, id) AS key"
    )
    with scoped_conf(spark, {MAX_BROADCAST_KEYS_SETTING: broadcast_keys}):
        disambiguated_df = disambiguate_keys(df, "key")
    ids, keys = zip(*collect_sorted_tuples(disambiguated_df))
    assert (
        ids == tuple(range(900)) and len(set(keys)) == 900 and keys[600:] == ids[600:]
    )
    assert collect_sorted_tuples(disambiguated_df) == list(zip(ids, keys))
