"""Skew-tolerant joins between a large table and a key list or lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from fundscope.session import shuffle_partitions

# Maximum number of short-key rows that any job broadcasts, and the config key that overrides it.
MAX_BROADCAST_KEYS = 250_000
MAX_BROADCAST_KEYS_SETTING = "spark.fundscope.maxBroadcastKeys"


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_KEYS_SETTING, str(MAX_BROADCAST_KEYS))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, materialized table is within the broadcast row limit."""
    return df.count() <= _broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it fits. Use only for join keys without skew."""
    return broadcast(df) if fits_broadcast(df) else df


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches of `keys`, without shuffling it.

    `keys` must be materialized. If it exceeds the broadcast limit, a bitmap of key hashes bounded
    by the same limit is broadcast instead, and the possible matches may include false positives.
    """
    lookup, join_condition = keys, keys.columns
    if not fits_broadcast(keys):
        hash_sql = f"xxhash64({', '.join(keys.columns)})"
        word = expr(f"pmod({hash_sql} >> 6, {max(_broadcast_limit(keys), 1)})")
        bit = expr(f"1L << int({hash_sql} & 63)")
        lookup = keys.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
        join_condition = (word == col("_word")) & (col("_bits").bitwiseAND(bit) != 0)
    lookup = broadcast(lookup)
    return df.join(lookup, join_condition, "left_semi"), df.join(
        lookup, join_condition, "left_anti"
    )


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to the materialized table `keys` without a shuffle; false positives may remain.

    This is only an optimization, so later steps must not rely on it. A shuffle join would cost more
    than it saves, and would send a hot key's rows to one partition before those steps reduce them.
    """
    return split_by_keys(df, keys)[0]


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be heavily skewed, to a lookup table with one row per key.

    Rows are salted by the `salt_by` column, and each lookup row is replicated once for each salt
    that occurs for its key. Nothing is broadcast, and hot keys need not be known in advance.
    """
    salt = pmod(xxhash64(salt_by), lit(4 * shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    salts = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"))
    replicated = salts.join(lookup, key).withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized table: by broadcast if it fits, else with `salted_lookup`."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    return salted_lookup(df, lookup, key, salt_by, how)
