"""Skew-aware joins between fact and dimension tables."""

import math
from collections import defaultdict
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.scratch import materialize

KEY_SAMPLE = 0.01
# Keys ranked below this limit each hold less than 0.1% of the rows and are not salted.
MAX_SALTED_KEYS = 1000
# Approximate number of salts per shuffle partition that a hot key's rows would fill.
SALTS_PER_PARTITION = 8
# Maximum on-disk dimension size per task for a shuffle hash join. The data is ten times larger
# in memory and the hash table cannot spill, so larger dimensions use a sort-merge join.
MAX_HASHED_BYTES = 3 << 20
# Number of hash buckets in a key summary. Caps its row count so it can always be broadcast.
SUMMARY_SLOTS = 1 << 20


class KeyProfile(NamedTuple):
    """Sample-based estimates of the row count and the fraction of rows for each frequent key."""

    rows: float
    shares: dict[Any, float]


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    typical: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to each table in `dimensions`, a mapping of join key to dimension table.

    Dimensions within the broadcast threshold are broadcast. Larger ones use a shuffle join with
    hot keys salted. Hot keys are detected by sampling `facts`; pass a representative DataFrame as
    `typical` to sample instead if `facts` is streaming or expensive to compute. The sample affects
    only partition balance, never the result.
    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    typical = facts if typical is None else typical
    for key, dimension in dimensions.items():
        if can_broadcast(dimension):
            facts = facts.join(F.broadcast(dimension), key, how)
        else:
            facts = _salted_join(
                facts, dimension, key, _profile_join_key(typical, key), how
            )
    return facts


def hash_bucket(key_hash: Column) -> Column:
    """Map a key hash to one of `SUMMARY_SLOTS` buckets. Multiple keys can share a bucket."""
    return F.pmod(key_hash, SUMMARY_SLOTS)


def split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, target_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `target_hashes` and non-matches, without shuffling them.

    `target_hashes` is a single column of 64-bit hashes, broadcast as a Bloom filter of bounded
    size. The first DataFrame contains every true match plus false positives, which become more
    frequent as the filter saturates.
    """

    def build_bitmask(hash_col: Column) -> Column:
        bit_positions = (
            F.pmod(F.shiftright(hash_col, shift), 64).cast("int")
            for shift in (32, 40, 48)
        )
        a, b, c = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        )
        return a.bitwiseOR(b).bitwiseOR(c)

    target_hash = F.col(target_hashes.columns[0])
    bloom_filter = target_hashes.groupBy(hash_bucket(target_hash).alias("_slot"))
    bloom_filter = materialize(
        bloom_filter.agg(F.bit_or(build_bitmask(target_hash)).alias("_word"))
    )
    joined = rows.join(
        F.broadcast(bloom_filter), hash_bucket(key_hash) == F.col("_slot"), "left"
    )
    might_match = (
        F.col("_word")
        .bitwiseAND(build_bitmask(key_hash))
        .eqNullSafe(build_bitmask(key_hash))
    )
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is derived from input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def _profile_join_key(facts: DataFrame, key: str) -> KeyProfile:
    key_counts = facts.select(key).sample(KEY_SAMPLE, seed=0).rollup(key).count()
    # The rollup's grand total sorts first.
    top_counts = key_counts.orderBy(F.desc("count"), key).take(1 + MAX_SALTED_KEYS)
    total = top_counts[0]["count"] if top_counts else 0
    return KeyProfile(
        total / KEY_SAMPLE, {value: count / total for value, count in top_counts[1:]}
    )


def _salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, profile: KeyProfile, how: str
) -> DataFrame:
    """Join on `key`, salting each hot key (including null) in proportion to its share of the rows.

    The salt is derived from the input partition ID. Unlike a row hash, this can spread duplicate
    rows across salts, and unlike `rand`, it is deterministic across task retries.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_hash_table = (
        estimate_size_bytes(dimension) <= num_partitions * MAX_HASHED_BYTES
    )
    use_hash_join = fits_hash_table and dimension.count() <= profile.rows
    key_loads = {
        value: share * num_partitions for value, share in profile.shares.items()
    }
    join_keys = [key]
    if hot_keys := {value: load for value, load in key_loads.items() if load >= 0.5}:
        num_salts = _salt_count(key, hot_keys)
        facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
        dimension = dimension.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys.append("_salt")
    if use_hash_join:
        dimension = dimension.hint("shuffle_hash")
    return facts.join(dimension, join_keys, how).drop("_salt")


def _salt_count(key: str, key_loads: Mapping[Any, float]) -> Column:
    """Return the number of salts for each row's key.

    Counts are rounded up to powers of two so that a few `isin` checks cover all hot keys.
    """
    keys_by_salt_count = defaultdict(list)
    for value, load in key_loads.items():
        keys_by_salt_count[
            2 ** math.ceil(math.log2(load * SALTS_PER_PARTITION))
        ].append(value)
    salt_count = F.lit(1)
    for num_salts, values in keys_by_salt_count.items():
        matches_key = F.col(key).isin(values) | (
            F.col(key).isNull() & F.lit(None in values)
        )
        salt_count = F.when(matches_key, num_salts).otherwise(salt_count)
    return salt_count
