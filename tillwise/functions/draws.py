"""Deterministic pseudorandom values derived by hashing a key.

Unlike `rand` and `uuid`, these do not depend on partitioning or row order, so task retries and
reruns produce the same value for each row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform_draw(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform sample from [0, 1), independent for each key, seed and salt."""
    hash_value = F.xxhash64(F.lit(f"{salt}/{seed}"), key)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def stable_id(key: Column, namespace: str) -> Column:
    """Return a deterministic UUID-formatted ID for a key within a namespace."""
    digest = F.md5(F.concat(F.lit(f"{namespace}/"), key.cast("string")))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
