"""Deterministic hashing for sampling. Values depend on row keys, not partitioning or retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key_columns: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the key. Different salts give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_columns)


def percent_bucket(key_column: str, seed: int) -> Column:
    """Hash the key to a bucket from 0 to 99, using MD5 so that other systems can reproduce it."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_column).cast("string")))
    hash_prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (hash_prefix % 100).cast("int")
