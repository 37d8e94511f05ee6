"""Deterministic hashes used in place of random values, so task retries give the same result."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(columns: Sequence[Column | str], n_buckets: Column | int) -> Column:
    """Hash ``columns`` to a deterministic bucket ID from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), n_buckets).cast("int")


def seeded_sort_key(seed: int, *col_names: str) -> Column:
    """Build a pseudorandom sort key by hashing ``seed`` and the columns cast to strings."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), *(F.col(c).cast("string") for c in col_names)
        )
    )
