"""Deterministic sampling based on a hash of the row key and a seed."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 2**53


def is_sampled(key_col: str, fraction: float, seed: int, salt: str) -> Column:
    """Return true for a pseudorandom ``fraction`` of the keys.

    Unlike ``DataFrame.sample``, hashing gives the same result regardless of row order, file layout
    or task retries. Samples with different ``salt`` values are independent, so the same seed can
    be used both to draw a sample and to split it.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, got {fraction}")
    hash_bucket = pmod(xxhash64(lit(f"{salt}:{seed}"), key_col), lit(_HASH_BUCKETS))
    return hash_bucket < int(fraction * _HASH_BUCKETS)
