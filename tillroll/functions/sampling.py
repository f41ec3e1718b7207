"""Deterministic, hash-based sampling."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def _uniform_53_bits(seed: int, *keys: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11)


def is_sampled(fraction: float, seed: int, *keys: Column | str) -> Column:
    """Return true for a pseudo-random fraction of the keys.

    Sampling is based on a hash of the key, so rows with the same key get the same result regardless
    of ordering or partitioning, and task retries produce the same sample.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A chance lies between 0 and 1, not at {fraction}.")
    return _uniform_53_bits(seed, *keys) < int(fraction * 2**53)


def poisson_weight(seed: int, *keys: Column | str) -> Column:
    """Return a Poisson-distributed weight with mean 1 for each key. Deterministic, like ``is_sampled``."""
    # The probability of a value above 17 is too small to resolve with 53 bits.
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(17))
    uniform = _uniform_53_bits(seed, *keys)
    return sum((uniform >= int(probability * 2**53)).cast("int") for probability in cdf)
