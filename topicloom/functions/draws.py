"""Deterministic hash-based sampling.

Unlike ``rand()``, the values depend on neither row order nor partitioning, so a task retried
after an executor failure produces exactly the same sample.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def sample_copy_count(copies: Column, fraction: float, random_value: Column) -> Column:
    """Return how many of ``copies`` duplicate rows to sample at the rate ``fraction``.

    Applies unbiased stochastic rounding to ``copies * fraction``, so a group of any size can be
    split in one step without exploding it into rows.
    """
    return F.floor(copies * fraction + random_value)
