"""Deterministic pseudo-random values derived only from a seed and a row's key.

Unlike ``rand()``, they are stable across task retries and independent of row order and partitioning.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from roomtide.functions.clock import ColumnLike, as_column

DEFAULT_SEED = 42

# CDF of Poisson(1), truncated where the tail probability falls below 1e-9.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def random_long(seed: ColumnLike, *keys: ColumnLike) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(as_column(seed).cast("long"), *map(as_column, keys))


def random_uniform(seed: ColumnLike, *keys: ColumnLike) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_long(seed, *keys), 11) / float(2**53)


def uniform_to_poisson(uniform: ColumnLike) -> Column:
    """Convert a uniform value to a Poisson(1) count, used as a row's weight in a bootstrap sample."""
    return sum(
        (as_column(uniform) >= threshold).cast("int") for threshold in POISSON_CDF
    )
