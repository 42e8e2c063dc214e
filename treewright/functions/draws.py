"""Deterministic random sampling based on a hash of the row key.

Unlike ``rand(seed)``, the values do not depend on partitioning or row order, so task retries, cluster resizing
and new rows never change an existing row's value. Samples drawn with different salts are independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

DEFAULT_SEED = 42


def uniform(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 12)
    return (bits + 0.5) / float(2**52)


def normal(
    key: Column, salt: str, mean: float, stddev: float, seed: int = DEFAULT_SEED
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(key, f"{salt}:radius", seed)))
    angle = 2.0 * math.pi * uniform(key, f"{salt}:angle", seed)
    return mean + stddev * radius * cos(angle)


def uniform_int(
    key: Column, salt: str, n_values: int, seed: int = DEFAULT_SEED
) -> Column:
    """Sample an integer uniformly from 0 to ``n_values - 1``, inclusive."""
    return floor(uniform(key, salt, seed) * n_values).cast("int")


def choice(
    key: Column, salt: str, options: Sequence[str], seed: int = DEFAULT_SEED
) -> Column:
    """Sample one of ``options`` with equal probability."""
    return lit(list(options))[uniform_int(key, salt, len(options), seed)]
