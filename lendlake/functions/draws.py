"""Deterministic pseudo-random values derived from a seed and a row key.

``rand(seed)`` varies with partitioning and task retries, whereas a hash of the seed and the key is
stable. Values generated with different ``salt`` strings are independent of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.columns import ColumnOrName

_FRACTION_STEPS = 2**53


def seeded_index(key: ColumnOrName, size: Column | int, seed: int, salt: str) -> Column:
    """Return a pseudo-random integer in ``[0, size)``."""
    return F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), key), F.lit(size))


def seeded_integer(
    key: ColumnOrName, low: int, high: int, seed: int, salt: str
) -> Column:
    """Return a pseudo-random integer from ``low`` to ``high`` inclusive."""
    if low > high:
        raise ValueError(f"cannot draw from the empty range {low} to {high}")
    return (seeded_index(key, high - low + 1, seed, salt) + low).cast("int")


def seeded_fraction(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a pseudo-random double in ``[0, 1)``."""
    return seeded_index(key, _FRACTION_STEPS, seed, salt) / _FRACTION_STEPS


def seeded_choice(
    key: ColumnOrName, options: Sequence[str], seed: int, salt: str
) -> Column:
    """Return a pseudo-random element of ``options``."""
    return F.get(
        F.lit(list(options)), seeded_integer(key, 0, len(options) - 1, seed, salt)
    )
