"""Deterministic random values derived only from a seed, a salt and a row's key.

Unlike ``rand()``, they are unaffected by row order, partitioning and task retries. The salt names
the purpose of a draw; draws with different salts are independent even with the same seed.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spyhop.functions.quoting import identifier, literal

DEFAULT_SEED = 0

_DOUBLE_BITS = 53

# P(N <= k) for N ~ Poisson(1). Less than one draw in a billion lies beyond the last entry.
_POISSON_CDF = tuple(
    itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
)


def random_bits(seed: int, salt: str, key: str) -> Column:
    """Return 64 random bits as a bigint."""
    return F.expr(_random_bits_sql(seed, salt, key))


def uniform(seed: int, salt: str, key: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.expr(_uniform_sql(seed, salt, key))


def bootstrap_count(seed: int, salt: str, key: str) -> Column:
    """Return how often a row occurs in a full-size bootstrap sample, drawn from Poisson(1)."""
    draw_sql = _uniform_sql(seed, salt, key)
    cases = " ".join(
        f"WHEN {draw_sql} < {threshold}D THEN {n}"
        for n, threshold in enumerate(_POISSON_CDF)
    )
    return F.expr(f"CASE {cases} ELSE {len(_POISSON_CDF)} END")


def _random_bits_sql(seed: int, salt: str, key: str) -> str:
    return f"xxhash64({literal(f'{salt}:{seed}')}, {identifier(key)})"


def _uniform_sql(seed: int, salt: str, key: str) -> str:
    top_bits = (
        f"shiftrightunsigned({_random_bits_sql(seed, salt, key)}, {64 - _DOUBLE_BITS})"
    )
    return f"{top_bits} / {2**_DOUBLE_BITS}D"
