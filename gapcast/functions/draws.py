"""Deterministic random values derived from a seed, a salt and a row key.

Unlike ``rand(seed)``, they are independent of row order and partitioning, so a task retried
after executor loss produces the same values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapcast.functions.columns import ColumnOrName

_MANTISSA_BITS = 52


def random_bits(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits, usable as a sort key to randomize row order."""
    return F.xxhash64(*key_cols, F.lit(f"{seed}/{salt}"))


def uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(random_bits(seed, salt, *key_cols), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(2**_MANTISSA_BITS)


def standard_normal(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.ln(uniform(seed, f"{salt}/radius", *key_cols)))
    return radius * F.cos(2 * math.pi * uniform(seed, f"{salt}/angle", *key_cols))
