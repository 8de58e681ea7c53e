"""Column functions for numbers: guarded logs and a seeded, partition-independent
uniform draw per key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ln_positive(x: Column) -> Column:
    """Natural log, ``NULL`` where x <= 0 or x is null."""
    return F.when(x > 0, F.ln(x))


def log1p_safe(x: Column) -> Column:
    """ln(1 + x), ``NULL`` where x <= -1 or x is null."""
    return F.when(x > -1, F.log1p(x))


def log2_positive(x: Column) -> Column:
    return F.when(x > 0, F.log2(x))


def log10_positive(x: Column) -> Column:
    return F.when(x > 0, F.log10(x))


# Transforms by name, in the order of preference used to break ties.
TRANSFORMS = {
    "none": lambda c: c,
    "log1p": log1p_safe,
    "ln": ln_positive,
    "log2": log2_positive,
    "log10": log10_positive,
}


def seeded_uniform(key: Column, seed: int, salt: str = "") -> Column:
    """A draw in [0, 1) that depends only on the key, the seed and a salt.

    The first 8 hex digits of md5(seed:salt:key) as an integer over 2^32. Unlike
    ``rand``, the result is the same on any partitioning and row order, and a
    row keeps its draw when other rows are added.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return bits.cast("double") / F.lit(4294967296.0)
