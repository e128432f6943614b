"""Seeded hashes that order rows reproducibly for sampling and splitting.

A hash of (seed, keys) is independent of ratings, labels and row order, so a split drawn by it is
repeatable for a seed and unbiased with respect to the label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(f"seed:{seed}"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1), preserving its order."""
    return (h.cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
