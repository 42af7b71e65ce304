"""Fixed-point helpers: weights and distances as whole numbers of a scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SCALE = 1000


def to_fixed(c, scale: int = DEFAULT_SCALE) -> Column:
    """Scale and round half to even, as a long (2.5 -> 2, 3.5 -> 4 at scale 1)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c * F.lit(scale), 0).cast("long")


def from_fixed(c, scale: int = DEFAULT_SCALE) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c / F.lit(float(scale))


def truncate_fixed(c, scale: int = 1) -> Column:
    """Scale and truncate toward zero (2.9 -> 2), as a long."""
    c = F.col(c) if isinstance(c, str) else c
    return (c * F.lit(scale)).cast("long")


def nan_to_null(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def floored_weight(c="product_weight") -> Column:
    """Line weight for packing: exactly 0 counts as 0.1; null and NaN stay null."""
    c = nan_to_null(c)
    return F.when(c == 0.0, F.lit(0.1)).otherwise(c)
