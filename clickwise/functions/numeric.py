"""Numeric helpers: unsigned narrowing and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap_unsigned(c, bits: int) -> Column:
    """Narrow an integer to an unsigned ``bits``-wide value, wrapping on overflow.

    256 distinct values in an 8-bit count become 0, as an unsigned cast would.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.pmod(x.cast("long"), F.lit(1 << bits).cast("long"))


def nan_to_null(c) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)
