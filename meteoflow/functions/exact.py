"""Exact sums of decimal readings.

Readings are decimal numbers stored as doubles. Adding doubles drifts and the
drift depends on the order rows arrive in, so totals are summed as decimals and
converted once at the end; a total of values in tenths then has exactly one
decimal place and every run gives the same bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 18 digits keep the fast 64-bit decimal path; 6 places keep finer input exact.
EXACT = T.DecimalType(18, 6)


def as_exact(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)


def exact_sum(col: Column | str) -> Column:
    """Decimal sum, as a decimal column (null when no non-null input)."""
    return F.sum(as_exact(col))


def to_double(col: Column) -> Column:
    return col.cast("double")
