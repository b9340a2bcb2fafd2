"""Gaussian kernel weights and the seasonal gap rules of the two forecast variants.

Intraday variant: k(g, h) = exp(-g² / (2h²)); the day count is whole elapsed
24-hour periods and the gap adds one day per four years of distance.
Day-ahead variant: k(g, h) = exp(-g² / h²); the day count is calendar days and
the gap adds 0.2 day per year. Neither gap wraps around the year or the day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTRADAY = "intraday"
DAY_AHEAD = "day_ahead"
VARIANTS = (INTRADAY, DAY_AHEAD)


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def gaussian(gap, h, variant: str) -> Column:
    g, hh = _c(gap), _c(h)
    if variant == INTRADAY:
        return F.exp(-(g * g) / (2 * hh * hh))
    if variant == DAY_AHEAD:
        return F.exp(-(g * g) / (hh * hh))
    raise ValueError(f"unknown variant {variant!r}")


def intraday_day_gap(d) -> Column:
    """(d mod 365) + floor((d + 730) / 1460): 364, 365, 730, 1461 give 364, 0, 1, 2."""
    dd = _c(d)
    return ((dd % 365) + F.floor((dd + 730) / 1460)).cast("double")


def day_ahead_day_gap(d) -> Column:
    """(d mod 365) + 0.2 × d / 365 with true division: 364 gives 364.2 (no wrap)."""
    dd = _c(d)
    return (dd % 365) + F.lit(0.2) * dd / 365
