"""Great-circle distance on a sphere of radius 6367 km."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used by the forecasts and the bandwidth search, in km.
EARTH_RADIUS_KM = 6367.0


def _c(x: Column | str | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """2 r asin(sqrt(a)), a = sin²(Δlat/2) + cos(lat1) cos(lat2) sin²(Δlon/2).

    ``a`` is capped at 1 so rounding never leaves the domain of asin. A null
    coordinate gives a null distance (``least`` would otherwise skip it).
    """
    p1, l1, p2, l2 = (F.radians(_c(x)) for x in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))
    capped = F.when(a.isNull(), F.lit(None)).otherwise(F.least(a, F.lit(1.0)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(capped))


def haversine_table(lat1, lon1, lat2, lon2) -> np.ndarray:
    """``haversine_km`` of every position of two lists, as a matrix, for work on arrays inside tasks.

    sin(Δ/2) is taken from the halves' sines and cosines, so a pair costs no sine of its own."""
    (p1, l1), (p2, l2) = ((np.radians(np.asarray(x, float)) for x in pair) for pair in ((lat1, lon1), (lat2, lon2)))

    def half_sine(a, b):
        return np.outer(np.cos(a / 2), np.sin(b / 2)) - np.outer(np.sin(a / 2), np.cos(b / 2))

    a = half_sine(p1, p2) ** 2 + np.outer(np.cos(p1), np.cos(p2)) * half_sine(l1, l2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))
