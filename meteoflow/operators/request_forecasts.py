"""Forecasts for many requests on many days.

``forecast.forecast`` weighs readings once for each requested day, in rows that multiply with the
days. Here each reading is sent once, to one of a fixed number of parts of the history, and so is
each request to every part. A task weighs its readings for all requested days on arrays and returns
four sums for each request, so what is shuffled grows with the tables and never with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_table
from ..functions.kernels import INTRADAY
from .catalog import require_known, station_positions
from .forecast import BANDWIDTHS, _ratio, prepare_readings, prepare_targets

PARTS = 256
# Weights held at a time: half a megabyte, which stays in a core's cache.
TABLE_CELLS = 65_536
SUMS = ("p_num", "p_den", "s_num", "s_den")


def _kernel(gap: np.ndarray, h: float, variant: str) -> np.ndarray:
    return np.exp(-(gap * gap) / ((2 if variant == INTRADAY else 1) * h * h))


def _day_kernel(days: int, h: float, variant: str) -> np.ndarray:
    """The seasonal weight of every whole number of days up to ``days``."""
    d = np.arange(days + 1)
    return _kernel(d % 365 + ((d + 730) // 1460 if variant == INTRADAY else 0.2 * d / 365), h, variant)


def _lagged(weights: np.ndarray, zeros: int, lag: int) -> np.ndarray:
    """Weights by the days between a date and a later one, less ``lag``, after ``zeros`` for dates that aren't later."""
    return np.concatenate([np.zeros(zeros), weights[1 - lag:]])


def _weighted_sums(sides: np.ndarray, dates: np.ndarray, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums of ``sides`` over ``dates`` for each requested day, whose weight for a date is at its place less the date."""
    total = np.zeros((len(sides), len(places)))
    size = max(1, TABLE_CELLS // len(places))
    for at in range(0, len(dates), size):
        total += sides[:, at:at + size] @ weights.take(places - dates[at:at + size, None])
    return total


def _part_sums(readings: pd.DataFrame, requests: pd.DataFrame, variant: str,
               bandwidths: Sequence[float]) -> pd.DataFrame:
    """The four sums of one part of the history for each request."""
    h_dist, h_day, h_hour = bandwidths
    if readings.empty or requests.empty:
        return pd.DataFrame({name: [] for name in ("_id", *SUMS)})
    days, day_of = np.unique(requests["t_day"].to_numpy(np.int64), return_inverse=True)
    clock = requests["t_clock"].to_numpy(np.int64)
    weights = _day_kernel(max(0, int(days[-1]) - int(readings["r_day"].min())), h_day, variant)
    ahead = max(0, int(readings["r_day"].max()) - int(days[0]))
    places, (whole, closer) = days + ahead, [_lagged(weights, ahead + 1, lag) for lag in (0, 1)]
    totals = np.zeros((4, len(requests)))
    for (lat, lon), station in readings.groupby(["lat", "lon"], sort=False):
        near = _kernel(haversine_table([lat], [lon], requests["t_lat"], requests["t_lon"])[0], h_dist, variant)
        for r_clock, series in station.groupby("r_clock", sort=False):
            series = series.sort_values("r_day")
            dates = series["r_day"].to_numpy(np.int64)
            sides = np.vstack([series["value"].to_numpy(float), np.ones(len(series))])
            running = np.hstack([np.zeros((2, 1)), np.cumsum(sides, axis=1)])
            before = running[:, np.searchsorted(dates, days)]
            seasonal, history = _weighted_sums(sides, dates, places, whole)[:, day_of], before[:, day_of]
            if variant == INTRADAY:
                # A reading later in its day than the request is one whole day closer to it.
                later = r_clock > clock
                if later.any():
                    seasonal = np.where(later, _weighted_sums(sides, dates, places, closer)[:, day_of], seasonal)
                same_day = np.where(r_clock < clock, (running[:, np.searchsorted(dates, days, "right")] - before)[:, day_of], 0)
                seasonal, history = seasonal + same_day, history + same_day
            hour = _kernel(np.abs(clock - r_clock) / (3600 if variant == INTRADAY else 60), h_hour, variant)
            totals[:2] += near * hour * seasonal
            totals[2:] += near * history + seasonal + hour * history
    return pd.DataFrame({"_id": requests["_id"], **dict(zip(SUMS, totals))})


def forecast_requests(temperature: DataFrame, stations: DataFrame, targets: DataFrame, variant: str,
                      bandwidths: Sequence[float] | None = None) -> DataFrame:
    """target_id, prediction_sum, prediction_product for every row of ``targets``, as ``forecast.forecast``."""
    bandwidths = bandwidths or BANDWIDTHS[variant]
    located = prepare_targets(targets, variant)
    history = F.col("r_day") <= F.col("last") if variant == INTRADAY else F.col("r_day") < F.col("last")
    readings = (prepare_readings(temperature, variant)
                .join(F.broadcast(located.agg(F.max("t_day").alias("last"))), history).drop("last"))
    placed = require_known(readings.join(station_positions(stations), "station", "left"), "lat")
    # A station's readings of one time of day stay together; a station read at many times is spread.
    parts = placed.select(F.pmod(F.hash("station", "r_clock"), F.lit(PARTS)).alias("part"),
                          "lat", "lon", "r_day", "r_clock", "value")
    id_type = located.schema["_id"].dataType.simpleString()
    sums = (parts.groupBy("part")
            .cogroup(located.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).groupBy("part"))
            .applyInPandas(lambda r, t: _part_sums(r, t, variant, bandwidths),
                           f"_id {id_type}, " + ", ".join(f"{name} double" for name in SUMS))
            .groupBy("_id").agg(*[F.sum(name).alias(name) for name in SUMS]))
    predictions = sums.select(F.col("_id").alias("target_id"),
                              _ratio(F.col("s_num"), F.col("s_den")).alias("prediction_sum"),
                              _ratio(F.col("p_num"), F.col("p_den")).alias("prediction_product"))
    return targets.select("target_id").join(predictions, "target_id", "left")
