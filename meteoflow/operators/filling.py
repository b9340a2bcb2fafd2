"""Daily temperature series without gaps.

Readings are first reduced to one mean for each station and day. A missing day depends on every
station that reported that day, so the calendar is cut into blocks of days and each block is
worked on by one task: the weights between its stations are computed once and serve all its days
as one matrix product. A block holds some months of daily means, never the whole record.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_number
from ..functions.exact import exact_sum, to_double
from ..functions.geo import haversine_table
from ..session import materialize
from .catalog import require_known, station_positions

LEAST_WEIGHT = 1e-290
BLOCK_DAYS = 128
# Weights held at a time: 32 MB.
TABLE_CELLS = 4_000_000


def _fill_block(records: pd.DataFrame, means: pd.DataFrame, h_km: float) -> pd.DataFrame:
    """The days of one block for each station whose record reaches into it."""
    start = int(records["block"].iloc[0]) * BLOCK_DAYS
    records = records.set_index("station")
    row = records.index.get_indexer(means["station"])
    day = means["day"].to_numpy() - start
    reported = np.zeros((len(records), BLOCK_DAYS), bool)
    values = np.zeros((len(records), BLOCK_DAYS))
    reported[row, day] = True
    values[row, day] = means["mean_value"]
    lat, lon = records["lat"].to_numpy(), records["lon"].to_numpy()
    some = reported.any(axis=1)
    sides = np.hstack([np.nan_to_num(values[some]), reported[some]])
    result = []
    size = max(1, TABLE_CELLS // max(1, int(some.sum())))
    for at in range(0, len(records), size):
        part = slice(at, at + size)
        km = haversine_table(lat[part], lon[part], lat[some], lon[some])
        total, weight = np.hsplit(np.exp(-(km * km) / (2 * h_km * h_km)) @ sides, 2)
        enough = weight >= LEAST_WEIGHT
        estimate = np.where(enough, total / np.where(enough, weight, 1.0), np.nan)
        result.extend(np.where(reported[part], values[part], estimate))
    first = np.maximum(records["first"].to_numpy() - start, 0)
    last = np.minimum(records["last"].to_numpy() - start, BLOCK_DAYS - 1)
    return pd.DataFrame({
        "station": records.index, "start": start + first,
        "means": [v[a:b + 1] for v, a, b in zip(result, first, last)],
        "filled": [~r[a:b + 1] for r, a, b in zip(reported, first, last)]})


def fill_daily_means(temperature: DataFrame, stations: DataFrame, h_km: float = 100.0) -> DataFrame:
    """(station, date, mean_value, filled) for every day from a station's first to its last reading.

    A missing day gets the mean of the other stations' daily means of that day, weighted by a
    Gaussian kernel of ``h_km`` over their distance, or null where no station in reach reported.
    Estimates never feed other estimates. Readings without a value are ignored. A station that
    the catalog lacks, or lists at two positions, fails the job.
    """
    means = (temperature.where("value IS NOT NULL").groupBy("station", "date")
             .agg((to_double(exact_sum("value")) / F.count("*")).alias("mean_value"))
             .select("station", day_number("date").cast("int").alias("day"), "mean_value"))
    daily = materialize(require_known(means.join(station_positions(stations), "station", "left"), "lat"),
                        "daily-means")

    def block(day):
        return F.floor(day / F.lit(BLOCK_DAYS)).cast("int")

    records = (daily.groupBy("station", "lat", "lon").agg(F.min("day").alias("first"), F.max("day").alias("last"))
               .withColumn("block", F.explode(F.sequence(block(F.col("first")), block(F.col("last"))))))
    blocks = (records.groupBy("block")
              .cogroup(daily.select(block(F.col("day")).alias("block"), "station", "day", "mean_value").groupBy("block"))
              .applyInPandas(lambda r, m: _fill_block(r, m, h_km),
                             "station string, start int, means array<double>, filled array<boolean>"))
    mean = F.col("day.means")
    return (blocks.select("station", "start", F.posexplode(F.arrays_zip("means", "filled")).alias("at", "day"))
            .select("station", F.date_from_unix_date(F.col("start") + F.col("at")).alias("date"),
                    F.round(F.when(~F.isnan(mean), mean), 9).alias("mean_value"), F.col("day.filled").alias("filled")))
