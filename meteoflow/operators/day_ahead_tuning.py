"""Bandwidth selection for day-ahead forecasts, whose history ends the day before.

No part of a test reading's history depends on its time of day. So training readings are reduced
to running totals for each station, and for each minute of the day, by spans of days (``held_out``),
where each test date weighs them. For the seasonal kernel
the whole history is one total for each calendar date. That series, bounded by the calendar, goes to
all tasks, which weigh it once for each test date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_number, second_of_day
from ..functions.kernels import DAY_AHEAD
from ..session import materialize
from .catalog import require_known, station_positions
from .forecast import BANDWIDTHS
from .held_out import predict_from_totals, ratios, weighted_days, weights_of, with_predictions
from .tuning import KERNELS, grid_values


def _seasonal_predictions(train: DataFrame, days: DataFrame, hs: list[float], last: int) -> DataFrame:
    series = (train.groupBy("e").agg(F.count("*").alias("n"), F.sum("value").alias("s")).orderBy("e").toPandas())
    first = int(series["e"].min()) if len(series) else last
    totals = np.zeros((2, max(last, int(series["e"].max()) if len(series) else last) - first + 1))
    totals[:, series["e"].to_numpy(int) - first] = series[["s", "n"]].to_numpy(float).T
    lags = np.arange(totals.shape[1] + 1)
    weights = weights_of(lags % 365 + 0.2 * lags / 365, hs, DAY_AHEAD)
    sent = train.sparkSession.sparkContext.broadcast((totals, weights))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, weights = sent.value
        for batch in batches:
            found = weighted_days(totals, np.maximum(batch["D"].to_numpy() - first, 0), weights)
            yield pd.DataFrame({"D": batch["D"], "predictions": list(ratios(found.swapaxes(0, 1)))})

    return days.repartition("D").mapInPandas(predict, "D int, predictions array<double>")


def holdout_predictions(split: DataFrame, stations: DataFrame, candidates: DataFrame) -> DataFrame:
    """(station, date, time, value, kernel, h, prediction) for each test row and candidate.

    Test rows are predicted from training rows of earlier dates with one kernel alone. Copies are
    kept, and count each time. Without history, or where all weights vanish, the prediction is null.
    A station that the catalog lacks, or lists at two positions, fails the job.
    """
    placed = require_known(split.join(station_positions(stations), "station", "left"), "lat")
    rows = materialize(placed.select("station", "date", "time", "value", "split", "lat", "lon",
                                     day_number("date").cast("int").alias("D"),
                                     F.floor(second_of_day("time") / 60).cast("double").alias("minute")), "holdout-split")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    hs = {kernel: values for kernel, values in grid_values(candidates).items() if kernel in KERNELS and values}

    found = {}
    for kernel, x, y, hour in (("distance", F.col("lat"), F.col("lon"), None), ("hour", F.col("minute"), F.lit(0.0), 60.0)):
        if kernel in hs:
            sides = [r.select(x.alias("x"), y.alias("y"), F.col("D").cast("long").alias("t"), F.col("D").alias("day"), "value")
                     for r in (train, test)]
            found[kernel] = predict_from_totals(*sides, hs[kernel], DAY_AHEAD, hour), ["lat", "lon", "D"]
    if "hour" in found:
        found["hour"] = found["hour"][0].drop("y"), ["minute", "D"]
    if "day" in hs:
        last = test.agg(F.max("D")).first()[0] or 0
        found["day"] = _seasonal_predictions(train.withColumnRenamed("D", "e"), test.select("D").distinct(), hs["day"], last), ["D"]
    return with_predictions(test, hs, found)


def choose_bandwidths(predictions: DataFrame, before: dt.date) -> tuple[float, float, float]:
    """The distance, day and hour bandwidths with the least mean absolute error on the test rows
    dated before a day; the smaller one of equals. A kernel without scored rows keeps its default."""
    scored = (predictions.where((F.col("date") < F.lit(before)) & F.col("prediction").isNotNull())
              .groupBy("kernel", "h").agg(F.avg(F.abs(F.col("prediction") - F.col("value"))).alias("error")))
    best = {r["kernel"]: r["best"]["h"] for r in
            scored.groupBy("kernel").agg(F.min(F.struct("error", "h")).alias("best")).collect()}
    return tuple(best.get(kernel, h) for kernel, h in zip(("distance", "day", "hour"), BANDWIDTHS[DAY_AHEAD]))
