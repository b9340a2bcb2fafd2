"""Predictions of held-out readings from the readings before them, one kernel and all bandwidths at a time.

A prediction by distance needs the total of every station before its instant, one by time of day the
total of every time of day. Held as rows, that is instants times stations. So the calendar is cut into a few
spans and the held-out places into groups. A task takes one group in one span, with the totals of all places
at the start of the span and the readings in it. It works out the weights between two places once, and
weighs the totals at all the held-out instants of a place as one matrix product.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_table
from ..functions.kernels import INTRADAY

MIN_TOTAL_WEIGHT = 1e-290
# Few spans save weights; their number times that of the groups is the number of tasks. Every group gets a
# copy of all readings, so the groups decide how much is shuffled.
SPAN_DAYS = 4096
GROUPS = 8
PLACES_AT_ONCE = 16
DAYS_AT_ONCE = 32
TOTALS_BYTES = 64_000_000
KEYS = ["x", "y", "t"]


def weights_of(gap: np.ndarray, hs: Sequence[float], variant: str) -> np.ndarray:
    """The kernel weight of each gap, one column for each bandwidth."""
    scale = (2 if variant == INTRADAY else 1) * np.square(np.array(hs, float))
    return np.exp(-np.square(gap)[:, None] / scale)


def ratios(totals: np.ndarray) -> np.ndarray:
    """Predictions of a pair of rows: weighted values and weights; NaN where the weights vanish."""
    value, weight = totals
    enough = weight >= MIN_TOTAL_WEIGHT
    return np.where(enough, value / np.where(enough, weight, 1.0), np.nan)


def weighted_days(totals: np.ndarray, days: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each of ``days``, the daily ``totals`` before it weighed by how many days they lie back.

    Days are places in ``totals``; ``weights`` has a row for each number of days. A few days' pasts are
    laid side by side, latest day first, so that one matrix product weighs them all.
    """
    turned = np.ascontiguousarray(totals[:, ::-1])
    found = np.empty((len(days), len(totals), weights.shape[1]))
    order = np.argsort(days)
    for at in range(0, len(days), DAYS_AT_ONCE):
        some = order[at:at + DAYS_AT_ONCE]
        reach = days[some[-1]]
        past = np.zeros((len(some), len(totals), reach))
        for row, day in zip(past, days[some]):
            row[:, :day] = turned[:, turned.shape[1] - day:]
        found[some] = (past.reshape(-1, reach) @ weights[1:reach + 1]).reshape(len(some), len(totals), -1)
    return found


def _span(history: pd.DataFrame, probes: pd.DataFrame, hs: Sequence[float], variant: str,
          hour: float | None) -> pd.DataFrame:
    """Predictions at some places in one span. ``history`` has a row of readings for each place."""
    if probes.empty:
        return pd.DataFrame({name: pd.Series(dtype=object if name == "predictions" else float) for name in (*KEYS, "predictions")})
    if history.empty:
        return probes[KEYS].assign(predictions=[np.full(len(hs), np.nan)] * len(probes))
    x, y, count = history["x"].to_numpy(), history["y"].to_numpy(), len(history)
    row = np.repeat(np.arange(count), history["times"].map(len))
    times = np.concatenate(history["times"].to_numpy())
    order = np.argsort(times, kind="stable")
    row, times = row[order], times[order]
    sides = np.stack([np.concatenate(history[name].to_numpy())[order] for name in ("sums", "counts")])

    # All places' totals are kept after every ``step`` readings; those since then are added one by one.
    step = max(256, -(-len(times) * count * 16 // TOTALS_BYTES))
    kept = np.zeros((len(times) // step + 1, 2, count))
    for i in range(1, len(kept)):
        part = slice((i - 1) * step, i * step)
        kept[i] = kept[i - 1] + [np.bincount(row[part], side[part], count) for side in sides]

    probes = probes.sort_values(KEYS)
    until = np.searchsorted(times, probes["t"].to_numpy())
    at = probes[["x", "y"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]).any(axis=1)])
    ends = np.r_[starts[1:], len(at)]
    found = np.empty((2, len(at), len(hs)))
    for batch in range(0, len(starts), PLACES_AT_ONCE):
        some = slice(batch, batch + PLACES_AT_ONCE)
        here = at[starts[some]]
        gaps = np.abs(x - here[:, :1]) / hour if hour else haversine_table(here[:, 0], here[:, 1], x, y)
        for gap, start, end in zip(gaps, starts[some], ends[some]):
            weights = weights_of(gap, hs, variant)
            used, which = np.unique(until[start:end] // step, return_inverse=True)
            totals = (kept[used].reshape(-1, count) @ weights).reshape(len(used), 2, -1)
            for i, (k, stop) in enumerate(zip(which, until[start:end]), start):
                since = slice(used[k] * step, stop)
                found[:, i] = totals[k] + sides[:, since] @ weights.take(row[since], axis=0)
    return probes[KEYS].assign(predictions=list(ratios(found)))


def predict_from_totals(train: DataFrame, probes: DataFrame, hs: Sequence[float], variant: str,
                        hour: float | None = None) -> DataFrame:
    """(x, y, t, predictions) for each distinct (x, y, t) of ``probes``, one prediction for each of ``hs``.

    ``train`` has x, y, t, day and value, ``probes`` x, y, t and day; only readings with a smaller t
    count. x and y are a position, or, given the units of an ``hour``, x is a time of day.
    """
    span = F.floor(F.col("day") / F.lit(SPAN_DAYS)).cast("int").alias("span")
    probes = probes.select(span, F.pmod(F.hash("x", "y"), F.lit(GROUPS)).alias("places"), *KEYS).distinct()
    last = probes.agg(F.max("span").alias("last"))
    own = train.select(span, "x", "y", "t", F.lit(1).cast("long").alias("n"), F.col("value").alias("s"))
    opening = (own.groupBy("span", "x", "y").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
               .crossJoin(F.broadcast(last)).where("last > span")
               .select(F.explode(F.sequence(F.col("span") + 1, F.col("last"))).alias("span"), "x", "y",
                       F.lit(-2 ** 62).cast("long").alias("t"), "n", "s"))
    history = (opening.unionByName(own).repartition("span", "x", "y")
               .groupBy("span", "x", "y", "t").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
               .groupBy("span", "x", "y").agg(F.collect_list(F.struct("t", "s", "n")).alias("r"))
               .select("span", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))).alias("places"), "x", "y",
                       F.col("r.t").alias("times"), F.col("r.s").alias("sums"), F.col("r.n").alias("counts")))
    return (history.groupBy("span", "places").cogroup(probes.groupBy("span", "places"))
            .applyInPandas(lambda h, p: _span(h, p, hs, variant, hour),
                           "x double, y double, t long, predictions array<double>"))


def with_predictions(test: DataFrame, hs: dict[str, list[float]], found: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row for each test row and candidate. ``found`` has each kernel's predictions and their keys in ``test``."""
    columns = ["station", "date", "time", "value"]
    for kernel, (predictions, keys) in found.items():
        test = test.join(predictions.toDF(*keys, f"by_{kernel}"), keys, "left")
    candidates = [F.struct(F.lit(kernel).alias("kernel"), F.lit(float(h)).alias("h"),
                           (F.col(f"by_{kernel}")[i] if kernel in found else F.lit(None).cast("double")).alias("p"))
                  for kernel in sorted(hs) for i, h in enumerate(hs[kernel])]
    if not candidates:
        return test.limit(0).select(*columns, F.lit("").alias("kernel"), F.lit(0.0).alias("h"), F.lit(0.0).alias("prediction"))
    return (test.select(*columns, F.explode(F.array(*candidates)).alias("c"))
            .select(*columns, "c.kernel", "c.h", F.when(~F.isnan("c.p"), F.col("c.p")).alias("prediction")))
