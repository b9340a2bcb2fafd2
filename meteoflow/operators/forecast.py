"""Nadaraya–Watson temperature forecasts with Gaussian kernels over distance,
season and time of day.

For a target (point P, day D, time of day T) every earlier reading r gets a
weight w built from three kernels — distance from r's station to P, the
seasonal gap between r's date and D, and the gap between times of day — and
the forecast is Σ w·value / Σ w. The kernels are either multiplied
(``product``) or added (``sum``). Two variants fix the history rule and gap
formulas (see ``functions.kernels``):

* intraday: history is every reading strictly before the target instant, the
  day count is whole elapsed 24-hour periods, the hour gap counts seconds, and
  a target of ``24:00:00`` means 23:59:59;
* day-ahead: history is readings dated before D, the day count is calendar
  days, the hour gap counts minutes, and ``24:00:00`` is minute 1440.

Plan. The distance kernel depends only on the station and the point; the other
two only on the reading and the target instant (D, T). So the work splits:

1. readings meet the distinct request instants (a small, broadcast side) and
   are reduced per (station, instant) to a few sums — the partial aggregate
   runs map-side, so each task emits at most stations × instants rows and a
   hot station costs nothing extra;
2. those per-station sums meet the requests by an equi-join on the instant
   and the station positions by an equi-join on the station, and the
   distance kernel is applied once per (request, station).

Many requests at the same instant (a map of forecasts over the network, or
the eleven times of a day at many places) share step 1 entirely. No reading
is ever paired with a request directly.

Σ w below 1e-290, or no history, gives a null forecast rather than a failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import SECONDS_PER_DAY, day_number, minute_of_day, second_of_day
from ..functions.geo import haversine_km
from ..functions.kernels import (DAY_AHEAD, INTRADAY, day_ahead_day_gap, gaussian,
                                 intraday_day_gap)
from ..functions.literals import literal_rows
from .catalog import require_known, station_positions

# The eleven target times of a forecast day, two hours apart; 24:00:00 is the end of the day.
TARGET_TIMES = ("04:00:00", "06:00:00", "08:00:00", "10:00:00", "12:00:00", "14:00:00",
                "16:00:00", "18:00:00", "20:00:00", "22:00:00", "24:00:00")

# Default bandwidths (km, days, hours) of each variant.
BANDWIDTHS = {INTRADAY: (100.0, 3.0, 2.0), DAY_AHEAD: (40.0, 10.0, 2.0)}

MIN_TOTAL_WEIGHT = 1e-290
PRODUCT = "product"
SUM = "sum"


def target_clock(time_col: Column, variant: str) -> Column:
    """The target's time of day in the variant's unit: seconds (intraday, with
    24:00:00 as 86399) or minutes (day-ahead, with 24:00:00 as 1440)."""
    if variant == INTRADAY:
        return F.least(second_of_day(time_col), F.lit(SECONDS_PER_DAY - 1))
    return minute_of_day(time_col)


def reading_clock(time_col: Column, variant: str) -> Column:
    return second_of_day(time_col) if variant == INTRADAY else minute_of_day(time_col)


def history_pairs(readings: DataFrame, instants: DataFrame, variant: str) -> DataFrame:
    """Pair readings with the request instants they precede.

    ``readings`` has ``station, r_day, r_clock, value``; ``instants`` has
    ``t_day, t_clock``. Adds ``d`` (day count) and ``day_gap`` and ``hour_gap``.
    """
    if variant == INTRADAY:
        elapsed = ((F.col("t_day") - F.col("r_day")).cast("long") * SECONDS_PER_DAY
                   + F.col("t_clock") - F.col("r_clock"))
        cond = (F.col("r_day") <= F.col("t_day")) & (elapsed > 0)
        pairs = readings.join(F.broadcast(instants), cond, "inner")
        d = F.floor(elapsed / F.lit(SECONDS_PER_DAY))
        return pairs.withColumns({
            "d": d,
            "day_gap": intraday_day_gap(d),
            "hour_gap": F.abs(F.col("t_clock") - F.col("r_clock")) / F.lit(3600.0),
        })
    cond = F.col("r_day") < F.col("t_day")
    pairs = readings.join(F.broadcast(instants), cond, "inner")
    d = (F.col("t_day") - F.col("r_day")).cast("long")
    return pairs.withColumns({
        "d": d,
        "day_gap": day_ahead_day_gap(d),
        "hour_gap": F.abs(F.col("t_clock") - F.col("r_clock")) / F.lit(60.0),
    })


def prepare_readings(temperature: DataFrame, variant: str) -> DataFrame:
    return (temperature.where(F.col("value").isNotNull())
            .select("station", day_number("date").alias("r_day"),
                    reading_clock(F.col("time"), variant).alias("r_clock"), "value"))


def prepare_targets(targets: DataFrame, variant: str, id_col: str = "target_id") -> DataFrame:
    """Located requests with their instant in the variant's units."""
    return (targets.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(F.col(id_col).alias("_id"), F.col("lat").alias("t_lat"),
                    F.col("lon").alias("t_lon"), day_number("day").alias("t_day"),
                    target_clock(F.col("time"), variant).alias("t_clock")))


def station_clock_sums(temperature: DataFrame, days: DataFrame, variant: str, h_day: float) -> DataFrame:
    """Per (station, target day, reading time of day): the readings before the
    day weighted by the seasonal kernel, plus plain counts and sums.

    The seasonal weight depends on the reading's date and the target day only
    (intraday: also on whether the reading's time of day falls after the
    target's, which moves it one whole day closer), so it is computed once per
    reading and target day, not once per target time. Columns: ``a0v, a0``
    (weighted sum and weight at d = days apart), ``a1v, a1`` (at d - 1,
    intraday only), ``nb, vb`` (count and sum of earlier dates) and ``ns, vs``
    (the target day itself, intraday only). Target days are
    distinct days, at most as many as the calendar has, so they are broadcast.
    """
    readings = prepare_readings(temperature, variant)
    if variant == INTRADAY:
        cond = F.col("r_day") <= F.col("t_day")
    else:
        cond = F.col("r_day") < F.col("t_day")
    pairs = readings.join(F.broadcast(days), cond, "inner")
    d = (F.col("t_day") - F.col("r_day")).cast("long")
    v = F.col("value")
    before = F.col("r_day") < F.col("t_day")
    if variant == INTRADAY:
        k0 = gaussian(intraday_day_gap(d), h_day, INTRADAY)
        k1 = gaussian(intraday_day_gap(d - 1), h_day, INTRADAY)
        sums = [F.sum(F.when(before, k0 * v)).alias("a0v"), F.sum(F.when(before, k0)).alias("a0"),
                F.sum(F.when(before, k1 * v)).alias("a1v"), F.sum(F.when(before, k1)).alias("a1"),
                F.count(F.when(before, True)).alias("nb"), F.sum(F.when(before, v)).alias("vb"),
                F.count(F.when(~before, True)).alias("ns"), F.sum(F.when(~before, v)).alias("vs")]
    else:
        k0 = gaussian(day_ahead_day_gap(d), h_day, DAY_AHEAD)
        sums = [F.sum(k0 * v).alias("a0v"), F.sum(k0).alias("a0"),
                F.count(F.lit(1)).alias("nb"), F.sum(v).alias("vb")]
    return pairs.groupBy("station", "t_day", "r_clock").agg(*sums)


def station_instant_sums(temperature: DataFrame, instants: DataFrame, variant: str,
                         h_day: float, h_hour: float) -> DataFrame:
    """Per (station, instant): the sums both kernel combinations need.

    product: p1 = Σ k_day·k_hour·v, p0 = Σ k_day·k_hour
    sum:     n = count, v = Σ v, e1 = Σ (k_day + k_hour)·v, e0 = Σ (k_day + k_hour)

    Built from ``station_clock_sums``: the time-of-day kernel is applied once
    per (station, reading time of day, target time), after the readings are
    reduced, so a reading costs one or two kernel evaluations however many
    times of day are requested.
    """
    days = instants.select("t_day").distinct()
    clocks = station_clock_sums(temperature, days, variant, h_day)
    return instant_sums_from_clocks(clocks, instants, variant, h_hour)


def instant_sums_from_clocks(clocks: DataFrame, instants: DataFrame, variant: str,
                             h_hour: float) -> DataFrame:
    """Apply the time-of-day kernel to per-(station, day, reading time) sums."""
    rows = clocks.join(instants, "t_day", "inner")
    zero = F.lit(0.0)
    target, reading = F.col("t_clock"), F.col("r_clock")
    if variant == INTRADAY:
        hour_gap = F.abs(target - reading) / F.lit(3600.0)
        later = reading > target
        earlier_today = reading < target
        kday_v = (F.coalesce(F.when(later, F.col("a1v")).otherwise(F.col("a0v")), zero)
                  + F.when(earlier_today, F.coalesce(F.col("vs"), zero)).otherwise(zero))
        kday_w = (F.coalesce(F.when(later, F.col("a1")).otherwise(F.col("a0")), zero)
                  + F.when(earlier_today, F.col("ns")).otherwise(F.lit(0)))
        hist_n = F.col("nb") + F.when(earlier_today, F.col("ns")).otherwise(F.lit(0))
        hist_v = (F.coalesce(F.col("vb"), zero)
                  + F.when(earlier_today, F.coalesce(F.col("vs"), zero)).otherwise(zero))
    else:
        hour_gap = F.abs(target - reading) / F.lit(60.0)
        kday_v, kday_w = F.coalesce(F.col("a0v"), zero), F.coalesce(F.col("a0"), zero)
        hist_n, hist_v = F.col("nb"), F.coalesce(F.col("vb"), zero)
    k_hour = gaussian(hour_gap, h_hour, variant)
    return (rows.groupBy("station", "t_day", "t_clock")
            .agg(F.sum(k_hour * kday_v).alias("p1"), F.sum(k_hour * kday_w).alias("p0"),
                 F.sum(hist_n).alias("n"), F.sum(hist_v).alias("v"),
                 F.sum(kday_v + k_hour * hist_v).alias("e1"),
                 F.sum(kday_w + k_hour * hist_n).alias("e0")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den >= F.lit(MIN_TOTAL_WEIGHT), num / den)


def forecast(temperature: DataFrame, stations: DataFrame, targets: DataFrame, variant: str,
             bandwidths: Sequence[float] | None = None, id_col: str = "target_id",
             last_day: dt.date | None = None) -> DataFrame:
    """``id_col``, prediction_sum, prediction_product for every row of ``targets``.

    ``targets`` needs ``id_col, lat, lon, day, time``. Requests with a null
    coordinate, no history or a vanishing total weight get null predictions.
    ``last_day``, when the caller knows the latest requested day, bounds the
    history with a literal date filter that reaches the Parquet scan.
    """
    h_dist, h_day, h_hour = bandwidths or BANDWIDTHS[variant]
    if last_day is not None:
        temperature = temperature.where(F.col("date") <= F.lit(last_day))
    located = prepare_targets(targets, variant, id_col)
    instants = located.select("t_day", "t_clock").distinct()
    sums = station_instant_sums(temperature, instants, variant, h_day, h_hour)
    return predict_from_sums(sums, stations, targets, located, variant, h_dist, id_col)


def predict_from_sums(sums: DataFrame, stations: DataFrame, targets: DataFrame,
                      located: DataFrame, variant: str, h_dist: float,
                      id_col: str) -> DataFrame:
    """Apply the distance kernel per (request, station) and divide."""
    placed = require_known(sums.join(station_positions(stations), "station", "left"), "lat")
    per_station = placed.join(located, ["t_day", "t_clock"], "inner")
    k_dist = gaussian(haversine_km("lat", "lon", "t_lat", "t_lon"), h_dist, variant)
    per_station = per_station.withColumn("kd", k_dist)
    kd = F.col("kd")
    totals = (per_station.groupBy("_id")
              .agg(F.sum(kd * F.col("p1")).alias("p_num"), F.sum(kd * F.col("p0")).alias("p_den"),
                   F.sum(kd * F.col("v") + F.col("e1")).alias("s_num"),
                   F.sum(kd * F.col("n") + F.col("e0")).alias("s_den")))
    predictions = totals.select("_id", _ratio(F.col("s_num"), F.col("s_den")).alias("prediction_sum"),
                                _ratio(F.col("p_num"), F.col("p_den")).alias("prediction_product"))
    return (targets.select(F.col(id_col).alias("_id")).join(predictions, "_id", "left")
            .select(F.col("_id").alias(id_col), "prediction_sum", "prediction_product"))


def day_targets(spark: SparkSession, lat: float, lon: float, day: dt.date,
                times: Sequence[str] = TARGET_TIMES) -> DataFrame:
    """The requests of one place and day: one row per target time, keyed by time."""
    return literal_rows(spark, ["time", "lat", "lon", "day"],
                        [(t, float(lat), float(lon), day) for t in times],
                        ["string", "double", "double", "date"])


def point_forecast(temperature: DataFrame, stations: DataFrame, lat: float, lon: float,
                   day: dt.date, variant: str, combine: str,
                   bandwidths: Sequence[float] | None = None,
                   times: Sequence[str] = TARGET_TIMES) -> DataFrame:
    """time, prediction for the target times of one place and day."""
    spark = temperature.sparkSession
    result = forecast(temperature, stations, day_targets(spark, lat, lon, day, times), variant,
                      bandwidths, id_col="time", last_day=day)
    column = "prediction_product" if combine == PRODUCT else "prediction_sum"
    return result.select("time", F.col(column).alias("prediction"))


def point_forecast_all(temperature: DataFrame, stations: DataFrame, lat: float, lon: float,
                       day: dt.date, times: Sequence[str] = TARGET_TIMES) -> DataFrame:
    """The four variant × combination forecasts side by side, one row per time.

    One scan and one reduction of the readings serve both variants: readings
    are reduced per (station, second of day) with the seasonal weights of both
    variants, each target time carries its clock in both units (seconds for
    intraday, minutes for day-ahead), and a single aggregate per target time
    gives all four forecasts.
    """
    spark = temperature.sparkSession
    (h_dist_i, h_day_i, h_hour_i), (h_dist_d, h_day_d, h_hour_d) = (BANDWIDTHS[INTRADAY],
                                                                    BANDWIDTHS[DAY_AHEAD])
    t_day = day_number(F.lit(day))
    readings = (temperature.where(F.col("value").isNotNull() & (F.col("date") <= F.lit(day)))
                .select("station", (t_day - day_number("date")).cast("long").alias("d"),
                        second_of_day(F.col("time")).alias("r_sec"), "value"))
    d, v = F.col("d"), F.col("value")
    before = d > 0
    k0 = gaussian(intraday_day_gap(d), h_day_i, INTRADAY)
    k1 = gaussian(intraday_day_gap(d - 1), h_day_i, INTRADAY)
    kd = gaussian(day_ahead_day_gap(d), h_day_d, DAY_AHEAD)
    clocks = (readings.groupBy("station", "r_sec")
              .agg(F.sum(F.when(before, k0 * v)).alias("a0v"), F.sum(F.when(before, k0)).alias("a0"),
                   F.sum(F.when(before, k1 * v)).alias("a1v"), F.sum(F.when(before, k1)).alias("a1"),
                   F.count(F.when(before, True)).alias("nb"), F.sum(F.when(before, v)).alias("vb"),
                   F.count(F.when(~before, True)).alias("ns"), F.sum(F.when(~before, v)).alias("vs"),
                   F.sum(F.when(before, kd * v)).alias("dv"), F.sum(F.when(before, kd)).alias("dw")))
    targets = literal_rows(spark, ["time"], [(t,) for t in times], ["string"])
    # Each reduced row is expanded by the fixed list of target times (a literal array).
    clocks_of_times = F.array(*[F.struct(F.lit(t).alias("time"),
                                         target_clock(F.lit(t), INTRADAY).alias("t_sec"),
                                         target_clock(F.lit(t), DAY_AHEAD).alias("t_min"))
                                for t in times])
    rows = (clocks.select("*", F.explode(clocks_of_times).alias("target"))
            .select("*", "target.time", "target.t_sec", "target.t_min").drop("target"))
    zero = F.lit(0.0)
    r_sec, r_min = F.col("r_sec"), F.floor(F.col("r_sec") / 60)
    later, earlier_today = r_sec > F.col("t_sec"), r_sec < F.col("t_sec")
    kday_v = (F.coalesce(F.when(later, F.col("a1v")).otherwise(F.col("a0v")), zero)
              + F.when(earlier_today, F.coalesce(F.col("vs"), zero)).otherwise(zero))
    kday_w = (F.coalesce(F.when(later, F.col("a1")).otherwise(F.col("a0")), zero)
              + F.when(earlier_today, F.col("ns")).otherwise(F.lit(0)))
    hist_n = F.col("nb") + F.when(earlier_today, F.col("ns")).otherwise(F.lit(0))
    hist_v = (F.coalesce(F.col("vb"), zero)
              + F.when(earlier_today, F.coalesce(F.col("vs"), zero)).otherwise(zero))
    kh_i = gaussian(F.abs(F.col("t_sec") - r_sec) / F.lit(3600.0), h_hour_i, INTRADAY)
    kh_d = gaussian(F.abs(F.col("t_min") - r_min) / F.lit(60.0), h_hour_d, DAY_AHEAD)
    dv, dw = F.coalesce(F.col("dv"), zero), F.coalesce(F.col("dw"), zero)
    vb = F.coalesce(F.col("vb"), zero)
    per_station = (rows.groupBy("station", "time")
                   .agg(F.sum(kh_i * kday_v).alias("p1i"), F.sum(kh_i * kday_w).alias("p0i"),
                        F.sum(hist_n).alias("ni"), F.sum(hist_v).alias("vi"),
                        F.sum(kday_v + kh_i * hist_v).alias("e1i"),
                        F.sum(kday_w + kh_i * hist_n).alias("e0i"),
                        F.sum(kh_d * dv).alias("p1d"), F.sum(kh_d * dw).alias("p0d"),
                        F.sum("nb").alias("nd"), F.sum(vb).alias("vd"),
                        F.sum(dv + kh_d * vb).alias("e1d"), F.sum(dw + kh_d * F.col("nb")).alias("e0d")))
    placed = require_known(per_station.join(station_positions(stations), "station", "left"), "lat")
    km = haversine_km("lat", "lon", float(lat), float(lon))
    kdi, kdd = gaussian(km, h_dist_i, INTRADAY), gaussian(km, h_dist_d, DAY_AHEAD)
    totals = (placed.withColumns({"kdi": kdi, "kdd": kdd}).groupBy("time")
              .agg(F.sum(F.col("kdi") * F.col("vi") + F.col("e1i")).alias("sn_i"),
                   F.sum(F.col("kdi") * F.col("ni") + F.col("e0i")).alias("sd_i"),
                   F.sum(F.col("kdi") * F.col("p1i")).alias("pn_i"),
                   F.sum(F.col("kdi") * F.col("p0i")).alias("pd_i"),
                   F.sum(F.col("kdd") * F.col("p1d")).alias("pn_d"),
                   F.sum(F.col("kdd") * F.col("p0d")).alias("pd_d"),
                   F.sum(F.col("kdd") * F.col("vd") + F.col("e1d")).alias("sn_d"),
                   F.sum(F.col("kdd") * F.col("nd") + F.col("e0d")).alias("sd_d")))
    predictions = totals.select(
        "time", _ratio(F.col("sn_i"), F.col("sd_i")).alias("intraday_sum"),
        _ratio(F.col("pn_i"), F.col("pd_i")).alias("intraday_product"),
        _ratio(F.col("pn_d"), F.col("pd_d")).alias("day_ahead_product"),
        _ratio(F.col("sn_d"), F.col("sd_d")).alias("day_ahead_sum"))
    return targets.select("time").join(predictions, "time", "left")


def station_site_forecasts(temperature: DataFrame, stations: DataFrame, day: dt.date,
                           time: str = "12:00:00", variant: str = DAY_AHEAD,
                           combine: str = PRODUCT) -> DataFrame:
    """Forecast at every catalog station's own position: station, prediction."""
    sites = (station_positions(stations)
             .select("station", "lat", "lon", F.lit(day).alias("day"), F.lit(time).alias("time")))
    result = forecast(temperature, stations, sites, variant, id_col="station",
                      last_day=day)
    column = "prediction_product" if combine == PRODUCT else "prediction_sum"
    return result.select("station", F.col(column).alias("prediction"))


# -- kernel inspection tables ------------------------------------------------------------------

def _time_targets(spark: SparkSession, day: dt.date, times: Sequence[str], variant: str) -> DataFrame:
    base = literal_rows(spark, ["target_time"], [(t,) for t in times], ["string"])
    return base.select("target_time", day_number(F.lit(day)).alias("t_day"),
                       target_clock(F.col("target_time"), variant).alias("t_clock"))


def day_weights(temperature: DataFrame, day: dt.date, h: float = 10.0) -> DataFrame:
    """Day-ahead seasonal weight of each history date: date, d, day_gap, weight."""
    dates = (temperature.where(F.col("value").isNotNull() & (F.col("date") < F.lit(day)))
             .select("date").distinct())
    d = F.datediff(F.lit(day), F.col("date"))
    gap = day_ahead_day_gap(d)
    return dates.select("date", d.alias("d"), gap.alias("day_gap"),
                        gaussian(gap, h, DAY_AHEAD).alias("weight"))


def day_weights_intraday(temperature: DataFrame, day: dt.date, h: float = 3.0,
                         times: Sequence[str] = TARGET_TIMES) -> DataFrame:
    """Intraday seasonal weight per (target_time, date, d); a date read both
    before and after the target's time of day carries two day counts."""
    spark = temperature.sparkSession
    # The first and the last reading of a date show every day count the date can have.
    cells = (prepare_readings(temperature.where(F.col("date") <= F.lit(day)), INTRADAY)
             .groupBy("r_day").agg(F.min("r_clock").alias("first"), F.max("r_clock").alias("last"))
             .select("r_day", F.explode(F.array_distinct(F.array("first", "last"))).alias("r_clock")))
    pairs = history_pairs(cells, _time_targets(spark, day, times, INTRADAY), INTRADAY)
    rows = pairs.select("target_time", F.date_from_unix_date("r_day").alias("date"),
                        F.col("d").cast("int").alias("d")).distinct()
    gap = intraday_day_gap(F.col("d"))
    return rows.select("target_time", "date", "d", gap.alias("day_gap"),
                       gaussian(gap, h, INTRADAY).alias("weight"))


def hour_weights(temperature: DataFrame, day: dt.date, h: float = 2.0,
                 times: Sequence[str] = TARGET_TIMES) -> DataFrame:
    """Day-ahead time-of-day weight per (target_time, time) of the history.

    Each distinct history time is expanded by the fixed list of target times
    (a literal array), so no join is needed.
    """
    history = (temperature.where(F.col("value").isNotNull() & (F.col("date") < F.lit(day)))
               .select("time").distinct())
    targets = F.array(*[F.struct(F.lit(t).alias("target_time"),
                                 target_clock(F.lit(t), DAY_AHEAD).alias("t_clock"))
                        for t in times])
    gap = F.abs(F.col("t.t_clock") - minute_of_day(F.col("time"))) / F.lit(60.0)
    return (history.select("time", F.explode(targets).alias("t"))
            .select(F.col("t.target_time").alias("target_time"), "time", gap.alias("hour_gap"))
            .withColumn("weight", gaussian(F.col("hour_gap"), h, DAY_AHEAD)))


def hour_weights_intraday(temperature: DataFrame, day: dt.date, h: float = 2.0,
                          times: Sequence[str] = TARGET_TIMES) -> DataFrame:
    """Intraday time-of-day weight per (target_time, time) of rows before each target instant."""
    spark = temperature.sparkSession
    # The earliest date decides whether a time of day has history before the target.
    cells = (temperature.where(F.col("value").isNotNull() & (F.col("date") <= F.lit(day)))
             .groupBy("time").agg(F.min(day_number("date")).alias("r_day"))
             .withColumn("r_clock", second_of_day(F.col("time"))))
    pairs = history_pairs(cells, _time_targets(spark, day, times, INTRADAY), INTRADAY)
    return (pairs.select("target_time", "time", "hour_gap").distinct()
            .withColumn("weight", gaussian(F.col("hour_gap"), h, INTRADAY)))
