"""Kernel forecast jobs: one place and day, every stored request, network maps,
verification against same-day readings, and the kernel inspection tables.

The ``*_SQL`` constants state each forecast the direct way — every history
reading paired with every target, weighted and summed — which is the
brute-force check of the factored plan in ``operators.forecast``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exact import exact_sum, to_double
from ..functions.kernels import DAY_AHEAD, INTRADAY
from ..functions.sampling import hash_uniform
from ..operators import catalog, distances, forecast
from ..operators.request_forecasts import forecast_requests
from ..session import materialize
from ..sources import delivered, tables
from ..sources.sinks import save_table, save_text
from .geo_jobs import POSITIONS_SQL, haversine_sql
from .ingest_jobs import INGEST_STATION_FILES_SQL, INGEST_TEMPERATURE_FILES_SQL

DAY = distances.DEFAULT_DAY
POINT = distances.DEFAULT_POINT

# -- SQL statement of the forecasts ------------------------------------------------------------

_TIMES_SQL = "(VALUES " + ", ".join(f"('{t}')" for t in forecast.TARGET_TIMES) + ") v(time)"


def _sec_sql(col: str) -> str:
    return (f"(CAST(substr({col}, 1, 2) AS INTEGER) * 3600 + CAST(substr({col}, 4, 2) AS INTEGER) * 60"
            f" + CAST(substr({col}, 7, 2) AS INTEGER))")


def _min_sql(col: str) -> str:
    return f"(CAST(substr({col}, 1, 2) AS INTEGER) * 60 + CAST(substr({col}, 4, 2) AS INTEGER))"


def _kernel_sql(gap: str, h: float, variant: str) -> str:
    if variant == INTRADAY:
        return f"exp(-(({gap}) * ({gap})) / (2 * {h} * {h}))"
    return f"exp(-(({gap}) * ({gap})) / ({h} * {h}))"


def _pairs_sql(variant: str, targets: str, bandwidths) -> str:
    """Rows (tid, value, wp, ws): every history reading of every target with its
    product and sum weights. ``targets`` yields tid, t_lat, t_lon, t_day, time."""
    h_dist, h_day, h_hour = bandwidths
    if variant == INTRADAY:
        tclock, rclock, unit = f"least({_sec_sql('t.time')}, 86399)", _sec_sql("r.time"), 3600.0
        elapsed = f"((t.t_day - r.date) * 86400 + {tclock} - {rclock})"
        history = f"r.date <= t.t_day AND {elapsed} > 0"
        d = f"floor({elapsed} / 86400.0)"
        gap = f"(({d}) % 365 + floor((({d}) + 730) / 1460.0))"
    else:
        tclock, rclock, unit = _min_sql("t.time"), _min_sql("r.time"), 60.0
        history = "r.date < t.t_day"
        d = "(t.t_day - r.date)"
        gap = f"(({d}) % 365 + CAST(0.2 AS DOUBLE) * ({d}) / 365)"
    x = haversine_sql("s.lat", "s.lon", "t.t_lat", "t.t_lon")
    hour_gap = f"(abs({tclock} - {rclock}) / {unit})"
    kd, ky, kh = (_kernel_sql(x, h_dist, variant), _kernel_sql(gap, h_day, variant),
                  _kernel_sql(hour_gap, h_hour, variant))
    return f"""
SELECT t.tid, r.value, {kd} * {ky} * {kh} AS wp, {kd} + {ky} + {kh} AS ws
FROM temperature_readings r
JOIN ({targets}) t ON {history}
JOIN ({POSITIONS_SQL}) s ON s.station = r.station
WHERE r.value IS NOT NULL AND t.t_lat IS NOT NULL AND t.t_lon IS NOT NULL
"""


def _forecast_sql(variant: str, targets: str, bandwidths=None) -> str:
    """tid, prediction_sum, prediction_product for every row of ``targets``."""
    pairs = _pairs_sql(variant, targets, bandwidths or forecast.BANDWIDTHS[variant])
    return f"""
SELECT a.tid,
       CASE WHEN sum(p.ws) >= 1e-290 THEN sum(p.ws * p.value) / sum(p.ws) END AS prediction_sum,
       CASE WHEN sum(p.wp) >= 1e-290 THEN sum(p.wp * p.value) / sum(p.wp) END AS prediction_product
FROM ({targets}) a LEFT JOIN ({pairs}) p ON p.tid = a.tid
GROUP BY a.tid
"""


_POINT_TARGETS_SQL = (f"SELECT time AS tid, {POINT[0]} AS t_lat, {POINT[1]} AS t_lon, "
                      f"DATE '{DAY.isoformat()}' AS t_day, time FROM {_TIMES_SQL}")
_REQUEST_TARGETS_SQL = ("SELECT target_id AS tid, lat AS t_lat, lon AS t_lon, day AS t_day, time "
                        "FROM forecast_targets")
_SITE_TARGETS_SQL = (f"SELECT station AS tid, lat AS t_lat, lon AS t_lon, "
                     f"DATE '{DAY.isoformat()}' AS t_day, '12:00:00' AS time FROM ({POSITIONS_SQL})")


def _point_sql(variant: str, column: str) -> str:
    return (f"SELECT tid AS time, {column} AS prediction "
            f"FROM ({_forecast_sql(variant, _POINT_TARGETS_SQL)})")


FORECAST_INTRADAY_SUM_SQL = _point_sql(INTRADAY, "prediction_sum")
FORECAST_INTRADAY_PRODUCT_SQL = _point_sql(INTRADAY, "prediction_product")
FORECAST_DAY_AHEAD_PRODUCT_SQL = _point_sql(DAY_AHEAD, "prediction_product")
FORECAST_DAY_AHEAD_SUM_SQL = _point_sql(DAY_AHEAD, "prediction_sum")

FORECAST_FROM_FILES_SQL = (
    FORECAST_INTRADAY_SUM_SQL.replace("temperature_readings", f"({INGEST_TEMPERATURE_FILES_SQL})")
    .replace("weather_stations", f"({INGEST_STATION_FILES_SQL})").replace("delivered_lines", "archive_lines"))

FORECAST_ALL_VARIANTS_SQL = f"""
SELECT i.tid AS time, i.prediction_sum AS intraday_sum, i.prediction_product AS intraday_product,
       a.prediction_product AS day_ahead_product, a.prediction_sum AS day_ahead_sum
FROM ({_forecast_sql(INTRADAY, _POINT_TARGETS_SQL)}) i
JOIN ({_forecast_sql(DAY_AHEAD, _POINT_TARGETS_SQL)}) a ON a.tid = i.tid
"""

FORECAST_TARGETS_INTRADAY_SQL = f"""
SELECT tid AS target_id, prediction_sum, prediction_product
FROM ({_forecast_sql(INTRADAY, _REQUEST_TARGETS_SQL)})
"""

FORECAST_TARGETS_DAY_AHEAD_SQL = f"""
SELECT tid AS target_id, prediction_product, prediction_sum
FROM ({_forecast_sql(DAY_AHEAD, _REQUEST_TARGETS_SQL)})
"""

STATION_SITE_FORECASTS_SQL = f"""
SELECT tid AS station, prediction_product AS prediction
FROM ({_forecast_sql(DAY_AHEAD, _SITE_TARGETS_SQL)})
"""

FORECAST_VERIFICATION_SQL = f"""
WITH f AS ({FORECAST_TARGETS_DAY_AHEAD_SQL}),
o AS (
  SELECT t.target_id, count(*) AS n, CAST(sum(CAST(r.value AS DECIMAL(18,6))) AS DOUBLE) AS total
  FROM forecast_targets t
  JOIN temperature_readings r ON r.date = t.day
  JOIN ({POSITIONS_SQL}) s ON s.station = r.station
  WHERE r.value IS NOT NULL AND t.lat IS NOT NULL AND t.lon IS NOT NULL
    AND {haversine_sql('t.lat', 't.lon', 's.lat', 's.lon')} < 100
  GROUP BY 1
)
SELECT f.target_id, f.prediction_product AS prediction, coalesce(o.n, 0) AS n_observed,
       o.total / o.n AS observed_mean, f.prediction_product - o.total / o.n AS error
FROM f LEFT JOIN o ON o.target_id = f.target_id
"""


# -- jobs ---------------------------------------------------------------------------------------

def _point_job(spark: SparkSession, folder: str, variant: str, combine: str,
               point=POINT, day: dt.date = DAY, bandwidths=None) -> DataFrame:
    return forecast.point_forecast(tables.temperature(spark, folder), tables.stations(spark, folder),
                                   point[0], point[1], day, variant, combine, bandwidths)


def forecast_intraday_sum(spark: SparkSession, folder: str, output: str | None = None,
                          point=POINT, day: dt.date = DAY, bandwidths=None) -> DataFrame:
    """Intraday forecast, kernels added, for the eleven times of one day."""
    result = _point_job(spark, folder, INTRADAY, forecast.SUM, point, day, bandwidths)
    if output:
        save_text(result, output, ["time"])
    return result


def forecast_from_files(spark: SparkSession, folder: str, output: str | None = None,
                        quarantine: str | None = None, point=POINT, day: dt.date = DAY) -> DataFrame:
    """Intraday forecast, kernels added, straight from an archive of text files.

    The lines are parsed once. Invalid ones go to ``quarantine`` and change nothing else; a reading
    of any date whose station has no position, or more than one, fails the job.
    """
    lines = delivered.classify_lines(tables.archive_lines(spark, folder).where(
        F.col("file_name").rlike("^incoming/(temperature|stations)/")))
    lines = materialize(lines.withColumn("line", F.when(~F.col("valid"), F.col("line"))), "archive-lines")
    if quarantine:
        lines.where("NOT valid").select("file_name", "line_no", "line").write.mode("append").parquet(quarantine)
    readings = lines.where("valid AND kind = 'temperature'").select(*delivered.READING_COLUMNS)
    stations = lines.where("valid AND kind = 'stations'").select("station", "lat", "lon")
    read = readings.select("station").distinct()
    unplaced = (read.join(catalog.catalog_check(stations), "station", "left")
                .where("n_positions IS NULL OR n_positions > 1").first())
    if unplaced:
        raise ValueError(f"station {unplaced['station']} has {unplaced['n_positions'] or 0} positions")
    result = forecast.point_forecast(readings, stations.join(read, "station", "left_semi"),
                                     point[0], point[1], day, INTRADAY, forecast.SUM)
    if output:
        save_text(result, output, ["time"])
    return result


def forecast_intraday_product(spark: SparkSession, folder: str, output: str | None = None,
                              point=POINT, day: dt.date = DAY, bandwidths=None) -> DataFrame:
    """Intraday forecast, kernels multiplied, for the eleven times of one day."""
    result = _point_job(spark, folder, INTRADAY, forecast.PRODUCT, point, day, bandwidths)
    if output:
        save_text(result, output, ["time"])
    return result


def prediction_line(result: DataFrame) -> DataFrame:
    """The predictions of one day as a single ';'-separated line: 24:00:00
    first, then descending time (that is, plain descending order of the time text
    with the end of the day counted as latest)."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col("time"), F.col("prediction"))), asc=False)
    texts = F.transform(ordered, lambda s: F.coalesce(s["prediction"].cast("string"), F.lit("")))
    return result.agg(F.array_join(texts, ";").alias("line"))


def forecast_day_ahead_product(spark: SparkSession, folder: str, output: str | None = None,
                               point=POINT, day: dt.date = DAY, bandwidths=None) -> DataFrame:
    """Day-ahead forecast, kernels multiplied; saved as one line of eleven values."""
    result = _point_job(spark, folder, DAY_AHEAD, forecast.PRODUCT, point, day, bandwidths)
    if output:
        prediction_line(result).write.mode("errorifexists").text(output)
    return result


def forecast_day_ahead_sum(spark: SparkSession, folder: str, point=POINT, day: dt.date = DAY,
                           bandwidths=None) -> DataFrame:
    """Day-ahead forecast with the kernels added."""
    return _point_job(spark, folder, DAY_AHEAD, forecast.SUM, point, day, bandwidths)


def forecast_all_variants(spark: SparkSession, folder: str, point=POINT,
                          day: dt.date = DAY) -> DataFrame:
    """The four forecasts side by side for one place and day."""
    return forecast.point_forecast_all(tables.temperature(spark, folder),
                                       tables.stations(spark, folder), point[0], point[1], day)


def _requests_job(spark: SparkSession, folder: str, variant: str, output: str | None) -> DataFrame:
    result = forecast_requests(tables.temperature(spark, folder), tables.stations(spark, folder),
                               tables.forecast_targets(spark, folder), variant)
    if output:
        save_table(result, output)
    return result


def forecast_targets_intraday(spark: SparkSession, folder: str,
                              output: str | None = None) -> DataFrame:
    """Intraday forecasts, both combinations, for every stored request."""
    return _requests_job(spark, folder, INTRADAY, output).select(
        "target_id", "prediction_sum", "prediction_product")


def forecast_targets_day_ahead(spark: SparkSession, folder: str,
                               output: str | None = None) -> DataFrame:
    """Day-ahead forecasts, both combinations, for every stored request."""
    return _requests_job(spark, folder, DAY_AHEAD, output).select(
        "target_id", "prediction_product", "prediction_sum")


def station_site_forecasts(spark: SparkSession, folder: str, day: dt.date = DAY,
                           time: str = "12:00:00") -> DataFrame:
    """Day-ahead product forecast at every catalog station's own position."""
    return forecast.station_site_forecasts(tables.temperature(spark, folder),
                                           tables.stations(spark, folder), day, time)


def forecast_verification(spark: SparkSession, folder: str,
                          radius_km: float = distances.NEARBY_RADIUS_KM) -> DataFrame:
    """Each request's day-ahead product forecast against the mean of that day's
    readings within the radius."""
    targets = tables.forecast_targets(spark, folder)
    temperature = tables.temperature(spark, folder)
    stations = tables.stations(spark, folder)
    predicted = forecast_requests(temperature, stations, targets, DAY_AHEAD)
    observed = (distances.targets_nearby_observations(targets, temperature, stations, radius_km)
                .where(F.col("value").isNotNull())
                .groupBy("target_id")
                .agg(F.count(F.lit(1)).alias("n"), to_double(exact_sum("value")).alias("total")))
    mean = F.col("total") / F.col("n")
    return (predicted.join(observed, "target_id", "left")
            .select("target_id", F.col("prediction_product").alias("prediction"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_observed"),
                    mean.alias("observed_mean"),
                    (F.col("prediction_product") - mean).alias("error")))


def forecast_sampled_history(spark: SparkSession, folder: str, fraction: float = 0.1,
                             salt: str = "history", variant: str = INTRADAY) -> DataFrame:
    """Forecasts for every request from a repeatable sample of the history.

    The work of a forecast grows with the history it reads; a content-hashed
    sample of ``fraction`` of the readings cuts it by that factor, at the cost
    of noisier sums. Output adds the fraction used, so results can be
    compared with the full-history forecasts.
    """
    temperature = tables.temperature(spark, folder)
    sample = temperature.where(hash_uniform(salt) < F.lit(float(fraction)))
    result = forecast_requests(sample, tables.stations(spark, folder),
                               tables.forecast_targets(spark, folder), variant)
    return result.select("target_id", "prediction_sum", "prediction_product",
                         F.lit(float(fraction)).alias("fraction"))


# -- kernel inspection --------------------------------------------------------------------------

DAY_WEIGHTS_SQL = f"""
SELECT date, CAST(d AS INTEGER) AS d, g AS day_gap, exp(-(g * g) / (10.0 * 10.0)) AS weight
FROM (SELECT date, d, d % 365 + CAST(0.2 AS DOUBLE) * d / 365 AS g
      FROM (SELECT DISTINCT date, DATE '{DAY.isoformat()}' - date AS d FROM temperature_readings
            WHERE value IS NOT NULL AND date < DATE '{DAY.isoformat()}'))
"""


def day_weights(spark: SparkSession, folder: str, day: dt.date = DAY, h: float = 10.0) -> DataFrame:
    """Day-ahead seasonal weight of each history date."""
    return forecast.day_weights(tables.temperature(spark, folder), day, h)


HOUR_WEIGHTS_SQL = f"""
SELECT target_time, time, g AS hour_gap, exp(-(g * g) / (2.0 * 2.0)) AS weight
FROM (SELECT v.time AS target_time, h.time,
             abs({_min_sql('v.time')} - {_min_sql('h.time')}) / 60.0 AS g
      FROM {_TIMES_SQL}
      CROSS JOIN (SELECT DISTINCT time FROM temperature_readings
                  WHERE value IS NOT NULL AND date < DATE '{DAY.isoformat()}') h)
"""


def hour_weights(spark: SparkSession, folder: str, day: dt.date = DAY, h: float = 2.0) -> DataFrame:
    """Day-ahead time-of-day weight of each history time against each target time."""
    return forecast.hour_weights(tables.temperature(spark, folder), day, h)


_INTRADAY_CELLS_SQL = f"""
SELECT v.time AS target_time, r.date, r.time,
       ((DATE '{DAY.isoformat()}' - r.date) * 86400 + least({_sec_sql('v.time')}, 86399)
        - {_sec_sql('r.time')}) AS elapsed,
       abs(least({_sec_sql('v.time')}, 86399) - {_sec_sql('r.time')}) / 3600.0 AS hour_gap
FROM temperature_readings r CROSS JOIN {_TIMES_SQL}
WHERE r.value IS NOT NULL AND r.date <= DATE '{DAY.isoformat()}'
"""

DAY_WEIGHTS_INTRADAY_SQL = f"""
SELECT target_time, date, CAST(d AS INTEGER) AS d, g AS day_gap,
       exp(-(g * g) / (2 * 3.0 * 3.0)) AS weight
FROM (SELECT DISTINCT target_time, date, d, d % 365 + floor((d + 730) / 1460.0) AS g
      FROM (SELECT target_time, date, floor(elapsed / 86400.0) AS d
            FROM ({_INTRADAY_CELLS_SQL}) WHERE elapsed > 0))
"""

HOUR_WEIGHTS_INTRADAY_SQL = f"""
SELECT target_time, time, hour_gap, exp(-(hour_gap * hour_gap) / (2 * 2.0 * 2.0)) AS weight
FROM (SELECT DISTINCT target_time, time, hour_gap FROM ({_INTRADAY_CELLS_SQL}) WHERE elapsed > 0)
"""


def day_weights_intraday(spark: SparkSession, folder: str, day: dt.date = DAY,
                         h: float = 3.0) -> DataFrame:
    """Intraday seasonal weight per target time and history date."""
    return forecast.day_weights_intraday(tables.temperature(spark, folder), day, h)


def hour_weights_intraday(spark: SparkSession, folder: str, day: dt.date = DAY,
                          h: float = 2.0) -> DataFrame:
    """Intraday time-of-day weight per target time and history time."""
    return forecast.hour_weights_intraday(tables.temperature(spark, folder), day, h)
