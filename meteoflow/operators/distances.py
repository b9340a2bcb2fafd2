"""Distances from stations to points, and readings placed by their station.

Positions come from ``catalog.station_positions`` (one row per id, conflicts
fail). Lookups of readings against stations are equi-joins on the station id;
the catalog is a dimension table, broadcast by Spark while its measured size
is below the broadcast threshold and shuffled otherwise, with adaptive skew
handling splitting a station that holds a large share of the readings.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..functions.kernels import DAY_AHEAD, INTRADAY, gaussian
from .catalog import require_known, station_positions

DEFAULT_POINT = (58.4274, 14.826)
DEFAULT_DAY = dt.date(2013, 7, 4)
NEARBY_RADIUS_KM = 100.0
PAIR_TASKS = 200


def station_distances(stations: DataFrame, lat: float, lon: float) -> DataFrame:
    """station, distance_km from every catalog station to the point."""
    pos = station_positions(stations)
    return pos.select("station", haversine_km("lat", "lon", float(lat), float(lon))
                      .alias("distance_km"))


def with_distance(readings: DataFrame, stations: DataFrame, lat: float, lon: float) -> DataFrame:
    """Readings with ``distance_km`` of their station; an unknown station fails the job."""
    dist = station_distances(stations, lat, lon)
    joined = readings.join(dist, "station", "left")
    return require_known(joined, "distance_km")


def readings_with_distance(readings: DataFrame, stations: DataFrame, lat: float,
                           lon: float) -> DataFrame:
    return with_distance(readings.select("station", "date", "time", "value"), stations, lat, lon)


def station_pair_distances(stations: DataFrame) -> DataFrame:
    """Every ordered pair of distinct ids, self-pairs included: n ids give n² rows.

    The output is all pairs by definition, so this is a product of the catalog
    with itself; Spark broadcasts one copy while the catalog is small. The other is
    dealt over many tasks first: a catalog is small enough for one task, its pairs are not.
    """
    pos = station_positions(stations)
    a = pos.repartition(PAIR_TASKS, "station").select(F.col("station").alias("station_a"), F.col("lat").alias("lat_a"),
                   F.col("lon").alias("lon_a"))
    b = pos.select(F.col("station").alias("station_b"), F.col("lat").alias("lat_b"),
                   F.col("lon").alias("lon_b"))
    return (a.crossJoin(b)
            .select("station_a", "station_b",
                    haversine_km("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_km")))


def target_station_distances(targets: DataFrame, stations: DataFrame) -> DataFrame:
    """Distance from each located request to every catalog station."""
    located = (targets.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .select("target_id", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon")))
    pos = station_positions(stations)
    return (located.crossJoin(pos)
            .select("target_id", "station",
                    haversine_km("t_lat", "t_lon", "lat", "lon").alias("distance_km")))


def distance_weights(temperature: DataFrame, stations: DataFrame, lat: float, lon: float,
                     h_intraday: float = 100.0, h_day_ahead: float = 40.0) -> DataFrame:
    """Spatial weight of every station with readings, under both variants."""
    with_rows = temperature.select("station").distinct()
    placed = require_known(with_rows.join(station_distances(stations, lat, lon), "station", "left"),
                           "distance_km")
    return placed.select("station", "distance_km",
                         gaussian(F.col("distance_km"), h_intraday, INTRADAY).alias("weight_intraday"),
                         gaussian(F.col("distance_km"), h_day_ahead, DAY_AHEAD)
                         .alias("weight_day_ahead"))


def nearby_observations(temperature: DataFrame, stations: DataFrame, lat: float, lon: float,
                        day: dt.date, radius_km: float = NEARBY_RADIUS_KM) -> DataFrame:
    """Readings dated ``day`` whose station lies strictly within the radius.

    The date filter reaches the scan first; only that day's rows are placed.
    """
    rows = temperature.where(F.col("date") == F.lit(day)).select("station", "date", "time",
                                                                  "value")
    placed = with_distance(rows, stations, lat, lon)
    return placed.where(F.col("distance_km") < F.lit(float(radius_km)))


def _cell(lat, lon):
    """One-degree cell of a position; longitude cells wrap at ±180."""
    return (F.floor(lat).cast("int").alias("lat_cell"),
            (F.pmod(F.floor(lon).cast("int") + 180, F.lit(360)) - 180).alias("lon_cell"))


def _cells_within(lat: Column, lon: Column, radius_km: float) -> Column:
    """Every one-degree cell that can hold a point closer than ``radius_km``.

    The great-circle distance is at least the latitude arc, so latitude can
    differ by less than r / R radians. From the haversine term,
    cos φ1 · cos φ2 · sin²(Δλ/2) < sin²(r / 2R) bounds the longitude
    difference, with φ2 at most that latitude arc away from φ1; where the bound
    exceeds a half circle (near the poles) every longitude cell is kept.
    """
    arc = float(radius_km) / EARTH_RADIUS_KM
    dlat = math.degrees(arc)
    far_lat = F.least(F.abs(lat) + F.lit(dlat), F.lit(90.0))
    denom = F.sqrt(F.cos(F.radians(lat)) * F.cos(F.radians(far_lat)))
    ratio = F.lit(math.sin(arc / 2)) / denom
    dlon = F.when(ratio >= 1, F.lit(180.0)).otherwise(F.degrees(2 * F.asin(ratio)))
    lat_cells = F.sequence(F.floor(lat - dlat).cast("int"), F.floor(lat + dlat).cast("int"))
    lon_cells = F.when(dlon >= 180, F.sequence(F.lit(-180), F.lit(179))).otherwise(
        F.transform(F.sequence(F.floor(lon - dlon).cast("int"), F.floor(lon + dlon).cast("int")),
                    lambda c: F.pmod(c + 180, F.lit(360)) - 180))
    return F.flatten(F.transform(lat_cells, lambda a: F.transform(
        F.array_distinct(lon_cells), lambda b: F.struct(a.alias("lat_cell"), b.alias("lon_cell")))))


def targets_nearby_observations(targets: DataFrame, temperature: DataFrame,
                                stations: DataFrame,
                                radius_km: float = NEARBY_RADIUS_KM) -> DataFrame:
    """For each located request, the readings on its day within the radius.

    Readings meet requests by an equi-join on (date, one-degree cell): each
    request lists the few cells that can hold a station within the radius,
    so a busy day pairs a request only with readings near it, never with
    every reading of that day; the exact distance test follows.
    """
    located = (targets.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .select("target_id", F.col("day").alias("date"), F.col("lat").alias("t_lat"),
                       F.col("lon").alias("t_lon")))
    days = located.select("date").distinct()
    rows = (temperature.select("station", "date", "time", "value")
            .join(days, "date", "left_semi"))
    placed = require_known(rows.join(station_positions(stations), "station", "left"), "lat")
    placed = placed.select("*", *_cell(F.col("lat"), F.col("lon")))
    cells = (located.select("*", F.explode(_cells_within(F.col("t_lat"), F.col("t_lon"),
                                                         radius_km)).alias("cell"))
             .select("target_id", "date", "t_lat", "t_lon", "cell.lat_cell", "cell.lon_cell"))
    return (placed.join(cells, ["date", "lat_cell", "lon_cell"], "inner")
            .withColumn("distance_km", haversine_km("t_lat", "t_lon", "lat", "lon"))
            .where(F.col("distance_km") < F.lit(float(radius_km)))
            .select("target_id", "station", "time", "value", "distance_km"))
