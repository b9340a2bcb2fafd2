"""Small hand-made tables for the tests; every station, place and value in them
is made up for the test."""

import datetime as dt

from meteoflow.sources.tables import READINGS_SCHEMA, STATIONS_SCHEMA

STAMP = dt.datetime(2020, 1, 1)


def readings(spark, rows):
    """rows: (station, 'yyyy-MM-dd', 'HH:mm:ss', value[, quality])."""
    full = []
    for r in rows:
        station, day, time, value = r[:4]
        quality = r[4] if len(r) > 4 else "G"
        full.append((station, dt.date.fromisoformat(day), time, value, quality, STAMP))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def stations(spark, rows):
    """rows: (station, lat, lon)."""
    full = [(s, f"Made-up {s}", 2.0, float(lat), float(lon), STAMP, None, 10.0)
            for s, lat, lon in rows]
    return spark.createDataFrame(full, STATIONS_SCHEMA)
