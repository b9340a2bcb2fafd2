"""Station catalog checks: one position per station id, and readings whose
station the catalog does not know.

Distance-based jobs refuse a catalog in which one id has two positions, and
refuse readings from unknown stations; both failures are raised inside the
plan (``raise_error``), so they surface on the executors that meet the bad
row instead of needing a separate validation pass on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_check(stations: DataFrame) -> DataFrame:
    """station, n_rows, n_positions and status 'ok' or 'conflict'."""
    per_position = (stations.groupBy("station", "lat", "lon")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_position.groupBy("station")
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_positions"))
            .withColumn("status", F.when(F.col("n_positions") > 1, F.lit("conflict"))
                        .otherwise(F.lit("ok"))))


def fail_on_conflict(check: DataFrame) -> DataFrame:
    """The check, failing the run at the first station with status 'conflict'."""
    message = F.concat(F.lit("station "), F.col("station"),
                       F.lit(" is listed with conflicting positions"))
    return check.where(F.when(F.col("status") == "conflict", F.raise_error(message))
                       .otherwise(F.lit(True)))


def station_positions(stations: DataFrame) -> DataFrame:
    """One (station, lat, lon) row per station id.

    Identical repeated rows collapse. An id with two different positions makes
    the job fail when its position is used. One aggregate, no distinct pass:
    all rows of an id agree exactly when the smallest and largest latitude
    agree and so do the longitudes.
    """
    agg = (stations.groupBy("station")
           .agg(F.min("lat").alias("lat"), F.max("lat").alias("lat_hi"),
                F.min("lon").alias("lon"), F.max("lon").alias("lon_hi")))
    conflict = (F.col("lat") != F.col("lat_hi")) | (F.col("lon") != F.col("lon_hi"))
    message = F.concat(F.lit("station "), F.col("station"),
                       F.lit(" is listed with conflicting positions"))
    # A filter is never pruned, so the check runs whichever columns are used later.
    return (agg.where(F.when(conflict, F.raise_error(message)).otherwise(F.lit(True)))
            .select("station", "lat", "lon"))


def require_known(df: DataFrame, probe: str, what: str = "station") -> DataFrame:
    """Fail the job for a row whose ``probe`` column came back null from a lookup join.

    The check is a filter: unlike a projected column it cannot be pruned away,
    and it keeps the lookup join in the plan.
    """
    message = F.concat(F.lit(f"unknown {what} "), F.coalesce(F.col("station"), F.lit("<null>")))
    return df.where(F.when(F.col(probe).isNull(), F.raise_error(message)).otherwise(F.lit(True)))


def unknown_station_readings(temperature: DataFrame, precipitation: DataFrame,
                             stations: DataFrame) -> DataFrame:
    """kind, station, n_readings, first_date, last_date for stations with readings
    but no catalog row. Readings are reduced per station before the anti-join."""
    known = stations.select("station")

    def per_kind(readings: DataFrame, kind: str) -> DataFrame:
        stats = (readings.groupBy("station")
                 .agg(F.count(F.lit(1)).alias("n_readings"),
                      F.min("date").alias("first_date"), F.max("date").alias("last_date")))
        return (stats.join(known, "station", "left_anti")
                .select(F.lit(kind).alias("kind"), "station", "n_readings", "first_date",
                        "last_date"))

    return per_kind(temperature, "temperature").unionByName(per_kind(precipitation,
                                                                     "precipitation"))
