"""Area membership: readings of an area's stations and per-area summaries.

``area_stations`` lists (station, area) pairs and may repeat a pair. Jobs that
treat it as a set use ``membership``; ``readings_join_area`` keeps repeats on
purpose, as a plain equi-join does.

Plans: summaries aggregate readings to one row per station and period before
meeting the membership list, so the join sees a few rows per station and a
station holding much of the data never makes a hot join key. The list is a
dimension table; Spark broadcasts it while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import in_years, with_calendar
from ..functions.exact import exact_sum, to_double
from .climate import SUMMARY_YEARS, PRECIPITATION_YEARS


def membership(area_stations: DataFrame) -> DataFrame:
    """Distinct (area, station) pairs; exact text, case and blanks kept."""
    return area_stations.select("area", "station").distinct()


def readings_in_area(readings: DataFrame, area_stations: DataFrame, area: str) -> DataFrame:
    """Rows whose station is on the area's list, each row kept once (semi-join)."""
    members = area_stations.where(F.col("area") == F.lit(area)).select("station")
    return readings.join(members, "station", "left_semi")


def readings_join_area(readings: DataFrame, area_stations: DataFrame) -> DataFrame:
    """Every (reading, list row) pair with the same station; repeats multiply rows."""
    cols = readings.columns
    return (readings.join(area_stations.select("station", "area"), "station", "inner")
            .select(*cols, "area"))


def readings_in_region(readings: DataFrame, region_stations: DataFrame) -> DataFrame:
    """Rows whose station is on a bare region list; a repeated id changes nothing."""
    return readings.join(region_stations.select("station"), "station", "left_semi")


def readings_join_region(readings: DataFrame, region_stations: DataFrame) -> DataFrame:
    """Rows paired with every row of a bare region list; a repeated id repeats rows."""
    return readings.join(region_stations.select("station"), "station", "inner").select(
        *readings.columns)


def area_monthly_precipitation(precipitation: DataFrame, area_stations: DataFrame,
                               years=PRECIPITATION_YEARS) -> DataFrame:
    """Mean of the members' exact monthly totals over the members that reported.

    Totals 10 and 30 with a third, silent member give 20.
    """
    rows = with_calendar(precipitation.where(F.col("value").isNotNull() & in_years("date", years))
                         .select("station", "date", "value"))
    totals = rows.groupBy("station", "year", "month").agg(exact_sum("value").alias("total"))
    return (totals.join(membership(area_stations), "station", "inner")
            .groupBy("area", "year", "month")
            .agg((to_double(F.sum("total")) / F.count(F.lit(1))).alias("mean_total")))


def region_monthly_precipitation(precipitation: DataFrame, region_stations: DataFrame,
                                 years=PRECIPITATION_YEARS) -> DataFrame:
    """The same mean for one region given as a bare station list."""
    region = region_stations.select("station").distinct()
    rows = with_calendar(precipitation.where(F.col("value").isNotNull() & in_years("date", years))
                         .select("station", "date", "value"))
    totals = rows.groupBy("station", "year", "month").agg(exact_sum("value").alias("total"))
    return (totals.join(region, "station", "left_semi")
            .groupBy("year", "month")
            .agg((to_double(F.sum("total")) / F.count(F.lit(1))).alias("mean_total")))


def area_yearly_extremes(temperature: DataFrame, area_stations: DataFrame,
                         years=SUMMARY_YEARS) -> DataFrame:
    """Yearly maximum, minimum and number of reporting members per area."""
    rows = temperature.where(F.col("value").isNotNull() & in_years("date", years))
    per_station = (rows.select("station", F.year("date").alias("year"), "value")
                   .groupBy("station", "year")
                   .agg(F.max("value").alias("max_value"), F.min("value").alias("min_value")))
    return (per_station.join(membership(area_stations), "station", "inner")
            .groupBy("area", "year")
            .agg(F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value"),
                 F.count(F.lit(1)).alias("n_stations")))
