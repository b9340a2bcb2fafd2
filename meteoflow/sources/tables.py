"""Typed access to the stored tables.

Every table is a Parquet dataset ``<folder>/<name>.parquet``. Reads declare
their schema so that a job fails early on drift instead of computing on
guessed types, and so that streaming reads of the same folders share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

STATIONS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("height_m", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("active_from", T.TimestampNTZType()),
    T.StructField("active_to", T.TimestampNTZType()),
    T.StructField("elevation_m", T.DoubleType()),
])

AREA_STATIONS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("area", T.StringType()),
])

DELIVERED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FORECAST_TARGETS_SCHEMA = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("place", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("day", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

BANDWIDTH_CANDIDATES_SCHEMA = T.StructType([
    T.StructField("kernel", T.StringType()),
    T.StructField("h", T.DoubleType()),
])

SCHEMAS = {
    "temperature_readings": READINGS_SCHEMA,
    "precipitation_readings": READINGS_SCHEMA,
    "weather_stations": STATIONS_SCHEMA,
    "area_stations": AREA_STATIONS_SCHEMA,
    "delivered_lines": DELIVERED_LINES_SCHEMA,
    "archive_lines": DELIVERED_LINES_SCHEMA,
    "forecast_targets": FORECAST_TARGETS_SCHEMA,
    "bandwidth_candidates": BANDWIDTH_CANDIDATES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def temperature(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "temperature_readings")


def precipitation(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "precipitation_readings")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_stations")


def area_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "area_stations")


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivered_lines")


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_lines")


def forecast_targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_targets")


def bandwidth_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bandwidth_candidates")
