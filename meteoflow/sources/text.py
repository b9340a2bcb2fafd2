"""Readers and writers of the original semicolon text files.

Readings files hold ``station;yyyy-MM-dd;HH:mm:ss;value;quality`` per line;
station catalog files hold at least ``station;name;height;lat;lon`` and may
carry more fields; area (region) files hold a station id first. The rules are
those of ``sources.delivered``. ``mode='failfast'`` stops the job at the first
malformed line, naming its file and text; ``mode='dropmalformed'`` skips such
lines (use the delivered-lines ingestion to keep them in a quarantine).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import delivered
from .sinks import save_text

MODES = ("failfast", "dropmalformed")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines with the file they came from: file_name, line."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("value").alias("line"))


def _checked(classified: DataFrame, mode: str) -> DataFrame:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == "dropmalformed":
        return classified.where("valid")
    message = F.concat(F.lit("malformed line in "), F.col("file_name"), F.lit(": "), F.col("line"))
    # A filter is never pruned away, so every line passes through the check.
    return classified.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message)))


def read_readings(spark: SparkSession, path: str, kind: str = "temperature",
                  mode: str = "failfast") -> DataFrame:
    """Typed readings from text files: station, date, time, value, quality."""
    classified = delivered.classify_lines(read_lines(spark, path), kind)
    return _checked(classified, mode).select(*delivered.READING_COLUMNS)


def read_temperature(spark: SparkSession, path: str, mode: str = "failfast") -> DataFrame:
    return read_readings(spark, path, "temperature", mode)


def read_precipitation(spark: SparkSession, path: str, mode: str = "failfast") -> DataFrame:
    return read_readings(spark, path, "precipitation", mode)


def read_stations(spark: SparkSession, path: str, mode: str = "failfast") -> DataFrame:
    """station, lat, lon from catalog files of any width (fields 0, 3 and 4)."""
    classified = delivered.classify_lines(read_lines(spark, path), "stations")
    return _checked(classified, mode).select("station", "lat", "lon")


def read_region_stations(spark: SparkSession, path: str, mode: str = "failfast") -> DataFrame:
    """station ids from the first field of a region's list files."""
    classified = delivered.classify_lines(read_lines(spark, path), "areas")
    return _checked(classified, mode).select("station")


def register_views(spark: SparkSession, **named: DataFrame) -> None:
    """Name DataFrames for SQL: ``register_views(spark, temperature=df)``."""
    for name, df in named.items():
        df.createOrReplaceTempView(name)


def write_results(df: DataFrame, path: str, order_by=()) -> None:
    """Save a result as ';'-separated text lines, failing if the path exists."""
    save_text(df, path, order_by)
