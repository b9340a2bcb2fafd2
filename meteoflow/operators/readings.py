"""Row-level helpers over readings: calendar keys, instants, year and value
filters, history cut-offs, and result ordering.

Filters on the date use literal bounds so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import in_years, second_of_day, with_calendar


def with_year_month(readings: DataFrame) -> DataFrame:
    """Adds year, month and year_month ('yyyy-MM')."""
    return with_calendar(readings).withColumn("year_month", F.date_format("date", "yyyy-MM"))


def with_timestamp(readings: DataFrame) -> DataFrame:
    """Adds ``ts`` (date plus time, no time zone) and ``second_of_day``."""
    ts = F.to_timestamp_ntz(F.concat_ws(" ", F.date_format("date", "yyyy-MM-dd"), F.col("time")))
    return readings.withColumns({"ts": ts, "second_of_day": second_of_day(F.col("time"))})


def filter_years(readings: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Keeps readings dated in the year range, both ends included."""
    return readings.where(in_years("date", years))


def filter_above(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Keeps readings whose value is strictly above the threshold."""
    return readings.where(F.col("value") > F.lit(float(threshold)))


def history_before_instant(readings: DataFrame, day: dt.date, time: str) -> DataFrame:
    """Readings strictly before the instant, earlier times of the same day included."""
    same_day_earlier = (F.col("date") == F.lit(day)) & (second_of_day(F.col("time"))
                                                         < second_of_day(F.lit(time)))
    return readings.where((F.col("date") <= F.lit(day))
                          & ((F.col("date") < F.lit(day)) | same_day_earlier))


def history_before_day(readings: DataFrame, day: dt.date) -> DataFrame:
    """Readings dated before the day; the day itself never counts."""
    return readings.where(F.col("date") < F.lit(day))


def order_by_measure(df: DataFrame, measure: str, keys: Sequence[str] = (),
                     descending: bool = True) -> DataFrame:
    """Global order on a computed value, keys breaking ties."""
    first: Column = F.desc(measure) if descending else F.asc(measure)
    return df.orderBy(first, *keys)


def order_by_keys(df: DataFrame, keys: Sequence[str], descending: bool = True) -> DataFrame:
    """Global order on keys; text keys compare as text ('99' before '100' descending)."""
    return df.orderBy(*[F.desc(k) if descending else F.asc(k) for k in keys])
