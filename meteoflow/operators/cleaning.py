"""Collapsing repeated deliveries of the same reading.

Readings arrive with exact copies and with re-deliveries that differ only in
``received_at``. Two rows are copies when station, date, time, value and
quality all agree, null agreeing with null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING_KEY = ("station", "date", "time", "value", "quality")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """One row per group of copies with ``copies`` and ``first_received_at``.

    Grouping treats nulls as equal, which is the copy rule; the aggregate is
    partial before the shuffle, so copies collapse inside each task first.
    """
    return (readings.groupBy(*READING_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received_at")))


def late_arrivals(readings: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per station and month of the reading: how many readings arrived, how many
    more than ``late_after_seconds`` after they were taken, and the longest
    delay in days. Sizes the lateness streaming upkeep has to absorb."""
    taken = F.to_timestamp_ntz(F.concat_ws(" ", F.date_format("date", "yyyy-MM-dd"), F.col("time")))
    delay = F.timestamp_diff("MICROSECOND", taken, F.col("received_at"))
    rows = readings.select("station", F.year("date").alias("year"), F.month("date").alias("month"),
                           delay.alias("delay"))
    late = F.col("delay") > F.lit(late_after_seconds * 1_000_000)
    return (rows.groupBy("station", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count(F.when(late, True)).alias("n_late"),
                 (F.max("delay") / F.lit(86400e6)).alias("max_delay_days")))
