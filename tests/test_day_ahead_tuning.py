"""The day-ahead forecast with bandwidths chosen on held-out readings."""

import datetime as dt
import glob

from meteoflow.operators import day_ahead_tuning


def test_kernels_without_scored_rows_keep_their_default(spark):
    rows = [("1", dt.date(2000, 1, 1), "12:00:00", 1.0, "day", 5.0, 3.0), ("1", dt.date(2000, 1, 1), "12:00:00", 1.0, "day", 4.0, 3.0),
            ("1", dt.date(2001, 1, 1), "12:00:00", 1.0, "hour", 9.0, 1.0), ("1", dt.date(2000, 1, 1), "12:00:00", 1.0, "distance", 9.0, None)]
    predictions = spark.createDataFrame(
        rows, "station string, date date, time string, value double, kernel string, h double, prediction double")
    assert day_ahead_tuning.choose_bandwidths(predictions, dt.date(2001, 1, 1)) == (40.0, 4.0, 2.0)
