"""Reading the original text files and writing results as text; the file
contents below are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import readings as R
from meteoflow.sources import text

from .rows import readings


def _write(path, lines):
    with open(path, "w") as handle:
        handle.write("\n".join(lines) + "\n")


def test_read_readings_and_fail_on_a_bad_line(spark, scratch):
    _write(f"{scratch}/t.csv", ["900417;2014-02-17;05:00:00;3.1;G", "900417;2014-02-17;18:00:00;-0.5;Y"])
    rows = sorted(tuple(r) for r in text.read_temperature(spark, f"{scratch}/t.csv").collect())
    assert rows == [("900417", dt.date(2014, 2, 17), "05:00:00", 3.1, "G"),
                    ("900417", dt.date(2014, 2, 17), "18:00:00", -0.5, "Y")]
    _write(f"{scratch}/bad.csv", ["900417;2014-02-17;05:00:00;;G"])
    with pytest.raises(Exception, match="malformed line"):
        text.read_temperature(spark, f"{scratch}/bad.csv").collect()
    assert text.read_temperature(spark, f"{scratch}/bad.csv", mode="dropmalformed").count() == 0


def test_station_rows_of_any_width(spark, scratch):
    _write(f"{scratch}/s.csv", ["1;Made-up;2.0;58.1;14.2;1990-01-01;x;y", "2;Made-up B;2.0;57.0;13.0"])
    got = sorted(tuple(r) for r in text.read_stations(spark, f"{scratch}/s.csv").collect())
    assert got == [("1", 58.1, 14.2), ("2", 57.0, 13.0)]
    _write(f"{scratch}/r.csv", ["1;Made-up", "2"])
    assert sorted(r.station for r in text.read_region_stations(spark, f"{scratch}/r.csv").collect()) \
        == ["1", "2"]


def test_write_results_in_order_and_never_over(spark, scratch):
    df = spark.createDataFrame([("99", 1.0), ("100", 2.0)], "station string, v double")
    text.write_results(df, f"{scratch}/out", [F.desc("station")])
    lines = [r.value for r in spark.read.text(f"{scratch}/out").collect()]
    assert lines == ["99;1.0", "100;2.0"]
    with pytest.raises(Exception):
        text.write_results(df, f"{scratch}/out")


def test_row_helpers(spark):
    df = readings(spark, [("1", "2013-07-04", "12:00:00", 1.0), ("1", "2013-07-04", "05:00:00", 2.0),
                          ("1", "2013-07-03", "23:00:00", 11.0), ("1", "1949-12-31", "23:00:00", 3.0)])
    assert R.history_before_instant(df, dt.date(2013, 7, 4), "12:00:00").count() == 3
    assert R.history_before_day(df, dt.date(2013, 7, 4)).count() == 2
    assert R.filter_years(df, (1950, 2014)).count() == 3
    assert R.filter_above(df).count() == 1
    ts = R.with_timestamp(df).where("second_of_day = 43200").collect()[0]["ts"]
    assert ts == dt.datetime(2013, 7, 4, 12, 0)
    assert R.with_year_month(df).select("year_month").distinct().count() == 2
    text.register_views(spark, made_up_readings=df)
    assert spark.sql("SELECT count(*) AS n FROM made_up_readings").collect()[0]["n"] == 4


def test_saved_forms_of_the_jobs(spark, data_root, scratch):
    from meteoflow.plans import climate_jobs, forecast_jobs
    from .conftest import folder_of
    folder = folder_of(data_root, "sf0.001")
    result = climate_jobs.yearly_max_temperature(spark, folder, output=f"{scratch}/yearly")
    lines = [r.value for r in spark.read.text(f"{scratch}/yearly").collect()]
    expected = sorted(((r.max_value, r.year) for r in result.collect()), key=lambda t: (-t[0], t[1]))
    assert lines == [f"{y};{m}" for m, y in expected]
    forecast_jobs.forecast_day_ahead_product(spark, folder, output=f"{scratch}/line")
    one = [r.value for r in spark.read.text(f"{scratch}/line").collect()]
    assert len(one) == 1 and len(one[0].split(";")) == 11
    by_time = {r.time: r.prediction for r in forecast_jobs.forecast_day_ahead_product(spark, folder)
               .collect()}
    first = one[0].split(";")[0]
    assert (first == "" and by_time["24:00:00"] is None) or float(first) == by_time["24:00:00"]
