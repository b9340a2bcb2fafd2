"""The four forecasts on a five-row history: a reading less than a day before
the morning targets, a distant station, one exactly two years before noon,
one at a target instant and one in the future. Expected values are worked
from the kernel formulas."""

import datetime as dt

import pytest

from meteoflow.operators import forecast

from .rows import readings, stations

EXPECTED = {  # time: (intraday sum, intraday product, day-ahead product, day-ahead sum)
    "04:00:00": (15.052673, 10.000000, 10.004159, 15.964460),
    "12:00:00": (15.855284, 16.010834, 16.000489, 16.337339),
    "14:00:00": (18.332567, 20.098342, 16.188189, 16.389649),
    "24:00:00": (18.018944, 20.000000, 20.000000, 16.405248),
}


@pytest.fixture(scope="module")
def history(spark):
    return readings(spark, [("1", "2013-07-03", "18:00:00", 20.0),
                            ("2", "2013-07-03", "06:00:00", 10.0),
                            ("1", "2011-07-05", "12:00:00", 16.0),
                            ("1", "2013-07-04", "12:00:00", 24.0),
                            ("1", "2013-07-05", "00:00:00", 99.0)])


@pytest.fixture(scope="module")
def catalog(spark):
    return stations(spark, [("1", 58.4274, 14.826), ("2", 59.4274, 14.826)])


def test_four_variants(history, catalog):
    result = forecast.point_forecast_all(history, catalog, 58.4274, 14.826, dt.date(2013, 7, 4),
                                         times=tuple(EXPECTED))
    got = {r["time"]: (r["intraday_sum"], r["intraday_product"], r["day_ahead_product"],
                       r["day_ahead_sum"]) for r in result.collect()}
    for time, values in EXPECTED.items():
        assert got[time] == pytest.approx(values, abs=1e-6), time


def test_future_readings_never_count(spark, history, catalog):
    base = forecast.point_forecast_all(history, catalog, 58.4274, 14.826, dt.date(2013, 7, 4))
    more = history.unionByName(readings(spark, [("2", "2013-07-06", "12:00:00", -40.0)]))
    again = forecast.point_forecast_all(more, catalog, 58.4274, 14.826, dt.date(2013, 7, 4))
    assert sorted(base.collect()) == sorted(again.collect())


def test_forecast_within_history_range(history, catalog):
    result = forecast.point_forecast_all(history, catalog, 58.4274, 14.826, dt.date(2013, 7, 4))
    for row in result.collect():
        for value in row[1:]:
            assert value is None or 10.0 - 1e-9 <= value <= 24.0 + 1e-9


def test_batch_requests_equal_point_forecasts(spark, history, catalog):
    targets = spark.createDataFrame(
        [(1, 58.4274, 14.826, dt.date(2013, 7, 4), "12:00:00"),
         (2, 58.4274, 14.826, dt.date(2013, 7, 4), "12:00:00"),
         (3, None, 14.826, dt.date(2013, 7, 4), "12:00:00")],
        "target_id long, lat double, lon double, day date, time string")
    rows = {r["target_id"]: r for r in forecast.forecast(history, catalog, targets,
                                                          "intraday").collect()}
    assert rows[1]["prediction_sum"] == pytest.approx(EXPECTED["12:00:00"][0], abs=1e-6)
    assert rows[1]["prediction_product"] == rows[2]["prediction_product"]
    assert rows[3]["prediction_sum"] is None and rows[3]["prediction_product"] is None


def test_sampled_history_with_everything_equals_full_history(spark, data_root):
    from meteoflow.plans import forecast_jobs
    from .conftest import folder_of
    from .helpers import same_rows
    folder = folder_of(data_root, "sf0.001")
    full = forecast_jobs.forecast_targets_intraday(spark, folder)
    sampled = forecast_jobs.forecast_sampled_history(spark, folder, fraction=1.0)
    ok, why = same_rows(sampled.select("target_id", "prediction_sum", "prediction_product").collect(),
                        full.collect())
    assert ok, why
    tenth = forecast_jobs.forecast_sampled_history(spark, folder, fraction=0.1).collect()
    assert len(tenth) == len(full.collect())
