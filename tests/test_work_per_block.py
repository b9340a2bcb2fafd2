"""Jobs over pairs of stations or instants keep to blocks: no pair becomes a row of a join."""

import datetime as dt
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteoflow.functions.geo import haversine_table
from meteoflow.operators import distances, filling, forecast, held_out, request_forecasts
from meteoflow.operators.request_forecasts import forecast_requests

from .rows import readings, stations


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_gaps_across_blocks_are_filled_without_pairing_rows(spark):
    first = dt.date(1970, 1, 1) + dt.timedelta(filling.BLOCK_DAYS - 2)
    day = [(first + dt.timedelta(i)).isoformat() for i in range(5)]
    rows = [("1", day[0], "06:00:00", 1.0), ("1", day[4], "06:00:00", 5.0), ("2", day[1], "06:00:00", 7.0),
            ("2", day[3], "06:00:00", 9.0), ("2", day[3], "18:00:00", 11.0)]
    filled = filling.fill_daily_means(readings(spark, rows), stations(spark, [("1", 58, 14), ("2", 59, 15)]))
    assert " Join " not in plan(filled)
    got = {(r.station, r.date.isoformat()): (r.mean_value, r.filled) for r in filled.collect()}
    assert got == {("1", day[0]): (1.0, False), ("1", day[1]): (pytest.approx(7.0), True), ("1", day[2]): (None, True),
                   ("1", day[3]): (pytest.approx(10.0), True), ("1", day[4]): (5.0, False),
                   ("2", day[1]): (7.0, False), ("2", day[2]): (None, True), ("2", day[3]): (10.0, False)}


def test_station_pairs_are_dealt_over_many_tasks(spark):
    catalog = stations(spark, [(str(i), 58, 14 + i / 100) for i in range(300)])
    pairs = distances.station_pair_distances(catalog)
    assert pairs.count() == 300 * 300
    largest = pairs.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 300 * 300 / 20


@pytest.mark.parametrize("variant", ["intraday", "day_ahead"])
def test_requests_do_not_multiply_readings(spark, variant):
    history = readings(spark, [(s, f"2013-0{m}-04", f"{h:02d}:00:00", m + h + float(s))
                               for s in "12" for m in range(1, 8) for h in (4, 12, 20)])
    catalog = stations(spark, [("1", 58, 14), ("2", 59, 15)])
    requests = spark.createDataFrame(
        [(i, 58.2 if i else None, 14.0, dt.date(2013, 1 + i, 4), "12:00:00") for i in range(7)],
        "target_id long, lat double, lon double, day date, time string")
    got = forecast_requests(history, catalog, requests, variant)
    assert "r_day#" not in "".join(line for line in plan(got).splitlines() if "t_day#" in line and " Join " in line)
    expected = {r.target_id: r for r in forecast.forecast(history, catalog, requests, variant).collect()}
    for row in got.collect():
        assert tuple(row) == tuple(
            v if v is None else pytest.approx(v, rel=1e-12) for v in expected[row.target_id])


def test_weights_of_many_days_and_dates_stay_few_at_a_time():
    dates, days = np.arange(10_000), np.arange(5_000, 15_000, 25)
    readings = pd.DataFrame({"lat": 58.0, "lon": 14.0, "r_day": dates, "r_clock": 720, "value": dates % 7 * 1.0})
    requests = pd.DataFrame({"_id": days, "t_lat": 58.0, "t_lon": 14.0, "t_day": days, "t_clock": 720})
    tracemalloc.start()
    got = request_forecasts._part_sums(readings, requests, "day_ahead", (40.0, 10.0, 2.0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8e6
    for k in (0, 199, 399):
        d = days[k] - dates[dates < days[k]]
        weights = np.exp(-(d % 365 + 0.2 * d / 365) ** 2 / 100)
        assert got["p_den"][k] == pytest.approx(weights.sum())
        assert got["p_num"][k] == pytest.approx(weights @ (dates[dates < days[k]] % 7))


def test_weights_between_two_places_are_worked_out_once(monkeypatch):
    n = 400
    t = np.arange(n, dtype=np.int64)
    history = pd.DataFrame({"x": [58.0, 59.0], "y": 14.0, "times": [t[::2], t[1::2]],
                            "sums": [t[::2] * 1.0, t[1::2] * 1.0], "counts": [np.ones(n // 2)] * 2})
    probes = pd.DataFrame({"x": 58.0, "y": 14.0, "t": t[::-1]})
    calls = []
    weigh = held_out.weights_of
    monkeypatch.setattr(held_out, "weights_of", lambda *of: calls.append(of) or weigh(*of))
    got = held_out._span(history, probes, [50.0, 100.0], "intraday", None).sort_values("t")
    assert len(calls) == 1
    near = weigh(haversine_table([58.0], [14.0], [58.0, 59.0], [14.0, 14.0])[0], [50.0, 100.0], "intraday")
    for k in (1, 255, 256, 257, 399):
        weights = near[t[:k] % 2]
        np.testing.assert_allclose(got["predictions"].iloc[k], t[:k] @ weights / weights.sum(axis=0))
    assert np.isnan(got["predictions"].iloc[0]).all()


def test_days_are_weighed_by_how_far_back_they_lie():
    totals = np.arange(100.0).reshape(2, 50)
    weights = np.random.default_rng(1).random((60, 3))
    days = np.array([49, 0, 7, 7, *range(1, 40)])
    for day, got in zip(days, held_out.weighted_days(totals, days, weights)):
        np.testing.assert_allclose(got, totals[:, :day] @ weights[day - np.arange(day)])


def test_a_reading_is_copied_to_few_groups_of_places(spark):
    train, probes = (spark.sql("SELECT 58.0D AS x, 14.0D AS y, id AS t, 1 AS day, 2.0D AS value FROM range(9)") for _ in range(2))
    analyzed = held_out.predict_from_totals(train, probes, [50.0], "intraday")._jdf.queryExecution().analyzed().toString()
    last = re.search(r"explode\(sequence\(0, (\d+)", analyzed)
    assert int(last[1]) < 8
