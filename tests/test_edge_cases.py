"""Hand-made edge cases of the summaries, distances and gap rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.kernels import day_ahead_day_gap, intraday_day_gap
from meteoflow.operators import areas, catalog, climate, distances, forecast

from .rows import readings, stations


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_year_bounds_include_both_ends(spark):
    df = readings(spark, [("1", "1949-12-31", "12:00:00", 1.0), ("1", "1950-01-01", "12:00:00", 2.0),
                          ("1", "2014-12-31", "12:00:00", 3.0), ("1", "2015-01-01", "12:00:00", 4.0)])
    assert collect(climate.yearly_max(df), "year", "max_value") == [(1950, 2.0), (2014, 3.0)]


def test_threshold_is_strict(spark):
    df = readings(spark, [("1", "2000-05-01", "12:00:00", 10.0), ("1", "2000-05-02", "12:00:00", 10.1),
                          ("1", "2000-05-03", "12:00:00", 12.0)])
    assert collect(climate.monthly_count_above(df), "n_readings") == [(2,)]
    assert collect(climate.monthly_stations_above(df), "n_stations") == [(1,)]


def test_grain_and_arg_max_ties_to_smallest_text(spark):
    df = readings(spark, [("1", "2000-05-01", "12:00:00", 5.0), ("3", "2000-05-01", "12:00:00", 9.0),
                          ("2", "2000-05-01", "12:00:00", 9.0)])
    assert climate.yearly_max(df).count() == 1
    assert climate.station_yearly_max(df).count() == 3
    assert collect(climate.yearly_max_with_station(df), "station", "max_value") == [("2", 9.0)]
    text_order = readings(spark, [("9", "2000-05-01", "12:00:00", 9.0),
                                  ("10", "2000-05-01", "12:00:00", 9.0)])
    assert collect(climate.yearly_max_with_station(text_order), "station") == [("10",)]


def test_two_monthly_means(spark):
    df = readings(spark, [("1", "2000-05-01", "06:00:00", 0.0), ("1", "2000-05-01", "12:00:00", 0.0),
                          ("1", "2000-05-01", "18:00:00", 9.0)])
    assert collect(climate.monthly_midrange_mean(df), "mean_value") == [(4.5,)]
    assert collect(climate.monthly_reading_mean(df), "mean_value") == [(3.0,)]


def test_bands_test_the_maximum(spark):
    df = readings(spark, [("a", "2000-05-01", "12:00:00", 24.9), ("b", "2000-05-01", "12:00:00", 25.0),
                          ("c", "2000-05-01", "12:00:00", 30.0), ("d", "2000-05-01", "12:00:00", 30.1),
                          ("d", "2000-05-02", "12:00:00", 27.0)])
    assert collect(climate.station_max_temperature(df), "station") == [("b",), ("c",)]


def test_daily_total_before_the_band(spark):
    df = readings(spark, [("1", "2000-05-01", "06:00:00", 60.0), ("1", "2000-05-01", "07:00:00", 50.0)])
    assert collect(climate.station_max_daily_precipitation(df), "max_precipitation") == [(110.0,)]


def test_exact_totals_do_not_drift(spark):
    df = readings(spark, [("1", "2000-05-01", f"{h:02d}:00:00", 0.1) for h in range(10)])
    assert collect(climate.daily_precipitation(df), "total") == [(1.0,)]


def test_regional_mean_skips_silent_members(spark):
    df = readings(spark, [("1", "2000-05-01", "06:00:00", 10.0), ("2", "2000-05-03", "06:00:00", 30.0)])
    members = spark.createDataFrame([("1", "Made-up area"), ("2", "Made-up area"),
                                     ("3", "Made-up area")], "station string, area string")
    assert collect(areas.area_monthly_precipitation(df, members), "mean_total") == [(20.0,)]


def test_repeated_list_row(spark):
    df = readings(spark, [("1", "2000-05-01", "06:00:00", 10.0)])
    members = spark.createDataFrame([("1", "A"), ("1", "A")], "station string, area string")
    assert areas.readings_in_area(df, members, "A").count() == 1
    assert areas.readings_join_area(df, members).count() == 2


def test_string_order_of_stations(spark):
    df = spark.createDataFrame([("99",), ("100",)], "station string")
    assert [r.station for r in df.orderBy(F.desc("station")).collect()] == ["99", "100"]


def test_one_degree_of_latitude(spark):
    cat = stations(spark, [("1", 59.4274, 14.826)])
    km = distances.station_distances(cat, 58.4274, 14.826).collect()[0]["distance_km"]
    assert km == pytest.approx(111.125113, abs=1e-6)


def test_intraday_day_gap_does_not_wrap(spark):
    df = spark.createDataFrame([(364,), (365,), (730,), (1461,)], "d long")
    got = [r[0] for r in df.select(intraday_day_gap(F.col("d"))).collect()]
    assert got == [364.0, 0.0, 1.0, 2.0]
    ahead = [r[0] for r in df.select(day_ahead_day_gap(F.col("d"))).collect()]
    assert ahead[0] == pytest.approx(364 + 0.2 * 364 / 365)


def test_elapsed_days_differ_between_variants(spark):
    df = readings(spark, [("1", "2013-07-03", "18:00:00", 1.0)])
    day = dt.date(2013, 7, 4)
    intraday = forecast.day_weights_intraday(df, day, times=("04:00:00",)).collect()
    assert [r["d"] for r in intraday] == [0]
    ahead = forecast.day_weights(df, day).collect()
    assert [r["d"] for r in ahead] == [1]


def test_hour_gap_does_not_wrap(spark):
    df = readings(spark, [("1", "2013-07-01", "01:00:00", 1.0)])
    rows = forecast.hour_weights(df, dt.date(2013, 7, 4), times=("23:00:00",)).collect()
    assert rows[0]["hour_gap"] == 22.0


def test_unknown_station_fails(spark):
    df = readings(spark, [("7", "2013-07-03", "18:00:00", 1.0)])
    cat = stations(spark, [("1", 58.0, 14.0)])
    with pytest.raises(Exception, match="unknown station"):
        forecast.point_forecast(df, cat, 58.4, 14.8, dt.date(2013, 7, 4), "intraday",
                                forecast.PRODUCT).collect()


def test_conflicting_position_fails_but_identical_repeat_is_fine(spark):
    df = readings(spark, [("1", "2013-07-03", "18:00:00", 1.0)])
    same = stations(spark, [("1", 58.0, 14.0), ("1", 58.0, 14.0)])
    assert distances.readings_with_distance(df, same, 58.0, 14.0).count() == 1
    conflict = stations(spark, [("1", 58.0, 14.0), ("1", 58.5, 14.0)])
    with pytest.raises(Exception, match="conflicting positions"):
        distances.readings_with_distance(df, conflict, 58.0, 14.0).collect()
    check = catalog.catalog_check(conflict).collect()[0]
    assert (check["n_rows"], check["n_positions"], check["status"]) == (2, 2, "conflict")


def test_no_usable_history_gives_null(spark):
    cat = stations(spark, [("1", 58.4274, 14.826)])
    future = readings(spark, [("1", "2013-07-05", "00:00:00", 99.0)])
    rows = forecast.point_forecast(future, cat, 58.4274, 14.826, dt.date(2013, 7, 4), "intraday",
                                   forecast.SUM).collect()
    assert len(rows) == 11 and all(r["prediction"] is None for r in rows)
    far = forecast.point_forecast(readings(spark, [("1", "2013-07-03", "12:00:00", 5.0)]), cat,
                                  10.0, 100.0, dt.date(2013, 7, 4), "day_ahead",
                                  forecast.PRODUCT).collect()
    assert all(r["prediction"] is None for r in far)


def test_nearby_cells_cover_every_close_station(spark):
    import math
    import random
    from meteoflow.operators.distances import _cell, _cells_within
    rnd = random.Random(3)
    pairs = []
    while len(pairs) < 400:
        lat = rnd.choice([rnd.uniform(-89.9, 89.9), rnd.uniform(80, 89.9), rnd.uniform(55, 69)])
        lon = rnd.choice([rnd.uniform(-180, 180), rnd.uniform(178, 180), rnd.uniform(-180, -178)])
        lat2 = max(-90.0, min(90.0, lat + rnd.uniform(-1, 1)))
        lon2 = lon + rnd.uniform(-40, 40) if abs(lat) > 80 else lon + rnd.uniform(-3, 3)
        lon2 = (lon2 + 180) % 360 - 180
        p1, p2, l1, l2 = map(math.radians, (lat, lat2, lon, lon2))
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
        if 2 * 6367 * math.asin(math.sqrt(min(1.0, a))) < 100:
            pairs.append((lat, lon, lat2, lon2))
    df = spark.createDataFrame(pairs, "t_lat double, t_lon double, lat double, lon double")
    checked = df.select(F.struct(*_cell(F.col("lat"), F.col("lon"))).alias("own"),
                        _cells_within(F.col("t_lat"), F.col("t_lon"), 100.0).alias("cells"))
    assert checked.where(~F.array_contains("cells", F.col("own"))).count() == 0


def test_bare_region_list_semi_and_inner_join(spark):
    df = readings(spark, [("1", "2000-05-01", "06:00:00", 10.0), ("2", "2000-05-01", "06:00:00", 5.0)])
    region = spark.createDataFrame([("1",), ("1",)], "station string")
    assert areas.readings_in_region(df, region).count() == 1
    assert areas.readings_join_region(df, region).count() == 2
