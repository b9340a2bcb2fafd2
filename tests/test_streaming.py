"""Streaming upkeep: rows land in two sittings with a stop in between, late
rows included; the kept result equals the batch result and nothing is
counted twice."""

import datetime as dt

from meteoflow.operators import areas, climate
from meteoflow.sources.tables import FORECAST_TARGETS_SCHEMA
from meteoflow.operators import forecast
from meteoflow.streaming import upkeep

from .helpers import same_rows
from .rows import readings, stations

FIRST = [("1", "2000-05-01", "06:00:00", 1.5), ("1", "2000-05-01", "07:00:00", 2.5),
         ("2", "2000-05-02", "06:00:00", 12.0), ("2", "2000-05-02", "06:00:00", 12.0),
         ("1", "2001-06-01", "06:00:00", None)]
LATE = [("1", "2000-05-01", "08:00:00", 0.1), ("3", "1999-12-31", "23:00:00", 30.5),
        ("2", "2000-05-02", "06:00:00", 12.0)]


def _two_sittings(spark, scratch, start, first_rows, late_rows):
    source, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/chk"
    first_rows.write.mode("append").parquet(source)
    start(source, table, checkpoint).awaitTermination()
    start(source, table, checkpoint).awaitTermination()  # restart with nothing new
    late_rows.write.mode("append").parquet(source)
    start(source, table, checkpoint).awaitTermination()
    return table


def test_daily_precipitation_stream(spark, scratch):
    first, late = readings(spark, FIRST), readings(spark, LATE)
    table = _two_sittings(spark, scratch, lambda s, t, c: upkeep.start_daily_precipitation(
        spark, s, t, c), first, late)
    got = upkeep.current_daily_precipitation(spark, table)
    ok, why = same_rows(got.collect(), climate.daily_precipitation(first.unionByName(late)).collect())
    assert ok, why
    compacted = upkeep.compact(spark, table, ["station", "date"], ["total"], f"{scratch}/compacted")
    ok, why = same_rows(compacted.collect(), got.collect())
    assert ok, why


def test_yearly_max_and_monthly_count_streams(spark, scratch):
    first, late = readings(spark, FIRST), readings(spark, LATE)
    table = _two_sittings(spark, scratch + "/y", lambda s, t, c:
                          upkeep.start_yearly_max_temperature(spark, s, t, c), first, late)
    ok, why = same_rows(upkeep.current_yearly_max_temperature(spark, table).collect(),
                        climate.yearly_max(first.unionByName(late)).collect())
    assert ok, why
    table = _two_sittings(spark, scratch + "/m", lambda s, t, c:
                          upkeep.start_monthly_count_above(spark, s, t, c), first, late)
    ok, why = same_rows(upkeep.current_monthly_count_above(spark, table).collect(),
                        climate.monthly_count_above(first.unionByName(late)).collect())
    assert ok, why


def test_summary_streams_keep_no_state_between_batches(spark, scratch):
    members = spark.createDataFrame([("1", "A")], "station string, area string")
    starts = {"d": upkeep.start_daily_precipitation, "y": upkeep.start_yearly_max_temperature,
              "m": upkeep.start_monthly_count_above,
              "a": lambda s, source, t, c: upkeep.start_area_monthly_precipitation(s, source, members, t, c)}
    readings(spark, FIRST).write.parquet(f"{scratch}/landing")
    for name, start in starts.items():
        query = start(spark, f"{scratch}/landing", f"{scratch}/{name}", f"{scratch}/{name}-chk")
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == len(FIRST)
        assert not query.lastProgress["stateOperators"]


def test_area_stream_counts_a_late_first_report_in_the_divisor(spark, scratch):
    members = spark.createDataFrame([("1", "A"), ("2", "A"), ("2", "A"), ("3", "B")],
                                    "station string, area string")
    first = readings(spark, [("1", "2000-05-01", "06:00:00", 10.0)])
    late = readings(spark, [("2", "2000-05-20", "06:00:00", 30.0)])
    table = _two_sittings(spark, scratch, lambda s, t, c: upkeep.start_area_monthly_precipitation(
        spark, s, members, t, c), first, late)
    got = upkeep.current_area_monthly_precipitation(spark, table).collect()
    assert [(r["area"], r["mean_total"]) for r in got] == [("A", 20.0)]
    ok, why = same_rows(got, areas.area_monthly_precipitation(first.unionByName(late),
                                                              members).collect())
    assert ok, why


def test_ingest_stream_loads_each_line_once(spark, scratch):
    # Made-up delivered lines: good ones, a bad date, a bad value and a station file.
    lines = [(1, "incoming/temperature/d/a.csv", 1, "1;2000-01-01;12:00:00;1.5;G"),
             (2, "incoming/temperature/d/a.csv", 2, "1;2000-02-30;12:00:00;1.5;G"),
             (3, "incoming/precipitation/d/b.csv", 1, "2;2000-01-01;12:00:00; 0.5 ;\r"),
             (4, "incoming/precipitation/d/b.csv", 2, "2;2000-01-01;12:00:00;n/a;G"),
             (5, "incoming/stations/d/c.csv", 1, "2;x;1;58.0;14.0")]
    schema = "line_id long, file_name string, line_no int, line string"
    first = spark.createDataFrame(lines[:2], schema)
    late = spark.createDataFrame(lines[2:], schema)
    table = _two_sittings(spark, scratch, lambda s, t, c: upkeep.start_ingest_readings(
        spark, s, t, c), first, late)
    got = sorted((r["kind"], r["file_name"], r["line_no"], r["value"], r["quality"])
                 for r in upkeep.ingested_readings(spark, table).collect())
    assert got == [("precipitation", "incoming/precipitation/d/b.csv", 1, 0.5, None),
                   ("temperature", "incoming/temperature/d/a.csv", 1, 1.5, "G")]
    bad = sorted(r["line_no"] for r in upkeep.quarantined_lines(spark, table).collect())
    assert bad == [2, 2]


def test_forecast_requests_answered_once(spark, scratch):
    history = readings(spark, [("1", "2013-07-03", "18:00:00", 20.0),
                               ("1", "2013-07-02", "12:00:00", 16.0)])
    cat = stations(spark, [("1", 58.4274, 14.826)])
    stamp = dt.datetime(2013, 7, 1)
    requests = [(i, "Made-up place", 58.4, 14.8, dt.date(2013, 7, 4), t, stamp)
                for i, t in enumerate(("04:00:00", "12:00:00", "24:00:00"))]
    first = spark.createDataFrame(requests[:1], FORECAST_TARGETS_SCHEMA)
    late = spark.createDataFrame(requests[1:], FORECAST_TARGETS_SCHEMA)
    table = _two_sittings(spark, scratch, lambda s, t, c: upkeep.start_forecast_targets(
        spark, s, history, cat, t, c), first, late)
    got = upkeep.answered_requests(spark, table).collect()
    expected = forecast.forecast(history, cat, first.unionByName(late), "intraday")
    ok, why = same_rows(got, expected.select("target_id", "prediction_product").collect())
    assert ok, why
