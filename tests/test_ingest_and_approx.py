"""Text round trips, the ingest rules on hand-made lines, and the error bounds
of the approximate summaries."""

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import climate
from meteoflow.plans import ingest_jobs
from meteoflow.sources import delivered, tables

from .conftest import folder_of


def test_export_then_ingest_returns_every_valued_row(spark, data_root, scratch):
    temp = tables.temperature(spark, folder_of(data_root, "odd"))
    out = f"{scratch}/export"
    ingest_jobs.export_readings_text(spark, folder_of(data_root, "odd"), output=out)
    with pytest.raises(Exception):
        ingest_jobs.export_readings_text(spark, folder_of(data_root, "odd"), output=out)
    lines = (spark.read.text(out).withColumnRenamed("value", "line")
             .select(F.lit(1).cast("long").alias("line_id"),
                     F.lit("incoming/temperature/x/export.csv").alias("file_name"),
                     F.lit(1).alias("line_no"), "line"))
    back = delivered.parse_readings(lines, "temperature").select(*delivered.READING_COLUMNS)
    original = temp.where(F.col("value").isNotNull()).select(*delivered.READING_COLUMNS)
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_rules_on_made_up_lines(spark):
    rows = [("incoming/temperature/d/f.csv", line) for line in (
        "123;2015-02-28;12:00:00;1.5;G", "123;2015-02-30;12:00:00;1.5;G",
        "123;2016-02-29;24:00:00;1.5;G", "123;2016-02-29;23:59:59; -1.5 ;",
        "123;2016-02-29;23:59:59;1e400;G", "123;2016-02-29;23:59:59;12,5;G",
        "123;2016-02-29;23:59:59;NaN;G\r", "", "station;date;time;value;quality",
        "123;2015/02/03;12:00:00;1;G", "123;2015-02-03;6:00;1;G", "1;2015-02-03;06:00:00;1;G;")]
    rows += [("incoming/stations/d/s.csv", line) for line in (
        "1;n;h;58.1; 14.2 ;x;y", "1;n;h;58,1;14.2", "1;n;h;91;14", "1;n;h;58.1")]
    rows += [("incoming/areas/d/a.csv", line) for line in ("123", "123;x", " 123", "abc")]
    df = spark.createDataFrame([(i, f, i, line) for i, (f, line) in enumerate(rows)],
                               "line_id long, file_name string, line_no int, line string")
    valid = {r["line"]: r for r in delivered.classify_lines(df).where("valid").collect()}
    assert set(valid) == {"123;2015-02-28;12:00:00;1.5;G", "123;2016-02-29;23:59:59; -1.5 ;",
                          "1;n;h;58.1; 14.2 ;x;y", "123", "123;x"}
    assert valid["123;2016-02-29;23:59:59; -1.5 ;"]["quality"] is None
    assert valid["123;2016-02-29;23:59:59; -1.5 ;"]["value"] == -1.5
    report = {r["kind"]: r for r in delivered.quarantine_report(df).collect()}
    assert report["temperature"]["n_valid"] == 2 and report["temperature"]["n_rejected"] == 10


def test_approximate_distinct_within_five_percent(spark, data_root):
    temp = tables.temperature(spark, folder_of(data_root, "sf0.01"))
    exact = {(r.year, r.month): r.n_stations for r in climate.monthly_stations_above(temp).collect()}
    approx = {(r.year, r.month): r.n_stations
              for r in climate.monthly_stations_above_approx(temp).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert approx[key] >= 1 and abs(approx[key] - n) <= round(0.05 * n)


def test_approximate_quantiles_rank_bounds(spark, data_root):
    temp = tables.temperature(spark, folder_of(data_root, "sf0.01"))
    q = climate.monthly_temperature_quantiles(temp)
    rows = (climate.with_calendar(temp.where(F.col("value").isNotNull()
                                             & climate.in_years("date", (1950, 2014))))
            .join(q, ["year", "month"]))
    ranks = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum((F.col("value") < F.col(p)).cast("int")).alias(f"r_{p}") for p in ("p10", "p50", "p90")],
        *[F.sum((F.col("value") <= F.col(p)).cast("int")).alias(f"s_{p}") for p in ("p10", "p50", "p90")])
    for r in ranks.collect():
        for p, qq in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert r[f"r_{p}"] <= qq * r["n"] + 0.01 * r["n"]
            assert r[f"s_{p}"] >= qq * r["n"] - 0.01 * r["n"]


def test_ingest_appends_valid_rows_and_quarantines_the_rest(spark, data_root, scratch):
    folder = folder_of(data_root, "sf0.01")
    valid = ingest_jobs.ingest_temperature_files(spark, folder, readings_table=f"{scratch}/readings",
                                                 quarantine=f"{scratch}/quarantine")
    table = spark.read.parquet(f"{scratch}/readings")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    lines = tables.delivered_lines(spark, folder).where(
        F.col("file_name").startswith("incoming/temperature/"))
    assert table.count() == valid.count()
    assert table.count() + bad.count() == lines.count()
    assert set(table.columns) == {"station", "date", "time", "value", "quality", "received_at"}


def test_regional_mean_from_made_up_files(spark):
    from meteoflow.operators import areas
    # Made-up delivered files: two precipitation files (one a retry) and an area list.
    rows = [
        ("incoming/precipitation/d/a.csv", 1, "1;2000-05-01;06:00:00;10.0;G"),
        ("incoming/precipitation/d/a.csv", 2, "2;2000-05-03;06:00:00;30.0;G"),
        ("incoming/precipitation/d/a.csv", 3, "3;2000-05-03;06:00:00;99.0;G"),
        ("incoming/precipitation/d/a.csv", 4, "1;2000-05-02;06:00:00;n/a;G"),
        ("incoming/precipitation/d/a-retry.csv", 1, "1;2000-05-01;06:00:00;10.0;G"),
        ("incoming/areas/d/r.csv", 1, "1;Made-up place"),
        ("incoming/areas/d/r.csv", 2, "2"),
        ("incoming/areas/d/r.csv", 3, "2"),
        ("incoming/areas/d/r.csv", 4, "x2"),
    ]
    df = spark.createDataFrame([(i, f, n, line) for i, (f, n, line) in enumerate(rows)],
                               "line_id long, file_name string, line_no int, line string")
    readings = delivered.parse_readings(df, "precipitation")
    region = delivered.parse_area_members(df)
    got = areas.region_monthly_precipitation(readings, region).collect()
    # Station 1: 10 + 10 (the retried file counts again); station 2: 30; station 3 is not listed.
    assert [(r.year, r.month, r.mean_total) for r in got] == [(2000, 5, 25.0)]
    report = {r.file_name: (r.n_valid, r.n_rejected) for r in delivered.quarantine_report(df).collect()}
    assert report == {"incoming/precipitation/d/a.csv": (3, 1),
                      "incoming/precipitation/d/a-retry.csv": (1, 0),
                      "incoming/areas/d/r.csv": (3, 1)}
