"""A forecast from text in to text out; all lines are made up for the test."""

import pytest

from meteoflow.plans import forecast_jobs
from meteoflow.sources.tables import DELIVERED_LINES_SCHEMA

READINGS = "incoming/temperature/2013-07-01/archive-1.csv"
STATIONS = "incoming/stations/2013-07-01/archive-2.csv"


def archive(spark, folder, lines):
    rows = [(k, name, k, line) for k, (name, line) in enumerate(lines)]
    spark.createDataFrame(rows, DELIVERED_LINES_SCHEMA).write.parquet(f"{folder}/archive_lines.parquet")
    return folder


def test_text_in_text_out(spark, scratch):
    folder = archive(spark, scratch, [
        (READINGS, "71;2013-07-01;12:00:00;14.5;G"), (READINGS, "71;2013-07-02;12:00:00;14.5;G"),
        (READINGS, "72;2013-02-30;12:00:00;99.0;G"), (STATIONS, "71;Made-up;2;58.5;15.5"),
        (STATIONS, "71;Made-up;2;58.5;15.5"), (STATIONS, "73;Moved;2;58;15"), (STATIONS, "73;Moved;2;59;15")])
    rows = forecast_jobs.forecast_from_files(spark, folder, f"{folder}/saved", f"{folder}/rejected").collect()
    assert len(rows) == 11 and all(r["prediction"] == pytest.approx(14.5) for r in rows)
    saved = [r["value"].split(";") for r in spark.read.text(f"{folder}/saved").collect()]
    assert {time: float(value) for time, value in saved} == {r["time"]: r["prediction"] for r in rows}
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/rejected").collect()] == [
        (READINGS, 2, "72;2013-02-30;12:00:00;99.0;G")]


@pytest.mark.parametrize("stations", [[], ["71;A;2;58;15", "71;A;2;59;15"]])
def test_unplaced_station_fails(spark, scratch, stations):
    # The reading lies after the forecast day and still counts.
    folder = archive(spark, scratch, [(READINGS, "71;2018-07-01;12:00:00;14.5;G"), *((STATIONS, s) for s in stations)])
    with pytest.raises(ValueError, match="station 71"):
        forecast_jobs.forecast_from_files(spark, folder)
