"""The reading-line rules against a plain-Python statement of them, on lines
assembled at random from good and broken fields (all made up for the test)."""

import datetime as dt
import random
import re

from meteoflow.sources import delivered

STATIONS = ["900417", "7", "0012", "12a", " 12", "", "12.0"]
DATES = ["2014-02-17", "2016-02-29", "2015-02-29", "2015-02-30", "2015/02/03", "14-02-17",
         "2014-2-17", "0000-01-01", ""]
TIMES = ["05:00:00", "23:59:59", "24:00:00", "6:00", "12:60:00", "00:00:60", "12:00:00 ", ""]
VALUES = ["3.1", "-0.5", "+7", " 12.0 ", "12,5", "NaN", "n/a", "1e400", "", ".5", "5.", "-"]
QUALITIES = ["G", "Y", "", "G\r"]


def python_rule(line):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(";")
    if len(fields) != 5:
        return None
    station, date, time, value, quality = fields
    if not re.fullmatch(r"[0-9]+", station):
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
        return None
    try:
        day = dt.date.fromisoformat(date)
    except ValueError:
        return None
    if not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", time):
        return None
    text = value.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    return (station, day, time, float(text), quality or None)


def test_random_lines_follow_the_rules(spark):
    rnd = random.Random(11)
    lines = []
    for _ in range(600):
        fields = [rnd.choice(STATIONS), rnd.choice(DATES), rnd.choice(TIMES), rnd.choice(VALUES),
                  rnd.choice(QUALITIES)]
        n = rnd.choice([5, 5, 5, 4, 6])
        line = ";".join(fields[:n] if n <= 5 else fields + ["x"])
        if rnd.random() < 0.1:
            line += "\r"
        lines.append(line)
    df = spark.createDataFrame([(i, "incoming/temperature/d/f.csv", i, line)
                                for i, line in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in delivered.classify_lines(df).collect()}
    for i, line in enumerate(lines):
        expected = python_rule(line)
        row = got[i]
        assert row["valid"] == (expected is not None), line
        if expected is not None:
            assert (row["station"], row["date"], row["time"], row["value"], row["quality"]) \
                == expected, line


COORDS = ["58.1", " 14.2 ", "-45.5", "90", "90.0001", "-180", "180.5", "58,1", "", "abc", "+1.5"]


def python_station_rule(line):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(";")
    if len(fields) < 5 or not re.fullmatch(r"[0-9]+", fields[0]):
        return None
    lat_text, lon_text = fields[3].strip(" "), fields[4].strip(" ")
    numeral = r"[+-]?[0-9]+(\.[0-9]+)?"
    if not (re.fullmatch(numeral, lat_text) and re.fullmatch(numeral, lon_text)):
        return None
    lat, lon = float(lat_text), float(lon_text)
    if not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return None
    return (fields[0], lat, lon)


def test_random_station_lines_follow_the_rules(spark):
    rnd = random.Random(5)
    lines = []
    for _ in range(400):
        fields = [rnd.choice(STATIONS), "Made-up name", "2.0", rnd.choice(COORDS), rnd.choice(COORDS)]
        fields += ["extra"] * rnd.choice([0, 0, 1, 3])
        n = rnd.choice([len(fields), len(fields), 4])
        lines.append(";".join(fields[:n]))
    df = spark.createDataFrame([(i, "incoming/stations/d/s.csv", i, line)
                                for i, line in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in delivered.classify_lines(df).collect()}
    for i, line in enumerate(lines):
        expected = python_station_rule(line)
        row = got[i]
        assert row["valid"] == (expected is not None), line
        if expected is not None:
            assert (row["station"], row["lat"], row["lon"]) == expected, line
