"""Parsing of delivered text files, line by line, with malformed lines set aside.

Delivered files arrive as rows of (line_id, file_name, line_no, line). The
file kind is the path segment after ``incoming/``: ``temperature``,
``precipitation``, ``stations`` or ``areas``. Every rule is a native column
expression, so parsing runs inside whole-stage code generation, and a bad
line only flags its own row — it never stops the run.

Rules, after dropping one trailing carriage return and splitting on ';' with
no quoting:

* readings (temperature, precipitation): exactly five fields; station is one
  or more ASCII digits; date is ``yyyy-MM-dd`` naming a real calendar date;
  time is ``HH:mm:ss`` with hour 00-23 and minute and second 00-59; value,
  blanks trimmed, is an optional sign, digits and an optional '.' with digits;
  quality is any text, empty meaning null;
* stations: at least five fields; field 0 digits; fields 3 and 4, blanks
  trimmed, decimal numerals within latitude [-90, 90] and longitude
  [-180, 180]; other fields are ignored;
* areas: the text before the first ';' (or the whole line) is the station, and
  must be digits with no blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_KINDS = ("temperature", "precipitation")
KINDS = ("temperature", "precipitation", "stations", "areas")

DIGITS = r"\A[0-9]+\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
NUMERAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

READING_COLUMNS = ("station", "date", "time", "value", "quality")


def file_kind(file_name: Column) -> Column:
    """The path segment after 'incoming/', or null for other paths."""
    return F.when(file_name.startswith("incoming/"), F.split_part(file_name, F.lit("/"), F.lit(2)))


def strip_one_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _parsed_date(date_text: Column) -> Column:
    """The date, or null; only text of the right form is parsed, since a failed parse is slow."""
    return F.when(date_text.rlike(ISO_DATE), F.try_to_date(date_text, "yyyy-MM-dd"))


def _reading_fields(fields: Column, parsed: Column):
    station, time_text = fields[0], fields[2]
    value_text, quality_text = F.trim(fields[3]), fields[4]
    # Year 0000 parses in the proleptic calendar but names no real date.
    parsed_date = F.when(F.year(parsed) >= 1, parsed)
    valid = (station.rlike(DIGITS) & parsed_date.isNotNull() & time_text.rlike(CLOCK)
             & value_text.rlike(NUMERAL))
    typed = {
        "station": station,
        "date": parsed_date,
        "time": time_text,
        "value": value_text.try_cast("double"),
        "quality": F.when(quality_text != "", quality_text),
    }
    return F.coalesce(valid, F.lit(False)), typed


def _station_fields(fields: Column):
    lat_text, lon_text = F.trim(fields[3]), F.trim(fields[4])
    lat, lon = lat_text.try_cast("double"), lon_text.try_cast("double")
    valid = (fields[0].rlike(DIGITS) & lat_text.rlike(NUMERAL)
             & lon_text.rlike(NUMERAL) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
    return F.coalesce(valid, F.lit(False)), {"station": fields[0], "lat": lat, "lon": lon}


def classify_lines(lines: DataFrame, kind_of_all: str | None = None) -> DataFrame:
    """Every delivered line with its kind, a ``valid`` flag and typed fields.

    Columns: file_name, line_no, line, kind, valid, station, date, time,
    value, quality, lat, lon. Typed fields are null on invalid lines and on
    fields the kind does not have. The kind comes from each file's path unless
    ``kind_of_all`` names it for every line.
    """
    kind = F.lit(kind_of_all) if kind_of_all else file_kind(F.col("file_name"))
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.lit(None).cast("int"))
    # Each step is a projection of its own, so that a line is split and its date parsed once,
    # not once for every column that uses them.
    lines = lines.select("file_name", "line_no", "line", kind.alias("kind"),
                         strip_one_cr(F.col("line")).alias("_clean"))
    lines = lines.withColumn("_split", F.split("_clean", ";", -1))
    # ``element_at``-style access beyond the end would fail under ANSI rules;
    # padding keeps indexing total, while the size checks still use the split line.
    lines = lines.withColumn("_fields", F.concat("_split", F.array_repeat(F.lit(""), 5)))
    lines = lines.withColumn("_parsed", _parsed_date(F.col("_fields")[1]))
    kind, clean, fields, padded = (F.col(name) for name in ("kind", "_clean", "_split", "_fields"))
    r_valid, r = _reading_fields(padded, F.col("_parsed"))
    r_valid = r_valid & (F.size(fields) == 5)
    s_valid, s = _station_fields(padded)
    s_valid = s_valid & (F.size(fields) >= 5)
    a_station = F.substring_index(clean, ";", 1)
    a_valid = a_station.rlike(DIGITS)

    is_reading = kind.isin(*READING_KINDS)
    valid = (F.when(is_reading, r_valid)
             .when(kind == "stations", s_valid)
             .when(kind == "areas", a_valid)
             .otherwise(F.lit(False)))
    ok = F.col("valid")
    station = (F.when(is_reading, r["station"]).when(kind == "stations", s["station"])
               .when(kind == "areas", a_station))
    return (lines.select("file_name", "line_no", "line", "kind",
                         valid.alias("valid"), station.alias("_station"),
                         F.when(is_reading, r["date"]).alias("_date"),
                         F.when(is_reading, r["time"]).alias("_time"),
                         F.when(is_reading, r["value"]).alias("_value"),
                         F.when(is_reading, r["quality"]).alias("_quality"),
                         F.when(kind == "stations", s["lat"]).alias("_lat"),
                         F.when(kind == "stations", s["lon"]).alias("_lon"))
            .select("file_name", "line_no", "line", "kind", "valid",
                    F.when(ok, F.col("_station")).alias("station"),
                    F.when(ok, F.col("_date")).alias("date"),
                    F.when(ok, F.col("_time")).alias("time"),
                    F.when(ok, F.col("_value")).alias("value"),
                    F.when(ok, F.col("_quality")).alias("quality"),
                    F.when(ok, F.col("_lat")).alias("lat"),
                    F.when(ok, F.col("_lon")).alias("lon")))


def _of_kind(lines: DataFrame, kind: str) -> DataFrame:
    # A prefix filter on the raw column reaches the Parquet scan.
    return lines.where(F.col("file_name").startswith(f"incoming/{kind}/"))


def parse_readings(lines: DataFrame, kind: str) -> DataFrame:
    """Valid reading lines of one kind: file_name, line_no, station, date, time, value, quality."""
    if kind not in READING_KINDS:
        raise ValueError(f"not a readings kind: {kind!r}")
    return (classify_lines(_of_kind(lines, kind)).where("valid")
            .select("file_name", "line_no", *READING_COLUMNS))


def parse_stations(lines: DataFrame) -> DataFrame:
    """Valid station catalog lines: file_name, line_no, station, lat, lon."""
    return (classify_lines(_of_kind(lines, "stations")).where("valid")
            .select("file_name", "line_no", "station", "lat", "lon"))


def parse_area_members(lines: DataFrame) -> DataFrame:
    """Valid area list lines: file_name, line_no, station."""
    return (classify_lines(_of_kind(lines, "areas")).where("valid")
            .select("file_name", "line_no", "station"))


def rejected(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Invalid lines with file_name, line_no and the raw line."""
    source = _of_kind(lines, kind) if kind else lines
    return classify_lines(source).where(~F.col("valid")).select("file_name", "line_no", "line")


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Per file: kind, n_lines, n_valid, n_rejected."""
    return (classify_lines(lines).groupBy("file_name", "kind")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(F.col("valid"), True)).alias("n_valid"),
                 F.count(F.when(~F.col("valid"), True)).alias("n_rejected")))


def station_check(lines: DataFrame) -> DataFrame:
    """Per station id of any valid line: the distinct positions it is listed with, its area lines,
    its reading lines of each kind, and those of its reading lines that came in a repeated file."""
    reading, retried = F.col("kind").isin(*READING_KINDS), F.col("file_name").endswith("-retry.csv")
    counts = {"n_listed": F.col("kind") == "areas", "n_temperature": F.col("kind") == "temperature",
              "n_precipitation": F.col("kind") == "precipitation", "n_retried": reading & retried}
    per_position = (classify_lines(lines).where("valid").groupBy("station", "lat", "lon")
                    .agg(*[F.count_if(c).alias(name) for name, c in counts.items()]))
    # Only station lines have a position.
    return per_position.groupBy("station").agg(F.count("lat").alias("n_positions"),
                                               *[F.sum(name).alias(name) for name in counts])
