"""Jobs over delivered text files: ingestion with a quarantine, per-file
delivery quality, end-to-end summaries from raw files, and export of readings
back to the semicolon text layout."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import areas, cleaning, climate
from ..sources import delivered, tables
from ..sources.sinks import save_table, save_text

# SQL statement of the reading-line rules over ``delivered_lines``; {kind} is substituted.
_READING_LINES_SQL = r"""
WITH c AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r\z', ''), ';') AS f
  FROM delivered_lines WHERE starts_with(file_name, 'incoming/{kind}/')
)
SELECT file_name, line_no, f[1] AS station, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS date,
       f[3] AS time, TRY_CAST(trim(f[4]) AS DOUBLE) AS value, NULLIF(f[5], '') AS quality
FROM c
WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]+')
  AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+(\.[0-9]+)?')
"""

INGEST_TEMPERATURE_FILES_SQL = _READING_LINES_SQL.replace("{kind}", "temperature")
INGEST_PRECIPITATION_FILES_SQL = _READING_LINES_SQL.replace("{kind}", "precipitation")

INGEST_STATION_FILES_SQL = r"""
WITH c AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r\z', ''), ';') AS f
  FROM delivered_lines WHERE starts_with(file_name, 'incoming/stations/')
)
SELECT file_name, line_no, f[1] AS station, TRY_CAST(trim(f[4]) AS DOUBLE) AS lat,
       TRY_CAST(trim(f[5]) AS DOUBLE) AS lon
FROM c
WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+')
  AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(trim(f[5]), '[+-]?[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(trim(f[4]) AS DOUBLE) BETWEEN -90 AND 90
  AND TRY_CAST(trim(f[5]) AS DOUBLE) BETWEEN -180 AND 180
"""

INGEST_AREA_FILES_SQL = r"""
SELECT file_name, line_no, s AS station
FROM (SELECT file_name, line_no, split_part(regexp_replace(line, '\r\z', ''), ';', 1) AS s
      FROM delivered_lines WHERE starts_with(file_name, 'incoming/areas/'))
WHERE regexp_full_match(s, '[0-9]+')
"""


def ingest_readings(spark: SparkSession, lines: DataFrame, kind: str,
                    readings_table: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Parse one kind of reading files; optionally append the valid rows to a
    readings table and the invalid lines to a quarantine.

    The classified lines are kept on executor disk between the two writes so
    the raw files are scanned once; a lost executor's share is recomputed from
    the files.
    """
    valid = delivered.parse_readings(lines, kind)
    if readings_table or quarantine:
        classified = delivered.classify_lines(
            lines.where(F.col("file_name").startswith(f"incoming/{kind}/")))
        classified = classified.persist(StorageLevel.DISK_ONLY)
        try:
            if readings_table:
                (classified.where("valid")
                 .select(*delivered.READING_COLUMNS, F.localtimestamp().alias("received_at"))
                 .write.mode("append").parquet(readings_table))
            if quarantine:
                (classified.where(~F.col("valid")).select("file_name", "line_no", "line")
                 .write.mode("append").parquet(quarantine))
        finally:
            classified.unpersist()
    return valid


def ingest_temperature_files(spark: SparkSession, folder: str, readings_table: str | None = None,
                             quarantine: str | None = None) -> DataFrame:
    """Typed temperature readings from delivered files; bad lines set aside."""
    return ingest_readings(spark, tables.delivered_lines(spark, folder), "temperature",
                           readings_table, quarantine)


def ingest_precipitation_files(spark: SparkSession, folder: str,
                               readings_table: str | None = None,
                               quarantine: str | None = None) -> DataFrame:
    """Typed precipitation readings from delivered files; bad lines set aside."""
    return ingest_readings(spark, tables.delivered_lines(spark, folder), "precipitation",
                           readings_table, quarantine)


def _write_with_quarantine(valid: DataFrame, lines: DataFrame, kind: str, table: str | None,
                           quarantine: str | None) -> None:
    if table:
        valid.write.mode("append").parquet(table)
    if quarantine:
        delivered.rejected(lines, kind).write.mode("append").parquet(quarantine)


def ingest_station_files(spark: SparkSession, folder: str, station_table: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Station id, latitude and longitude from delivered catalog files of any width."""
    lines = tables.delivered_lines(spark, folder)
    valid = delivered.parse_stations(lines)
    _write_with_quarantine(valid, lines, "stations", station_table, quarantine)
    return valid


def ingest_area_files(spark: SparkSession, folder: str, member_table: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Station ids from delivered area membership files."""
    lines = tables.delivered_lines(spark, folder)
    valid = delivered.parse_area_members(lines)
    _write_with_quarantine(valid, lines, "areas", member_table, quarantine)
    return valid


QUARANTINE_REPORT_SQL = f"""
WITH v AS (
  SELECT file_name, line_no, TRUE AS ok FROM ({INGEST_TEMPERATURE_FILES_SQL})
  UNION ALL SELECT file_name, line_no, TRUE FROM ({INGEST_PRECIPITATION_FILES_SQL})
  UNION ALL SELECT file_name, line_no, TRUE FROM ({INGEST_STATION_FILES_SQL})
  UNION ALL SELECT file_name, line_no, TRUE FROM ({INGEST_AREA_FILES_SQL})
)
SELECT l.file_name,
       CASE WHEN starts_with(l.file_name, 'incoming/') THEN split_part(l.file_name, '/', 2) END
         AS kind,
       count(*) AS n_lines, count(v.ok) AS n_valid, count(*) - count(v.ok) AS n_rejected
FROM delivered_lines l LEFT JOIN v ON v.file_name = l.file_name AND v.line_no = l.line_no
GROUP BY 1, 2
"""


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines accepted and rejected per delivered file."""
    return delivered.quarantine_report(tables.delivered_lines(spark, folder))


ARCHIVE_STATION_CHECK_SQL = f"""
WITH v AS (
  SELECT station, 't' AS kind, file_name, NULL AS lat, NULL AS lon FROM ({INGEST_TEMPERATURE_FILES_SQL})
  UNION ALL SELECT station, 'p', file_name, NULL, NULL FROM ({INGEST_PRECIPITATION_FILES_SQL})
  UNION ALL SELECT station, 's', file_name, lat, lon FROM ({INGEST_STATION_FILES_SQL})
  UNION ALL SELECT station, 'a', file_name, NULL, NULL FROM ({INGEST_AREA_FILES_SQL})
)
SELECT station, count(DISTINCT (lat, lon)) FILTER (WHERE kind = 's') AS n_positions,
       count(*) FILTER (WHERE kind = 'a') AS n_listed,
       count(*) FILTER (WHERE kind = 't') AS n_temperature,
       count(*) FILTER (WHERE kind = 'p') AS n_precipitation,
       count(*) FILTER (WHERE kind IN ('t', 'p') AND ends_with(file_name, '-retry.csv')) AS n_retried
FROM v GROUP BY station
""".replace("delivered_lines", "archive_lines")


def archive_station_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the catalog, area and reading files of an archive agree on their stations."""
    return delivered.station_check(tables.archive_lines(spark, folder))


YEARLY_MAX_FROM_FILES_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, max(value) AS max_value
FROM ({INGEST_TEMPERATURE_FILES_SQL})
WHERE date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1
"""


def yearly_max_from_files(spark: SparkSession, folder: str, output: str | None = None,
                          quarantine: str | None = None,
                          years=climate.SUMMARY_YEARS) -> DataFrame:
    """Yearly maximum temperature straight from the delivered files."""
    lines = tables.delivered_lines(spark, folder)
    readings = delivered.parse_readings(lines, "temperature")
    result = climate.yearly_max(readings, years)
    if quarantine:
        delivered.rejected(lines, "temperature").write.mode("append").parquet(quarantine)
    if output:
        save_text(result, output, [F.desc("max_value"), "year"])
    return result


REGION_MONTHLY_PRECIPITATION_FROM_FILES_SQL = f"""
WITH t AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         sum(CAST(value AS DECIMAL(18,6))) AS total
  FROM ({INGEST_PRECIPITATION_FILES_SQL})
  WHERE date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
  GROUP BY 1, 2, 3
)
SELECT year, month, CAST(sum(total) AS DOUBLE) / count(*) AS mean_total
FROM t WHERE station IN (SELECT station FROM ({INGEST_AREA_FILES_SQL}))
GROUP BY 1, 2
"""


def region_monthly_precipitation_from_files(spark: SparkSession, folder: str,
                                            output: str | None = None,
                                            quarantine: str | None = None,
                                            years=climate.PRECIPITATION_YEARS) -> DataFrame:
    """Regional mean monthly precipitation straight from delivered reading and
    area list files; the region is every station on any valid area line."""
    lines = tables.delivered_lines(spark, folder)
    readings = delivered.parse_readings(lines, "precipitation")
    region = delivered.parse_area_members(lines)
    result = areas.region_monthly_precipitation(readings, region, years)
    if quarantine:
        (delivered.rejected(lines, "precipitation").unionByName(delivered.rejected(lines, "areas"))
         .write.mode("append").parquet(quarantine))
    if output:
        save_text(result, output, [F.desc("year"), F.desc("month")])
    return result


def readings_as_text(readings: DataFrame) -> DataFrame:
    """One ``line`` per reading: station;yyyy-MM-dd;HH:mm:ss;value;quality.

    The value has exactly one decimal place; a null value or quality is an
    empty field. Lines parse back to the same rows by the ingest rules.
    """
    value = F.when(F.col("value").isNotNull(), F.format_string("%.1f", F.col("value")))
    fields = [F.coalesce(c, F.lit("")) for c in (
        F.col("station"), F.date_format("date", "yyyy-MM-dd"), F.col("time"), value,
        F.col("quality"))]
    return readings.select(F.concat_ws(";", *fields).alias("line"))


EXPORT_READINGS_TEXT_SQL = """
SELECT concat_ws(';', coalesce(station, ''), coalesce(strftime(date, '%Y-%m-%d'), ''),
                 coalesce(time, ''), coalesce(printf('%.1f', value), ''), coalesce(quality, ''))
       AS line
FROM temperature_readings
"""


def export_readings_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Temperature readings as semicolon text lines; written to a new folder."""
    lines = readings_as_text(tables.temperature(spark, folder))
    if output:
        lines.write.mode("errorifexists").text(output)
    return lines


DEDUPLICATE_READINGS_SQL = """
SELECT station, date, time, value, quality, count(*) AS copies,
       min(received_at) AS first_received_at
FROM temperature_readings
GROUP BY station, date, time, value, quality
"""


def deduplicate_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Temperature readings with copies and re-deliveries collapsed to their
    first arrival; given ``output``, written as a table."""
    result = cleaning.deduplicate_readings(tables.temperature(spark, folder))
    if output:
        save_table(result, output)
    return result


LATE_ARRIVALS_SQL = """
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_readings, count(*) FILTER (WHERE delay > 86400000000) AS n_late,
       max(delay) / 86400e6 AS max_delay_days
FROM (SELECT station, date,
             epoch_us(received_at) - epoch_us(date + CAST(time AS TIME)) AS delay
      FROM temperature_readings)
GROUP BY 1, 2, 3
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month, readings that arrived more than a day late."""
    return cleaning.late_arrivals(tables.temperature(spark, folder))
