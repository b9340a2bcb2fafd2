"""Climate summary jobs over the stored tables.

Each job takes a session and the folder holding the tables, returns the
result as a lazy DataFrame, and, given ``output``, also saves it as
';'-separated text in the job's documented order. The ``*_SQL`` constants state
the same results in plain SQL over tables registered under their own names;
the tests run them on an independent engine and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import areas, climate
from ..sources import tables
from ..sources.sinks import save_text


def _save(result: DataFrame, output: str | None, order) -> DataFrame:
    if output:
        save_text(result, output, order)
    return result


# -- yearly extremes --------------------------------------------------------------------------

YEARLY_MAX_TEMPERATURE_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, max(value) AS max_value
FROM temperature_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1
"""


def yearly_max_temperature(spark: SparkSession, folder: str, output: str | None = None,
                           years=climate.SUMMARY_YEARS) -> DataFrame:
    """Highest temperature of each year, saved hottest year first."""
    result = climate.yearly_max(tables.temperature(spark, folder), years)
    return _save(result, output, [F.desc("max_value"), "year"])


YEARLY_MIN_TEMPERATURE_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, min(value) AS min_value
FROM temperature_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1
"""


def yearly_min_temperature(spark: SparkSession, folder: str, output: str | None = None,
                           years=climate.SUMMARY_YEARS) -> DataFrame:
    """Lowest temperature of each year."""
    result = climate.yearly_min(tables.temperature(spark, folder), years)
    return _save(result, output, [F.desc("min_value"), "year"])


YEARLY_MAX_WITH_STATION_SQL = """
WITH r AS (
  SELECT CAST(year(date) AS INTEGER) AS year, station, value FROM temperature_readings
  WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
), m AS (SELECT year, max(value) AS max_value FROM r GROUP BY year)
SELECT m.year, min(r.station) AS station, m.max_value
FROM m JOIN r ON r.year = m.year AND r.value = m.max_value
GROUP BY m.year, m.max_value
"""


def yearly_max_with_station(spark: SparkSession, folder: str, output: str | None = None,
                            years=climate.SUMMARY_YEARS) -> DataFrame:
    """Highest temperature of each year and the station that read it."""
    result = climate.yearly_max_with_station(tables.temperature(spark, folder), years)
    return _save(result, output, [F.desc("max_value"), "year"])


STATION_YEARLY_MAX_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, station, max(value) AS max_value
FROM temperature_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2
"""


def station_yearly_max(spark: SparkSession, folder: str, output: str | None = None,
                       years=climate.SUMMARY_YEARS) -> DataFrame:
    """Highest temperature per year and station."""
    result = climate.station_yearly_max(tables.temperature(spark, folder), years)
    return _save(result, output, [F.desc("max_value"), "year", "station"])


STATION_YEARLY_MIN_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, station, min(value) AS min_value
FROM temperature_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2
"""


def station_yearly_min(spark: SparkSession, folder: str, output: str | None = None,
                       years=climate.SUMMARY_YEARS) -> DataFrame:
    """Lowest temperature per year and station."""
    result = climate.station_yearly_min(tables.temperature(spark, folder), years)
    return _save(result, output, [F.desc("min_value"), "year", "station"])


# -- daily and monthly temperature --------------------------------------------------------------

DAILY_EXTREMES_SQL = """
SELECT station, date, max(value) AS max_value, min(value) AS min_value
FROM temperature_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2
"""


def daily_extremes(spark: SparkSession, folder: str, years=climate.MIDRANGE_YEARS) -> DataFrame:
    """Each station-day's highest and lowest temperature."""
    return climate.daily_extremes(tables.temperature(spark, folder), years)


MONTHLY_MIDRANGE_MEAN_SQL = """
WITH d AS (
  SELECT station, date, max(value) AS mx, min(value) AS mn FROM temperature_readings
  WHERE value IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
  GROUP BY 1, 2
)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(sum(CAST(mx AS DECIMAL(18,6)) + CAST(mn AS DECIMAL(18,6))) AS DOUBLE) / (2 * count(*))
         AS mean_value
FROM d GROUP BY 1, 2, 3
"""


def monthly_midrange_mean(spark: SparkSession, folder: str, output: str | None = None,
                          years=climate.MIDRANGE_YEARS) -> DataFrame:
    """Mean of daily maximum and minimum per station and month."""
    result = climate.monthly_midrange_mean(tables.temperature(spark, folder), years)
    return _save(result, output, [F.desc("mean_value"), "year", "month", "station"])


MONTHLY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH m AS ({MONTHLY_MIDRANGE_MEAN_SQL}),
n AS (SELECT station, month, avg(mean_value) AS normal, count(*) AS n_years
      FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2)
SELECT m.year, m.month, m.station, round(m.mean_value, 9) AS mean_value, round(n.normal, 9) AS normal,
       coalesce(n.n_years, 0) AS n_years, round(m.mean_value - n.normal, 9) AS anomaly
FROM m LEFT JOIN n ON n.station = m.station AND n.month = m.month
"""


def monthly_temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's mean temperature lies from the station's own 1961-1990 normal."""
    return climate.monthly_anomalies(tables.temperature(spark, folder))


MONTHLY_READING_MEAN_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(value) AS mean_value
FROM temperature_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2, 3
"""


def monthly_reading_mean(spark: SparkSession, folder: str, output: str | None = None,
                         years=climate.MIDRANGE_YEARS) -> DataFrame:
    """Mean of all readings per station and month."""
    result = climate.monthly_reading_mean(tables.temperature(spark, folder), years)
    return _save(result, output, [F.desc("mean_value"), "year", "month", "station"])


MONTHLY_COUNT_ABOVE_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_readings
FROM temperature_readings
WHERE value > 10 AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2
"""


def monthly_count_above(spark: SparkSession, folder: str, output: str | None = None,
                        threshold=climate.WARM_THRESHOLD,
                        years=climate.SUMMARY_YEARS) -> DataFrame:
    """Readings above 10 degrees per month."""
    result = climate.monthly_count_above(tables.temperature(spark, folder), threshold, years)
    return _save(result, output, [F.desc("n_readings"), "year", "month"])


MONTHLY_STATIONS_ABOVE_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(DISTINCT station) AS n_stations
FROM temperature_readings
WHERE value > 10 AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2
"""


def monthly_stations_above(spark: SparkSession, folder: str, output: str | None = None,
                           threshold=climate.WARM_THRESHOLD,
                           years=climate.SUMMARY_YEARS) -> DataFrame:
    """Distinct stations reading above 10 degrees per month."""
    result = climate.monthly_stations_above(tables.temperature(spark, folder), threshold, years)
    return _save(result, output, [F.desc("n_stations"), "year", "month"])


def monthly_stations_above_approx(spark: SparkSession, folder: str,
                                  threshold=climate.WARM_THRESHOLD,
                                  years=climate.SUMMARY_YEARS) -> DataFrame:
    """Sketch-based estimate of the distinct warm stations per month."""
    return climate.monthly_stations_above_approx(tables.temperature(spark, folder),
                                                 threshold, years)


def monthly_temperature_quantiles_approx(spark: SparkSession, folder: str,
                                         years=climate.SUMMARY_YEARS) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile per month."""
    return climate.monthly_temperature_quantiles(tables.temperature(spark, folder), years)


STATION_YEAR_SUMMARY_SQL = """
SELECT station, CAST(year(date) AS INTEGER) AS year, count(value) AS n_readings,
       max(value) AS max_value, min(value) AS min_value,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(value) AS mean_value,
       count(*) FILTER (WHERE value > 10) AS n_above_10
FROM temperature_readings WHERE value IS NOT NULL
GROUP BY 1, 2
"""


def station_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, extremes, mean and warm count per station and year."""
    return climate.station_year_summary(tables.temperature(spark, folder))


MONTHLY_OVERVIEW_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       max(value) AS max_value, min(value) AS min_value,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(value) AS mean_value,
       count(*) FILTER (WHERE value > 10) AS n_above,
       count(DISTINCT station) FILTER (WHERE value > 10) AS n_stations_above
FROM temperature_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2
"""


def monthly_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly extremes, mean, warm readings and warm stations."""
    return climate.monthly_overview(tables.temperature(spark, folder))


# -- precipitation ------------------------------------------------------------------------------

DAILY_PRECIPITATION_SQL = """
SELECT station, date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total
FROM precipitation_readings WHERE value IS NOT NULL
GROUP BY 1, 2
"""


def daily_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Exact precipitation total per station and day."""
    return climate.daily_precipitation(tables.precipitation(spark, folder))


STATION_MONTHLY_PRECIPITATION_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total
FROM precipitation_readings
WHERE value IS NOT NULL AND date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
GROUP BY 1, 2, 3
"""


def station_monthly_precipitation(spark: SparkSession, folder: str,
                                  years=climate.PRECIPITATION_YEARS) -> DataFrame:
    """Exact precipitation total per station and month."""
    return climate.station_monthly_precipitation(tables.precipitation(spark, folder), years)


STATION_MAX_TEMPERATURE_SQL = """
SELECT station, max(value) AS max_temperature
FROM temperature_readings WHERE value IS NOT NULL
GROUP BY 1 HAVING max(value) BETWEEN 25 AND 30
"""


def station_max_temperature(spark: SparkSession, folder: str,
                            band=climate.TEMPERATURE_BAND) -> DataFrame:
    """Stations whose all-time maximum lies between 25 and 30 degrees."""
    return climate.station_max_temperature(tables.temperature(spark, folder), band)


STATION_MAX_DAILY_PRECIPITATION_SQL = """
WITH d AS (
  SELECT station, date, sum(CAST(value AS DECIMAL(18,6))) AS total
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT station, CAST(max(total) AS DOUBLE) AS max_precipitation
FROM d GROUP BY 1 HAVING CAST(max(total) AS DOUBLE) BETWEEN 100 AND 200
"""


def station_max_daily_precipitation(spark: SparkSession, folder: str,
                                    band=climate.PRECIPITATION_BAND) -> DataFrame:
    """Stations whose wettest day totals between 100 and 200 mm."""
    return climate.station_max_daily_precipitation(tables.precipitation(spark, folder), band)


WARM_AND_WET_STATIONS_SQL = f"""
SELECT w.station, w.max_temperature, p.max_precipitation
FROM ({STATION_MAX_TEMPERATURE_SQL}) w JOIN ({STATION_MAX_DAILY_PRECIPITATION_SQL}) p
  ON w.station = p.station
"""


def warm_and_wet_stations(spark: SparkSession, folder: str, output: str | None = None,
                          temperature_band=climate.TEMPERATURE_BAND,
                          precipitation_band=climate.PRECIPITATION_BAND) -> DataFrame:
    """Stations both warm and wet; saved by station descending as text."""
    result = climate.warm_and_wet_stations(tables.temperature(spark, folder),
                                           tables.precipitation(spark, folder),
                                           temperature_band, precipitation_band)
    return _save(result, output, [F.desc("station")])


# -- areas --------------------------------------------------------------------------------------

AREA_MONTHLY_PRECIPITATION_SQL = """
WITH t AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         sum(CAST(value AS DECIMAL(18,6))) AS total
  FROM precipitation_readings
  WHERE value IS NOT NULL AND date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
  GROUP BY 1, 2, 3
), m AS (SELECT DISTINCT area, station FROM area_stations)
SELECT m.area, t.year, t.month, CAST(sum(t.total) AS DOUBLE) / count(*) AS mean_total
FROM t JOIN m ON t.station = m.station
GROUP BY 1, 2, 3
"""


def area_monthly_precipitation(spark: SparkSession, folder: str, output: str | None = None,
                               years=climate.PRECIPITATION_YEARS) -> DataFrame:
    """Mean monthly precipitation over each area's reporting stations."""
    result = areas.area_monthly_precipitation(tables.precipitation(spark, folder),
                                              tables.area_stations(spark, folder), years)
    return _save(result, output, [F.desc("year"), F.desc("month"), "area"])


AREA_YEARLY_EXTREMES_SQL = """
WITH m AS (SELECT DISTINCT area, station FROM area_stations)
SELECT m.area, CAST(year(r.date) AS INTEGER) AS year, max(r.value) AS max_value,
       min(r.value) AS min_value, count(DISTINCT r.station) AS n_stations
FROM temperature_readings r JOIN m ON r.station = m.station
WHERE r.value IS NOT NULL AND r.date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2
"""


def area_yearly_extremes(spark: SparkSession, folder: str,
                         years=climate.SUMMARY_YEARS) -> DataFrame:
    """Yearly extremes of each area's member stations."""
    return areas.area_yearly_extremes(tables.temperature(spark, folder),
                                      tables.area_stations(spark, folder), years)


READINGS_IN_AREA_SQL = """
SELECT * FROM precipitation_readings
WHERE station IN (SELECT station FROM area_stations WHERE area = 'Norrvik')
"""


def readings_in_area(spark: SparkSession, folder: str, area: str = "Norrvik") -> DataFrame:
    """Precipitation readings of one area's stations, each kept once."""
    return areas.readings_in_area(tables.precipitation(spark, folder),
                                  tables.area_stations(spark, folder), area)


READINGS_JOIN_AREA_SQL = """
SELECT r.station, r.date, r.time, r.value, r.quality, r.received_at, a.area
FROM precipitation_readings r JOIN area_stations a ON r.station = a.station
"""


def readings_join_area(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation readings paired with every list row of their station."""
    return areas.readings_join_area(tables.precipitation(spark, folder),
                                    tables.area_stations(spark, folder))


STATION_COVERAGE_SQL = """
SELECT station, year, count(*) AS days_with_readings,
       CAST(make_date(year + 1, 1, 1) - make_date(year, 1, 1) AS INTEGER) AS days_in_year,
       count(*) / (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS coverage
FROM (SELECT DISTINCT station, date, CAST(year(date) AS INTEGER) AS year
      FROM temperature_readings WHERE value IS NOT NULL)
GROUP BY station, year
"""


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of calendar days with temperature readings, per station and year."""
    return climate.station_coverage(tables.temperature(spark, folder))


STATION_YEAR_COVERAGE_PRECIPITATION_SQL = """
SELECT station, CAST(year(date) AS INTEGER) AS year, count(DISTINCT date) AS days_reported,
       CAST(make_date(year(date) + 1, 1, 1) - make_date(year(date), 1, 1) AS INTEGER) AS days_in_year,
       count(DISTINCT date) / (make_date(year(date) + 1, 1, 1) - make_date(year(date), 1, 1)) AS coverage
FROM precipitation_readings WHERE value IS NOT NULL
GROUP BY station, year(date)
"""


def station_year_coverage_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Share of calendar days with precipitation reports, per station and year: which regional
    means rest on thin reporting."""
    return (climate.station_coverage(tables.precipitation(spark, folder))
            .withColumnRenamed("days_with_readings", "days_reported"))
