"""Climate summaries over readings: yearly extremes, monthly counts and means,
daily and monthly precipitation totals, and the warm-and-wet station screen.

Every function takes readings with columns ``station, date, time, value`` and
returns an unsorted DataFrame; sorting belongs to the writer. Null values are
dropped before aggregating. Year ranges include both ends and are applied as
literal date bounds, so they reach the Parquet scan.

Plans: each summary is a hash aggregate whose partial (map-side) step runs
before the shuffle, so a station that holds a large share of the rows costs
one partial row per task and key, never one hot reducer. Two-level summaries
(daily then monthly) shuffle the already reduced daily rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import in_years, with_calendar
from ..functions.exact import as_exact, exact_sum, to_double

SUMMARY_YEARS = (1950, 2014)
MIDRANGE_YEARS = (1960, 2014)
NORMAL_YEARS = (1961, 1990)
PRECIPITATION_YEARS = (1993, 2016)
WARM_THRESHOLD = 10.0
TEMPERATURE_BAND = (25.0, 30.0)
PRECIPITATION_BAND = (100.0, 200.0)


def _valued(readings: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    rows = readings.where(F.col("value").isNotNull())
    if years is not None:
        rows = rows.where(in_years("date", years))
    return rows


def yearly_max(temperature: DataFrame, years=SUMMARY_YEARS) -> DataFrame:
    """Highest reading of each year: year, max_value."""
    return (with_calendar(_valued(temperature, years).select("date", "value"))
            .groupBy("year").agg(F.max("value").alias("max_value")))


def yearly_min(temperature: DataFrame, years=SUMMARY_YEARS) -> DataFrame:
    """Lowest reading of each year: year, min_value."""
    return (with_calendar(_valued(temperature, years).select("date", "value"))
            .groupBy("year").agg(F.min("value").alias("min_value")))


def yearly_max_with_station(temperature: DataFrame, years=SUMMARY_YEARS) -> DataFrame:
    """Highest reading of each year and the station that read it.

    Ties go to the station that is smallest as text: the arg-max is the minimum
    of (-value, station), which is a plain mergeable aggregate.
    """
    rows = with_calendar(_valued(temperature, years).select("station", "date", "value"))
    best = F.min(F.struct((-F.col("value")).alias("neg_value"), F.col("station").alias("station")))
    return (rows.groupBy("year")
            .agg(F.max("value").alias("max_value"), best.alias("best"))
            .select("year", F.col("best.station").alias("station"), "max_value"))


def station_yearly_max(temperature: DataFrame, years=SUMMARY_YEARS) -> DataFrame:
    """Highest reading per year and station."""
    return (with_calendar(_valued(temperature, years).select("station", "date", "value"))
            .groupBy("year", "station").agg(F.max("value").alias("max_value")))


def station_yearly_min(temperature: DataFrame, years=SUMMARY_YEARS) -> DataFrame:
    """Lowest reading per year and station."""
    return (with_calendar(_valued(temperature, years).select("station", "date", "value"))
            .groupBy("year", "station").agg(F.min("value").alias("min_value")))


def daily_extremes(temperature: DataFrame, years=MIDRANGE_YEARS) -> DataFrame:
    """Each station-day's highest and lowest reading."""
    return (_valued(temperature, years)
            .groupBy("station", "date")
            .agg(F.max("value").alias("max_value"), F.min("value").alias("min_value")))


def monthly_midrange_mean(temperature: DataFrame, years=MIDRANGE_YEARS) -> DataFrame:
    """(Σ daily maxima + Σ daily minima) / (2 × days with data), per station-month.

    One day read 0, 0 and 9 gives 4.5, where the mean of readings gives 3.0.
    """
    days = with_calendar(daily_extremes(temperature, years))
    total = F.sum(as_exact("max_value") + as_exact("min_value"))
    return (days.groupBy("year", "month", "station")
            .agg(to_double(total).alias("total"), F.count(F.lit(1)).alias("n_days"))
            .select("year", "month", "station",
                    (F.col("total") / (2 * F.col("n_days"))).alias("mean_value")))


def monthly_anomalies(temperature: DataFrame, years=MIDRANGE_YEARS,
                      normal_years=NORMAL_YEARS) -> DataFrame:
    """Monthly means beside the station's normal for that calendar month, the mean over
    ``normal_years``. A month without such years stays, with a null normal and anomaly.

    The window holds one row per year, so no partition grows with the readings.
    """
    month = Window.partitionBy("station", "month")
    means = monthly_midrange_mean(temperature, years)
    usual = F.when(F.col("year").between(*normal_years), F.col("mean_value"))
    rows = means.select("*", F.avg(usual).over(month).alias("normal"), F.count(usual).over(month).alias("n_years"))
    return rows.select("year", "month", "station", F.round("mean_value", 9).alias("mean_value"),
                       F.round("normal", 9).alias("normal"), "n_years",
                       F.round(F.col("mean_value") - F.col("normal"), 9).alias("anomaly"))


def monthly_reading_mean(temperature: DataFrame, years=MIDRANGE_YEARS) -> DataFrame:
    """Mean of all readings per station-month, as an exact sum over the count."""
    rows = with_calendar(_valued(temperature, years).select("station", "date", "value"))
    return (rows.groupBy("year", "month", "station")
            .agg(to_double(exact_sum("value")).alias("total"), F.count("value").alias("n"))
            .select("year", "month", "station", (F.col("total") / F.col("n")).alias("mean_value")))


def monthly_count_above(temperature: DataFrame, threshold=WARM_THRESHOLD,
                        years=SUMMARY_YEARS) -> DataFrame:
    """Readings strictly above the threshold per month; months with none are absent."""
    rows = with_calendar(_valued(temperature, years)
                         .where(F.col("value") > F.lit(threshold)).select("date"))
    return rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_readings"))


def monthly_stations_above(temperature: DataFrame, threshold=WARM_THRESHOLD,
                           years=SUMMARY_YEARS) -> DataFrame:
    """Exact number of distinct stations with a reading above the threshold, per month."""
    rows = with_calendar(_valued(temperature, years)
                         .where(F.col("value") > F.lit(threshold)).select("station", "date"))
    return rows.groupBy("year", "month").agg(F.count_distinct("station").alias("n_stations"))


def monthly_stations_above_approx(temperature: DataFrame, threshold=WARM_THRESHOLD,
                                  years=SUMMARY_YEARS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct warm stations per month.

    A fixed-size sketch per month replaces the exact distinct set, so memory no
    longer grows with the number of stations. With rsd 0.01 the estimate stays
    well inside 5% of the exact count.
    """
    rows = with_calendar(_valued(temperature, years)
                         .where(F.col("value") > F.lit(threshold)).select("station", "date"))
    estimate = F.approx_count_distinct("station", rsd=rsd)
    return (rows.groupBy("year", "month")
            .agg(F.greatest(estimate, F.lit(1)).cast("bigint").alias("n_stations")))


def monthly_temperature_quantiles(temperature: DataFrame, years=SUMMARY_YEARS,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per month.

    Greenwald–Khanna summaries merge map-side; the rank error is at most
    n / accuracy, and each answer is a value that occurs in the month.
    """
    rows = with_calendar(_valued(temperature, years).select("date", "value"))
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy("year", "month").agg(q.alias("q"))
            .select("year", "month", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def daily_precipitation(precipitation: DataFrame) -> DataFrame:
    """Exact total per station and calendar day, all years."""
    return (_valued(precipitation).groupBy("station", "date")
            .agg(to_double(exact_sum("value")).alias("total")))


def station_monthly_precipitation(precipitation: DataFrame,
                                  years=PRECIPITATION_YEARS) -> DataFrame:
    """Exact total per station and month."""
    rows = with_calendar(_valued(precipitation, years).select("station", "date", "value"))
    return (rows.groupBy("year", "month", "station")
            .agg(to_double(exact_sum("value")).alias("total")))


def station_max_temperature(temperature: DataFrame, band=TEMPERATURE_BAND) -> DataFrame:
    """Stations whose all-time maximum lies in the band (both ends included).

    The band tests the maximum, so it is applied after the aggregate.
    """
    low, high = band
    return (_valued(temperature).groupBy("station")
            .agg(F.max("value").alias("max_temperature"))
            .where(F.col("max_temperature").between(low, high)))


def station_max_daily_precipitation(precipitation: DataFrame,
                                    band=PRECIPITATION_BAND) -> DataFrame:
    """Stations whose wettest day's exact total lies in the band."""
    low, high = band
    daily = (_valued(precipitation).groupBy("station", "date")
             .agg(exact_sum("value").alias("total")))
    return (daily.groupBy("station").agg(to_double(F.max("total")).alias("max_precipitation"))
            .where(F.col("max_precipitation").between(low, high)))


def warm_and_wet_stations(temperature: DataFrame, precipitation: DataFrame,
                          temperature_band=TEMPERATURE_BAND,
                          precipitation_band=PRECIPITATION_BAND) -> DataFrame:
    """Stations in both bands. Both sides are one row per station, so the join
    meets two small aggregates, never the readings."""
    warm = station_max_temperature(temperature, temperature_band)
    wet = station_max_daily_precipitation(precipitation, precipitation_band)
    return warm.join(wet, "station", "inner").select("station", "max_temperature",
                                                     "max_precipitation")


def _station_period_stats(temperature: DataFrame, keys: list[str],
                          threshold: float) -> DataFrame:
    """Mergeable statistics per station and period: count, extremes, exact
    sum and warm count. Coarser summaries are built by merging these rows."""
    return (temperature.groupBy("station", *keys)
            .agg(F.count("value").alias("n_readings"),
                 F.max("value").alias("max_value"),
                 F.min("value").alias("min_value"),
                 exact_sum("value").alias("total"),
                 F.count(F.when(F.col("value") > F.lit(threshold), True)).alias("n_above")))


def station_year_summary(temperature: DataFrame, threshold=WARM_THRESHOLD) -> DataFrame:
    """Count, extremes, mean and warm count per station and year, in one aggregate."""
    rows = _valued(temperature).select("station", F.year("date").alias("year"), "value")
    stats = _station_period_stats(rows, ["year"], threshold)
    return stats.select("station", "year", "n_readings", "max_value", "min_value",
                        (to_double(F.col("total")) / F.col("n_readings")).alias("mean_value"),
                        F.col("n_above").alias("n_above_10"))


def monthly_overview(temperature: DataFrame, threshold=WARM_THRESHOLD,
                     years=SUMMARY_YEARS) -> DataFrame:
    """Extremes, mean, warm readings and warm stations per month.

    Aggregates per station-month first; the month row then merges those rows,
    so the distinct warm-station count needs no separate distinct pass.
    """
    rows = with_calendar(_valued(temperature, years).select("station", "date", "value"))
    per_station = _station_period_stats(rows, ["year", "month"], threshold)
    return (per_station.groupBy("year", "month")
            .agg(F.max("max_value").alias("max_value"),
                 F.min("min_value").alias("min_value"),
                 (to_double(F.sum("total")) / F.sum("n_readings")).alias("mean_value"),
                 F.sum("n_above").cast("bigint").alias("n_above"),
                 F.count(F.when(F.col("n_above") > 0, True)).alias("n_stations_above")))


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per station and year: days with at least one non-null reading, days in
    the calendar year, and their ratio — the gaps behind monthly means."""
    days = (_valued(readings).select("station", "date").distinct()
            .groupBy("station", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("days_with_readings")))
    first = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    in_year = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), first)
    return (days.withColumn("days_in_year", in_year)
            .withColumn("coverage", F.col("days_with_readings") / F.col("days_in_year")))
