"""Streaming upkeep of summaries as readings, delivered lines or forecast
requests land as Parquet files in a folder.

Every job is a Structured Streaming query over a file source. Progress
lives in a checkpoint folder on shared storage, so a stopped or failed job
resumes where it left off. Results go through ``foreachBatch``: each
micro-batch writes ``<table>/batch=<id>`` with overwrite, so a micro-batch
replayed after a failure replaces its own earlier attempt instead of adding
to it — the table sees every row exactly once.

A micro-batch of a summary writes what its rows add to each key they touch: a
partial total, count or maximum. Readers combine the parts of each key
(``read_current``). So no aggregation state is kept or saved between batches,
a batch costs as much as its own rows however long the history is, and a
reading counts however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.calendar import in_years
from ..functions.exact import exact_sum, to_double
from ..functions.kernels import INTRADAY
from ..operators import forecast
from ..operators.areas import membership
from ..operators.request_forecasts import forecast_requests
from ..operators.climate import SUMMARY_YEARS, PRECIPITATION_YEARS, WARM_THRESHOLD
from ..sources import delivered
from ..sources.tables import DELIVERED_LINES_SCHEMA, FORECAST_TARGETS_SCHEMA, READINGS_SCHEMA

BATCH = "batch"
# How the parts of a value that several micro-batches wrote make one.
COMBINED = {"total": lambda part: to_double(F.sum(part)), "n_readings": F.sum, "max_value": F.max}


def file_stream(spark: SparkSession, source: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``source``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def summary_writer(table: str, summarize: Callable[[DataFrame], DataFrame]):
    """foreachBatch sink writing each micro-batch's summary to its own folder, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")
    return write


def read_current(spark: SparkSession, table: str, keys: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """Every key of a summary table with the parts of all micro-batches combined."""
    return (spark.read.parquet(table).groupBy(*keys)
            .agg(*[COMBINED[v](v).alias(v) for v in values]))


def compact(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str],
            output: str) -> DataFrame:
    """Write the combined values of every key to ``output`` as one plain table.

    Readers of a long-running summary table scan every micro-batch folder;
    a compacted copy holds one row per key. The source table is left as it is,
    so the streaming job keeps running against it.
    """
    read_current(spark, table, keys, values).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def read_appended(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """All rows of an append-only table."""
    return spark.read.parquet(table).select(*columns)


def _start(stream: DataFrame, summarize: Callable[[DataFrame], DataFrame], table: str, checkpoint: str,
           available_now: bool, processing_time: str | None, name: str) -> StreamingQuery:
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(summary_writer(table, summarize)).queryName(name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# -- summaries kept current ---------------------------------------------------------------------

def daily_precipitation_updates(readings: DataFrame) -> DataFrame:
    """What the readings add to the exact total of each (station, date)."""
    return (readings.where(F.col("value").isNotNull())
            .groupBy("station", "date").agg(exact_sum("value").alias("total")))


def start_daily_precipitation(spark: SparkSession, source: str, table: str, checkpoint: str,
                              available_now: bool = True, processing_time: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = file_stream(spark, source, READINGS_SCHEMA, max_files_per_trigger)
    return _start(stream, daily_precipitation_updates, table, checkpoint,
                  available_now, processing_time, "daily_precipitation")


def current_daily_precipitation(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, ["station", "date"], ["total"])


def yearly_max_updates(readings: DataFrame, years=SUMMARY_YEARS) -> DataFrame:
    return (readings.where(F.col("value").isNotNull() & in_years("date", years))
            .groupBy(F.year("date").alias("year")).agg(F.max("value").alias("max_value")))


def start_yearly_max_temperature(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 available_now: bool = True, processing_time: str | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = file_stream(spark, source, READINGS_SCHEMA, max_files_per_trigger)
    return _start(stream, yearly_max_updates, table, checkpoint, available_now,
                  processing_time, "yearly_max_temperature")


def current_yearly_max_temperature(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, ["year"], ["max_value"])


def monthly_count_above_updates(readings: DataFrame, threshold=WARM_THRESHOLD,
                                years=SUMMARY_YEARS) -> DataFrame:
    return (readings.where((F.col("value") > F.lit(threshold)) & in_years("date", years))
            .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings")))


def start_monthly_count_above(spark: SparkSession, source: str, table: str, checkpoint: str,
                              available_now: bool = True, processing_time: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = file_stream(spark, source, READINGS_SCHEMA, max_files_per_trigger)
    return _start(stream, monthly_count_above_updates, table, checkpoint,
                  available_now, processing_time, "monthly_count_above")


def current_monthly_count_above(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, ["year", "month"], ["n_readings"])


def area_station_month_updates(readings: DataFrame, area_stations: DataFrame,
                               years=PRECIPITATION_YEARS) -> DataFrame:
    """What the readings add to the exact monthly totals per (area, member station).
    The membership list is read whole and joined to them; a first report of a station
    in a month adds a key, which is how it enters the area's divisor."""
    rows = (readings.where(F.col("value").isNotNull() & in_years("date", years))
            .select("station", F.year("date").alias("year"), F.month("date").alias("month"),
                    "value"))
    return (rows.join(membership(area_stations), "station", "inner")
            .groupBy("area", "station", "year", "month")
            .agg(exact_sum("value").alias("total")))


def start_area_monthly_precipitation(spark: SparkSession, source: str, area_stations: DataFrame,
                                     table: str, checkpoint: str, available_now: bool = True,
                                     processing_time: str | None = None,
                                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = file_stream(spark, source, READINGS_SCHEMA, max_files_per_trigger)
    return _start(stream, lambda batch: area_station_month_updates(batch, area_stations), table, checkpoint,
                  available_now, processing_time, "area_monthly_precipitation")


def current_area_monthly_precipitation(spark: SparkSession, table: str) -> DataFrame:
    """Mean of the current member totals per (area, year, month)."""
    totals = read_current(spark, table, ["area", "station", "year", "month"], ["total"])
    return (totals.groupBy("area", "year", "month")
            .agg((to_double(exact_sum("total")) / F.count(F.lit(1))).alias("mean_total")))


# -- ingestion and request answering ----------------------------------------------------------

def ingest_writer(table: str):
    """Split each micro-batch of delivered lines into readings and quarantine,
    one folder per kind (``part=readings/kind=temperature`` and so on)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = delivered.classify_lines(batch).where(
            F.col("kind").isin(*delivered.READING_KINDS))
        rows = classified.select(
            F.when(F.col("valid"), F.lit("readings")).otherwise(F.lit("quarantine")).alias("part"),
            "kind", "file_name", "line_no", *delivered.READING_COLUMNS, "line")
        (rows.write.mode("overwrite").partitionBy("part", "kind")
         .parquet(f"{table}/{BATCH}={batch_id}"))
    return write


def start_ingest_readings(spark: SparkSession, source: str, table: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load reading lines of delivered files as they land: valid lines typed per
    kind, invalid lines quarantined with file_name and line_no."""
    stream = file_stream(spark, source, DELIVERED_LINES_SCHEMA, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(ingest_writer(table)).queryName("ingest_readings"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_readings(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.parquet(table)
    return (rows.where(F.col("part") == "readings")
            .select("kind", "file_name", "line_no", *delivered.READING_COLUMNS))


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.parquet(table)
    return rows.where(F.col("part") == "quarantine").select("kind", "file_name", "line_no", "line")


def forecast_writer(temperature: DataFrame, stations: DataFrame, table: str, variant: str,
                    combine: str):
    """Answer each micro-batch of requests against the stored history."""
    column = "prediction_product" if combine == forecast.PRODUCT else "prediction_sum"

    def write(batch: DataFrame, batch_id: int) -> None:
        answers = forecast_requests(temperature, stations, batch, variant)
        (answers.select("target_id", F.col(column).alias("prediction"))
         .write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}"))
    return write


def start_forecast_targets(spark: SparkSession, source: str, temperature: DataFrame,
                           stations: DataFrame, table: str, checkpoint: str,
                           variant: str = INTRADAY, combine: str = forecast.PRODUCT,
                           available_now: bool = True, processing_time: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Answer forecast requests as they land, each exactly once."""
    stream = file_stream(spark, source, FORECAST_TARGETS_SCHEMA, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(forecast_writer(temperature, stations, table, variant, combine))
              .queryName("forecast_targets"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def answered_requests(spark: SparkSession, table: str) -> DataFrame:
    return read_appended(spark, table, ["target_id", "prediction"])
