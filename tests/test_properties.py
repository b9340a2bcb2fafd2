"""Properties that must hold whatever the data: summaries agree with each other,
and no result depends on how many partitions the shuffles use."""

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import climate
from meteoflow.plans import climate_jobs, forecast_jobs
from meteoflow.sources import tables

from .conftest import folder_of
from .helpers import same_rows


def test_summaries_agree(spark, data_root):
    temp = tables.temperature(spark, folder_of(data_root, "sf0.01"))
    yearly = {r.year: r.max_value for r in climate.yearly_max(temp).collect()}
    per_station = {r.year: r.m for r in climate.station_yearly_max(temp)
                   .groupBy("year").agg(F.max("max_value").alias("m")).collect()}
    assert yearly == per_station
    counts = {(r.year, r.month): r.n_readings for r in climate.monthly_count_above(temp).collect()}
    stations = {(r.year, r.month): r.n_stations
                for r in climate.monthly_stations_above(temp).collect()}
    assert counts.keys() == stations.keys()
    assert all(stations[k] <= counts[k] for k in counts)
    overview = {(r.year, r.month): (r.n_above, r.n_stations_above)
                for r in climate.monthly_overview(temp).collect()}
    assert all(overview[k] == (counts[k], stations[k]) for k in counts)


@pytest.mark.parametrize("job", [climate_jobs.monthly_reading_mean,
                                 climate_jobs.area_monthly_precipitation,
                                 climate_jobs.monthly_midrange_mean,
                                 forecast_jobs.forecast_all_variants])
def test_results_do_not_depend_on_partition_count(spark, data_root, job):
    folder = folder_of(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = job(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, why = same_rows(one, many, rel=1e-12)
    assert ok, why
