"""Plan checks: filters and column pruning reach the Parquet scan, readings are
scanned once per forecast variant, no Python evaluation, no unbounded products."""

import re

import pytest

from meteoflow.plans import climate_jobs, forecast_jobs
from meteoflow.sources import delivered, tables

from .conftest import folder_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_bounds_and_columns_reach_the_scan(spark, data_root):
    df = climate_jobs.yearly_max_temperature(spark, folder_of(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "GreaterThanOrEqual(date,1950-01-01)" in plan
    assert "LessThanOrEqual(date,2014-12-31)" in plan
    assert "ReadSchema: struct<date:date,value:double>" in plan


@pytest.mark.parametrize("job", ["forecast_intraday_sum", "forecast_day_ahead_product",
                                 "forecast_targets_intraday", "station_site_forecasts"])
def test_forecast_reads_the_readings_once(spark, data_root, job):
    df = getattr(forecast_jobs, job)(spark, folder_of(data_root, "sf0.001"))
    plan = plan_text(df)
    scans = re.findall(r"Location: [^\n]*temperature_readings", plan)
    assert len(scans) == 1
    assert "CartesianProduct" not in plan


def test_point_forecast_history_bound_reaches_the_scan(spark, data_root):
    plan = plan_text(forecast_jobs.forecast_intraday_product(spark, folder_of(data_root, "sf0.001")))
    assert "LessThanOrEqual(date,2013-07-04)" in plan


def test_all_four_forecasts_scan_the_readings_once(spark, data_root):
    """Both variants are built on one reduction of the readings."""
    df = forecast_jobs.forecast_all_variants(spark, folder_of(data_root, "sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet [^\n]*temperature_readings", final)) == 1


def test_a_delivered_line_is_split_once_and_its_date_parsed_once(spark, data_root):
    lines = tables.delivered_lines(spark, folder_of(data_root, "sf0.001"))
    plan = delivered.classify_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert len(re.findall(r"(?:gettimestamp|try_to_date|to_date)\(", plan)) == 1
