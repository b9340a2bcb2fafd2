"""Calendar keys and time-of-day arithmetic as native column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def in_years(date_col: Column | str, years: tuple[int, int]) -> Column:
    """Both ends included. Literal date bounds reach the Parquet scan as
    pushed filters, which ``year(date) BETWEEN`` would not."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    first, last = years
    return (col >= F.lit(dt.date(first, 1, 1))) & (col <= F.lit(dt.date(last, 12, 31)))


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``year`` and ``month`` grouping keys derived from a date."""
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def _field(time_col: Column, start: int) -> Column:
    return F.substring(time_col, start, 2).cast("int")


def second_of_day(time_col: Column | str) -> Column:
    """``HH:mm:ss`` as seconds since midnight (``24:00:00`` gives 86400)."""
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return _field(col, 1) * 3600 + _field(col, 4) * 60 + _field(col, 7)


def minute_of_day(time_col: Column | str) -> Column:
    """``HH:mm:ss`` as minutes since midnight, seconds ignored (``24:00:00`` gives 1440)."""
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return _field(col, 1) * 60 + _field(col, 4)


def day_number(date_col: Column | str) -> Column:
    """Days since 1970-01-01, so that date differences are integer subtraction."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(col)
