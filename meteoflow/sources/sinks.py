"""Writers for results: semicolon text in a chosen order, and Parquet tables.

Text output has no header and no quoting. Nulls become empty fields, so the
number of fields never changes. Writes fail if the target already exists,
which protects earlier results from being overwritten by mistake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_field(col: Column) -> Column:
    """A column as text (doubles keep Spark's shortest round-trip form); null is empty."""
    return F.coalesce(col.cast("string"), F.lit(""))


def to_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``line`` per row: the fields joined by ';'."""
    names = list(columns or df.columns)
    return df.select(F.concat_ws(";", *[text_field(F.col(n)) for n in names]).alias("line"))


def save_text(df: DataFrame, path: str, order_by: Sequence[Column | str] = (),
              columns: Sequence[str] | None = None) -> None:
    """Write rows as ';'-separated lines, globally ordered by ``order_by``.

    The sort is a range-partitioned distributed sort: part files follow each
    other in order, so concatenating them in name order gives the sorted file.
    """
    names = list(columns or df.columns)
    ordered = df.orderBy(*order_by) if order_by else df
    lines = to_lines(ordered, names)
    lines.write.mode("errorifexists").text(path)


def save_table(df: DataFrame, path: str, mode: str = "errorifexists",
               partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
