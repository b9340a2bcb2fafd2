"""Helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\x0c\r"


def body(text: str = "text") -> Column:
    """The text of a document; a missing text counts as an empty one."""
    return F.coalesce(F.col(text), F.lit(""))


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII values take Spark's faster ``lower``."""
    return (F.when(F.octet_length(col) == F.char_length(col), F.lower(col))
            .otherwise(F.translate(col, UPPER, UPPER.lower())))


def lower_in_place(text: str) -> str:
    """Lower case at the same length: the one character whose lower case is longer stays."""
    return "\u0130".join(part.lower() for part in text.split("\u0130"))


def fold(id_col: str, folds: int) -> Column:
    """A repeatable fold number of a row: crc32 of its id as text, modulo ``folds``.
    A missing id falls in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def unit_hash(*cols: Column) -> Column:
    """A repeatable number in [0, 1) drawn from the values of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 52)) / F.lit(float(1 << 52))


def packed(docs: DataFrame, columns: list[str] | None = None, **added: Column) -> DataFrame:
    """The ``columns`` of ``docs`` (all by default) as one struct ``row`` beside the ``added``
    ones, so that working columns never clash with columns of the caller."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("row"),
                       *[col.alias(name) for name, col in added.items()])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, label) of at most about ``most`` labelled documents, chosen by a
    hash of their ids. Ids without a 0/1 label are left out; an id labelled both ways counts
    as 1. The marks are few by construction, so they go to the documents."""
    marks = (labels.where(F.col(label).isin(0, 1))
             .groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label).cast("int").alias("label")))
    share = min(1.0, most / max(1, marks.count()))
    marks = marks.where(unit_hash(F.col("doc_id"), F.lit("labels")) < share)
    texts = docs.select(F.col(id_col).alias("doc_id"), body(text_col).alias("text"))
    return texts.join(F.broadcast(marks), "doc_id")
