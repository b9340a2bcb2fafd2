"""Removal of lines that many documents share.

Each line is reduced to a key: blanks stripped at both ends and A-Z lower-cased. Keys are
hashed, the documents that hold each are counted, and a line whose key reaches the threshold
stays only in the document with the smallest id.

Only 16-byte hashes travel for the count. A line found in a third of all documents costs
one partial row per task there. The hashes are written once, since both the count and the
search for lines to drop read them. The counted keys are written before they meet the documents'
lines again, which leaves a join of plain shuffles, in which Spark can split the hot key.
What returns to a document is the positions of the lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import BLANKS, ascii_lower, body


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def hashed_key(line: Column, min_chars: int) -> Column:
    """128-bit hash of a line's key, or null for keys under ``min_chars`` code points."""
    key = line_key(line)
    return F.when(F.char_length(key) >= min_chars, F.unhex(F.md5(key)))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_lines, n_dropped, text): each document without the lines it shares.

    ``n_lines`` counts lines before dropping; a missing or empty text is one empty line.
    The other lines keep their order. Rows that repeat an id count as one document, and each
    comes back. A row without an id keeps all its
    lines and takes no part in the count. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), body(text_col).alias("text"))
    lines = F.split("text", "\n", -1)
    # Rows that repeat an id differ by their texts.
    mark = F.xxhash64("text").alias("mark")
    # The mark is taken before the lines part, or each would hash the whole text again.
    keys = (rows.where("doc_id IS NOT NULL")
            .select("doc_id", mark, F.transform(lines, lambda line: hashed_key(line, min_chars)).alias("keys"))
            .select("doc_id", "mark", F.posexplode("keys").alias("position", "key"))
            .where("key IS NOT NULL"))
    keys = materialize(keys, "line-keys")
    # Two documents are told apart by the smallest and largest id; more have to be counted.
    held = keys.select("key", "doc_id") if min_documents <= 2 else keys.select("key", "doc_id").distinct()
    shared = (held.groupBy("key")
              .agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
              .where((F.col("n") >= min_documents) & (F.col("keeper") < F.col("last")))
              .select("key", "keeper"))
    shared = materialize(shared, "shared-lines")
    drops = (keys.join(shared, "key").where("doc_id != keeper")
             .groupBy("doc_id", "mark").agg(F.collect_set("position").alias("drops")))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "drops")
    # One array of one element carries the lines, so that the text is split once.
    kept = F.transform(F.array(lines), lambda own: F.transform(stay, lambda at: F.get(own, at)))[0]
    return rows.withColumn("mark", mark).join(drops, ["doc_id", "mark"], "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))
