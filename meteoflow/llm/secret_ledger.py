"""Secret scanning with a ledger of contents that were already scanned.

Every version of a text is addressed by the SHA-256 of its content. The ledger, a Parquet
table, has one row for each content and rule version with all findings. A run scans only
contents that the ledger lacks for the current rules, once each however many documents or
versions hold them, appends their rows, and joins the findings back to every document.
A run that fails leaves the ledger as it was.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import body

RULE_VERSION = "2"

# Assignments, access keys and long hexadecimal strings; then the fixed forms of signed web
# tokens, private key headers and tokens of code hosts. In the order in which findings at
# the same place are listed: kind, pattern, group whose length counts, least length, and the
# literals of which a text must hold one (in lower case).
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6,
     ("password", "passwd", "secret", "token", "apikey", "api_key")),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20, ("akia",)),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24, None),
    ("jwt", re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 30, ("eyj",)),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 1, ("private key",)),
    ("host_token", re.compile(r"gh[pousr]_[A-Za-z0-9]+"), 0, 40, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
]
BASE = ("assign", "access", "hex")
LONG_HEX = re.compile(r"[0-9a-f]{24}")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding by start, then in the order of the rules."""
    low, found = text.lower(), []
    for order, (kind, pattern, group, least, literals) in enumerate(RULES):
        if (LONG_HEX.search(text) if literals is None else any(x in low for x in literals)):
            found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _summary(text: str) -> tuple:
    found = find_secrets(text)
    spans = [f"{kind}:{start}:{end}" for kind, start, end in found]
    base = ",".join(s for s, f in zip(spans, found) if f[0] in BASE)
    return (*(sum(f[0] == kind for f in found) for kind in BASE),
            hashlib.sha256(base.encode()).hexdigest(), ",".join(spans))


SUMMARY = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def _summaries(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_summary(t) for t in texts],
                        columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"], dtype=object)


def scan(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every row of ``versions``.

    ``ledger`` is the path of the ledger, which need not exist yet. Spans are
    ``kind:start:end`` in code points, joined by commas; ``base_sha256`` covers those of the
    three base kinds. Missing and empty texts hold no secrets. Repeated rows come back as
    often as they occur, and other columns are ignored.
    """
    spark = versions.sparkSession
    rows = versions.select(F.col(id_col).alias("doc_id"), body(text_col).alias("text"))
    rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    unseen = rows.select("blob", "text")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        known = spark.read.parquet(ledger).where(F.col("rules") == RULE_VERSION)
        unseen = unseen.join(known.select("blob"), "blob", "left_anti")
    unseen = unseen.groupBy("blob").agg(F.first("text").alias("text"))
    (unseen.select("blob", F.lit(RULE_VERSION).alias("rules"), F.pandas_udf(_summaries, SUMMARY)("text").alias("found"))
     .select("blob", "rules", "found.*").write.mode("append").parquet(ledger))
    # Runs that overlap may both have scanned a content.
    known = (spark.read.parquet(ledger).where(F.col("rules") == RULE_VERSION).drop("rules")
             .dropDuplicates(["blob"]))
    return rows.select("doc_id", "blob").join(known, "blob").drop("blob")
