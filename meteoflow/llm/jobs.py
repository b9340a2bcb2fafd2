"""Corpus jobs over a folder with the tables documents, labels, benchmark and embeddings.

Each job takes (spark, folder) and returns a DataFrame with one row for each document,
unless it says otherwise. Models never see the fold that a job marks as held out, so their
scores there are a fair measure.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import table_path
from . import (backoff_model, decontamination, divergence, line_dedup, mixing, near_duplicates, rule_ensemble,
               secret_ledger, sharding, syncmers, token_files, toxicity, whitening)
from .common import body, fold

ACCEPTED = 0.7

# Target shares of the tokens: sources weigh the same, languages and topics near their own share.
TARGETS = {
    "source": {f"src{k}": 1 / 20 for k in range(20)},
    "lang": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1},
    "topic": {"prose": 0.92, "tabular": 0.05, "legal": 0.03},
}

# Good documents hold hardly any tables, so these have no share of their own there.
GOOD_TARGETS = TARGETS | {"topic": {"prose": 0.97, "legal": 0.03}}

LINE_COUNTS_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line FROM documents),
keyed AS (
    SELECT doc_id, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (
    SELECT key, min(doc_id) AS keeper FROM keyed WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) >= 2)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE doc_id <> keeper) AS n_dropped
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of nearly equal bytes, equal texts together, with each document's slot."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(body()))
    return sharding.shard(docs, columns=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight, probability and outcome under the target mix of tokens."""
    return mixing.mix(table(spark, folder, "documents"), TARGETS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity with the offending sentences."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"), "offending")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a test edit of it, with their likeness."""
    return syncmers.fingerprints(table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.classes(table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned once for each distinct text with a new ledger."""
    return secret_ledger.scan(table(spark, folder, "documents"), fresh_dir(spark, "secret-ledger"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped because other documents share them, and a
    digest of the text that is left."""
    return line_dedup.drop_shared_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a backoff model of the others."""
    return backoff_model.score(table(spark, folder, "documents"), fold("doc_id", 5) == 1)


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> tuple:
    return rule_ensemble.fit(docs, table(spark, folder, "labels").where(fold("doc_id", 4) != 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality."""
    docs = table(spark, folder, "documents")
    return rule_ensemble.score(docs, quality_model(spark, folder, docs)).select(
        "row.doc_id", (fold("row.doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item that a document holds."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """For each source of a language, how far the others are from it and which terms set it apart."""
    return divergence.audit(table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of every document to seekable files and read back where each stands.
    ``tokenizers`` is the folder with the tokenizer's file, by default that in TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    files = fresh_dir(spark, "token-files")
    token_files.write(table(spark, folder, "documents"), files, tokenizer)
    return token_files.read(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four strongest components, each scaled to variance 1."""
    return whitening.whiten(table(spark, folder, "embeddings"))
