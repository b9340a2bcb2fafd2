"""From raw documents to training shards.

Each stage takes (spark, docs, folder) and returns what the next one works on; ``run``
writes every stage's result to the session's shared work folder and reads it again, so a
lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.llm import decontamination, jobs, mixing, near_duplicates, rule_ensemble, sharding
from meteoflow.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    scored = rule_ensemble.score(docs, jobs.quality_model(spark, folder, docs))
    return scored.where("score >= 0.5").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.keep_first(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_leaks(docs, jobs.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents to the target mix of sources, languages and topics."""
    return mixing.sample(docs, jobs.GOOD_TARGETS)


def make_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents to shards of nearly equal bytes."""
    return sharding.shard(docs)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_distinct),
    ("decontamination", drop_benchmarks),
    ("mixing", mix_sources),
    ("sharding", make_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``: the training documents with their shard
    and slot."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
