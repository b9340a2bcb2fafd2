"""The corpus jobs over stored tables: agreement with SQL, and the pipeline's stages."""

import os

import duckdb

import corpus_pipeline
from meteoflow.llm import jobs


def test_line_counts_equal_their_statement(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    got = jobs.deduplicated_lines(spark, folder).select("doc_id", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got)) == sorted(con.sql(jobs.LINE_COUNTS_SQL).fetchall())


def test_pipeline_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = jobs.table(spark, folder, "documents")
    columns, left = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert len(kept) == len(set(kept)) and left >= set(kept)
        left = set(kept)
        assert docs.columns[:len(columns)] == columns
    assert left and docs.columns == [*columns, "size", "shard", "slot"]
