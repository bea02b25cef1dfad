"""The pipeline's stages, one after another."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import stages


def test_one_document_of_each_group_stays(spark):
    words = [[f"{group}{i}" for i in range(100)] for group in "abc"]
    rows = [(i, " ".join(w + [f"end{k}"])) for i, w in zip([1, None, 1], words, strict=True) for k in range(3)]
    rows += [(0, None), (2, rows[0][1]), (None, rows[0][1])]
    kept = stages.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text or "-")[0] for r in kept) == ["-", "a", "b", "c"]
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [0, 1, 1]


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = out.checkpoint()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert docs.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 2
    stored = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert stored.count() == docs.count()


def test_stages_keep_further_columns_and_take_empty_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    names = ["_row", "_hit", "_W", "_host", "_copies", "row", "words", "held_1"]
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in out.collect() for n in names)
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), folder).count() == 0
