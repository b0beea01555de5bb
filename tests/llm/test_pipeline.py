"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.texts import empty, odd_rows


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    clean = docs.join(labels.where("quality = 1 AND toxic = 0"), "doc_id").select(docs.columns)
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, sf001).checkpoint()
        assert kept.schema == docs.schema, name
        if name == "quality classifier":
            assert kept.join(clean, "doc_id", "left_semi").count() > 0.98 * clean.count()
        docs = kept
    encoded = corpus_pipeline.STAGES[4][1](spark, docs, sf001)
    assert encoded.count() == docs.count()


@pytest.mark.parametrize("rows", [empty, odd_rows])
def test_stages_take_odd_and_no_rows(spark, sf0001, rows):
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, rows(spark).selectExpr("*", "1 AS id", "'x' AS root"), sf0001).collect()


def test_whole_run(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001).collect()
    assert found and sum(r["n_tokens"] for r in found) == max(r["start"] + r["n_tokens"] for r in found)
