"""Toxicity: held-out documents, made-up insults among made-up prose, and the risk's slopes."""

from __future__ import annotations

import numpy as np
import pytest

from paysplit.llm import jobs, toxicity
from tests.conftest import data_root
from tests.llm.texts import DOCS, ODD, empty, odd_rows, prose

LABELS = "doc_id long, toxic int"


def test_toxic_documents_of_held_out_rows_are_found(spark):
    folder = str(data_root() / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] > 0.93 * (counts[0, 0] + counts.get((0, 1), 0))


def test_made_up_insults(spark):
    """A tenth of the texts call someone a made-up name, with changing endings; a third of these are confirmed."""
    bad = {k for k in range(1500) if k % 10 == 3}
    rows = [(k, f"{prose(k, 40)} Grobblenack{'abcdef'[k // 10 % 6]}! {prose(k + 5000, 40)}" if k in bad else prose(k, 80), None, None)
            for k in range(1500)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, int(k in bad)) for k in range(500)], LABELS)
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert {k for k, score in scores.items() if score >= 0.5} == bad
    again = toxicity.fit_toxicity(docs.repartition(5), labels)
    assert np.array_equal(again.features, model.features) and np.allclose(again.weights, model.weights)
    long = spark.createDataFrame([(1, prose(1, 2_000)), (2, prose(2, 2_000) + " grobblenackz")], "doc_id long, text string")
    quiet, loud = (r["score"] for r in toxicity.score_toxicity(long, model).orderBy("doc_id").collect())
    assert quiet < 0.3 < loud


@pytest.mark.parametrize("toxic", [[], [0, 1, 2], list(range(len(ODD)))])
def test_toxicity_of_odd_texts(spark, toxic):
    docs = odd_rows(spark).selectExpr("*", "1 AS held", "2 AS score", "3 AS toxic")
    labels = spark.createDataFrame([(k, 1) for k in toxic] + [(99, 1), (None, 0), (5, None)], LABELS)
    model = toxicity.fit_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs.union(docs), model).collect()
    assert len(rows) == 2 * len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.score_toxicity(empty(spark), model).count() == 0
    assert toxicity.fit_toxicity(empty(spark), labels) is None


def test_slopes_of_the_risk():
    """They equal what the risk changes by, and turn round where its harmless part is below zero."""
    toxic, prior = np.arange(8) < 3, 0.3

    def parts(values):
        loss = np.logaddexp(0, values)
        return prior * np.logaddexp(0, -values[toxic]).mean(), loss[~toxic].mean() - prior * loss[toxic].mean()

    for shift in (0.0, 8.0):
        values = np.linspace(-1, 1, 8) + shift * toxic
        first, second = parts(values)
        assert (second < 0) == (shift > 0)
        for k in range(8):
            moved = parts(values + 1e-6 * (np.arange(8) == k))
            slope = (moved[0] + moved[1] - first - second) / 1e-6 if second >= 0 else (second - moved[1]) / 1e-6
            assert abs(toxicity._risk_slopes(values, toxic, prior)[k] - slope) < 1e-4
