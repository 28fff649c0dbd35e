"""The fraud model: held-out quality, save and reload, and request scoring."""

from __future__ import annotations

import pytest

from finsentry import defaults as D
from finsentry.jobs import models as model_jobs


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return model_jobs.trained_model(spark, sf001)


def test_tuning_records_every_candidate(spark, sf001, trained):
    tried = model_jobs.tune_random_forest(spark, sf001).collect()
    assert len(tried) == D.N_CANDIDATES
    assert sum(r["best"] for r in tried) == 1
    best = [r for r in tried if r["best"]][0]
    assert best["mean_auc"] == max(r["mean_auc"] for r in tried) and best["mean_auc"] >= 0.85


def test_importances_sum_to_one(spark, sf001):
    rows = model_jobs.train_random_forest(spark, sf001).collect()
    assert [r["feature"] for r in rows] == list(D.FRAUD_FEATURES)
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9


def test_roundtrip_scores_identically(spark, sf001, trained):
    rows = model_jobs.model_roundtrip(spark, sf001).collect()
    assert rows and all(r["same"] for r in rows)


def test_evaluation_metrics(spark, sf001, trained):
    got = {r["metric"]: r["value"] for r in model_jobs.fraud_model_evaluation(spark, sf001).collect()}
    held = model_jobs.fraud_model_training(spark, sf001).count()
    assert got["tn"] + got["fp"] + got["fn"] + got["tp"] == held
    assert got["roc_auc_probability"] >= 0.85
