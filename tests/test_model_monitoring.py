"""Feature drift, feature selection and the interval of the ROC AUC, against direct computations on made-up rows."""

from __future__ import annotations

import json
import random

import pytest

from finsentry import defaults as D
from finsentry import schemas
from finsentry.operators import drift, selection


def _distance(a, b):
    return max((abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b}), default=None)


def test_drift_is_the_greatest_distance_of_the_distributions(spark):
    draw = random.Random(5)
    cards = [tuple([k, *(None if draw.random() < 0.1 else float(draw.randrange(12)) for _ in D.FRAUD_FEATURES), 0]) for k in range(60)]
    asked = [{c: draw.randrange(3, 15) for c in D.FRAUD_FEATURES} for _ in range(40)]
    payloads = [json.dumps(a) for a in asked] + [None, "{}", json.dumps({**asked[0], "V1": "7"})]
    requests = spark.createDataFrame([(k, None, p) for k, p in enumerate(payloads)], schemas.SCORING_REQUESTS)
    found = {r["feature"]: r for r in drift.feature_drift(spark.createDataFrame(cards, schemas.CARDS), requests).collect()}
    assert set(found) == set(D.FRAUD_FEATURES)
    for k, c in enumerate(D.FRAUD_FEATURES, 1):
        values = [row[k] for row in cards if row[k] is not None]
        assert found[c]["n_cards"] == len(values) and found[c]["n_requests"] == 40
        assert found[c]["drift"] == pytest.approx(_distance(values, [a[c] for a in asked]))
