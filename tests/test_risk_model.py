"""The late-risk model ranks held-out lines at least as well as the shipping-mode baseline."""

from __future__ import annotations

import tempfile

from orderlake.plans.layers import layers_for
from orderlake.plans.risk_model import train_and_score


def test_auc_not_below_mode_baseline(spark, sf001):
    result = train_and_score(layers_for(spark, sf001).silver, tempfile.mkdtemp(prefix="orderlake-model-", dir="/tmp"))
    assert result.auc >= result.baseline_auc - 0.01
    scores = result.scores.collect()
    assert scores and all(0.0 <= r.late_probability <= 1.0 for r in scores)
