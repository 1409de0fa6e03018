"""The reward model against its laws, and doubly robust values against reference SQL."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from lendspark.plans import doubly_robust as D
from lendspark.plans.policy import logged_policy_rewards
from tests.compare import assert_rows_match
from tests.conftest import duck_for


def test_reward_model_beats_or_equals_the_mean(spark, sf001):
    rows = D.fit_reward_model(spark, sf001).toPandas()
    assert len(rows) == rows["loan_id"].nunique() == logged_policy_rewards(spark, sf001).count()
    assert np.isfinite(rows["predicted"]).all()
    learnt = rows[(rows["action"] == 1) & rows["reward"].notna()]
    error = ((learnt["reward"] - learnt["predicted"]) ** 2).mean()
    assert error <= 1.05 * learnt["reward"].var(ddof=0)


def test_ridge_from_moments_equals_least_squares():
    rng = np.random.default_rng(5)
    x = np.column_stack([np.ones(300), rng.normal(size=(300, 3))])
    y = x @ [2.0, 1.0, -3.0, 0.0] + rng.normal(size=300)
    rows = np.column_stack([x, y])
    weights = D.ridge(rows.T @ rows, 1e-9)
    assert np.allclose(weights, np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-6)
    assert np.isclose(D.squared_error(weights, rows.T @ rows), ((y - x @ weights) ** 2).sum())
    assert D.ridge(np.zeros((5, 5)), 10.0).tolist() == [0.0] * 4


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_doubly_robust_values_match_reference_sql(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    path = os.path.join(tempfile.mkdtemp(prefix="rewards-"), "predicted")
    D.fit_reward_model(spark, d).write.parquet(path)
    con = duck_for(d)
    con.execute(f"CREATE VIEW predicted_rewards AS SELECT loan_id, predicted FROM read_parquet('{path}/*.parquet')")
    assert_rows_match(D.doubly_robust_policy_value(spark, d), con.sql(D.DOUBLY_ROBUST_POLICY_VALUE_SQL),
                      key=["run_id", "policy_id"], rel=1e-7, abs_tol=1e-6)
