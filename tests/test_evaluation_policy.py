"""Evaluation and decision-log jobs against their reference SQL."""

from __future__ import annotations

import pytest

from lendspark.plans import evaluation as E
from lendspark.plans import policy as PO
from tests.compare import assert_rows_match
from tests.conftest import duck_for

CASES = [
    (E.roc_auc_by_run, E.ROC_AUC_BY_RUN_SQL, ["run_id"]),
    (E.approx_roc_auc_by_run, E.ROC_AUC_BY_RUN_SQL, ["run_id"]),
    (E.f1_confusion_by_run, E.F1_CONFUSION_BY_RUN_SQL, ["run_id"]),
    (E.threshold_sweep_by_run, E.THRESHOLD_SWEEP_BY_RUN_SQL, ["run_id", "threshold"]),
    (E.log_loss_by_run, E.LOG_LOSS_BY_RUN_SQL, ["run_id"]),
    (E.auc_by_segment, E.AUC_BY_SEGMENT_SQL, ["run_id", "purpose", "is_total"]),
    (E.rate_as_score_auc, E.RATE_AS_SCORE_AUC_SQL, ["grade"]),
    (E.score_calibration_by_run, E.SCORE_CALIBRATION_BY_RUN_SQL, ["run_id", "bin"]),
    (PO.decision_rewards, PO.DECISION_REWARDS_SQL, ["decision_id"]),
    (PO.logged_policy_value, PO.LOGGED_POLICY_VALUE_SQL, ["policy_id"]),
    (PO.approval_rate_by_policy, PO.APPROVAL_RATE_BY_POLICY_SQL, ["policy_id"]),
    (PO.threshold_policy_decisions, PO.THRESHOLD_POLICY_DECISIONS_SQL, ["run_id", "loan_id", "policy_id"]),
    (PO.compare_policies, PO.COMPARE_POLICIES_SQL, ["policy_a", "policy_b", "action_a", "action_b"]),
    (PO.matched_policy_value, PO.MATCHED_POLICY_VALUE_SQL, ["run_id", "policy_id"]),
    (PO.ips_policy_value, PO.IPS_POLICY_VALUE_SQL, ["run_id", "policy_id"]),
    (PO.threshold_policy_value_sweep, PO.THRESHOLD_POLICY_VALUE_SWEEP_SQL, ["run_id", "threshold"]),
    (PO.policy_baselines, PO.POLICY_BASELINES_SQL, ["policy"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    tol = 1e-3 if fn is E.approx_roc_auc_by_run else 1e-9
    assert_rows_match(fn(spark, d), duck_for(d).sql(sql), key=key, rel=1e-7, abs_tol=tol)
