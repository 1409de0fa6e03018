"""Expected profit, borrower histories and the quarterly replay against reference SQL and their laws."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lendspark.operators.isotonic import isotonic
from lendspark.plans import backtest, history, profit
from lendspark.sources.tables import read_table
from tests.compare import assert_rows_match
from tests.conftest import duck_for


def test_profit_decisions_match_reference_sql(spark, sf0001):
    got = profit.profit_policy_decisions(spark, sf0001)
    assert_rows_match(got, duck_for(sf0001).sql(profit.PROFIT_POLICY_SQL), key=["run_id", "loan_id"])


def test_calibrated_probabilities_sum_to_the_defaults(spark, odd_dir):
    got = profit.profit_policy_decisions(spark, odd_dir)
    loans = profit.loans_with_target(spark, odd_dir, []).withColumnRenamed("id", "loan_id")
    for r in got.join(loans, "loan_id").groupBy("run_id").agg(F.sum("calibrated").alias("p"), F.sum("target").alias("n")).collect():
        assert math.isclose(r.p, r.n, rel_tol=1e-9)


def test_isotonic_of_ties_missing_labels_and_scores_outside_the_labelled(spark):
    rows = [(1, 0.1, None), (1, 0.2, 1), (1, 0.3, 0), (1, 0.3, 0), (1, 0.4, None), (1, 0.5, 1), (1, 0.9, None), (2, 0.5, None)]
    got = {(r.g, r.s): r.calibrated for r in isotonic(spark.createDataFrame(rows, "g long, s double, y int"), "g", "s", "y").collect()}
    third = pytest.approx(1 / 3)
    assert got == {(1, 0.1): third, (1, 0.2): third, (1, 0.3): third, (1, 0.4): third, (1, 0.5): 1.0, (1, 0.9): 1.0, (2, 0.5): None}
    assert isotonic(spark.createDataFrame([], "g long, s double, y int"), "g", "s", "y").count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_borrower_history_matches_reference_sql(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    assert_rows_match(history.borrower_history(spark, d), duck_for(d).sql(history.BORROWER_HISTORY_SQL), key=["id"])


def test_history_model_scores_every_loan_and_is_saved(spark, sf0001):
    out = tempfile.mkdtemp(prefix="history-")
    rows = history.score_with_borrower_history(spark, sf0001, out).collect()
    assert len(rows) == read_table(spark, sf0001, "loan_records").select("id").distinct().count()
    assert all(0 < r.prob < 1 for r in rows)
    # An unpenalised intercept makes the probabilities of the labelled loans sum to their defaults.
    target = {r.id: r.target for r in history.loans_with_target(spark, sf0001, []).collect()}
    assert math.isclose(sum(r.prob for r in rows if r.id in target), sum(target.values()), rel_tol=1e-6)
    assert sorted(os.listdir(out)) == ["model", "preparation"]


def test_later_updates_leave_earlier_quarters_alone(spark, sf0001):
    out = tempfile.mkdtemp(prefix="replay-")
    whole = sorted(backtest.policy_backtest(spark, sf0001, os.path.join(out, "whole")).collect())
    assert whole[0].n_train == 0 and whole[0].approval_rate == 1 and whole[0].policy_value == whole[0].approve_all_value
    assert any(r.approval_rate < 1 for r in whole)
    cut = whole[len(whole) // 2].quarter
    tables = os.path.join(out, "tables")
    for name, column in (("loan_records", None), ("status_updates", "received_at")):
        table = read_table(spark, sf0001, name)
        table = table if column is None else table.where(F.col(column) < F.lit(cut))
        table.write.parquet(os.path.join(tables, f"{name}.parquet"))
    part = sorted(backtest.policy_backtest(spark, tables, os.path.join(out, "part")).collect())
    for a, b in zip(whole, part, strict=True):
        assert a.n_loans == b.n_loans
        if a.quarter <= cut:
            assert (a.n_train, a.approval_rate) == (b.n_train, b.approval_rate)

    # Training loans of the last quarter, counted from the decisions and the updates.
    updates = backtest.first_outcomes(spark, sf0001).where(F.col("known_on") < F.lit(whole[-1].quarter))
    earlier = [os.path.join(out, "whole", f"decided-{r.quarter}") for r in whole[:-1]]
    assert spark.read.parquet(*earlier).where("action = 1").select("id").join(updates, "id").count() == whole[-1].n_train
