"""Drift, later years, cash flows and denial reasons against reference SQL and their laws."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lendspark.plans import cashflow, monitoring, reasons
from lendspark.sources.tables import read_table
from tests.compare import assert_rows_match
from tests.conftest import duck_for

CASES = [
    (cashflow.discounted_cashflow_reward, cashflow.DISCOUNTED_CASHFLOW_REWARD_SQL, ["id"]),
    (monitoring.population_stability_by_month, monitoring.POPULATION_STABILITY_SQL, ["month", "field"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    assert_rows_match(fn(spark, d), duck_for(d).sql(sql), key=key, rel=1e-7, abs_tol=1e-7)


def test_later_loans_leave_earlier_years_alone(spark, sf0001):
    whole = {r["test_year"]: r for r in monitoring.out_of_time_validation(spark, sf0001).collect()}
    last = max(whole)
    root = tempfile.mkdtemp(prefix="years-")
    read_table(spark, sf0001, "loan_records").where(F.year("issued_at") < last).write.parquet(
        os.path.join(root, "loan_records.parquet"))
    part = {r["test_year"]: r for r in monitoring.out_of_time_validation(spark, root).collect()}
    assert set(part) == set(whole) - {last} and part
    for year, row in part.items():
        assert (row["n_train"], row["n_test"]) == (whole[year]["n_train"], whole[year]["n_test"])
        assert math.isclose(row["mean_prob"], whole[year]["mean_prob"], rel_tol=1e-5)
        assert math.isclose(row["auc"], whole[year]["auc"], abs_tol=1e-3)


def test_contributions_sum_to_the_log_odds(spark, sf0001):
    rows = reasons.field_contributions(spark, sf0001).collect()
    gaps = [math.log(r["prob"] / (1 - r["prob"])) - sum(f["contribution"] for f in r["fields"]) for r in rows]
    assert {len(r["fields"]) for r in rows} == {11}
    assert max(gaps) - min(gaps) < 1e-6

    found = defaultdict(list)
    for r in reasons.denial_reasons(spark, sf0001).orderBy("id", "rank").collect():
        found[r["id"]].append((r["rank"], r["field"], r["contribution"]))
    for r in rows:
        want = sorted((-f["contribution"], f["field"]) for f in r["fields"] if f["contribution"] > 0)[:4]
        want = want if r["prob"] >= reasons.DENIAL_THRESHOLD else []
        assert found.get(r["id"], []) == [(i, f, -c) for i, (c, f) in enumerate(want, 1)]
