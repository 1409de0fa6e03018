"""Expected charge-offs against reference SQL and by hand."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from lendspark.plans import forecast
from tests.compare import assert_rows_match
from tests.conftest import duck_for


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_forecast_matches_sql(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    got = forecast.charge_off_forecast(spark, d)
    assert_rows_match(got, duck_for(d).sql(forecast.CHARGE_OFF_FORECAST_SQL), key=["loan_id"])


def test_losses_follow_the_balances(spark):
    """Made-up statements: half of what is late by a month is lost the month after, the rest is repaid."""
    day = lambda month: datetime.datetime(2018, month, 28)
    rows = [(1, day(1), 300.0, 10), (1, day(2), 290.0, 200), (2, day(1), 300.0, 1), (3, day(1), 50.0, 0), (3, day(2), 40.0, 0),
            (4, day(2), 80.0, 30), (5, day(2), float("nan"), 0), (6, day(2), 70.0, 500), (7, day(1), 9.0, None), (7, day(2), 9.0, 31)]
    root, out = tempfile.mkdtemp(prefix="statements-"), tempfile.mkdtemp(prefix="forecast-")
    spark.createDataFrame(rows, "loan_id long, statement_at timestamp, balance double, days_past_due int").write.parquet(
        f"{root}/loan_statements.parquet")
    got = {tuple(r) for r in forecast.charge_off_forecast(spark, root, out).collect()}
    assert got == {(3, 0, 40.0, 0.0), (4, 1, 80.0, 40.0), (7, 2, 9.0, 0.0)}
    rates = {tuple(r) for r in spark.read.parquet(f"{out}/roll_rates").collect()}
    assert rates == {(1, "5", 0.5), (1, "closed", 0.5), (0, "0", 1.0)}
