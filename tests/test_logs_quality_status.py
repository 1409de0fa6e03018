"""Validation, status-merge and training-log jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lendspark.plans import profiling as P
from lendspark.plans import quality as Q
from lendspark.plans import status as S
from lendspark.plans import training_logs as T
from lendspark.sources.tables import distinct_loans, read_table
from tests.compare import assert_rows_match
from tests.conftest import duck_for

CASES = [
    (T.early_stopping_from_history, T.EARLY_STOPPING_FROM_HISTORY_SQL, ["run_id"]),
    (T.best_grid_run, T.BEST_GRID_RUN_SQL, ["experiment"]),
    (T.grid_run_records, T.GRID_RUN_RECORDS_SQL, ["run_id"]),
    (T.cql_training_summary, T.CQL_TRAINING_SUMMARY_SQL, ["run_id", "epoch"]),
    (Q.decision_log_validation, Q.DECISION_LOG_VALIDATION_SQL, ["reason"]),
    (Q.score_table_validation, Q.SCORE_TABLE_VALIDATION_SQL, ["run_id", "reason"]),
    (S.merge_status_updates, S.MERGE_STATUS_UPDATES_SQL, ["id"]),
    (S.status_roll_rates, S.STATUS_ROLL_RATES_SQL, ["month", "from_status", "to_status"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    assert_rows_match(fn(spark, d), duck_for(d).sql(sql), key=key, rel=1e-9)


def test_early_stopping_example(spark):
    # Made-up history for one run: AUC .70, .72, .72, .71, .715, .73 with patience 3.
    rows = [(1, e + 1, v, 0.1 * e, 3) for e, v in enumerate([.70, .72, .72, .71, .715, .73])]
    h = spark.createDataFrame(rows, "run_id long, epoch int, val_auc double, val_f1 double, patience int")
    out = T.replay_early_stopping(h).collect()[0]
    assert (out.best_epoch, out.stop_epoch) == (2, 5)


def test_validation_writes_clean_and_quarantine(spark, sf001):
    out = tempfile.mkdtemp(prefix="validation-") + "/run"
    counts = {r.reason: r.rows for r in Q.decision_log_validation(spark, sf001, output=out).collect()}
    clean = spark.read.parquet(out + "/clean").count()
    quarantine = spark.read.parquet(out + "/quarantine")
    assert clean == counts["valid"]
    assert quarantine.count() == sum(v for k, v in counts.items() if k != "valid")
    total = spark.read.parquet(sf001 + "/decision_log.parquet").count()
    assert sum(counts.values()) == total


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_batches_upsert_to_the_result_of_one_merge(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    home = tempfile.mkdtemp(prefix="merge-") + "/loans"
    loans = distinct_loans(spark, d, ["loan_status"])
    updates = read_table(spark, d, "status_updates")
    batch = F.pmod(F.xxhash64("update_id"), F.lit(3))
    # Half of the loans arrive after their first updates, and the second batch comes twice.
    S.upsert_statuses(spark, loans.where("id % 2 = 0"), updates.where(batch == 2), home)
    for k in (0, 1, 0):
        got = S.upsert_statuses(spark, loans, updates.where(batch == k), home)
    assert_rows_match(got, duck_for(d).sql(S.MERGE_STATUS_UPDATES_SQL), key=["id"])
    assert_rows_match(S.merge_status_updates(spark, d, home), duck_for(d).sql(S.MERGE_STATUS_UPDATES_SQL), key=["id"])


def test_roll_rates_carry_across_days(spark):
    """A loan's moves within a day, across empty days, out of order and redelivered."""
    def ts(d, h):
        return dt.datetime(2016, 1, d, h)

    # (update_id, loan_id, status, event_time, received_at); statuses as the feed spells them.
    rows = [
        (1, 7, "Current", ts(1, 9), ts(1, 10)),
        (2, 7, "Late (16-30 days)", ts(1, 15), ts(1, 16)),
        (3, 7, "Current", ts(5, 9), ts(5, 10)),
        (4, 7, "Late (31-120 days)", ts(20, 9), ts(20, 10)),
        (5, 7, "Late (16-30 days)", ts(3, 9), ts(25, 9)),  # arrives late, took effect on day 3
        (5, 7, "Late (16-30 days)", ts(3, 9), ts(25, 9)),  # redelivered copy
        (6, 7, None, ts(4, 9), ts(4, 10)),
        (7, 8, "Current", ts(31, 23), ts(31, 23)),
        (8, 8, "Charged Off", dt.datetime(2016, 2, 1, 0), dt.datetime(2016, 2, 1, 1)),
        (9, 9, "Current", ts(2, 9), ts(2, 9)),
        (10, 9, "Current", ts(2, 9), ts(2, 10)),  # same effect time, later arrival
    ]
    root = tempfile.mkdtemp(prefix="roll-")
    spark.createDataFrame(rows, "update_id long, loan_id long, loan_status string, event_time timestamp, "
                                "received_at timestamp").withColumn("source", F.lit("feed")).write.parquet(
        os.path.join(root, "status_updates.parquet"))
    assert_rows_match(S.status_roll_rates(spark, root), duck_for(root).sql(S.STATUS_ROLL_RATES_SQL),
                      key=["month", "from_status", "to_status"])


def test_calendar_fields_are_utc_in_any_session_zone(spark, sf001):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert_rows_match(S.status_roll_rates(other, sf001), duck_for(sf001).sql(S.STATUS_ROLL_RATES_SQL),
                      key=["month", "from_status", "to_status"])
    assert_rows_match(P.vintage_default_rate(other, sf001), duck_for(sf001).sql(P.VINTAGE_DEFAULT_RATE_SQL),
                      key=["issue_year", "issue_quarter", "grade"])
