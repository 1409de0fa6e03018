"""Structured Streaming jobs: latest servicing status, decision monitoring, loan scoring.

Each job reads its table as a file stream and folds every micro-batch into bucketed tables:
the ids met so far, and what the job keeps of them. A row whose id is stored already is a
redelivery, however late it comes, so no ids pile up in memory, and a batch reads and
rewrites only the buckets that it touches. Ids and results are committed together. A batch
that is replayed after a stop finds its ids and changes nothing, so every job can be stopped
and restarted with the same final result.

Results do not depend on how rows fall into batches: every aggregate is order-free (counts,
sums and max of an ordering struct).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.calendar import utc_date
from lendspark.plans.models import SCORING_INPUTS, model_run_id, score_prepared_loans, scoring_model
from lendspark.plans.status import NEWEST_TYPE, latest_per_loan, usable_updates
from lendspark.session import work_dir
from lendspark.sources.buckets import BucketedTables
from lendspark.sources.tables import distinct_rows
from lendspark.streaming.sinks import read_stream, run_available

LATEST_TABLES = {"latest": f"loan_id long, newest {NEWEST_TYPE}, n_updates long", "applied": "update_id long, loan_id long"}
MONITOR_SUMS = ["n_decisions", "n_approved", "n_missing_action", "_psum", "_pn", "n_bad_propensity"]
MONITOR_TABLES = {"daily": "policy_id int, day date, n_decisions long, n_approved long, n_missing_action long, "
                           "_psum double, _pn long, n_bad_propensity long",
                  "counted": "decision_id long, day date"}
SCORE_TABLES = {"scores": "run_id long, loan_id long, prob double"}


def _fold(stream: DataFrame, home: str, schemas: dict[str, str],
          fold: Callable[[BucketedTables, DataFrame], None]) -> BucketedTables:
    """Pass every available micro-batch to ``fold`` with the tables under ``home``; returns these."""
    tables = os.path.join(home, "tables")
    run_available(stream.writeStream.option("checkpointLocation", os.path.join(home, "checkpoint")).foreachBatch(
        lambda batch, _: fold(BucketedTables(batch.sparkSession, tables, schemas), batch)))
    return BucketedTables(stream.sparkSession, tables, schemas)


def fold_statuses(tables: BucketedTables, batch: DataFrame) -> None:
    """Add a batch of status updates to each loan's latest update and number of updates."""
    fresh = tables.unseen(usable_updates(batch), "update_id", "loan_id", ["applied"])
    touched = tables.touched(fresh, "loan_id")
    if touched:
        latest = (latest_per_loan(fresh).unionByName(tables.read("latest", touched))
                  .groupBy("loan_id").agg(F.max("newest").alias("newest"), F.sum("n_updates").alias("n_updates")))
        tables.commit("loan_id", touched, {"latest": latest}, {"applied": fresh.select("update_id", "loan_id")})


def latest_status_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain each loan's latest status from the status feed read as a stream."""
    updates = read_stream(spark, tables_dir, "status_updates", max_files_per_trigger)
    tables = _fold(updates, output or work_dir(spark, "latest_status"), LATEST_TABLES, fold_statuses)
    return tables.read("latest").select("loan_id", "newest.update_id", "newest.loan_status", "newest.event_time", "n_updates")


def daily_figures(decisions: DataFrame) -> DataFrame:
    """Per policy and UTC day: decision counts, approvals, missing actions and propensity quality."""
    p = F.col("propensity")
    good = p.isNotNull() & ~F.isnan(p) & (p >= 0) & (p <= 1)
    return decisions.groupBy("policy_id", "day").agg(
        F.count(F.lit(1)).alias("n_decisions"), F.count_if(F.col("action") == 1).alias("n_approved"),
        F.count_if(F.col("action").isNull()).alias("n_missing_action"),
        F.sum(F.when(good, p)).alias("_psum"), F.count_if(good).alias("_pn"),
        F.count_if(~good | p.isNull()).alias("n_bad_propensity"))


def fold_decisions(tables: BucketedTables, batch: DataFrame) -> None:
    """Add a batch of decisions to the daily figures. Buckets go by day, so old days stay untouched."""
    rows = distinct_rows(batch.withColumn("day", utc_date("decided_at")), "decision_id")
    fresh = tables.unseen(rows, "decision_id", "day", ["counted"])
    touched = tables.touched(fresh, "day")
    if touched:
        daily = (daily_figures(fresh).unionByName(tables.read("daily", touched))
                 .groupBy("policy_id", "day").agg(*[F.sum(name).alias(name) for name in MONITOR_SUMS]))
        tables.commit("day", touched, {"daily": daily}, {"counted": fresh.select("decision_id", "day")})


def decision_monitor_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily decision counts, approval rates and propensity quality per policy, from the log as a stream."""
    decisions = read_stream(spark, tables_dir, "decision_log", max_files_per_trigger)
    tables = _fold(decisions, output or work_dir(spark, "decision_monitor"), MONITOR_TABLES, fold_decisions)
    decided = F.col("n_decisions") - F.col("n_missing_action")
    return tables.read("daily").select(
        "policy_id", "day", "n_decisions", "n_approved", "n_missing_action",
        F.when(decided > 0, F.col("n_approved") / decided).alias("approval_rate"),
        F.when(F.col("_pn") > 0, F.col("_psum") / F.col("_pn")).alias("mean_propensity"), "n_bad_propensity")


def score_loans_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Score loans as they arrive with the saved preparation and model; each id is written once.

    The stream keeps the model that it started with in its folder, so all its scores come
    from one model.
    """
    home = output or work_dir(spark, "score_stream")
    _, state, model = scoring_model(spark, tables_dir, os.path.join(home, "scoring_model"))

    def fold_loans(tables: BucketedTables, batch: DataFrame) -> None:
        rows = distinct_rows(batch, "id").withColumn("loan_id", F.col("id"))
        fresh = tables.unseen(rows, "loan_id", "loan_id", ["scores"])
        touched = tables.touched(fresh, "loan_id")
        if touched:
            scores = score_prepared_loans(fresh, state, model, model_run_id(model, state))
            tables.commit("loan_id", touched, {}, {"scores": scores})

    loans = read_stream(spark, tables_dir, "loan_records", max_files_per_trigger).select("id", *SCORING_INPUTS)
    return _fold(loans, home, SCORE_TABLES, fold_loans).read("scores")


DECISION_MONITOR_SQL = """
WITH d AS (SELECT DISTINCT * FROM decision_log)
SELECT policy_id, CAST(decided_at AS DATE) AS day, count(*) AS n_decisions,
       count(CASE WHEN action = 1 THEN 1 END) AS n_approved,
       count(CASE WHEN action IS NULL THEN 1 END) AS n_missing_action,
       CASE WHEN count(*) - count(CASE WHEN action IS NULL THEN 1 END) > 0
            THEN count(CASE WHEN action = 1 THEN 1 END) / (count(*) - count(CASE WHEN action IS NULL THEN 1 END)) END
         AS approval_rate,
       avg(CASE WHEN propensity >= 0 AND propensity <= 1 AND NOT isnan(propensity) THEN propensity END) AS mean_propensity,
       count(CASE WHEN propensity IS NULL OR isnan(propensity) OR propensity < 0 OR propensity > 1 THEN 1 END)
         AS n_bad_propensity
FROM d GROUP BY policy_id, CAST(decided_at AS DATE)
"""
