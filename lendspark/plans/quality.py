"""Validation jobs: split an input table into clean rows and a quarantine with reasons.

Each key's first copy is checked in a fixed order of rules and gets the first
failing reason, or 'valid'; further copies of the key get 'repeat'. Clean rows
and quarantined rows are written as tables under an output folder, and the job
returns the count per reason, which sums to the input row count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.session import materialize, work_dir
from lendspark.sources.tables import read_table

REPEAT = "repeat"
VALID = "valid"


def _first_failure(rules: list[tuple[str, object]]):
    expr = F.lit(VALID)
    for reason, failed in reversed(rules):
        expr = F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def _split_and_write(checked: DataFrame, columns: list[str], out_dir: str) -> None:
    """Write checked rows with 'valid' to ``clean`` and every other row, copies
    included, to ``quarantine``. ``checked`` has one row per key with ``_copies``."""
    checked = materialize(checked)  # both tables are written from one run of the checks
    checked.where(F.col("reason") == VALID).select(*columns).write.mode("errorifexists").parquet(
        os.path.join(out_dir, "clean"))
    # Rejected first copies, plus every further copy of each key with reason 'repeat'.
    repeats = F.array_repeat(F.lit(REPEAT), (F.col("_copies") - 1).cast("int"))
    first = F.when(F.col("reason") == VALID, F.array().cast("array<string>")).otherwise(F.array("reason"))
    checked.select(*columns, F.explode(F.concat(first, repeats)).alias("reason")).write.mode(
        "errorifexists").parquet(os.path.join(out_dir, "quarantine"))


def _written_counts(spark: SparkSession, out_dir: str, by: list[str]) -> DataFrame:
    """Rows per reason over the written clean and quarantine tables."""
    clean = spark.read.parquet(os.path.join(out_dir, "clean")).select(*by, F.lit(VALID).alias("reason"))
    quarantine = spark.read.parquet(os.path.join(out_dir, "quarantine")).select(*by, "reason")
    return clean.unionByName(quarantine).groupBy(*by, "reason").agg(F.count(F.lit(1)).alias("rows"))


def _copies(df: DataFrame) -> DataFrame:
    """One row per key with its copy count: rows that share a key are identical."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def decision_log_validation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Check each logged decision; write clean decisions and a quarantine; count reasons."""
    log = read_table(spark, tables_dir, "decision_log")
    columns = log.columns
    per = _copies(log)
    loan_ids = read_table(spark, tables_dir, "loan_records").select(F.col("id").alias("_loan")).distinct()
    # The policy table is fixed and small; the loan ids are a distinct key set joined by hash.
    pol = read_table(spark, tables_dir, "policies").select(F.col("policy_id").alias("_pid"), "kind")
    j = (per.join(loan_ids, F.col("loan_id") == F.col("_loan"), "left")
         .join(F.broadcast(pol), F.col("policy_id") == F.col("_pid"), "left"))
    a, p = F.col("action"), F.col("propensity")
    reason = _first_failure([
        ("unknown_loan", F.col("_loan").isNull()),
        ("unknown_policy", F.col("_pid").isNull()),
        ("missing_action", a.isNull()),
        ("bad_action", ~a.isin(0, 1)),
        ("bad_propensity", p.isNull() | F.isnan(p) | (p < 0) | (p > 1)),
        ("inconsistent_propensity", (F.col("kind") != "stochastic") & (p != a.cast("double"))),
    ])
    checked = j.select(*columns, "_copies", reason.alias("reason"))
    out_dir = output or work_dir(spark, "decision_log_validation")
    _split_and_write(checked, columns, out_dir)
    return _written_counts(spark, out_dir, [])


DECISION_LOG_VALIDATION_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM decision_log GROUP BY ALL),
l AS (SELECT DISTINCT id FROM loan_records),
r AS (SELECT c.copies, CASE
        WHEN l.id IS NULL THEN 'unknown_loan'
        WHEN p.policy_id IS NULL THEN 'unknown_policy'
        WHEN c.action IS NULL THEN 'missing_action'
        WHEN c.action NOT IN (0, 1) THEN 'bad_action'
        WHEN c.propensity IS NULL OR isnan(c.propensity) OR c.propensity < 0 OR c.propensity > 1 THEN 'bad_propensity'
        WHEN p.kind <> 'stochastic' AND c.propensity <> c.action THEN 'inconsistent_propensity'
        ELSE 'valid' END AS reason
      FROM c LEFT JOIN l ON c.loan_id = l.id LEFT JOIN policies p ON c.policy_id = p.policy_id),
u AS (SELECT reason, count(*) AS rows FROM r GROUP BY reason
      UNION ALL SELECT 'repeat', sum(copies - 1) FROM r)
SELECT reason, CAST(sum(rows) AS BIGINT) AS rows FROM u GROUP BY reason HAVING sum(rows) > 0
"""


def score_table_validation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Check each (run, loan) score; write clean scores and a quarantine; count per run and reason."""
    scores = read_table(spark, tables_dir, "model_scores")
    columns = scores.columns
    per = _copies(scores)
    loan_ids = read_table(spark, tables_dir, "loan_records").select(F.col("id").alias("_loan")).distinct()
    runs = read_table(spark, tables_dir, "training_runs").select(F.col("run_id").alias("_run")).distinct()
    j = (per.join(runs, F.col("run_id") == F.col("_run"), "left")
         .join(loan_ids, F.col("loan_id") == F.col("_loan"), "left"))
    p = F.col("prob")
    reason = _first_failure([
        ("unknown_run", F.col("_run").isNull()),
        ("unknown_loan", F.col("_loan").isNull()),
        ("missing_prob", p.isNull()),
        ("nan_prob", F.isnan(p)),
        ("out_of_range", (p < 0) | (p > 1)),
    ])
    checked = j.select(*columns, "_copies", reason.alias("reason"))
    out_dir = output or work_dir(spark, "score_table_validation")
    _split_and_write(checked, columns, out_dir)
    return _written_counts(spark, out_dir, ["run_id"])


SCORE_TABLE_VALIDATION_SQL = """
WITH c AS (SELECT run_id, loan_id, any_value(prob) AS prob, count(*) AS copies FROM model_scores GROUP BY ALL),
l AS (SELECT DISTINCT id FROM loan_records),
r AS (SELECT c.run_id, c.copies, CASE
        WHEN t.run_id IS NULL THEN 'unknown_run'
        WHEN l.id IS NULL THEN 'unknown_loan'
        WHEN c.prob IS NULL THEN 'missing_prob'
        WHEN isnan(c.prob) THEN 'nan_prob'
        WHEN c.prob < 0 OR c.prob > 1 THEN 'out_of_range'
        ELSE 'valid' END AS reason
      FROM c LEFT JOIN training_runs t ON c.run_id = t.run_id LEFT JOIN l ON c.loan_id = l.id),
u AS (SELECT run_id, reason, count(*) AS rows FROM r GROUP BY ALL
      UNION ALL SELECT run_id, 'repeat', sum(copies - 1) FROM r GROUP BY run_id)
SELECT run_id, reason, CAST(sum(rows) AS BIGINT) AS rows FROM u GROUP BY ALL HAVING sum(rows) > 0
"""
