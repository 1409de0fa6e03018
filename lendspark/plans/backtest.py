"""The threshold policy replayed quarter by quarter, with only what was known at the time."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.calendar import utc_date
from lendspark.functions.labels import label_broad
from lendspark.functions.rewards import reward_monetary
from lendspark.ml.logistic import fit_logistic, linear_prob
from lendspark.ml.preparation import CATEGORICALS, FULL_NUMERICS, apply_preparation, fit_preparation
from lendspark.plans.common import loans_with_target
from lendspark.session import materialize, work_dir
from lendspark.sources.tables import read_table

#: Loans with a default probability below this are approved.
APPROVAL_THRESHOLD = 0.26


def first_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id``, ``outcome`` and the date ``known_on`` of each loan's first received paid or
    defaulted status; the update with the highest id wins a tie."""
    updates = read_table(spark, tables_dir, "status_updates").select(
        F.col("loan_id").alias("id"), label_broad("loan_status").alias("outcome"), "received_at", "update_id")
    first = F.min_by("outcome", F.struct("received_at", -F.col("update_id")))
    return updates.where("outcome IS NOT NULL").groupBy("id").agg(
        first.alias("outcome"), utc_date(F.min("received_at")).alias("known_on"))


def policy_backtest(spark: SparkSession, tables_dir: str, output: str | None = None,
                    threshold: float = APPROVAL_THRESHOLD) -> DataFrame:
    """One row per quarter: what the policy approved and earned, beside approving all.

    Before each quarter the model is fitted afresh on the loans approved so far whose outcome
    was known by then; outcomes of denied loans stay unseen. A quarter without both outcomes
    to learn from approves every loan. Fields that no training loan has are left out of that
    quarter's model. Decisions are written under ``output``, a folder for each quarter, and
    there is one fit for each.
    """
    quarter = F.trunc(utc_date("issued_at"), "quarter")
    loans = materialize(
        loans_with_target(spark, tables_dir, [*FULL_NUMERICS, *CATEGORICALS, "issued_at"], labelled_only=False)
        .withColumn("quarter", quarter).drop("issued_at").where("quarter IS NOT NULL")
        .join(first_outcomes(spark, tables_dir), "id", "left"))
    home = output or work_dir(spark, "policy_backtest")
    folder = lambda day: os.path.join(home, f"decided-{day}")
    schema = loans.withColumns({"n_train": F.lit(0).cast("long"), "action": F.lit(0)}).schema
    days = [r["quarter"] for r in loans.select("quarter").distinct().orderBy("quarter").collect()]

    for i, day in enumerate(days):
        state, n_train = None, 0
        if i:
            earlier = spark.read.schema(schema).parquet(*map(folder, days[:i]))
            train = materialize(earlier.where((F.col("action") == 1) & (F.col("known_on") < F.lit(day)))
                                .select(F.col("outcome").alias("target"), *FULL_NUMERICS, *CATEGORICALS))
            seen = train.agg(F.count("*").alias("n"), F.min("target").alias("lo"), F.max("target").alias("hi")).first()
            n_train = seen["n"]
            if seen["lo"] != seen["hi"]:
                state = fit_preparation(train, FULL_NUMERICS, CATEGORICALS)
                state = replace(state, numerics=[c for c in state.numerics if state.mean.get(c) is not None])
                model = fit_logistic(materialize(apply_preparation(train, state, keep=["target"])))
        now = loans.where(F.col("quarter") == F.lit(day))
        action = F.lit(1)
        if state is not None:
            now = apply_preparation(now, state, keep=now.columns)
            action = (linear_prob(model) < threshold).cast("int")
        now.select(*loans.columns, F.lit(n_train).cast("long").alias("n_train"), action.alias("action")).write.parquet(
            folder(day))

    decided = spark.read.schema(schema).parquet(*map(folder, days)) if days else spark.createDataFrame([], schema)
    # NULL where the outcome, the amount or the rate is unknown; such loans have no value.
    approved = F.when(F.col("int_rate_pct").isNotNull(), reward_monetary(F.lit(1), "target", "loan_amnt", "int_rate_pct"))
    return decided.groupBy("quarter").agg(
        F.max("n_train").alias("n_train"), F.count("*").alias("n_loans"), F.avg("action").alias("approval_rate"),
        F.avg(approved * F.col("action")).alias("policy_value"), F.avg(approved).alias("approve_all_value"))
