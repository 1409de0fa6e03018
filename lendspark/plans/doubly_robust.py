"""A reward model learnt from logged approvals, and the policy values that build on it.

The model is a ridge regression of an approval's monetary reward on the loan's features.
Loans are dealt to folds, and each fold is predicted by a model of the others, so a loan's
own reward never enters its prediction. One pass sums the moments of every fold on the
executors; penalties are then compared, and all models solved, from these sums alone.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.rewards import reward_monetary
from lendspark.plans.evaluation import clean_scores
from lendspark.plans.features import published_features
from lendspark.plans.policy import (POLICY_VS_LOG_CTE, logged_policy_rewards, threshold_policies,
                                    with_threshold_policies)
from lendspark.session import joined_by_merge, materialize, ship_package
from lendspark.sources.store import build_once, stable_home

FOLDS = 5
#: Ridge penalties to choose from, in loans; the last one leaves only the mean reward.
PENALTIES = (10.0, 100.0, 1e3, 1e4, 1e5, math.inf)
MODEL_SCHEMA = "fold int, penalty double, weights array<double>"


def fold_moments(rows: DataFrame, width: int) -> np.ndarray:
    """For each fold the sums of products of (1, features, reward), from ``fold``,
    ``features`` and ``reward`` of the approvals with a known reward."""
    size = width + 2

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size))
        for batch in batches:
            if batch.num_rows:
                x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, width)
                x = np.column_stack([np.ones(len(x)), x, batch.column("reward").to_numpy()])
                fold = batch.column("fold").to_numpy()
                for k in range(FOLDS):
                    total[k] += x[fold == k].T @ x[fold == k]
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    ship_package(rows.sparkSession)
    sums = np.zeros(FOLDS * size * size)
    known = rows.where((F.col("action") == 1) & F.col("reward").isNotNull()).select("fold", "features", "reward")
    for row in known.mapInArrow(summed, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        sums[row["at"]] = row["value"]
    return sums.reshape(FOLDS, size, size)


def ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
    """Intercept and weights; the intercept is not penalised. Without rows all are zero."""
    products, targets = moments[:-1, :-1], moments[:-1, -1]
    weights = np.zeros(len(targets))
    if products[0, 0] == 0:
        return weights
    if math.isinf(penalty):
        weights[0] = targets[0] / products[0, 0]
        return weights
    return np.linalg.solve(products + penalty * np.diag([0.0] + [1.0] * (len(targets) - 1)), targets)


def squared_error(weights: np.ndarray, moments: np.ndarray) -> float:
    """Sum of squared errors of ``weights`` on the rows behind ``moments``."""
    gap = np.append(-weights, 1.0)
    return float(gap @ moments @ gap)


def best_penalty(folds: np.ndarray) -> float:
    """The penalty with the least error on each fold when fitted on the others."""
    total = folds.sum(0)
    return min(PENALTIES, key=lambda p: sum(squared_error(ridge(total - m, p), m) for m in folds))


def fit_reward_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each loan decided by the randomised policy earns if it is approved.

    One row per loan with its logged action and reward; ``predicted`` is known for denied
    loans as well. The models are saved once per set of tables, one per fold.
    """
    features = published_features(spark, tables_dir).table.select(F.col("id").alias("loan_id"), "features")
    rows = materialize(
        logged_policy_rewards(spark, tables_dir).select("loan_id", "action", "reward").join(joined_by_merge(features), "loan_id")
        .withColumn("fold", F.pmod(F.xxhash64("loan_id", F.lit("reward")), F.lit(FOLDS)).cast("int")))

    def build(out: str) -> None:
        moments = fold_moments(rows, len(published_features(spark, tables_dir).state.feature_names))
        models = []
        for k in range(FOLDS):
            others = np.delete(moments, k, axis=0)
            penalty = best_penalty(others)
            models.append((k, penalty, ridge(others.sum(0), penalty).tolist()))
        spark.createDataFrame(models, MODEL_SCHEMA).coalesce(1).write.parquet(out)

    # The model depends on the decisions as well as on the loans.
    log = stable_home(spark, tables_dir, "log", "decision_log").split("/")[-2]
    saved = build_once(spark, stable_home(spark, tables_dir, os.path.join("reward_model", log)), build)
    models = spark.read.schema(MODEL_SCHEMA).parquet(saved)
    products = F.zip_with(F.concat(F.array(F.lit(1.0)), F.col("features")), "weights", lambda x, w: x * w)
    return rows.join(F.broadcast(models), "fold").select(
        "loan_id", "action", "reward", F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("predicted"))


def doubly_robust_policy_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doubly robust value of each threshold policy per scoring run.

    DR = mean of [model reward of the policy's action + w x (logged reward - model reward of
    the logged action)], with w the inverse-propensity weight of a logged action that agrees
    with the policy (Dudik, Langford and Li, 2011). The model reward of an approval is that
    of ``fit_reward_model``, of a denial 0. Also reported: the model-only (direct method)
    and IPS estimates, and the realised value from known outcomes.
    """
    log = logged_policy_rewards(spark, tables_dir).join(
        fit_reward_model(spark, tables_dir).select("loan_id", "predicted"), "loan_id")
    policies = with_threshold_policies(clean_scores(spark, tables_dir), threshold_policies(spark, tables_dir))
    p = F.col("propensity")
    usable = (p.isNotNull() & (p > 0) & (p < 1) & F.col("loan_amnt").isNotNull()
              & F.col("int_rate_pct").isNotNull())
    model_pi = F.when(F.col("pi") == 1, F.col("predicted")).otherwise(F.lit(0.0))
    model_log = F.when(F.col("action") == 1, F.col("predicted")).otherwise(F.lit(0.0))
    w = F.when(F.col("pi") == F.col("action"),
               F.when(F.col("action") == 1, 1.0 / p).otherwise(1.0 / (1.0 - p))).otherwise(F.lit(0.0))
    average = lambda value: F.avg(F.when(usable, value))
    return policies.select("run_id", "loan_id", "policy_id", "pi").join(log, "loan_id").groupBy("run_id", "policy_id").agg(
        F.count_if(usable).alias("n"), F.count_if(~usable).alias("n_excluded"),
        average(model_pi + w * (F.col("reward") - model_log)).alias("dr"), average(model_pi).alias("dm"),
        average(w * F.col("reward")).alias("ips"),
        average(reward_monetary("pi", "target", "loan_amnt", "int_rate_pct")).alias("realised"))


#: The same values, given a table ``predicted_rewards`` with the reward model's predictions.
DOUBLY_ROBUST_POLICY_VALUE_SQL = f"""
WITH {POLICY_VS_LOG_CTE},
u AS (SELECT j.*, m.predicted AS am,
             (propensity IS NOT NULL AND propensity > 0 AND propensity < 1 AND loan_amnt IS NOT NULL
              AND int_rate_pct IS NOT NULL) AS use,
             CASE WHEN pi = j.action THEN CASE WHEN j.action = 1 THEN 1.0 / propensity ELSE 1.0 / (1 - propensity) END
                  ELSE 0.0 END AS w,
             CASE WHEN pi = 0 THEN 0.0 WHEN target = 0 THEN loan_amnt * int_rate_pct / 100
                  WHEN target = 1 THEN -loan_amnt END AS realised
      FROM j JOIN predicted_rewards m USING (loan_id))
SELECT run_id, policy_id, count(CASE WHEN use THEN 1 END) AS n, count(CASE WHEN NOT use THEN 1 END) AS n_excluded,
       avg(CASE WHEN use THEN (CASE WHEN pi = 1 THEN am ELSE 0 END)
                + w * (reward - CASE WHEN action = 1 THEN am ELSE 0 END) END) AS dr,
       avg(CASE WHEN use THEN (CASE WHEN pi = 1 THEN am ELSE 0 END) END) AS dm,
       avg(CASE WHEN use THEN w * reward END) AS ips,
       avg(CASE WHEN use THEN realised END) AS realised
FROM u GROUP BY run_id, policy_id
"""
