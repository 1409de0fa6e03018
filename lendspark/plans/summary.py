"""One row of headline figures from the records that the model and policy jobs keep."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.plans.models import CONFIG_SCHEMA, EVALUATION_SCHEMA
from lendspark.sources.store import path_exists, published, stable_home


def run_summary(spark: SparkSession, tables_dir: str, model_home: str | None = None,
                policy_home: str | None = None) -> DataFrame:
    """Configuration, test AUC, best F1 and threshold of the last evaluated network, and the
    value of the learned policy. Nothing is trained or scored: a stage that has left no
    record has NULL columns, and the result always has one row."""
    evaluations = os.path.join(model_home or stable_home(spark, tables_dir, "network_grid"), "evaluations")
    records = (spark.read.schema(EVALUATION_SCHEMA).json(evaluations) if path_exists(spark, evaluations)
               else spark.createDataFrame([], EVALUATION_SCHEMA))
    figures = ["config", "test_auc", "test_f1", "best_threshold"]
    last = records.agg(F.max_by(F.struct(*figures), "evaluated_at").alias("last")).select(
        *[F.col("last")[c].alias(c) for c in figures])

    policy = published(spark, policy_home or stable_home(spark, tables_dir, "cql_policy"))
    metrics = policy and published(spark, os.path.join(policy, "metrics"))
    value = None
    if metrics:
        row = spark.read.schema("expected_reward_test double").json(metrics).first()
        value = row and row["expected_reward_test"]
    return last.select(F.col("config").cast(CONFIG_SCHEMA).alias("config"), *figures[1:],
                       F.lit(value).cast("double").alias("policy_value"))
