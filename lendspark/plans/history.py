"""The default model with each borrower's record of earlier loans.

Only what was known when a loan was issued counts, so a later loan or status update never
changes an earlier loan's features.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.labels import label_broad
from lendspark.ml.logistic import fit_logistic, linear_prob
from lendspark.ml.preparation import CATEGORICALS, FULL_NUMERICS, apply_preparation
from lendspark.operators.ranking import prefix_counts
from lendspark.plans.common import loans_with_target
from lendspark.plans.features import published_features
from lendspark.plans.sql_views import LOANS_CTE
from lendspark.session import materialize, work_dir
from lendspark.sources.tables import distinct_loans, read_table

COUNTS = ["prior_loans", "prior_defaults", "prior_paid"]


def borrower_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id`` and the number of the borrower's earlier loans: all, known defaulted, known paid.

    An earlier loan's outcome counts from the moment at which the loan was issued and the
    outcome received. Counts are then running totals over each borrower's moments, so no loan
    is paired with another, and a borrower with many loans is spread over tasks.
    """
    loans = materialize(distinct_loans(spark, tables_dir, ["member_id", "issued_at"]).select(
        "id", "member_id", F.unix_micros("issued_at").alias("at")))
    outcome, received = label_broad("loan_status"), F.unix_micros("received_at")
    outcomes = read_table(spark, tables_dir, "status_updates").groupBy(F.col("loan_id").alias("id")).agg(
        F.min(F.when(outcome == 1, received)).alias("defaulted"), F.min(F.when(outcome == 0, received)).alias("paid"))
    known = lambda column: F.when(F.col(column).isNotNull(), F.greatest("at", column))
    moments = loans.join(outcomes, "id", "left").select("member_id", F.explode(F.array(
        F.struct(F.col("at"), F.lit("prior_loans").alias("kind")),
        F.struct(known("defaulted").alias("at"), F.lit("prior_defaults").alias("kind")),
        F.struct(known("paid").alias("at"), F.lit("prior_paid").alias("kind")))).alias("m")).where("m.at IS NOT NULL")
    totals = moments.groupBy("member_id", "m.at").agg(*[F.count_if(F.col("m.kind") == c).alias(c) for c in COUNTS])
    before = prefix_counts(totals, ["member_id"], "at", COUNTS)
    return loans.join(before, ["member_id", "at"], "left").select(
        "id", *[F.coalesce(f"{c}_before", F.lit(0)).alias(c) for c in COUNTS])


def score_with_borrower_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Each loan's counts of earlier loans, and its default probability from a model that
    also sees them. The model and its preparation are saved under ``output``."""
    names = [f"log_{c}" for c in COUNTS]
    loans = materialize(loans_with_target(spark, tables_dir, FULL_NUMERICS + CATEGORICALS, labelled_only=False)
                        .join(borrower_history(spark, tables_dir), "id")
                        .select("*", *[F.log1p(c).alias(n) for c, n in zip(COUNTS, names, strict=True)]))
    labelled = loans.where("target IS NOT NULL")
    scale = labelled.agg(*[F.avg(n).alias(n) for n in names], *[F.stddev_pop(n).alias(f"{n}_std") for n in names]).first()
    state = published_features(spark, tables_dir).state
    state = replace(state, numerics=[*state.numerics, *names], mean=state.mean | {n: scale[n] for n in names},
                    median=state.median | dict.fromkeys(names, 0.0),
                    std=state.std | {n: scale[f"{n}_std"] or 1.0 for n in names})
    model = fit_logistic(apply_preparation(labelled, state, keep=["target"]))
    home = output or work_dir(spark, "history_model")
    state.save(os.path.join(home, "preparation"), spark)
    model.save(spark, os.path.join(home, "model"))
    return apply_preparation(loans, state, keep=["id", *COUNTS]).select("id", *COUNTS, linear_prob(model).alias("prob"))


BORROWER_HISTORY_SQL = f"""
WITH {LOANS_CTE},
known AS (SELECT loan_id, min(received_at) FILTER (contains(loan_status, 'Fully Paid')) AS paid,
                 min(received_at) FILTER (NOT contains(loan_status, 'Fully Paid') AND (
                   contains(loan_status, 'Charged Off') OR contains(loan_status, 'Default')
                   OR contains(loan_status, 'Does not meet the credit policy'))) AS defaulted
          FROM status_updates GROUP BY loan_id)
SELECT l.id, count(e.id) AS prior_loans, count(*) FILTER (k.defaulted < l.issued_at) AS prior_defaults,
       count(*) FILTER (k.paid < l.issued_at) AS prior_paid
FROM lab l LEFT JOIN lab e ON e.member_id = l.member_id AND e.issued_at < l.issued_at
LEFT JOIN known k ON k.loan_id = e.id
GROUP BY l.id
"""
