"""Why the default model would deny a loan, in terms of the fields of the application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.parsing import parsed_loan_fields
from lendspark.ml.logistic import LinearModel, linear_prob
from lendspark.ml.preparation import PreparationState, apply_preparation
from lendspark.plans.features import published_features
from lendspark.plans.models import SCORING_INPUTS, scoring_model
from lendspark.sources.tables import distinct_loans

#: Loans with at least this probability of default are denied.
DENIAL_THRESHOLD = 0.26
MOST_REASONS = 4

# The application field behind each numeric feature that has another name.
FIELD_OF = {"term_months": "term", "int_rate_pct": "int_rate", "annual_inc_clean": "annual_inc",
            "log_annual_inc": "annual_inc", "emp_years": "emp_length"}


def field_scores(state: PreparationState, model: LinearModel) -> dict[str, Column]:
    """For each application field, the sum of weight x value over the features made from it."""
    weights = model.weights or [0.0] * len(state.feature_names)
    scores: dict[str, Column] = {}
    for at, name in enumerate(state.numerics):
        field, part = FIELD_OF.get(name, name), F.col("features")[at] * F.lit(weights[at])
        scores[field] = scores[field] + part if field in scores else part
    at = len(state.numerics)
    for field in state.categoricals:
        own = weights[at:at + len(state.levels[field])]
        products = F.zip_with(F.slice("features", at + 1, len(own)), F.array(*map(F.lit, own)).cast("array<double>"),
                              lambda x, w: x * w)
        scores[field] = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
        at += len(own)
    return scores


def field_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id``, ``prob`` and an array of (field, contribution) for every distinct loan.

    A contribution is the field's score less its mean over the labelled loans, so a loan's
    contributions sum to its log odds less the labelled loans' mean log odds.
    """
    _, state, model = scoring_model(spark, tables_dir)
    scores = field_scores(state, model)
    means = published_features(spark, tables_dir).table.agg(*[F.avg(s).alias(f) for f, s in scores.items()]).first()
    parsed = parsed_loan_fields()
    loans = distinct_loans(spark, tables_dir, SCORING_INPUTS).select(
        "id", *[parsed.get(c, F.col(c)).alias(c) for c in state.numerics], *state.categoricals)
    parts = [F.struct(F.lit(f).alias("field"), (s - F.lit(means[f])).alias("contribution")) for f, s in scores.items()]
    return apply_preparation(loans, state, keep=["id"]).select(
        "id", linear_prob(model).alias("prob"), F.array(*parts).alias("fields"))


def denial_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to four fields that raise a denied loan's odds of default most, strongest first.

    Only fields that raise the odds above the labelled loans' mean are reasons; ties go by
    field name. Reasons are picked within each loan's row, without a shuffle.
    """
    denied = field_contributions(spark, tables_dir).where(F.col("prob") >= DENIAL_THRESHOLD)
    raising = F.filter("fields", lambda f: f["contribution"] > 0)
    strongest = F.array_sort(F.transform(raising, lambda f: F.struct(
        (-f["contribution"]).alias("order"), f["field"].alias("field"))))
    return denied.select("id", "prob", F.posexplode(F.slice(strongest, 1, MOST_REASONS)).alias("at", "reason")).select(
        "id", (F.col("at") + 1).alias("rank"), "reason.field", (-F.col("reason.order")).alias("contribution"), "prob")
