"""Watching the default model after it is fitted: drift of the loans, and later years.

Drift is the population stability index of each month's loans against the labelled loans
that the preparation was fitted on. Out-of-time validation fits the model on earlier issue
years only and scores the year that follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.calendar import utc_date
from lendspark.ml.logistic import fit_logistic, linear_prob
from lendspark.ml.preparation import CATEGORICALS, FULL_NUMERICS, apply_preparation, fit_preparation
from lendspark.operators.evaluation import roc_auc
from lendspark.operators.quantiles import long_values, value_histogram, values_at_ranks
from lendspark.plans.common import loans_with_target
from lendspark.plans.sql_views import LOANS_CTE
from lendspark.session import materialize

DRIFT_NUMERICS = ["loan_amnt", "term_months", "int_rate_pct", "annual_inc", "dti", "emp_years",
                  "delinq_2yrs", "inq_last_6mths"]
#: Shares of loans in a bin count as at least this much, so that empty bins have a logarithm.
LEAST_SHARE = 0.0001


def decile_cuts(rows: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Per column the smallest values with at least 1 to 9 tenths of the known values at or
    below them, each once."""
    hist = materialize(value_histogram(long_values(rows, columns), ["column"], "value"))
    tenths = F.transform(F.sequence(F.lit(1), F.lit(9)), lambda k: F.ceil(F.col("n") * k / 10) - 1)
    ranks = hist.groupBy("column").agg(F.sum("_n").alias("n")).select(
        "column", F.explode(tenths).alias("_rank")).distinct()
    cuts: dict[str, set[float]] = {c: set() for c in columns}
    for row in values_at_ranks(hist, ["column"], "value", ranks).collect():
        cuts[row["column"]].add(row["value"])
    return {c: sorted(values) for c, values in cuts.items()}


def population_stability_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's loans differ from the labelled loans, field by field.

    Numeric fields are compared in the labelled loans' deciles, text fields by exact value;
    missing values are a bin of their own. The loans are counted into bins once, and the
    rest works on these counts.
    """
    loans = materialize(loans_with_target(spark, tables_dir, ["issued_at", *DRIFT_NUMERICS, *CATEGORICALS],
                                          labelled_only=False))
    labelled = F.col("target").isNotNull()
    cuts = decile_cuts(loans.where(labelled), DRIFT_NUMERICS)

    def bin_of(field: str):
        if field in CATEGORICALS:
            value = F.col(field)
        else:
            below = [(F.col(field) > F.lit(cut)).cast("int") for cut in cuts[field]]
            value = reduce(lambda a, b: a + b, below, F.lit(0)) + F.when(F.col(field).isNotNull(), 0)
        return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))

    fields = F.array(*[F.struct(F.lit(f).alias("field"), bin_of(f).alias("bin")) for f in DRIFT_NUMERICS + CATEGORICALS])
    counts = materialize(
        loans.select(F.trunc(utc_date("issued_at"), "month").alias("month"), labelled.alias("labelled"), F.inline(fields))
        .groupBy("month", "field", "bin").agg(F.count("*").alias("n"), F.count_if("labelled").alias("base")))
    months = counts.groupBy("month", "field").agg(F.sum("n").alias("loans"))
    base = counts.groupBy("field", "bin").agg(F.sum("base").alias("base"))
    totals = counts.groupBy("field").agg(F.sum("base").alias("total"))
    share = lambda part, whole: F.greatest(F.coalesce(part / whole, F.lit(0.0)), F.lit(LEAST_SHARE))
    # Every bin counts in every month, also where the month has no loan in it.
    cells = (months.join(base.join(totals, "field"), "field")
             .join(counts.select("month", "field", "bin", "n"), ["month", "field", "bin"], "left")
             .withColumn("c", share(F.col("n"), F.col("loans")))
             .withColumn("b", share(F.col("base"), F.when(F.col("total") > 0, F.col("total")))))
    return cells.groupBy("month", "field").agg(
        F.first("loans").alias("loans"), F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b"))).alias("psi"))


POPULATION_STABILITY_SQL = f"""
WITH {LOANS_CTE},
wide AS (SELECT CAST(date_trunc('month', issued_at) AS DATE) AS month, target, term_months, int_rate_pct, emp_years,
                annual_inc_clean AS annual_inc, home_ownership, purpose, addr_state,
                CASE WHEN NOT isnan(loan_amnt) THEN loan_amnt END AS loan_amnt,
                CASE WHEN NOT isnan(dti) THEN dti END AS dti,
                CASE WHEN NOT isnan(delinq_2yrs) THEN delinq_2yrs END AS delinq_2yrs,
                CASE WHEN NOT isnan(inq_last_6mths) THEN inq_last_6mths END AS inq_last_6mths FROM lab),
num AS (SELECT month, target, field, value FROM wide UNPIVOT INCLUDE NULLS (value FOR field IN (
          loan_amnt, term_months, int_rate_pct, annual_inc, dti, emp_years, delinq_2yrs, inq_last_6mths))),
txt AS (SELECT month, target, field, value FROM wide UNPIVOT INCLUDE NULLS (value FOR field IN (
          home_ownership, purpose, addr_state))),
ranked AS (SELECT field, value, count(*) OVER (PARTITION BY field ORDER BY value) AS upto,
                  count(*) OVER (PARTITION BY field) AS n FROM num WHERE target IS NOT NULL AND value IS NOT NULL),
cuts AS (SELECT field, k, min(value) AS cut FROM ranked, range(1, 10) r(k) WHERE 10 * upto >= k * n GROUP BY ALL),
binned AS (
  SELECT month, target, field, CASE WHEN value IS NOT NULL THEN '=' || len(list_filter(
           (SELECT list(cut) FROM cuts WHERE cuts.field = num.field), lambda c: c < value)) ELSE '' END AS bin FROM num
  UNION ALL SELECT month, target, field, coalesce('=' || value, '') FROM txt),
m AS (SELECT month, field, count(*) AS loans FROM binned GROUP BY ALL),
b AS (SELECT field, bin, count(target) AS base, sum(count(target)) OVER (PARTITION BY field) AS total
      FROM binned GROUP BY field, bin),
n AS (SELECT month, field, bin, count(*) AS n FROM binned GROUP BY ALL),
s AS (SELECT month, field, loans, greatest(coalesce(n.n, 0) / loans, 0.0001) AS c, greatest(base / total, 0.0001) AS b
      FROM m JOIN b USING (field) LEFT JOIN n USING (month, field, bin))
SELECT month, field, loans, sum((c - b) * ln(c / b)) AS psi FROM s GROUP BY ALL
"""


def out_of_time_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default model on each issue year, fitted on the labelled loans of earlier years.

    Preparation and model see nothing of the tested year or later ones, so new loans never
    change the row of an earlier year. There is one fit for each year after the first. Loans
    without an issue time belong to no year and are left out.
    """
    issued = F.year(utc_date("issued_at"))
    loans = materialize(loans_with_target(spark, tables_dir, [*FULL_NUMERICS, *CATEGORICALS, "issued_at"])
                        .withColumn("year", issued).drop("issued_at").where("year IS NOT NULL"))
    sizes = {r["year"]: r["count"] for r in loans.groupBy("year").count().collect()}
    scored = spark.createDataFrame([], "test_year int, n_train long, target int, prob double")
    for year in sorted(sizes)[1:]:
        earlier = loans.where(F.col("year") < year)
        state = fit_preparation(earlier, FULL_NUMERICS, CATEGORICALS)
        model = fit_logistic(apply_preparation(earlier, state, keep=["target"]))
        n_train = sum(n for y, n in sizes.items() if y < year)
        scored = scored.union(
            apply_preparation(loans.where(F.col("year") == year), state, keep=["target"])
            .select(F.lit(year), F.lit(n_train).cast("long"), "target", linear_prob(model)))
    scored = materialize(scored)
    auc = roc_auc(scored, ["test_year"], "prob", "target").select("test_year", "auc")
    return scored.groupBy("test_year", "n_train").agg(
        F.count("*").alias("n_test"), F.avg("target").alias("default_rate"), F.avg("prob").alias("mean_prob"),
    ).join(auc, "test_year").select("test_year", "n_train", "n_test", "default_rate", "mean_prob", "auc")
