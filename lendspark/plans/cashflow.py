"""Rewards of approvals from the installments that a loan brings in over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.calendar import utc_date
from lendspark.functions.labels import label_broad
from lendspark.functions.rewards import reward_per_unit
from lendspark.plans.common import loans_with_target
from lendspark.plans.sql_views import LOANS_CTE
from lendspark.sources.tables import read_table

YEARLY_DISCOUNT = 0.05


def discounted_cashflow_reward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounted installments less the money lent, for every labelled loan.

    A paid loan brings all its installments, a defaulted one those up to the month of its
    first default in the servicing feed, and none if the feed has no default. Loans without
    an amount, installment or term are left out.
    """
    loans = loans_with_target(spark, tables_dir, ["loan_amnt", "installment", "term_months", "issued_at"]).dropna(
        subset=["loan_amnt", "installment", "term_months"])
    defaults = (read_table(spark, tables_dir, "status_updates").where(label_broad("loan_status") == 1)
                .groupBy(F.col("loan_id").alias("id")).agg(F.min("event_time").alias("defaulted_at")))
    month = lambda at: F.year(utc_date(at)) * 12 + F.month(utc_date(at))
    until_default = F.coalesce(month("defaulted_at") - month("issued_at"), F.lit(0))
    payments = F.when(F.col("target") == 0, F.col("term_months")).otherwise(
        F.least(F.greatest(until_default, F.lit(0)), F.col("term_months"))).cast("int")
    # The k-th installment is worth q^k, and q + q^2 + ... + q^n = q (1 - q^n) / (1 - q).
    q = (1 + YEARLY_DISCOUNT) ** (-1 / 12)
    worth = F.lit(q / (1 - q)) * (1 - F.pow(F.lit(q), F.col("n_payments")))
    return (loans.join(defaults, "id", "left").withColumn("n_payments", payments)
            .withColumn("reward", F.col("installment") * worth - F.col("loan_amnt"))
            .select("id", "target", "n_payments", "reward",
                    reward_per_unit("reward", "loan_amnt").alias("reward_per_unit")))


DISCOUNTED_CASHFLOW_REWARD_SQL = f"""
WITH {LOANS_CTE},
d AS (SELECT loan_id, min(event_time) AS at FROM status_updates
      WHERE NOT contains(loan_status, 'Fully Paid')
        AND (contains(loan_status, 'Charged Off') OR contains(loan_status, 'Default')
             OR contains(loan_status, 'Does not meet the credit policy')) GROUP BY loan_id),
p AS (SELECT id, target, loan_amnt, installment,
             CAST(CASE WHEN target = 0 THEN term_months
                       ELSE least(greatest(coalesce(date_diff('month', issued_at, d.at), 0), 0), term_months) END
                  AS INTEGER) AS n_payments
      FROM prof LEFT JOIN d ON prof.id = d.loan_id
      WHERE NOT isnan(loan_amnt) AND NOT isnan(installment) AND term_months IS NOT NULL),
r AS (SELECT id, target, n_payments, loan_amnt, installment * coalesce(list_sum(list_transform(
             range(1, n_payments + 1), lambda k: 1 / pow(1.05, k / 12))), 0) - loan_amnt AS reward FROM p)
SELECT id, target, n_payments, reward, CASE WHEN loan_amnt <> 0 THEN reward / loan_amnt END AS reward_per_unit FROM r
"""
