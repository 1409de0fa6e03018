"""Approving the loans that are expected to earn money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.scoring import finite
from lendspark.operators.isotonic import isotonic
from lendspark.plans.common import loans_with_target
from lendspark.plans.evaluation import clean_scores
from lendspark.plans.sql_views import LOANS_CTE
from lendspark.session import materialize


def profit_policy_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approve or deny each scored loan by its expected reward.

    Default probabilities of each scoring run are first corrected by known outcomes (isotonic
    regression), so that they sum to the defaults that happened. A paid loan earns its
    interest, a default loses the principal. A loan whose reward is unknown is denied, and
    scores outside 0 to 1 are left out.
    """
    loans = loans_with_target(spark, tables_dir, ["loan_amnt", "int_rate_pct"], labelled_only=False)
    scored = materialize(clean_scores(spark, tables_dir).where(F.col("prob").between(0, 1))
                         .join(loans.withColumnRenamed("id", "loan_id"), "loan_id"))
    calibrated = isotonic(scored, "run_id", "prob", "target")
    default, amount, rate = F.col("calibrated"), F.col("loan_amnt"), F.col("int_rate_pct")
    return (scored.join(calibrated, ["run_id", "prob"])
            .withColumn("expected_reward", finite((1 - default) * amount * rate / 100 - default * amount))
            .select("run_id", "loan_id", "calibrated", "expected_reward",
                    F.coalesce((F.col("expected_reward") > 0).cast("int"), F.lit(0)).alias("action")))


#: The fit at a score is the highest, over lower ends, of the lowest mean over upper ends of
#: all ranges around it. Ranges are compared in pairs of scores, so this is for small tables.
PROFIT_POLICY_SQL = f"""
WITH {LOANS_CTE},
scored AS (SELECT DISTINCT run_id, loan_id, CAST(prob AS DOUBLE) AS prob, target, loan_amnt, int_rate_pct
           FROM model_scores JOIN lab ON loan_id = id WHERE prob BETWEEN 0 AND 1),
h AS (SELECT run_id, prob, sum(target) AS ones, count(*) AS n FROM scored WHERE target IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(ones) OVER w AS upto_ones, sum(n) OVER w AS upto_n FROM h
      WINDOW w AS (PARTITION BY run_id ORDER BY prob)),
ranges AS (SELECT a.run_id, a.prob AS lower, b.prob AS upper,
                  (b.upto_ones - a.upto_ones + a.ones) / (b.upto_n - a.upto_n + a.n) AS share
           FROM c a JOIN c b ON a.run_id = b.run_id AND a.prob <= b.prob),
least AS (SELECT run_id, lower, upper AS prob, min(share) OVER (PARTITION BY run_id, lower ORDER BY upper DESC) AS share
          FROM ranges),
g AS (SELECT run_id, prob, max(share) AS g FROM least GROUP BY ALL),
e AS (SELECT s.*, coalesce(g.g, (SELECT min(g) FROM g WHERE g.run_id = s.run_id)) AS calibrated
      FROM scored s ASOF LEFT JOIN g ON s.run_id = g.run_id AND s.prob >= g.prob),
r AS (SELECT *, (1 - calibrated) * loan_amnt * int_rate_pct / 100 - calibrated * loan_amnt AS reward FROM e)
SELECT run_id, loan_id, calibrated, CASE WHEN NOT isnan(reward) THEN reward END AS expected_reward,
       CASE WHEN reward > 0 AND NOT isnan(reward) THEN 1 ELSE 0 END AS action
FROM r
"""
