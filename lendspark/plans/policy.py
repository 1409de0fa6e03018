"""Decision-log jobs: rewards, logged and off-policy values, approvals and agreement.

Rewards use known outcomes (broad label) of the loan each decision was about.
Policy 1 logs randomised decisions with the probability it approved (propensity);
threshold policies approve when a scoring run's default probability is below
their threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions.rewards import reward_monetary, reward_per_unit, reward_rate, reward_unit
from lendspark.functions.scoring import threshold_policy
from lendspark.operators.evaluation import N_THRESHOLDS
from lendspark.plans.common import loans_with_target
from lendspark.plans.evaluation import SCORED_CTE, clean_scores, scored_outcomes
from lendspark.plans.sql_views import LOANS_CTE
from lendspark.sources.tables import distinct_rows, read_table

LOGGING_POLICY = 1


def distinct_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, tables_dir, "decision_log"), "decision_id")


def decision_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decision with a non-NULL action joined to its loan's outcome and rewards."""
    d = distinct_decisions(spark, tables_dir).where(F.col("action").isNotNull()).select(
        "decision_id", "loan_id", "policy_id", "action")
    loans = loans_with_target(spark, tables_dir, ["loan_amnt", "int_rate_pct"]).withColumnRenamed("id", "loan_id")
    j = d.join(loans, "loan_id")
    money = reward_monetary("action", "target", "loan_amnt", "int_rate_pct")
    return j.select("decision_id", "loan_id", "policy_id", "action", "target",
                    money.alias("reward_monetary"),
                    reward_rate("action", "target", "loan_amnt", "int_rate_pct").alias("reward_rate"),
                    reward_unit("action", "target").alias("reward_unit"),
                    reward_per_unit(money, "loan_amnt").alias("reward_per_unit"))


DECISION_REWARDS_CTE = f"""{LOANS_CTE},
dl AS (SELECT DISTINCT * FROM decision_log),
dr AS (SELECT d.decision_id, d.loan_id, d.policy_id, d.action, p.target,
         CASE WHEN d.action = 0 THEN 0.0 WHEN p.target = 0 THEN p.loan_amnt * p.int_rate_pct / 100
              WHEN p.target = 1 THEN -p.loan_amnt END AS reward_monetary,
         CASE WHEN d.action = 0 THEN 0.0 WHEN p.target = 0 THEN p.int_rate_pct
              WHEN p.target = 1 THEN -p.loan_amnt END AS reward_rate,
         CAST(d.action * (1 - p.target) AS INTEGER) AS reward_unit,
         d.decided_at, d.propensity, p.loan_amnt, p.int_rate_pct
       FROM dl d JOIN prof p ON d.loan_id = p.id WHERE d.action IS NOT NULL)
"""

DECISION_REWARDS_SQL = f"""
WITH {DECISION_REWARDS_CTE}
SELECT decision_id, loan_id, policy_id, action, target, reward_monetary, reward_rate, reward_unit,
       CASE WHEN loan_amnt <> 0 THEN reward_monetary / loan_amnt END AS reward_per_unit FROM dr
"""


def logged_policy_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realised mean and total reward per logged policy, denials counting zero."""
    r = decision_rewards(spark, tables_dir)
    agg = r.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("reward_monetary").alias("value"),
        F.avg("reward_rate").alias("value_rate"), F.sum("reward_monetary").alias("total"))
    names = read_table(spark, tables_dir, "policies").select("policy_id", "name")
    # The policy table is a fixed, small lookup.
    return agg.join(F.broadcast(names), "policy_id", "left").select(
        "policy_id", "name", "n", "value", "value_rate", "total")


LOGGED_POLICY_VALUE_SQL = f"""
WITH {DECISION_REWARDS_CTE}
SELECT dr.policy_id, any_value(p.name) AS name, count(*) AS n, avg(reward_monetary) AS value,
       avg(reward_rate) AS value_rate, sum(reward_monetary) AS total
FROM dr LEFT JOIN policies p USING (policy_id) GROUP BY dr.policy_id
"""


def approval_rate_by_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval share of each policy's logged decisions; policies without decisions get 0 and NULL."""
    d = distinct_decisions(spark, tables_dir)
    agg = d.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("action") == 1).alias("_a"),
        F.avg("action").alias("approval_rate"))
    pol = read_table(spark, tables_dir, "policies").select("policy_id", "name", "kind")
    return pol.join(agg, "policy_id", "left").select(
        "policy_id", "name", "kind", F.coalesce("_n", F.lit(0)).cast("long").alias("n_decisions"),
        F.coalesce("_a", F.lit(0)).cast("long").alias("n_approved"), "approval_rate")


APPROVAL_RATE_BY_POLICY_SQL = """
WITH dl AS (SELECT DISTINCT * FROM decision_log),
a AS (SELECT policy_id, count(*) AS n, count(CASE WHEN action = 1 THEN 1 END) AS na, avg(action) AS r
      FROM dl GROUP BY policy_id)
SELECT p.policy_id, p.name, p.kind, coalesce(a.n, 0) AS n_decisions, coalesce(a.na, 0) AS n_approved,
       a.r AS approval_rate
FROM policies p LEFT JOIN a USING (policy_id)
"""


def threshold_policies(spark: SparkSession, tables_dir: str) -> list[tuple[int, float]]:
    """(policy_id, threshold) of each threshold policy, read from the fixed policy table."""
    rows = read_table(spark, tables_dir, "policies").where(F.col("kind") == "threshold").select(
        "policy_id", F.col("threshold").cast("double")).collect()
    return sorted((r[0], r[1]) for r in rows)


def with_threshold_policies(scores: DataFrame, policies: list[tuple[int, float]]) -> DataFrame:
    """One row per score and threshold policy, with the policy's action ``pi``.

    The policies are a handful of literals, so this is a projection and an explode,
    not a join.
    """
    entries = F.array(*[F.struct(F.lit(pid).alias("policy_id"), F.lit(t).cast("double").alias("_t"))
                        for pid, t in policies]) if policies else F.array().cast(
        "array<struct<policy_id:int,_t:double>>")
    out = scores.select("*", F.inline(entries))
    return out.withColumn("pi", threshold_policy("prob", F.col("_t"))).drop("_t")


def threshold_policy_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approve/deny per run, loan and threshold policy: approve when prob < threshold."""
    s = clean_scores(spark, tables_dir)
    j = with_threshold_policies(s, threshold_policies(spark, tables_dir))
    return j.select("run_id", "loan_id", "policy_id", F.col("pi").alias("action"))


THRESHOLD_POLICY_DECISIONS_SQL = """
WITH s AS (SELECT DISTINCT run_id, loan_id, CAST(prob AS DOUBLE) AS prob FROM model_scores
           WHERE prob IS NOT NULL AND NOT isnan(prob))
SELECT run_id, loan_id, policy_id, CAST(prob < threshold AS INTEGER) AS action
FROM s, policies WHERE kind = 'threshold'
"""


def latest_decision_per_loan(df: DataFrame, by: list[str]) -> DataFrame:
    """The latest decision per ``by`` (decided_at, then decision_id) as an aggregate of
    max(struct): no sort and a map-side partial step."""
    cols = [c for c in df.columns if c not in by + ["decided_at", "decision_id"]]
    latest = F.max(F.struct("decided_at", "decision_id", *cols)).alias("_m")
    return df.groupBy(*by).agg(latest).select(*by, "_m.decided_at", "_m.decision_id",
                                              *[F.col(f"_m.{c}").alias(c) for c in cols])


def compare_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per (action of policy a, action of policy b) for every pair a < b of policies,
    on the loans both decided."""
    d = distinct_decisions(spark, tables_dir).where(F.col("action").isNotNull()).select(
        "loan_id", "policy_id", "decided_at", "decision_id", "action")
    latest = latest_decision_per_loan(d, ["loan_id", "policy_id"])
    per_loan = latest.groupBy("loan_id").agg(
        F.map_from_entries(F.collect_list(F.struct("policy_id", "action"))).alias("_acts"))
    # The logged policy ids are an aggregate of the log (a handful of rows).
    ids = sorted(r[0] for r in d.select("policy_id").distinct().collect())
    pairs = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]]
    if not pairs:
        return spark.createDataFrame([], "policy_a int, policy_b int, action_a int, action_b int, loans bigint")
    acts = F.col("_acts")
    entries = F.array(*[F.struct(F.lit(a).alias("policy_a"), F.lit(b).alias("policy_b"),
                                 acts.getItem(a).alias("action_a"), acts.getItem(b).alias("action_b"))
                        for a, b in pairs])
    cells = per_loan.select(F.inline(entries)).where(F.col("action_a").isNotNull() & F.col("action_b").isNotNull())
    return cells.groupBy("policy_a", "policy_b", "action_a", "action_b").agg(F.count(F.lit(1)).alias("loans"))


COMPARE_POLICIES_SQL = """
WITH dl AS (SELECT DISTINCT * FROM decision_log WHERE action IS NOT NULL),
l AS (SELECT loan_id, policy_id, arg_max(action, (decided_at, decision_id)) AS action FROM dl GROUP BY ALL)
SELECT a.policy_id AS policy_a, b.policy_id AS policy_b, a.action AS action_a, b.action AS action_b,
       count(*) AS loans
FROM l a JOIN l b ON a.loan_id = b.loan_id AND a.policy_id < b.policy_id GROUP BY ALL
"""


def logged_policy_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The randomised policy's latest decision per loan with its reward and propensity."""
    d = distinct_decisions(spark, tables_dir).where(
        (F.col("policy_id") == LOGGING_POLICY) & F.col("action").isNotNull()).select(
        "loan_id", "decided_at", "decision_id", "action", "propensity")
    latest = latest_decision_per_loan(d, ["loan_id"])
    loans = loans_with_target(spark, tables_dir, ["loan_amnt", "int_rate_pct"]).withColumnRenamed("id", "loan_id")
    j = latest.join(loans, "loan_id")
    return j.select("loan_id", "action", "propensity", "target", "loan_amnt", "int_rate_pct",
                    reward_monetary("action", "target", "loan_amnt", "int_rate_pct").alias("reward"))


def _policy_vs_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = logged_policy_rewards(spark, tables_dir)
    pol = threshold_policy_decisions(spark, tables_dir).withColumnRenamed("action", "pi")
    return pol.join(log, "loan_id")


def matched_policy_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean logged reward where a threshold policy and the randomised log both approve."""
    j = _policy_vs_log(spark, tables_dir)
    both = (F.col("pi") == 1) & (F.col("action") == 1)
    return j.groupBy("run_id", "policy_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(both).alias("n_matched"),
        F.avg(F.when(both, F.col("reward"))).alias("matched_value"),
        F.count_if((F.col("pi") == 1) & (F.col("action") == 0)).alias("n_unknown"),
        F.count_if(F.col("pi") == 0).alias("n_denied"))


POLICY_VS_LOG_CTE = f"""{SCORED_CTE},
dl AS (SELECT DISTINCT * FROM decision_log),
lg AS (SELECT loan_id, arg_max(action, (decided_at, decision_id)) AS action,
              arg_max_null(propensity, (decided_at, decision_id)) AS propensity
       FROM dl WHERE policy_id = 1 AND action IS NOT NULL GROUP BY loan_id),
lr AS (SELECT lg.*, p.target, p.loan_amnt, p.int_rate_pct,
         CASE WHEN lg.action = 0 THEN 0.0 WHEN p.target = 0 THEN p.loan_amnt * p.int_rate_pct / 100
              WHEN p.target = 1 THEN -p.loan_amnt END AS reward
       FROM lg JOIN prof p ON lg.loan_id = p.id),
pd AS (SELECT run_id, loan_id, policy_id, CAST(prob < threshold AS INTEGER) AS pi
       FROM scores, policies WHERE kind = 'threshold'),
j AS (SELECT pd.run_id, pd.policy_id, pd.pi, lr.* FROM pd JOIN lr USING (loan_id))
"""

MATCHED_POLICY_VALUE_SQL = f"""
WITH {POLICY_VS_LOG_CTE}
SELECT run_id, policy_id, count(*) AS n, count(CASE WHEN pi = 1 AND action = 1 THEN 1 END) AS n_matched,
       avg(CASE WHEN pi = 1 AND action = 1 THEN reward END) AS matched_value,
       count(CASE WHEN pi = 1 AND action = 0 THEN 1 END) AS n_unknown,
       count(CASE WHEN pi = 0 THEN 1 END) AS n_denied
FROM j GROUP BY run_id, policy_id
"""


def ips_policy_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance-sampling, self-normalised and direct values of each threshold policy."""
    j = _policy_vs_log(spark, tables_dir)
    p = F.col("propensity")
    usable = (p.isNotNull() & (p > 0) & (p < 1) & F.col("loan_amnt").isNotNull()
              & F.col("int_rate_pct").isNotNull())
    w = F.when(F.col("pi") == F.col("action"),
               F.when(F.col("action") == 1, 1.0 / p).otherwise(1.0 / (1.0 - p))).otherwise(F.lit(0.0))
    direct = reward_monetary("pi", "target", "loan_amnt", "int_rate_pct")
    u = j.withColumn("_use", usable)
    agg = u.groupBy("run_id", "policy_id").agg(
        F.count_if(F.col("_use")).alias("n"), F.count_if(~F.col("_use")).alias("n_excluded"),
        F.avg(F.when(F.col("_use"), w * F.col("reward"))).alias("ips"),
        F.sum(F.when(F.col("_use"), w * F.col("reward"))).alias("_wr"),
        F.sum(F.when(F.col("_use"), w)).alias("_w"),
        F.avg(F.when(F.col("_use"), direct)).alias("direct"))
    return agg.select("run_id", "policy_id", "n", "n_excluded", "ips",
                      F.when(F.col("_w") != 0, F.col("_wr") / F.col("_w")).alias("snips"), "direct")


IPS_POLICY_VALUE_SQL = f"""
WITH {POLICY_VS_LOG_CTE},
u AS (SELECT *, (propensity IS NOT NULL AND propensity > 0 AND propensity < 1 AND loan_amnt IS NOT NULL
                 AND int_rate_pct IS NOT NULL) AS use,
             CASE WHEN pi = action THEN CASE WHEN action = 1 THEN 1.0 / propensity ELSE 1.0 / (1 - propensity) END
                  ELSE 0.0 END AS w,
             CASE WHEN pi = 0 THEN 0.0 WHEN target = 0 THEN loan_amnt * int_rate_pct / 100
                  WHEN target = 1 THEN -loan_amnt END AS direct
      FROM j)
SELECT run_id, policy_id, count(CASE WHEN use THEN 1 END) AS n, count(CASE WHEN NOT use THEN 1 END) AS n_excluded,
       avg(CASE WHEN use THEN w * reward END) AS ips,
       CASE WHEN sum(CASE WHEN use THEN w END) <> 0
            THEN sum(CASE WHEN use THEN w * reward END) / sum(CASE WHEN use THEN w END) END AS snips,
       avg(CASE WHEN use THEN direct END) AS direct
FROM u GROUP BY run_id, policy_id
"""


def threshold_policy_value_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monetary value of approving below each threshold k/100, per run, best marked."""
    rows = scored_outcomes(spark, tables_dir, ["loan_amnt", "int_rate_pct"]).where(
        F.col("loan_amnt").isNotNull() & F.col("int_rate_pct").isNotNull())
    p = F.col("prob")
    # j = the smallest k with p < k/100 (100 when never approved), by exact comparison.
    j0 = F.least(F.greatest(F.floor(p * 100).cast("int") + 1, F.lit(1)), F.lit(N_THRESHOLDS + 1))
    j1 = F.when((j0 <= N_THRESHOLDS) & (p >= j0 / 100.0), j0 + 1).when(
        (j0 > 1) & (p < (j0 - 1) / 100.0), j0 - 1).otherwise(j0)
    if_approved = reward_monetary(F.lit(1), "target", "loan_amnt", "int_rate_pct")
    # Decimals add up to the same in any order, so thresholds with no loan between them tie.
    cells = rows.groupBy("run_id", j1.alias("_j")).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(if_approved).cast("decimal(38,8)").alias("_r"))
    grid = cells.select("run_id", "_j", "_c", "_r", F.explode(F.sequence(F.lit(1), F.lit(N_THRESHOLDS))).alias("_k"))
    agg = grid.groupBy("run_id", "_k").agg(
        F.sum("_c").alias("n"), F.sum(F.when(F.col("_j") <= F.col("_k"), F.col("_c")).otherwise(0)).alias("approvals"),
        F.sum(F.when(F.col("_j") <= F.col("_k"), F.col("_r")).otherwise(0)).cast("double").alias("_sum"))
    out = agg.select("run_id", (F.col("_k") / 100.0).alias("threshold"), F.col("n").cast("long").alias("n"),
                     F.col("approvals").cast("long").alias("approvals"), (F.col("_sum") / F.col("n")).alias("value"))
    best = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("value").desc(), F.col("threshold")))
    return out.withColumn("is_best", best == 1)


THRESHOLD_POLICY_VALUE_SWEEP_SQL = f"""
WITH {SCORED_CTE},
r AS (SELECT * FROM so WHERE loan_amnt IS NOT NULL AND int_rate_pct IS NOT NULL),
t AS (SELECT k / 100 AS threshold FROM range(1, 100) r(k)),
c AS (SELECT run_id, threshold, count(*) AS n, count(CASE WHEN prob < threshold THEN 1 END) AS approvals,
             avg(CASE WHEN prob >= threshold THEN 0.0 WHEN target = 0 THEN loan_amnt * int_rate_pct / 100
                      ELSE -loan_amnt END) AS value
      FROM r, t GROUP BY run_id, threshold)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY value DESC, threshold) = 1 AS is_best FROM c
"""


def policy_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of approving everyone and denying everyone on labelled loans."""
    lab = loans_with_target(spark, tables_dir, ["loan_amnt", "int_rate_pct"]).where(
        F.col("loan_amnt").isNotNull() & F.col("int_rate_pct").isNotNull())
    one = lab.agg(F.count(F.lit(1)).alias("n"),
                  F.avg(reward_monetary(F.lit(1), "target", "loan_amnt", "int_rate_pct")).alias("v"),
                  F.avg(reward_rate(F.lit(1), "target", "loan_amnt", "int_rate_pct")).alias("vr"))
    entries = F.array(
        F.struct(F.lit("approve_all").alias("policy"), F.col("n"), F.col("v").alias("value"),
                 F.col("vr").alias("value_rate")),
        F.struct(F.lit("deny_all").alias("policy"), F.col("n"),
                 F.when(F.col("n") > 0, F.lit(0.0)).alias("value"),
                 F.when(F.col("n") > 0, F.lit(0.0)).alias("value_rate")))
    return one.select(F.inline(entries))


POLICY_BASELINES_SQL = f"""
WITH {LOANS_CTE},
r AS (SELECT * FROM prof WHERE loan_amnt IS NOT NULL AND int_rate_pct IS NOT NULL)
SELECT 'approve_all' AS policy, count(*) AS n,
       avg(CASE WHEN target = 0 THEN loan_amnt * int_rate_pct / 100 ELSE -loan_amnt END) AS value,
       avg(CASE WHEN target = 0 THEN int_rate_pct ELSE -loan_amnt END) AS value_rate FROM r
UNION ALL
SELECT 'deny_all', count(*), CASE WHEN count(*) > 0 THEN 0.0 END, CASE WHEN count(*) > 0 THEN 0.0 END FROM r
"""
