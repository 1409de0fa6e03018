"""Evaluation jobs: every scoring run's default probabilities against known outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators.evaluation import (approx_auc, auc_from_histogram, confusion_at, log_loss,
                                           roc_auc, score_histogram, threshold_sweep)
from lendspark.operators.ranking import prefix_counts
from lendspark.plans.common import loans_with_target
from lendspark.session import materialize
from lendspark.plans.sql_views import LOANS_CTE
from lendspark.sources.tables import distinct_rows, read_table

ALL_SEGMENTS = 2   # segment kind of the whole-run row
NULL_SEGMENT = 1   # segment kind of loans with a NULL segment value
VALUE_SEGMENT = 0  # segment kind of loans with a segment value


def clean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores once per (run, loan), without NULL or NaN probabilities, prob as double."""
    s = read_table(spark, tables_dir, "model_scores").select("run_id", "loan_id", "prob")
    s = distinct_rows(s, ["run_id", "loan_id"])
    p = F.col("prob").cast("double")
    return s.where(p.isNotNull() & ~F.isnan(p)).select("run_id", "loan_id", p.alias("prob"))


def scored_outcomes(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Clean scores joined to distinct loans with a known broad label."""
    loans = loans_with_target(spark, tables_dir, extra or []).withColumnRenamed("id", "loan_id")
    return clean_scores(spark, tables_dir).join(loans, "loan_id")


SCORED_CTE = f"""{LOANS_CTE},
scores AS (SELECT DISTINCT run_id, loan_id, CAST(prob AS DOUBLE) AS prob FROM model_scores
           WHERE prob IS NOT NULL AND NOT isnan(prob)),
so AS (SELECT s.run_id, s.loan_id, s.prob, p.target, p.purpose, p.loan_amnt, p.int_rate_pct
       FROM scores s JOIN prof p ON s.loan_id = p.id)
"""

# Exact AUC by pairs: sum over defaults of (paid loans scored lower + half the ties).
_AUC_SQL_TEMPLATE = """
h AS (SELECT {keys}, {score} AS s, sum(target) AS pos, sum(1 - target) AS neg FROM {src} GROUP BY ALL),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM h)
SELECT {keys}, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS defaults,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY ALL
"""


def roc_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of each scoring run."""
    return roc_auc(scored_outcomes(spark, tables_dir), ["run_id"], "prob", "target")


ROC_AUC_BY_RUN_SQL = f"WITH {SCORED_CTE}, " + _AUC_SQL_TEMPLATE.format(keys="run_id", score="prob", src="so")


def approx_roc_auc_by_run(spark: SparkSession, tables_dir: str, tolerance: float = 0.001) -> DataFrame:
    """AUC per run within ``tolerance``: a bucketed pass, with an exact pass only for
    runs whose computed error bound exceeds the tolerance."""
    rows = scored_outcomes(spark, tables_dir)
    approx = approx_auc(rows, ["run_id"], "prob", "target")
    # One row per run: the error bounds decide which runs need the exact pass.
    loose = [r["run_id"] for r in approx.where(F.col("err_bound") > tolerance).select("run_id").collect()]
    fast = approx.where(~F.col("run_id").isin(loose) if loose else F.lit(True)).select(
        "run_id", "n", "defaults", "auc")
    if not loose:
        return fast
    exact = roc_auc(rows.where(F.col("run_id").isin(loose)), ["run_id"], "prob", "target")
    return fast.unionByName(exact)


def f1_confusion_by_run(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and F1 of each run at ``threshold``."""
    return confusion_at(scored_outcomes(spark, tables_dir), ["run_id"], "prob", "target", threshold).select(
        "run_id", "tp", "fp", "fn", "tn", "f1")


F1_CONFUSION_BY_RUN_SQL = f"""
WITH {SCORED_CTE},
c AS (SELECT run_id, count(CASE WHEN prob >= 0.5 AND target = 1 THEN 1 END) AS tp,
             count(CASE WHEN prob >= 0.5 AND target = 0 THEN 1 END) AS fp,
             count(CASE WHEN prob < 0.5 AND target = 1 THEN 1 END) AS fn,
             count(CASE WHEN prob < 0.5 AND target = 0 THEN 1 END) AS tn FROM so GROUP BY run_id)
SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c
"""


def threshold_sweep_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of each run at thresholds 0.01..0.99, with the best threshold marked."""
    return threshold_sweep(scored_outcomes(spark, tables_dir), ["run_id"], "prob", "target")


THRESHOLD_SWEEP_BY_RUN_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT k / 100 AS threshold FROM range(1, 100) r(k)),
c AS (SELECT run_id, threshold, count(CASE WHEN prob >= threshold AND target = 1 THEN 1 END) AS tp,
             count(CASE WHEN prob >= threshold AND target = 0 THEN 1 END) AS fp,
             count(CASE WHEN prob < threshold AND target = 1 THEN 1 END) AS fn
      FROM so, t GROUP BY run_id, threshold),
f AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1 AS is_best FROM f
"""


def log_loss_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean binary cross-entropy of each run, probabilities clipped to [1e-7, 1 - 1e-7]."""
    return log_loss(scored_outcomes(spark, tables_dir), ["run_id"], "prob", "target")


LOG_LOSS_BY_RUN_SQL = f"""
WITH {SCORED_CTE},
c AS (SELECT run_id, target, least(greatest(prob, 1e-7), 1 - 1e-7) AS p FROM so)
SELECT run_id, count(*) AS n, avg(-(target * ln(p) + (1 - target) * ln(1 - p))) AS log_loss FROM c GROUP BY run_id
"""


def auc_by_segment(spark: SparkSession, tables_dir: str, segment: str = "purpose") -> DataFrame:
    """Exact AUC of each run within each segment value (NULL its own segment) and overall."""
    rows = scored_outcomes(spark, tables_dir, [segment])
    kind = F.when(F.col(segment).isNull(), F.lit(NULL_SEGMENT)).otherwise(F.lit(VALUE_SEGMENT))
    keyed = rows.select("run_id", kind.alias("_kind"), F.coalesce(F.col(segment), F.lit("")).alias("_seg"),
                        "prob", "target")
    by = ["run_id", "_kind", "_seg"]
    per_seg = score_histogram(keyed, by, "prob", "target")
    # The whole-run histogram is folded from the per-segment one, so no row is duplicated.
    total = per_seg.groupBy("run_id", "prob").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")).select(
        "run_id", F.lit(ALL_SEGMENTS).alias("_kind"), F.lit("").alias("_seg"), "prob", "_pos", "_neg")
    auc = auc_from_histogram(per_seg.unionByName(total), by, "prob")
    return auc.select("run_id", F.when(F.col("_kind") == VALUE_SEGMENT, F.col("_seg")).alias(segment),
                      (F.col("_kind") == ALL_SEGMENTS).alias("is_total"), "n", "defaults", "auc")


AUC_BY_SEGMENT_SQL = f"""
WITH {SCORED_CTE},
seg AS (SELECT run_id, purpose, false AS is_total, prob, target FROM so
        UNION ALL SELECT run_id, NULL, true, prob, target FROM so),
""" + _AUC_SQL_TEMPLATE.format(keys="run_id, purpose, is_total", score="prob", src="seg").replace(
    "PARTITION BY run_id, purpose, is_total", "PARTITION BY run_id, purpose, is_total")


def rate_as_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the interest rate as a default score, overall (grade NULL) and per grade."""
    lab = loans_with_target(spark, tables_dir, ["grade", "int_rate_pct"]).where(F.col("int_rate_pct").isNotNull())
    kind = F.when(F.col("grade").isNull(), F.lit(NULL_SEGMENT)).otherwise(F.lit(VALUE_SEGMENT))
    keyed = lab.select(kind.alias("_kind"), F.coalesce(F.col("grade"), F.lit("")).alias("_seg"),
                       "int_rate_pct", "target")
    by = ["_kind", "_seg"]
    per = score_histogram(keyed, by, "int_rate_pct", "target")
    total = per.groupBy("int_rate_pct").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")).select(
        F.lit(ALL_SEGMENTS).alias("_kind"), F.lit("").alias("_seg"), "int_rate_pct", "_pos", "_neg")
    auc = auc_from_histogram(per.unionByName(total), by, "int_rate_pct")
    # Grade is never NULL in the loan table, so the overall row is the only NULL grade.
    return auc.where(F.col("_kind") != NULL_SEGMENT).select(
        F.when(F.col("_kind") == VALUE_SEGMENT, F.col("_seg")).alias("grade"), "n", "defaults", "auc")


RATE_AS_SCORE_AUC_SQL = f"""
WITH {LOANS_CTE},
r AS (SELECT grade, int_rate_pct, target FROM prof WHERE int_rate_pct IS NOT NULL),
seg AS (SELECT grade, int_rate_pct, target FROM r UNION ALL SELECT NULL, int_rate_pct, target FROM r),
""" + _AUC_SQL_TEMPLATE.format(keys="grade", score="int_rate_pct", src="seg")


CALIBRATION_BINS = 10


def score_calibration_by_run(spark: SparkSession, tables_dir: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Observed default rate against mean predicted probability in ``bins`` equal-count
    bins of each scoring run, with the run's expected calibration error.

    A score's bin is floor(bins x (scores of the run strictly below it) / n) + 1, so
    tied scores share a bin and bins hold about n / bins loans each. Ranks come from
    the distinct-score histogram, never from a window over a whole run.
    """
    rows = scored_outcomes(spark, tables_dir)
    hist = materialize(score_histogram(rows, ["run_id"], "prob", "target").withColumn(
        "_n", F.col("_pos") + F.col("_neg")))
    ranked = prefix_counts(hist, ["run_id"], "prob", ["_n"], stored=True)
    # One row per scoring run: bounded by the runs, broadcast.
    sizes = hist.groupBy("run_id").agg(F.sum("_n").alias("_total"))
    binned = ranked.join(F.broadcast(sizes), "run_id").select(
        "run_id", (F.floor(F.col("_n_before") * bins / F.col("_total")) + 1).cast("int").alias("bin"),
        "prob", "_n", "_pos")
    per_bin = binned.groupBy("run_id", "bin").agg(
        F.sum("_n").alias("n"), (F.sum(F.col("prob") * F.col("_n")) / F.sum("_n")).alias("mean_prob"),
        (F.sum("_pos") / F.sum("_n")).alias("default_rate"))
    gap = F.col("n") * F.abs(F.col("mean_prob") - F.col("default_rate"))
    ece = per_bin.groupBy("run_id").agg((F.sum(gap) / F.sum("n")).alias("ece"))
    # At most ``bins`` rows per run on each side.
    return per_bin.join(ece, "run_id").select("run_id", "bin", "n", "mean_prob", "default_rate", "ece")


SCORE_CALIBRATION_BY_RUN_SQL = f"""
WITH {SCORED_CTE},
h AS (SELECT run_id, prob, sum(target) AS pos, count(*) AS n FROM so GROUP BY ALL),
c AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id ORDER BY prob
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb,
             sum(n) OVER (PARTITION BY run_id) AS total FROM h),
b AS (SELECT run_id, CAST(floor(nb * 10 / total) + 1 AS INTEGER) AS bin, prob, n, pos FROM c),
g AS (SELECT run_id, bin, CAST(sum(n) AS BIGINT) AS n, sum(prob * n) / sum(n) AS mean_prob,
             sum(pos) / sum(n) AS default_rate FROM b GROUP BY ALL)
SELECT *, sum(n * abs(mean_prob - default_rate)) OVER (PARTITION BY run_id) / sum(n) OVER (PARTITION BY run_id)
       AS ece FROM g
"""
