"""Jobs over the training-run records and their epoch and step logs.

Windows here are partitioned by run, and a run's log holds one row per epoch, so
each window task sees one run's few epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions.scoring import finite
from lendspark.sources.tables import distinct_rows, read_table

NETWORK_KINDS = ("mlp", "mlp_plain")
LOSS_METRICS = ("loss", "td_loss", "conservative_loss")


def epoch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch metrics once per (run, epoch)."""
    return distinct_rows(read_table(spark, tables_dir, "epoch_metrics"), ["run_id", "epoch"])


def replay_early_stopping(history: DataFrame, patience_col: str = "patience") -> DataFrame:
    """Best and stop epoch per run from a validation-AUC history.

    An epoch improves when its AUC is finite and strictly above every earlier finite
    value. The run stops at the first epoch ``patience`` epochs after the last
    improvement (or after the start), else at its last epoch; NULL patience never
    stops early. Returns (run_id, best_epoch, stop_epoch, best_val_auc, best_val_f1).
    """
    auc = finite("val_auc")
    by_epoch = Window.partitionBy("run_id").orderBy("epoch")
    before = by_epoch.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_epoch.rowsBetween(Window.unboundedPreceding, 0)
    h = history.withColumn("_auc", auc).withColumn("_prev", F.max("_auc").over(before))
    h = h.withColumn("_improves", F.col("_auc").isNotNull() & (F.col("_prev").isNull() | (F.col("_auc") > F.col("_prev"))))
    h = h.withColumn("_last", F.coalesce(F.max(F.when(F.col("_improves"), F.col("epoch"))).over(upto), F.lit(0)))
    h = h.withColumn("_stops", F.col(patience_col).isNotNull() & (F.col("epoch") - F.col("_last") >= F.col(patience_col)))
    stop = h.groupBy("run_id").agg(
        F.coalesce(F.min(F.when(F.col("_stops"), F.col("epoch"))), F.max("epoch")).alias("stop_epoch"))
    best = h.join(stop, "run_id").where(F.col("epoch") <= F.col("stop_epoch")).groupBy("run_id", "stop_epoch").agg(
        F.max(F.when(F.col("_improves"), F.struct("epoch", "_auc", "val_f1"))).alias("_b"))
    return best.select("run_id", F.col("_b.epoch").alias("best_epoch"), F.col("stop_epoch").cast("int"),
                       F.col("_b._auc").alias("best_val_auc"), F.col("_b.val_f1").alias("best_val_f1"))


def early_stopping_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay early stopping over each run's logged validation AUC."""
    runs = read_table(spark, tables_dir, "training_runs").select("run_id", F.col("config.patience").alias("patience"))
    hist = epoch_log(spark, tables_dir).join(runs, "run_id", "left")
    return replay_early_stopping(hist)


EARLY_STOPPING_FROM_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM epoch_metrics),
h AS (SELECT e.run_id, e.epoch, e.val_f1, r.config.patience AS patience,
             CASE WHEN isfinite(e.val_auc) THEN e.val_auc END AS auc
      FROM e LEFT JOIN training_runs r USING (run_id)),
p AS (SELECT *, max(auc) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM h),
i AS (SELECT *, auc IS NOT NULL AND (prev IS NULL OR auc > prev) AS imp FROM p),
l AS (SELECT *, coalesce(max(CASE WHEN imp THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last FROM i),
s AS (SELECT run_id, coalesce(min(CASE WHEN patience IS NOT NULL AND epoch - last >= patience THEN epoch END), max(epoch)) AS stop_epoch
      FROM l GROUP BY run_id),
b AS (SELECT l.run_id, s.stop_epoch, max(CASE WHEN imp THEN epoch END) AS best_epoch FROM l JOIN s USING (run_id)
      WHERE epoch <= s.stop_epoch GROUP BY l.run_id, s.stop_epoch)
SELECT b.run_id, b.best_epoch, CAST(b.stop_epoch AS INTEGER) AS stop_epoch, l.auc AS best_val_auc, l.val_f1 AS best_val_f1
FROM b LEFT JOIN l ON l.run_id = b.run_id AND l.epoch = b.best_epoch
"""


def _run_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: epochs logged, last epoch and AUC, best finite AUC and the F1 at its first epoch."""
    e = epoch_log(spark, tables_dir)
    auc = finite("val_auc")
    return e.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_epochs"), F.max("epoch").alias("last_epoch"),
        F.max(F.struct(F.col("epoch"), finite("val_auc").alias("a"))).alias("_last"),
        F.max(auc).alias("best_val_auc"),
        F.min(F.when(auc.isNotNull(), F.struct(-auc, F.col("epoch"), F.col("val_f1")))).alias("_best"))


def best_grid_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each experiment's best finished network run by highest finite validation AUC."""
    runs = read_table(spark, tables_dir, "training_runs").where(
        (F.col("model_kind") == "mlp") & (F.col("status") == "finished"))
    scored = runs.join(_run_scores(spark, tables_dir), "run_id").where(F.col("best_val_auc").isNotNull())
    pick = F.min(F.struct(-F.col("best_val_auc"), F.col("run_index"), F.col("run_id"),
                          F.col("config"), F.col("best_val_auc").alias("val_auc"))).alias("_p")
    agg = scored.groupBy("experiment").agg(pick, F.count(F.lit(1)).alias("n_scored"))
    return agg.select("experiment", F.col("_p.run_id").alias("run_id"), F.col("_p.run_index").alias("run_index"),
                      F.col("_p.config").alias("config"), F.col("_p.val_auc").alias("val_auc"), "n_scored")


BEST_GRID_RUN_SQL = """
WITH e AS (SELECT DISTINCT * FROM epoch_metrics),
s AS (SELECT run_id, max(CASE WHEN isfinite(val_auc) THEN val_auc END) AS score FROM e GROUP BY run_id),
r AS (SELECT t.*, s.score FROM training_runs t JOIN s USING (run_id)
      WHERE t.model_kind = 'mlp' AND t.status = 'finished' AND s.score IS NOT NULL)
SELECT experiment, arg_min(run_id, (-score, run_index, run_id)) AS run_id,
       arg_min(run_index, (-score, run_index, run_id)) AS run_index,
       arg_min(config, (-score, run_index, run_id)) AS config, max(score) AS val_auc, count(*) AS n_scored
FROM r GROUP BY experiment
"""


def grid_run_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per network run: config, status, epochs logged and best validation metrics."""
    runs = read_table(spark, tables_dir, "training_runs").where(F.col("model_kind").isin(*NETWORK_KINDS))
    j = runs.join(_run_scores(spark, tables_dir), "run_id", "left")
    return j.select("run_id", "experiment", "run_index", "config", "status",
                    F.coalesce(F.col("n_epochs"), F.lit(0)).cast("long").alias("n_epochs"),
                    F.col("last_epoch").cast("int"), "best_val_auc",
                    F.col("_best.val_f1").alias("best_val_f1"), F.col("_last.a").alias("last_val_auc"))


GRID_RUN_RECORDS_SQL = """
WITH e AS (SELECT DISTINCT * FROM epoch_metrics),
s AS (SELECT run_id, count(*) AS n_epochs, max(epoch) AS last_epoch,
             max(CASE WHEN isfinite(val_auc) THEN val_auc END) AS best_val_auc,
             arg_min(val_f1, (-val_auc, epoch)) FILTER (WHERE isfinite(val_auc)) AS best_val_f1,
             arg_max_null(CASE WHEN isfinite(val_auc) THEN val_auc END, epoch) AS last_val_auc
      FROM e GROUP BY run_id)
SELECT t.run_id, t.experiment, t.run_index, t.config, t.status, coalesce(s.n_epochs, 0) AS n_epochs,
       CAST(s.last_epoch AS INTEGER) AS last_epoch, s.best_val_auc, s.best_val_f1, s.last_val_auc
FROM training_runs t LEFT JOIN s USING (run_id) WHERE t.model_kind IN ('mlp', 'mlp_plain')
"""


def cql_training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-epoch mean losses and step time (ms) of each policy-learning run."""
    steps = read_table(spark, tables_dir, "train_steps")
    v = F.when(~F.isnan("value"), F.col("value"))
    m = F.col("metric")
    agg = steps.groupBy("run_id", "epoch").agg(
        *[F.avg(F.when(m == name, v)).alias(name) for name in LOSS_METRICS],
        F.avg(F.when(m == "time_step", v * 1000.0)).alias("time_step_ms"),
        F.count_distinct(F.when(m.isin("loss", "td_loss", "conservative_loss", "time_step",
                                       "time_algorithm_update", "time_sample_batch"), F.col("step"))).alias("n_steps"))
    return agg


CQL_TRAINING_SUMMARY_SQL = """
SELECT run_id, epoch,
  avg(CASE WHEN metric = 'loss' AND NOT isnan(value) THEN value END) AS loss,
  avg(CASE WHEN metric = 'td_loss' AND NOT isnan(value) THEN value END) AS td_loss,
  avg(CASE WHEN metric = 'conservative_loss' AND NOT isnan(value) THEN value END) AS conservative_loss,
  avg(CASE WHEN metric = 'time_step' AND NOT isnan(value) THEN value * 1000 END) AS time_step_ms,
  count(DISTINCT CASE WHEN metric IN ('loss', 'td_loss', 'conservative_loss', 'time_step',
        'time_algorithm_update', 'time_sample_batch') THEN step END) AS n_steps
FROM train_steps GROUP BY run_id, epoch
"""
