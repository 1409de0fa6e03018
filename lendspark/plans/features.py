"""Feature jobs: fitted preparation, stratified splits and the model-ready tables.

The published path uses the broad label, nine numerics (log income derived before
imputation) and a 72/8/20 split; the basic path uses the strict label, eight
numerics and an 80/20 split, and quarantines loans whose rate text is unreadable.
As in the published pipeline, the preparation is fitted on all labelled rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.parsing import rate_is_valid
from lendspark.ml.preparation import (BASIC_NUMERICS, CATEGORICALS, FULL_NUMERICS, PreparationState,
                                      apply_preparation, filled_numeric, fit_state_table, save_feature_names,
                                      state_from_table)
from lendspark.operators.split import stratified_split, three_way_split as split_three
from lendspark.plans.common import loans_with_target
from lendspark.plans.sql_views import LOANS_CTE
from lendspark.session import materialize, work_dir
from lendspark.sources.store import build_once, stable_home
from lendspark.sources.tables import distinct_loans

SEED = 42


@dataclass
class Prepared:
    """A model-ready table and the state that produced it."""
    table: DataFrame
    state: PreparationState
    path: str | None = None


def full_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct loans with a broad label and the raw inputs of the published features.

    Fitting, applying and splitting read these rows several times, so the
    de-duplicated projection is stored once rather than re-derived from the raw
    export by every pass.
    """
    return materialize(loans_with_target(spark, tables_dir, FULL_NUMERICS + CATEGORICALS, rule="broad"))


def basic_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct strictly-labelled loans whose rate text is missing or readable (stored once)."""
    lab = loans_with_target(spark, tables_dir, BASIC_NUMERICS + CATEGORICALS + ["int_rate"], rule="strict")
    return materialize(lab.where(F.col("int_rate").isNull() | rate_is_valid("int_rate")).drop("int_rate"))


def fit_preparation_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published preparation fitted on all labelled loans, as a table."""
    return fit_state_table(full_inputs(spark, tables_dir), FULL_NUMERICS, CATEGORICALS)


def stratified_label_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """80/20 train/test split of strictly-labelled loans, stratified by label."""
    lab = materialize(loans_with_target(spark, tables_dir, [], rule="strict"))
    return stratified_split(lab, "id", "target", 0.2, seed, salt="test").select("id", "target", "split")


def three_way_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """72/8/20 train/val/test split of broadly-labelled loans, stratified by label."""
    lab = materialize(loans_with_target(spark, tables_dir, [], rule="broad"))
    return split_three(lab, "id", "target", 0.2, 0.1, seed).select("id", "target", "split")


def build_full(spark: SparkSession, tables_dir: str, seed: int = SEED) -> Prepared:
    """The published model-ready table (lazy) and its fitted state."""
    lab = full_inputs(spark, tables_dir)
    state = state_from_table(fit_state_table(lab, FULL_NUMERICS, CATEGORICALS), FULL_NUMERICS, CATEGORICALS)
    # Written by split, the rows have to be sorted by it, which takes far less before they get their features.
    rows = split_three(lab, "id", "target", 0.2, 0.1, seed).sortWithinPartitions("split")
    table = apply_preparation(rows, state, keep=[
        "id", "split", "target", filled_numeric(state, "loan_amnt").alias("amount_raw"),
        filled_numeric(state, "int_rate_pct").alias("rate_raw")])
    return Prepared(table.select("id", "split", "target", "features", "amount_raw", "rate_raw"), state)


def write_prepared(spark: SparkSession, prepared: Prepared, out_dir: str) -> Prepared:
    """Write the table partitioned by split, the state and the feature names."""
    table_dir = os.path.join(out_dir, "table")
    prepared.table.write.mode("errorifexists").partitionBy("split").parquet(table_dir)
    prepared.state.save(os.path.join(out_dir, "preparation"), spark)
    save_feature_names(spark, prepared.state, os.path.join(out_dir, "feature_names"))
    cols = prepared.table.columns
    return Prepared(spark.read.parquet(table_dir).select(*cols), prepared.state, out_dir)


def prepare_features_full(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build and write the published model-ready table; returns it read back.

    Without ``output`` the table goes to the shared store of these tables, where the
    model and policy jobs read it, so it is built once however many jobs need it.
    """
    if output is None:
        return published_features(spark, tables_dir).table
    return write_prepared(spark, build_full(spark, tables_dir), output).table


def build_basic(spark: SparkSession, tables_dir: str, seed: int = SEED) -> Prepared:
    lab = basic_inputs(spark, tables_dir)
    state = state_from_table(fit_state_table(lab, BASIC_NUMERICS, CATEGORICALS), BASIC_NUMERICS, CATEGORICALS)
    rows = stratified_split(lab, "id", "target", 0.2, seed, salt="test").sortWithinPartitions("split")
    table = apply_preparation(rows, state, keep=["id", "split", "target"])
    return Prepared(table.select("id", "split", "target", "features"), state)


def prepare_features_basic(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build and write the basic model-ready table and quarantine unreadable rates."""
    out_dir = output or work_dir(spark, "features_basic")
    loans = distinct_loans(spark, tables_dir, ["int_rate"])
    loans.where(F.col("int_rate").isNotNull() & ~rate_is_valid("int_rate")).write.mode(
        "errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return write_prepared(spark, build_basic(spark, tables_dir), out_dir).table


def split_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, defaults and feature width per split of the published table."""
    t = build_full(spark, tables_dir).table
    return t.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("defaults"),
                                  F.max(F.size("features")).cast("int").alias("width"))


FIT_PREPARATION_STATE_SQL = f"""
WITH {LOANS_CTE},
long AS (
SELECT 'loan_amnt' AS "column", loan_amnt AS value FROM prof
  UNION ALL SELECT 'term_months', term_months FROM prof
  UNION ALL SELECT 'int_rate_pct', int_rate_pct FROM prof
  UNION ALL SELECT 'annual_inc_clean', annual_inc_clean FROM prof
  UNION ALL SELECT 'dti', dti FROM prof
  UNION ALL SELECT 'emp_years', emp_years FROM prof
  UNION ALL SELECT 'delinq_2yrs', delinq_2yrs FROM prof
  UNION ALL SELECT 'inq_last_6mths', inq_last_6mths FROM prof
  UNION ALL SELECT 'log_annual_inc', log_annual_inc FROM prof),
med AS (SELECT "column", quantile_cont(value, 0.5) AS median FROM long GROUP BY "column"),
f AS (SELECT l."column", coalesce(l.value, m.median) AS v, m.median FROM long l JOIN med m USING ("column")),
num AS (SELECT "column", 'numeric' AS kind, NULL::VARCHAR AS level,
               CAST(list_position(['loan_amnt', 'term_months', 'int_rate_pct', 'annual_inc_clean', 'dti',
                                   'emp_years', 'delinq_2yrs', 'inq_last_6mths', 'log_annual_inc'], "column") AS INTEGER)
                 AS position,
               false AS dropped, any_value(median) AS median, avg(v) AS mean,
               CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS std
        FROM f GROUP BY "column"),
cats AS (SELECT DISTINCT "column", level FROM (
           UNPIVOT (SELECT coalesce(home_ownership, 'missing') AS home_ownership,
                           coalesce(purpose, 'missing') AS purpose,
                           coalesce(addr_state, 'missing') AS addr_state FROM prof)
           ON home_ownership, purpose, addr_state INTO NAME "column" VALUE level)),
lv AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY level) = 1 AS dropped,
              list_position(['home_ownership', 'purpose', 'addr_state'], "column") AS co FROM cats)
SELECT * FROM num
UNION ALL
SELECT "column", 'level', level,
       CASE WHEN NOT dropped THEN CAST(9 + row_number() OVER (PARTITION BY dropped ORDER BY co, level) AS INTEGER) END,
       dropped, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM lv
"""


def _stored(spark: SparkSession, tables_dir: str, name: str, build) -> Prepared:
    home = build_once(spark, stable_home(spark, tables_dir, name),
                      lambda out: write_prepared(spark, build(spark, tables_dir), out))
    state = PreparationState.load(os.path.join(home, "preparation"), spark)
    return Prepared(spark.read.parquet(os.path.join(home, "table")), state, home)


def published_features(spark: SparkSession, tables_dir: str) -> Prepared:
    """The published model-ready table, written once per set of tables and then reused."""
    p = _stored(spark, tables_dir, "features_full", build_full)
    return Prepared(p.table.select("id", "split", "target", "features", "amount_raw", "rate_raw"), p.state, p.path)


def basic_features(spark: SparkSession, tables_dir: str) -> Prepared:
    """The basic model-ready table, written once per set of tables and then reused."""
    p = _stored(spark, tables_dir, "features_basic", build_basic)
    return Prepared(p.table.select("id", "split", "target", "features"), p.state, p.path)
