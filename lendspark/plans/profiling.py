"""Profiling jobs over the labelled loans: the tables behind the exploratory charts.

"Profiled loans" are distinct loans with a non-NULL broad label. Every job is one
Spark plan of partitioned aggregates; quantiles use the exact rank search of
``lendspark.operators.quantiles`` so no group is gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions.calendar import utc_wall_time
from lendspark.operators.profile import (box_stats, top_k_per_group, value_counts_top,
                                        rates_by_top_category)
from lendspark.operators.quantiles import (approx_quantiles, long_values, quantiles_from_histogram,
                                          PROFILE_PROBS)
from lendspark.plans.common import PROFILE_CATEGORIES, PROFILE_NUMERICS, loans_with_target
from lendspark.plans.sql_views import LOANS_CTE
from lendspark.session import materialize
from lendspark.sources.tables import read_table

ALL_GROUP = -1  # internal, non-NULL key of the "all rows" group; reported as NULL


def default_rate_by_purpose(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Default rate of the ``top`` most common purposes, ascending by rate."""
    lab = loans_with_target(spark, tables_dir, ["purpose"]).where(F.col("purpose").isNotNull())
    return rates_by_top_category(lab, "purpose", top).orderBy("default_rate", "purpose")


DEFAULT_RATE_BY_PURPOSE_SQL = f"""
WITH {LOANS_CTE},
per AS (SELECT purpose, count(*) AS loans, sum(target) AS defaults FROM prof
        WHERE purpose IS NOT NULL GROUP BY purpose),
top AS (SELECT * FROM per ORDER BY loans DESC, purpose LIMIT 10)
SELECT purpose, loans, CAST(defaults AS BIGINT) AS defaults, defaults / loans AS default_rate
FROM top ORDER BY default_rate, purpose
"""


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per status as stored (NULL included) with its broad label and share."""
    loans = loans_with_target(spark, tables_dir, ["loan_status"], labelled_only=False)
    per = loans.groupBy("loan_status").agg(F.first("target").alias("target"),
                                           F.count(F.lit(1)).alias("loans"))
    # The window runs over the per-status table, whose size is the status vocabulary.
    total = F.sum("loans").over(Window.partitionBy())
    return per.select("loan_status", "target", "loans", (F.col("loans") / total).alias("share"))


LABEL_DISTRIBUTION_SQL = f"""
WITH {LOANS_CTE}
SELECT loan_status, any_value(target) AS target, count(*) AS loans,
       count(*) / sum(count(*)) OVER () AS share
FROM lab GROUP BY loan_status
"""


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct ids and non-missing counts per column of the raw loan table."""
    df = read_table(spark, tables_dir, "loan_records")
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_distinct("id").alias("_ids")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        present = c.isNotNull() & ~F.isnan(c) if f.dataType.typeName() in ("double", "float") else c.isNotNull()
        aggs.append(F.count_if(present).alias(f"_nn{i}"))
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                        F.col(f"_nn{i}").alias("non_null")) for i, f in enumerate(df.schema.fields)]
    return one.select(F.col("_rows").alias("rows"), F.col("_ids").alias("distinct_ids"),
                      F.inline(F.array(*entries))).select(
        "column", "position", "rows", "distinct_ids", "non_null")


TABLE_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS rows, count(DISTINCT id) AS distinct_ids,
  count(id) AS c1, count(member_id) AS c2, count(CASE WHEN NOT isnan(loan_amnt) THEN 1 END) AS c3,
  count(term) AS c4, count(int_rate) AS c5, count(CASE WHEN NOT isnan(installment) THEN 1 END) AS c6,
  count(grade) AS c7, count(sub_grade) AS c8, count(emp_title) AS c9, count(emp_length) AS c10,
  count(home_ownership) AS c11, count(CASE WHEN NOT isnan(annual_inc) THEN 1 END) AS c12,
  count(issued_at) AS c13, count(loan_status) AS c14, count(purpose) AS c15, count(addr_state) AS c16,
  count(CASE WHEN NOT isnan(dti) THEN 1 END) AS c17, count(CASE WHEN NOT isnan(delinq_2yrs) THEN 1 END) AS c18,
  count(CASE WHEN NOT isnan(inq_last_6mths) THEN 1 END) AS c19, count("desc") AS c20
  FROM loan_records)
SELECT u."column", u.position, t.rows, t.distinct_ids, u.non_null FROM t,
LATERAL (VALUES ('id', 1, c1), ('member_id', 2, c2), ('loan_amnt', 3, c3), ('term', 4, c4),
  ('int_rate', 5, c5), ('installment', 6, c6), ('grade', 7, c7), ('sub_grade', 8, c8),
  ('emp_title', 9, c9), ('emp_length', 10, c10), ('home_ownership', 11, c11), ('annual_inc', 12, c12),
  ('issued_at', 13, c13), ('loan_status', 14, c14), ('purpose', 15, c15), ('addr_state', 16, c16),
  ('dti', 17, c17), ('delinq_2yrs', 18, c18), ('inq_last_6mths', 19, c19), ('desc', 20, c20))
  AS u("column", position, non_null)
"""


def top_category_counts(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most frequent values of each categorical field among profiled loans."""
    prof = loans_with_target(spark, tables_dir, PROFILE_CATEGORIES)
    long = prof.select(*[F.col(c).cast("string") for c in PROFILE_CATEGORIES]).unpivot(
        [], PROFILE_CATEGORIES, "column", "value")
    return value_counts_top(long, "column", "value", k)


TOP_CATEGORY_COUNTS_SQL = f"""
WITH {LOANS_CTE},
long AS (UNPIVOT (SELECT grade, sub_grade, term, emp_length, home_ownership, purpose, addr_state FROM prof)
         ON grade, sub_grade, term, emp_length, home_ownership, purpose, addr_state
         INTO NAME "column" VALUE value),
cnt AS (SELECT "column", value, count(*) AS loans FROM long WHERE value IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY loans DESC, value) AS rank,
              loans / sum(loans) OVER (PARTITION BY "column") AS share FROM cnt)
SELECT "column", value, CAST(rank AS INTEGER) AS rank, loans, share FROM rk WHERE rank <= 15
"""


def _profiled_long(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    prof = loans_with_target(spark, tables_dir, columns)
    return long_values(prof, columns, keep=["target"])


def _histograms_with_all(long: DataFrame) -> DataFrame:
    """Distinct-value histograms per (column, grp) for grp = target and the all-rows group.

    The all-rows histogram is re-aggregated from the per-target one, so rows are
    never duplicated.
    """
    v = F.col("value")
    per = (long.where(v.isNotNull() & ~F.isnan(v))
           .groupBy("column", F.col("target").alias("grp"), "value").agg(F.count(F.lit(1)).alias("_n")))
    everything = per.groupBy("column", "value").agg(F.sum("_n").alias("_n")).select(
        "column", F.lit(ALL_GROUP).alias("grp"), "value", "_n")
    return per.unionByName(everything)


def _grp_to_target(col: str = "grp"):
    return F.when(F.col(col) != ALL_GROUP, F.col(col)).cast("int").alias("target")


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, extremes and exact quartiles of each profiled numeric.

    Everything comes from one stored histogram of distinct values per column, so the
    loans are scanned and de-duplicated once; the deviation is a second, centred pass
    over the histogram for numerical stability.
    """
    long = _profiled_long(spark, tables_dir, PROFILE_NUMERICS)
    v = F.col("value")
    hist = materialize(long.where(v.isNotNull() & ~F.isnan(v)).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("_n")))
    n = F.sum("_n")
    mom = hist.groupBy("column").agg(n.alias("count"), (F.sum(F.col("_n") * v) / n).alias("mean"),
                                     F.min(v).alias("min"), F.max(v).alias("max"))
    # One row per profiled column: a bounded broadcast.
    m2 = hist.join(F.broadcast(mom.select("column", "mean")), "column").groupBy("column").agg(
        F.sum(F.col("_n") * (v - F.col("mean")) ** 2).alias("_m2"))
    q = quantiles_from_histogram(hist, ["column"], "value", [0.25, 0.5, 0.75], stored=True)
    qw = q.groupBy("column").agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
                                   for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    # Columns without any value still get a row, with a zero count.
    names = spark.createDataFrame([(c,) for c in PROFILE_NUMERICS], "column string")
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("_m2") / (F.col("count") - 1)))
    return (names.join(mom, "column", "left").join(m2, "column", "left").join(qw, "column", "left")
            .select("column", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean",
                    std.alias("std"), "min", "q25", "q50", "q75", "max"))


DESCRIBE_NUMERIC_SQL = f"""
WITH {LOANS_CTE},
long AS (UNPIVOT (SELECT loan_amnt, int_rate_pct, installment, annual_inc, dti, delinq_2yrs,
                         inq_last_6mths, term_months, emp_years FROM prof)
         ON loan_amnt, int_rate_pct, installment, annual_inc, dti, delinq_2yrs, inq_last_6mths,
            term_months, emp_years
         INTO NAME "column" VALUE value),
v AS (SELECT "column", CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM long)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM v GROUP BY "column"
"""


def numeric_quantiles(spark: SparkSession, tables_dir: str,
                      probs: tuple[float, ...] = PROFILE_PROBS) -> DataFrame:
    """Exact quantiles of the profiled numerics and log income, for paid, defaulted and all loans."""
    long = _profiled_long(spark, tables_dir, PROFILE_NUMERICS + ["log_annual_inc"])
    q = quantiles_from_histogram(_histograms_with_all(long), ["column", "grp"], "value", probs)
    return q.select("column", _grp_to_target(), "p", "value")


NUMERIC_QUANTILES_SQL = f"""
WITH {LOANS_CTE},
long AS (UNPIVOT (SELECT target, loan_amnt, int_rate_pct, installment, annual_inc, dti, delinq_2yrs,
                         inq_last_6mths, term_months, emp_years, log_annual_inc FROM prof)
         ON loan_amnt, int_rate_pct, installment, annual_inc, dti, delinq_2yrs, inq_last_6mths,
            term_months, emp_years, log_annual_inc
         INTO NAME "column" VALUE value),
v AS (SELECT "column", target, value FROM long WHERE NOT isnan(value)),
g AS (SELECT "column", target, value FROM v UNION ALL SELECT "column", NULL, value FROM v),
q AS (SELECT "column", target, quantile_cont(value, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS qs
      FROM g GROUP BY "column", target)
SELECT "column", target, unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS p, unnest(qs) AS value FROM q
"""


def winsorized_income(spark: SparkSession, tables_dir: str, upper_q: float = 0.99) -> DataFrame:
    """Annual income capped at its own ``upper_q`` quantile, one row per profiled loan."""
    prof = loans_with_target(spark, tables_dir, ["annual_inc"]).where(F.col("annual_inc").isNotNull())
    keyed = prof.select("id", "annual_inc", F.lit(0).alias("_g"))
    hist = keyed.groupBy("_g", "annual_inc").agg(F.count(F.lit(1)).alias("_n"))
    cap = quantiles_from_histogram(hist, ["_g"], "annual_inc", [upper_q]).select(
        "_g", F.col("annual_inc").alias("cap"))
    # One cap row, joined on a constant key: a broadcast hash join, not a cross join.
    out = keyed.join(F.broadcast(cap), "_g")
    return out.select("id", "annual_inc", "cap",
                      F.when(F.col("annual_inc") <= F.col("cap"), F.col("annual_inc"))
                      .otherwise(F.col("cap")).alias("capped"))


WINSORIZED_INCOME_SQL = f"""
WITH {LOANS_CTE},
r AS (SELECT id, annual_inc FROM prof WHERE annual_inc IS NOT NULL),
c AS (SELECT quantile_cont(annual_inc, 0.99) AS cap FROM r)
SELECT id, annual_inc, cap, CASE WHEN annual_inc <= cap THEN annual_inc ELSE cap END AS capped FROM r, c
"""


HISTOGRAM_COLUMNS = ["annual_inc", "int_rate_pct", "loan_amnt"]


def capped_histograms(spark: SparkSession, tables_dir: str, bins: int = 80,
                      upper_q: float = 0.99) -> DataFrame:
    """Equal-width histograms of each column capped at its own upper quantile, empty bins included."""
    long = _profiled_long(spark, tables_dir, HISTOGRAM_COLUMNS)
    v = F.col("value")
    hist = materialize(long.where(v.isNotNull() & ~F.isnan(v)).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("_n")))
    caps = quantiles_from_histogram(hist, ["column"], "value", [upper_q], stored=True).select(
        "column", F.col("value").alias("cap"))
    capped = hist.join(F.broadcast(caps), "column").select(
        "column", F.least(F.col("value"), F.col("cap")).alias("value"), "_n")
    ranges = capped.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    with_range = capped.join(F.broadcast(ranges), "column")
    # The bin from the division, corrected by one where rounding puts a value on the
    # wrong side of an edge, so membership matches lo + (k-1)w <= v < lo + kw exactly.
    k0 = F.floor((F.col("value") - F.col("lo")) / w).cast("int") + 1
    k1 = (F.when(F.col("value") < F.col("lo") + (k0 - 1) * w, k0 - 1)
          .when(F.col("value") >= F.col("lo") + k0 * w, k0 + 1).otherwise(k0))
    binned = with_range.select(
        "column", F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.greatest(k1, F.lit(1)), F.lit(bins))).alias("bin"), "_n")
    counts = binned.groupBy("column", "bin").agg(F.sum("_n").alias("loans"))
    grid = ranges.select("column", "lo", "hi", F.explode(
        F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))
    ).alias("bin"))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"))


CAPPED_HISTOGRAMS_SQL = f"""
WITH {LOANS_CTE},
long AS (UNPIVOT (SELECT annual_inc, int_rate_pct, loan_amnt FROM prof)
         ON annual_inc, int_rate_pct, loan_amnt INTO NAME "column" VALUE value),
v AS (SELECT "column", value FROM long WHERE NOT isnan(value)),
caps AS (SELECT "column", quantile_cont(value, 0.99) AS cap FROM v GROUP BY "column"),
c AS (SELECT v."column", least(value, cap) AS value FROM v JOIN caps USING ("column")),
r AS (SELECT "column", min(value) AS lo, max(value) AS hi FROM c GROUP BY "column"),
grid AS (SELECT "column", lo, hi, unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 81) END) AS bin FROM r),
b AS (SELECT "column", bin, lo + (bin - 1) * (hi - lo) / 80 AS lower,
             CASE WHEN hi = lo THEN hi ELSE lo + bin * (hi - lo) / 80 END AS upper, hi, lo FROM grid)
SELECT b."column", CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper,
       (SELECT count(*) FROM c WHERE c."column" = b."column" AND
          (b.hi = b.lo OR (c.value >= b.lower AND (c.value < b.upper OR (b.bin = 80 AND c.value = b.hi))))) AS loans
FROM b
"""


CORRELATION_COLUMNS = ["loan_amnt", "int_rate_pct", "installment", "annual_inc", "dti",
                       "delinq_2yrs", "inq_last_6mths", "term_months", "emp_years", "log_annual_inc"]


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each numeric with the label, in one aggregate pass."""
    prof = loans_with_target(spark, tables_dir, CORRELATION_COLUMNS)
    y = F.col("target").cast("double")
    aggs = []
    for c in CORRELATION_COLUMNS:
        x = F.col(c)
        # regr_* skip rows where either side is NULL; a constant side gives sxx or syy = 0.
        aggs += [F.regr_sxy(y, x).alias(f"{c}__sxy"), F.regr_sxx(y, x).alias(f"{c}__sxx"),
                 F.regr_syy(y, x).alias(f"{c}__syy"), F.regr_count(y, x).alias(f"{c}__n")]
    one = prof.agg(*aggs)
    entries = []
    for c in CORRELATION_COLUMNS:
        den = F.sqrt(F.col(f"{c}__sxx") * F.col(f"{c}__syy"))
        corr = F.when((F.col(f"{c}__n") >= 2) & (den > 0), F.col(f"{c}__sxy") / den)
        entries.append(F.struct(F.lit(c).alias("column"), corr.alias("corr"),
                                F.col(f"{c}__n").alias("n_pairs")))
    rows = one.select(F.inline(F.array(*entries)))
    # Ten rows: a window over the whole result is a ten-row sort.
    rank = F.row_number().over(Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column")))
    return rows.select("column", "corr", "n_pairs", rank.alias("rank"))


TARGET_CORRELATIONS_SQL = f"""
WITH {LOANS_CTE},
long AS (UNPIVOT (SELECT target, loan_amnt, int_rate_pct, installment, annual_inc, dti, delinq_2yrs,
                         inq_last_6mths, term_months, emp_years, log_annual_inc FROM prof)
         ON loan_amnt, int_rate_pct, installment, annual_inc, dti, delinq_2yrs, inq_last_6mths,
            term_months, emp_years, log_annual_inc
         INTO NAME "column" VALUE value),
s AS (SELECT "column", regr_sxy(target, value) AS sxy, regr_sxx(target, value) AS sxx,
             regr_syy(target, value) AS syy, regr_count(target, value) AS n
      FROM long WHERE NOT isnan(value) GROUP BY "column"),
c AS (SELECT "column", CASE WHEN n >= 2 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr,
             CAST(n AS BIGINT) AS n_pairs FROM s)
SELECT "column", corr, n_pairs, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, "column") AS INTEGER) AS rank
FROM c
"""

# Candidates for the density view, in their tie-breaking order.
DENSITY_CANDIDATES = ["loan_amnt", "int_rate_pct", "dti", "installment", "annual_inc",
                      "emp_years", "delinq_2yrs", "inq_last_6mths"]


def top_correlated_features(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` candidates with the largest absolute correlation with default."""
    corr = target_correlations(spark, tables_dir)
    order = F.array_position(F.array(*[F.lit(c) for c in DENSITY_CANDIDATES]), F.col("column"))
    cand = corr.where(F.col("column").isin(DENSITY_CANDIDATES)).select(
        "column", F.abs("corr").alias("abs_corr"), order.alias("_order"))
    rank = F.row_number().over(Window.orderBy(F.col("abs_corr").desc_nulls_last(), F.col("_order")))
    return cand.select(rank.alias("rank"), "column", "abs_corr").where(F.col("rank") <= k)


TOP_CORRELATED_FEATURES_SQL = f"""
WITH c AS ({TARGET_CORRELATIONS_SQL}),
cand AS (SELECT "column", abs(corr) AS abs_corr,
                list_position(['loan_amnt', 'int_rate_pct', 'dti', 'installment', 'annual_inc',
                               'emp_years', 'delinq_2yrs', 'inq_last_6mths'], "column") AS o
         FROM c WHERE "column" IN ('loan_amnt', 'int_rate_pct', 'dti', 'installment', 'annual_inc',
                                 'emp_years', 'delinq_2yrs', 'inq_last_6mths')),
r AS (SELECT CAST(row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, o) AS INTEGER) AS rank, "column", abs_corr FROM cand)
SELECT * FROM r WHERE rank <= 3
"""

BOX_COLUMNS = ["loan_amnt", "int_rate_pct", "dti", "installment", "annual_inc",
               "emp_years", "delinq_2yrs", "inq_last_6mths"]


def box_stats_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics per numeric for paid, defaulted and all loans."""
    long = _profiled_long(spark, tables_dir, BOX_COLUMNS)
    out = box_stats(_histograms_with_all(long), ["column", "grp"], "value")
    return out.select("column", _grp_to_target(), "n", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


BOX_STATS_BY_LABEL_SQL = f"""
WITH {LOANS_CTE},
long AS (UNPIVOT (SELECT target, loan_amnt, int_rate_pct, dti, installment, annual_inc, emp_years,
                         delinq_2yrs, inq_last_6mths FROM prof)
         ON loan_amnt, int_rate_pct, dti, installment, annual_inc, emp_years, delinq_2yrs, inq_last_6mths
         INTO NAME "column" VALUE value),
v AS (SELECT "column", target, value FROM long WHERE NOT isnan(value)),
g AS (SELECT "column", target, value FROM v UNION ALL SELECT "column", NULL, value FROM v),
q AS (SELECT "column", target, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM g GROUP BY "column", target),
j AS (SELECT q.*, g.value FROM q JOIN g ON g."column" = q."column" AND g.target IS NOT DISTINCT FROM q.target)
SELECT "column", target, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS lower_whisker,
       max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS upper_whisker,
       count(CASE WHEN value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM j GROUP BY "column", target
"""


def amount_box_by_purpose(spark: SparkSession, tables_dir: str, top: int = 8) -> DataFrame:
    """Box-plot statistics of loan amount for the ``top`` most common purposes."""
    prof = loans_with_target(spark, tables_dir, ["purpose", "loan_amnt"]).where(F.col("purpose").isNotNull())
    counts = prof.groupBy("purpose").agg(F.count(F.lit(1)).alias("_rows"))
    kept = top_k_per_group(counts, [], "_rows", "purpose", top).select("purpose", "rank")
    # At most ``top`` rows: a bounded broadcast.
    rows = prof.join(F.broadcast(kept), "purpose")
    v = F.col("loan_amnt")
    hist = rows.where(v.isNotNull() & ~F.isnan(v)).groupBy("purpose", "loan_amnt").agg(
        F.count(F.lit(1)).alias("_n"))
    stats = box_stats(hist, ["purpose"], "loan_amnt")
    # A kept purpose without any amount has a row of its own too.
    return kept.join(stats, "purpose", "left").select(
        "purpose", "rank", F.coalesce("n", F.lit(0)).alias("n"), "q1", "median", "q3", "lower_whisker",
        "upper_whisker", F.coalesce("outliers", F.lit(0)).alias("outliers"))


AMOUNT_BOX_BY_PURPOSE_SQL = f"""
WITH {LOANS_CTE},
top AS (SELECT purpose, CAST(row_number() OVER (ORDER BY count(*) DESC, purpose) AS INTEGER) AS rank
        FROM prof WHERE purpose IS NOT NULL GROUP BY purpose ORDER BY count(*) DESC, purpose LIMIT 8),
g AS (SELECT purpose, loan_amnt AS value FROM prof JOIN top USING (purpose)
      WHERE loan_amnt IS NOT NULL AND NOT isnan(loan_amnt)),
q AS (SELECT purpose, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM g GROUP BY purpose),
w AS (SELECT q.*, (SELECT min(value) FROM g WHERE g.purpose = q.purpose AND g.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
                  (SELECT max(value) FROM g WHERE g.purpose = q.purpose AND g.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q)
SELECT w.purpose, top.rank, n, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM g WHERE g.purpose = w.purpose AND (g.value < w.lower_whisker OR g.value > w.upper_whisker)) AS outliers
FROM w JOIN top USING (purpose)
"""


def density_by_label(spark: SparkSession, tables_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density curves of the three most default-correlated features per label."""
    top = top_correlated_features(spark, tables_dir).select("column")
    long = _profiled_long(spark, tables_dir, DENSITY_CANDIDATES).join(F.broadcast(top), "column")
    v = F.col("value")
    hist = materialize(long.where(v.isNotNull() & ~F.isnan(v) & F.col("target").isNotNull()).groupBy(
        "column", "target", "value").agg(F.count(F.lit(1)).alias("_n")))
    n = F.sum("_n")
    mean = F.sum(F.col("_n") * v) / n
    stats = hist.groupBy("column", "target").agg(
        n.alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.sum(F.col("_n") * v).alias("_s1"), F.sum(F.col("_n") * v * v).alias("_s2"), mean.alias("_mean"))
    # Sample std from a second, centred pass over the histogram for stability.
    centred = hist.join(F.broadcast(stats.select("column", "target", "_mean")), ["column", "target"]).groupBy(
        "column", "target").agg(F.sum(F.col("_n") * (v - F.col("_mean")) ** 2).alias("_m2"))
    st = stats.join(centred, ["column", "target"]).where(F.col("n") >= 2).select(
        "column", "target", "n", "lo", "hi", F.sqrt(F.col("_m2") / (F.col("n") - 1)).alias("s"))
    st = st.where(F.col("s") > 0).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    grid = st.select("column", "target", "n", "h", F.posexplode(F.array_repeat(F.lit(0), points)).alias("_i", "_z")).join(
        st.select("column", "target", "lo", "hi"), ["column", "target"])
    start = F.col("lo") - 2 * F.col("h")
    step = (F.col("hi") - F.col("lo") + 4 * F.col("h")) / (points - 1)
    grid = grid.select("column", "target", "n", "h", (F.col("_i") + 1).alias("point"),
                       F.when(F.col("_i") == points - 1, F.col("hi") + 2 * F.col("h"))
                       .otherwise(start + F.col("_i") * step).alias("x"))
    # Each distinct value meets the group's fixed grid of ``points`` rows (broadcast,
    # bounded by 3 columns x 2 labels x points); partial sums fold before the shuffle.
    kern = hist.join(F.broadcast(grid), ["column", "target"]).groupBy("column", "target", "point").agg(
        F.first("x").alias("x"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.sum(F.col("_n") * F.exp(-0.5 * ((F.col("x") - F.col("value")) / F.col("h")) ** 2)).alias("_k"))
    return kern.select("column", "target", "point", "x",
                       (F.col("_k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def purpose_label_crosstab(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Paid and defaulted shares within each of the ``top`` most common purposes."""
    lab = loans_with_target(spark, tables_dir, ["purpose"]).where(F.col("purpose").isNotNull())
    r = rates_by_top_category(lab, "purpose", top)
    return r.select("purpose", "loans", (1 - F.col("default_rate")).alias("share_paid"),
                    F.col("default_rate").alias("share_default"))


PURPOSE_LABEL_CROSSTAB_SQL = f"""
WITH {LOANS_CTE},
per AS (SELECT purpose, count(*) AS loans, sum(CASE WHEN target = 0 THEN 1 ELSE 0 END) AS paid,
               sum(target) AS defaults FROM prof WHERE purpose IS NOT NULL GROUP BY purpose),
top AS (SELECT * FROM per ORDER BY loans DESC, purpose LIMIT 10)
SELECT purpose, loans, paid / loans AS share_paid, defaults / loans AS share_default FROM top
"""


def default_rate_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate and mean rate per grade and sub-grade, with a whole-grade row each."""
    lab = loans_with_target(spark, tables_dir, ["grade", "sub_grade", "int_rate_pct"])
    agg = lab.rollup("grade", "sub_grade").agg(
        F.grouping("grade").alias("_gg"), F.count(F.lit(1)).alias("loans"),
        F.sum("target").cast("long").alias("defaults"), F.avg("int_rate_pct").alias("mean_rate"))
    return agg.where(F.col("_gg") == 0).select(
        "grade", "sub_grade", "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("default_rate"),
        "mean_rate")


DEFAULT_RATE_BY_GRADE_SQL = f"""
WITH {LOANS_CTE}
SELECT grade, sub_grade, count(*) AS loans, CAST(sum(target) AS BIGINT) AS defaults,
       sum(target) / count(*) AS default_rate, avg(int_rate_pct) AS mean_rate
FROM prof GROUP BY GROUPING SETS ((grade, sub_grade), (grade))
"""


def default_rate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per region via the state lookup, tolerant of case and padding."""
    lab = loans_with_target(spark, tables_dir, ["addr_state"])
    norm = F.upper(F.regexp_replace(F.col("addr_state"), r"^\s+|\s+$", ""))
    regions = read_table(spark, tables_dir, "state_regions").select(
        F.col("addr_state").alias("_state"), "region")
    # The state lookup is a fixed table of one row per state: a bounded broadcast.
    joined = lab.select("target", norm.alias("_key")).join(
        F.broadcast(regions), F.col("_key") == F.col("_state"), "left")
    agg = joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("target").cast("long").alias("defaults"),
        F.count_distinct("_state").alias("n_states"))
    return agg.select("region", "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("default_rate"),
                      "n_states")


DEFAULT_RATE_BY_REGION_SQL = f"""
WITH {LOANS_CTE}
SELECT r.region, count(*) AS loans, CAST(sum(target) AS BIGINT) AS defaults,
       sum(target) / count(*) AS default_rate, count(DISTINCT r.addr_state) AS n_states
FROM prof p LEFT JOIN state_regions r ON upper(regexp_replace(p.addr_state, '^\\s+|\\s+$', '', 'g')) = r.addr_state
GROUP BY r.region
"""


def approx_numeric_quantiles(spark: SparkSession, tables_dir: str,
                             probs: tuple[float, ...] = PROFILE_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of the profiled numerics within a rank error of n / ``accuracy`` (0.01% by default)."""
    long = _profiled_long(spark, tables_dir, PROFILE_NUMERICS + ["log_annual_inc"])
    return approx_quantiles(long, ["column"], "value", probs, accuracy).select("column", "p", "value")


def vintage_default_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans, defaults and default rate per issue quarter (UTC) and grade among profiled
    loans, with an all-grades row (grade NULL) per quarter: the cohort view of credit
    performance beside the purpose and grade rates."""
    lab = loans_with_target(spark, tables_dir, ["grade", "issued_at"])
    issued = utc_wall_time("issued_at")
    keyed = lab.select(F.year(issued).alias("issue_year"), F.quarter(issued).alias("issue_quarter"),
                       "grade", "target")
    agg = keyed.rollup("issue_year", "issue_quarter", "grade").agg(
        F.grouping("issue_quarter").alias("_gq"), F.count(F.lit(1)).alias("loans"),
        F.sum("target").cast("long").alias("defaults"))
    return agg.where(F.col("_gq") == 0).select(
        "issue_year", "issue_quarter", "grade", "loans", "defaults",
        (F.col("defaults") / F.col("loans")).alias("default_rate"))


VINTAGE_DEFAULT_RATE_SQL = f"""
WITH {LOANS_CTE}
SELECT CAST(year(issued_at) AS INTEGER) AS issue_year, CAST(quarter(issued_at) AS INTEGER) AS issue_quarter,
       grade, count(*) AS loans, CAST(sum(target) AS BIGINT) AS defaults, sum(target) / count(*) AS default_rate
FROM prof GROUP BY GROUPING SETS ((issue_year, issue_quarter, grade), (issue_year, issue_quarter))
"""
