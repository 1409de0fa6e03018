"""Grouped profiling operators: top-k levels, category rates and box-plot statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.operators.quantiles import quantiles_from_histogram
from lendspark.session import materialize


def top_k_per_group(counts: DataFrame, by: list[str], count: str, value: str, k: int) -> DataFrame:
    """Rows with the ``k`` largest counts per group, ties to the smaller value; adds ``rank``.

    ``counts`` is an aggregate (one row per group and value). With no group the top k
    is a distributed take-ordered, then ranked over its k rows.
    """
    if not by:
        top = counts.orderBy(F.col(count).desc(), F.col(value).asc()).limit(k)
        rank = F.row_number().over(Window.orderBy(F.col(count).desc(), F.col(value).asc()))
        return top.withColumn("rank", rank.cast("int"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(value).asc()))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def value_counts_top(long: DataFrame, column: str, value: str, k: int) -> DataFrame:
    """Per column of an unpivoted table: the k most frequent non-NULL values, with share of
    the column's non-NULL rows. Rows are counted map-side before the shuffle."""
    counts = long.where(F.col(value).isNotNull()).groupBy(column, value).agg(
        F.count(F.lit(1)).alias("loans"))
    total = F.sum("loans").over(Window.partitionBy(column))
    ranked = counts.withColumn("share", F.col("loans") / total)
    return top_k_per_group(ranked, [column], "loans", value, k).select(
        column, value, "rank", "loans", "share")


def rates_by_top_category(lab: DataFrame, col: str, top: int) -> DataFrame:
    """Loans, defaults and default rate of the ``top`` most frequent non-NULL values of ``col``."""
    per = lab.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("target").cast("long").alias("defaults"))
    kept = per.orderBy(F.col("loans").desc(), F.col(col).asc()).limit(top)
    return kept.select(col, "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("default_rate"))


def box_stats(hist: DataFrame, by: list[str], value: str, count: str = "_n",
              stored: bool = False) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group from a value histogram.

    Returns (by..., n, q1, median, q3, lower_whisker, upper_whisker, outliers).
    """
    if not stored:
        hist = materialize(hist)
    q = quantiles_from_histogram(hist, by, value, [0.25, 0.5, 0.75], count=count, stored=True)
    quart = q.groupBy(*by).agg(*[F.max(F.when(F.col("p") == p, F.col(value))).alias(name)
                                 for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    v = F.col(value)
    # One quartile row per group: bounded by the number of groups, broadcast.
    joined = hist.join(F.broadcast(quart), by)
    return joined.groupBy(*by).agg(
        F.sum(count).cast("long").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col(count)).otherwise(0)).cast("long").alias("outliers"))
