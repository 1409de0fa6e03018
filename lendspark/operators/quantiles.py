"""Exact, linearly interpolated quantiles at any scale.

A quantile p of n sorted values is the value at position (n - 1) p, interpolating
between its two neighbours (the rule of pandas, numpy's default, Spark's
``percentile`` and DuckDB's ``quantile_cont``). Spark's ``percentile`` keeps every
distinct value of a group in one buffer; here the two neighbouring ranks are found
through ``prefix_counts`` instead, so a group's values are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.operators.ranking import prefix_counts
from lendspark.session import materialize

PROFILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def value_histogram(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """One row per (by, value) with its row count ``_n``; NULL and NaN values left out."""
    v = F.col(value)
    return (df.where(v.isNotNull() & ~F.isnan(v))
            .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n")))


def quantiles_from_histogram(hist: DataFrame, by: list[str], value: str,
                             probs: tuple[float, ...] | list[float], count: str = "_n",
                             stored: bool = False) -> DataFrame:
    """Quantiles per group from a histogram of distinct values.

    The histogram is read by several branches, so it is materialized once unless
    ``stored`` says the caller already did. Returns (by..., p, value). A group with
    no values has no rows.
    """
    if not stored:
        hist = materialize(hist)
    ranked = prefix_counts(hist, by, value, [count], stored=True)
    before = f"{count}_before"
    sizes = hist.groupBy(*by).agg(F.sum(count).alias("_total"))
    pos = (F.col("_total") - 1) * F.col("p")
    targets = (sizes.select(*by, "_total", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
               .select(*by, "p", F.floor(pos).cast("long").alias("_lo"),
                       F.ceil(pos).cast("long").alias("_hi"),
                       (pos - F.floor(pos)).alias("_frac")))
    wanted = targets.select(*[F.col(c).alias(f"_w_{c}") for c in by], F.col("p").alias("_w_p"),
                            F.explode(F.array(F.col("_lo"), F.col("_hi"))).alias("_w_rank")).distinct()
    # Targets are bounded by (groups x probabilities x 2) and are broadcast; each
    # histogram row probes the few targets of its own group.
    cond = [F.col(f"_w_{c}") == F.col(c) for c in by] + [
        F.col(before) <= F.col("_w_rank"), F.col("_w_rank") < F.col(before) + F.col(count)]
    hits = (ranked.join(F.broadcast(wanted), on=cond, how="inner")
            .select(*[F.col(f"_w_{c}").alias(c) for c in by], F.col("_w_p").alias("p"),
                    F.col("_w_rank").alias("_rank"), F.col(value).alias("_v")))
    lo = hits.select(*by, "p", F.col("_rank").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = hits.select(*by, "p", F.col("_rank").alias("_hi"), F.col("_v").alias("_vhi"))
    out = targets.join(lo, on=[*by, "p", "_lo"]).join(hi, on=[*by, "p", "_hi"])
    val = F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
    return out.select(*by, "p", val.alias(value))


def quantiles(df: DataFrame, by: list[str], value: str, probs) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by`` (group keys must be non-NULL)."""
    return quantiles_from_histogram(value_histogram(df, by, value), by, value, probs)


def long_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Unpivot numeric columns to (keep..., column, value) as doubles."""
    keep = keep or []
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        keep, columns, "column", "value")


def values_at_ranks(hist: DataFrame, by: list[str], value: str, ranks: DataFrame,
                    count: str = "_n") -> DataFrame:
    """The value holding each 0-based rank in sorted order, per group.

    ``ranks`` has the ``by`` columns and ``_rank``; its size is bounded by the caller
    and it is broadcast. Returns (by..., _rank, value); ranks past the end are absent.
    """
    ranked = prefix_counts(hist, by, value, [count])
    before = f"{count}_before"
    r = ranks.select(*[F.col(c).alias(f"_w_{c}") for c in by], F.col("_rank").alias("_w_rank"))
    cond = [F.col(f"_w_{c}") == F.col(c) for c in by] + [
        F.col(before) <= F.col("_w_rank"), F.col("_w_rank") < F.col(before) + F.col(count)]
    return (ranked.join(F.broadcast(r), on=cond, how="inner")
            .select(*[F.col(f"_w_{c}").alias(c) for c in by], F.col("_w_rank").alias("_rank"), F.col(value)))


def approx_quantiles(df: DataFrame, by: list[str], value: str, probs,
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles within a rank error of n / accuracy, from one bounded sketch per group.

    Each result is one of the group's values. Returns (by..., p, value).
    """
    v = F.col(value)
    probs = [float(p) for p in probs]
    agg = (df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*by)
           .agg(F.percentile_approx(value, probs, accuracy).alias("_q")))
    return agg.select(*by, F.posexplode("_q").alias("_i", value)).select(
        *by, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"), value)
