"""Scores, thresholds and decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sigmoid(logit) -> Column:
    x = _c(logit)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def classify(prob, threshold: float = 0.5) -> Column:
    """1 (predicted default) when prob >= threshold; NaN and NULL give NULL."""
    p = _c(prob).cast("double")
    return F.when(~F.isnan(p), (p >= F.lit(threshold)).cast("int"))


def threshold_policy(prob, threshold) -> Column:
    """1 (approve) when the default probability is strictly below the threshold."""
    p = _c(prob).cast("double")
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return (p < t).cast("int")


def approval_propensity(p_default, smooth: float = 0.02) -> Column:
    """(1 - p) (1 - smooth) + smooth / 2, so it stays within [smooth/2, 1 - smooth/2]."""
    return (F.lit(1.0) - _c(p_default)) * (1.0 - smooth) + smooth / 2.0


def finite(col) -> Column:
    """The value when it is a finite number, else NULL."""
    c = _c(col).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
