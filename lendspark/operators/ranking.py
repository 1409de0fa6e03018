"""Ranks and running counts over sorted values without one-task windows.

A window ordered over a whole column runs in one task. Instead, values are first
collapsed to a histogram of distinct values (so a value held by a third of the rows
is a single row), then each distinct value gets a coarse, order-preserving bucket.
Bucket totals form a small table whose prefix sums give each bucket's offset; the
running count inside a bucket is a window partitioned by (group, bucket). Every
step is a partitioned aggregate or window, and no task holds more than one bucket
of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.session import materialize

# Buckets per factor of two in magnitude; each bucket spans a relative width of
# about 2^(1/RESOLUTION) - 1 = 0.07%. The key is bounded by about 2 x 1.1 million
# values whatever the data size.
RESOLUTION = 1024
# Powers of two between one and the smallest double, and a few to spare.
_LEAST_EXPONENT = 1100
_MAX_DOUBLE = 1.7976931348623157e308


def order_key(value, resolution: int = RESOLUTION) -> Column:
    """An integer key that never decreases as the value increases.

    ln() is semi-monotonic in the JVM, and scaling and floor keep that, so values in
    one bucket are contiguous in sorted order. NULL and NaN must be removed first.
    """
    v = F.col(value) if isinstance(value, str) else value
    mag = F.least(F.abs(v), F.lit(_MAX_DOUBLE))
    k = F.floor(F.log(mag) * F.lit(resolution / math.log(2.0))) + F.lit(_LEAST_EXPONENT * resolution)
    return (F.when(v > 0, k)
            .when(v < 0, -k)
            .otherwise(F.lit(0))).cast("long")


def prefix_counts(hist: DataFrame, by: list[str], value: str, counts: list[str],
                  resolution: int = RESOLUTION, stored: bool = False) -> DataFrame:
    """Add ``<c>_before`` for each count column: the sum of ``c`` over rows of the same
    ``by`` group whose value is strictly smaller.

    ``hist`` holds one row per (by, value) with non-NULL, non-NaN values and non-NULL
    group keys. The result has the same rows. The histogram is read twice (bucket
    totals and in-bucket windows), so it is materialized first unless ``stored``
    says the caller already did.
    """
    b = hist.withColumn("_bkt", order_key(value, resolution))
    if not stored:
        b = materialize(b)
    totals = b.groupBy(*by, "_bkt").agg(*[F.sum(c).alias(c) for c in counts])
    over_buckets = (Window.partitionBy(*by).orderBy("_bkt")
                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *by, "_bkt",
        *[F.coalesce(F.sum(c).over(over_buckets), F.lit(0)).alias(f"_{c}_off") for c in counts])
    in_bucket = (Window.partitionBy(*by, "_bkt").orderBy(value)
                 .rowsBetween(Window.unboundedPreceding, -1))
    ranked = b.select(
        "*", *[F.coalesce(F.sum(c).over(in_bucket), F.lit(0)).alias(f"_{c}_in") for c in counts])
    joined = ranked.join(offsets, on=[*by, "_bkt"], how="inner")
    return joined.select(
        *hist.columns,
        *[(F.col(f"_{c}_in") + F.col(f"_{c}_off")).alias(f"{c}_before") for c in counts])
