"""Running sums within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNKS = 1024


def running_total(df: DataFrame, group: str, key: Column, value: Column, name: str) -> DataFrame:
    """``df`` with a long column ``name``: the sum of ``value`` over earlier rows of ``group``.

    Rows are ordered by a hash of ``key``, cut into ``CHUNKS`` equal ranges. Chunk totals
    are summed first, so a window task holds one chunk of one group at most, even if a
    single group has most of the rows. The group column must not be NULL.
    """
    order, chunk, start = f"{name}_order", f"{name}_chunk", f"{name}_start"
    rows = (df.withColumn(order, F.xxhash64(key, F.lit(7)))
            .withColumn(chunk, F.pmod(F.shiftright(order, 40), F.lit(CHUNKS)).cast("int"))
            .withColumn(name, value.cast("long")))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, chunk).agg(F.sum(name).alias(start))
              .select(group, chunk, F.coalesce(F.sum(start).over(earlier), F.lit(0)).alias(start)))
    within = Window.partitionBy(group, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [group, chunk])
            .withColumn(name, F.col(start) + F.coalesce(F.sum(name).over(within), F.lit(0)))
            .drop(order, chunk, start))
