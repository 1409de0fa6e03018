"""Isotonic regression: the never-falling function of a score that fits labels best.

Neighbouring scores whose mean labels fall are pooled until none do. Pools may be formed in
any order, so each task first pools its own range of scores, and what is left of a group is
then pooled in one task. The pools left have different shares of 0/1 labels, of which n rows
allow at most about n^(2/3), usually a few hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.operators.ranking import order_key
from lendspark.session import materialize, ship_package


def pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pools of rows sorted by (group, score): lowest score, label sum and count of each."""
    group, pools = None, []

    def finished() -> pd.DataFrame:
        starts, sums, counts = zip(*pools, strict=True)
        return pd.DataFrame({"group": group, "start": starts, "ones": sums, "n": counts})

    for frame in frames:
        for key, start, ones, n in frame.itertuples(index=False, name=None):
            if key != group:
                if pools:
                    yield finished()
                group, pools = key, []
            # Whole numbers are compared, so equal shares are always seen as equal.
            while pools and pools[-1][1] * n >= ones * pools[-1][2]:
                start, before, rows = pools.pop()
                ones, n = ones + before, n + rows
            pools.append((start, ones, n))
    if pools:
        yield finished()


def isotonic(df: DataFrame, group: str, score: str, label: str, output: str = "calibrated") -> DataFrame:
    """(group, score, output) for every distinct score, also those of unlabelled rows.

    ``group`` is a whole number, ``score`` a number, ``label`` 0, 1 or NULL. A score takes the
    fitted value of the highest labelled score not above it, or of the lowest labelled one if
    all are above; a group without labels gets NULL.
    """
    ship_package(df.sparkSession)
    points = materialize(df.groupBy(F.col(group).alias("group"), F.col(score).alias("start")).agg(
        F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("ones"), F.count(label).alias("n")))
    schema = "group long, start double, ones long, n long"
    ranges = (points.where("n > 0").repartitionByRange("group", "start").sortWithinPartitions("group", "start")
              .mapInPandas(pool, schema))
    steps = ranges.repartition("group").sortWithinPartitions("group", "start").mapInPandas(pool, schema)

    # The fit never falls, so the last step at or below a score is the highest one so far.
    placed = materialize(points.select("group", "start", order_key("start").alias("bucket")).join(
        steps.select("group", "start", (F.col("ones") / F.col("n")).alias("step")), ["group", "start"], "left"))
    earlier = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    reached = placed.groupBy("group", "bucket").agg(F.max("step").alias("most"), F.min("step").alias("least")).select(
        "group", "bucket",
        F.coalesce(F.max("most").over(earlier), F.min("least").over(Window.partitionBy("group"))).alias("reached"))
    inside = Window.partitionBy("group", "bucket").orderBy("start")
    return placed.withColumn("step", F.max("step").over(inside)).join(reached, ["group", "bucket"]).select(
        F.col("group").alias(group), F.col("start").alias(score), F.greatest("step", "reached").alias(output))
