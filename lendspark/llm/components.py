"""Connected components of links, computed as joins and minima on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links``.

    ``links`` has two long columns, ``a`` and ``b``. Rounds of the large-star and small-star
    steps hang every node under the smallest neighbour known so far until nothing changes,
    which takes a number of rounds logarithmic in the longest path. Each round's links are
    written to the shared folder, so a lost executor costs one round at most.
    """
    state, links = None, stored(_oriented(links), "links")
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .union(links.select("b", "b")).distinct())
        state, links = now, stored(_small_star(_large_star(links)), "links")


def _oriented(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to its smallest neighbour, or itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _oriented(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return _oriented(links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .union(least.select("a", "least")))
