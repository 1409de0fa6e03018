"""Shards of near equal bytes, cut from an ordered list of groups that stay together.

Equal texts share a hash and so one of ``ATOMS`` atomic groups, ordered by number. A binary
search finds the smallest capacity at which the groups, taken in order, fit into the given
number of shards, and the shards are cut within it. Only the atoms' total sizes, whose
number is fixed, reach the driver; everything that touches rows is a DataFrame expression.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.numbering import running_total
from lendspark.llm.storage import stored
from lendspark.sources.tables import read_table

ATOMS = 1 << 16
SHARDS = 40
#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def _shards_needed(ends: list[int], capacity: int) -> int:
    """Shards that a greedy pass fills, given the running sums of the group sizes."""
    at, used = 0, 0
    while at < len(ends):
        at = bisect_right(ends, (ends[at - 1] if at else 0) + capacity)
        used += 1
    return used


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard after the first begins, so that the largest shard is smallest.

    Any cut within the smallest feasible capacity would do; this one also aims each shard
    at an equal part of what is left, so that one large group does not leave shards empty.
    """
    ends = list(accumulate(sizes))
    low, high = max(sizes, default=0), ends[-1] if ends else 0
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    before = [0, *ends]
    latest = [len(sizes)]  # from the back: the first group from which the rest still fits
    for _ in range(shards - 1):
        latest.append(bisect_left(before, before[latest[-1]] - low))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        furthest = bisect_right(before, before[at] + low) - 1
        target = before[at] + (before[-1] - before[at]) / left
        near = bisect_left(before, target)
        if near > at and target - before[near - 1] < before[min(near, len(sizes))] - target:
            near -= 1
        at = max(at, latest[left - 1], min(near, furthest))
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every row of ``docs``; shards are near equal in bytes.

    A document takes the UTF-8 bytes of its text plus ``ROW_BYTES``; NULL counts as empty.
    Equal texts stay in one shard, so a text with more copies than fill a shard makes its
    shard larger. Slots number a shard's rows from 0 without gaps. Repeated rows get a slot
    each. Other columns are not read; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom"),
    ), "document-sizes")
    sizes = [0] * ATOMS
    for row in rows.groupBy("atom").agg(F.sum("size").alias("size")).collect():
        sizes[row["atom"]] = row["size"]
    cuts = F.array(*[F.lit(c) for c in minimax_cuts(sizes, shards)]).cast("array<int>")
    placed = rows.withColumn("shard", F.size(F.filter(cuts, lambda cut: cut <= F.col("atom"))))
    return running_total(placed, "shard", F.col("doc_id"), F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus in 40 shards of near equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
