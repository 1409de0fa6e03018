"""An order of documents that follows target weights of their sources at every point.

Each source's documents form blocks. A source of weight w may start its k-th block from
time k/w and must finish it by (k+1)/w; taking the released block with the earliest
deadline keeps every source within one block of its share at all times (Pfair scheduling).
The schedule covers every block of the corpus, so no rounding of the weights adds up. The
driver walks through it once and keeps only where each stretch begins; the executors work
out the stretches, and every document finds its block's slot from its rank in the source.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.numbering import running_total
from lendspark.llm.storage import stored
from lendspark.session import ship_package
from lendspark.sources.tables import read_table

BLOCK_ROWS = 16
#: Without given weights a source weighs its number of documents to this power, which
#: brings small sources forward without ever repeating them.
FLATTENING = 0.7
#: Parts that the weights are rounded to, far more than any corpus has blocks.
PERIOD = 1 << 50
#: Blocks that are scheduled together.
STRETCH = 1 << 16


def whole_parts(weights: dict[str, float], period: int) -> dict[str, int]:
    """``period`` slots in proportion to the weights, at least one each, by largest remainder."""
    total = sum(weights.values())
    free = period - len(weights)
    exact = {s: w / total * free for s, w in weights.items()}
    parts = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:period - sum(parts.values())]:
        parts[s] += 1
    return parts


def schedule(parts: dict[str, int], blocks: dict[str, int] | None = None, done: dict[str, int] | None = None,
             now: int = 0, most: int | None = None) -> dict[str, list[int]]:
    """The slots of each source's next blocks: earliest deadline first among released blocks.

    ``blocks`` is how many each source has, one period's by default. ``done`` of them were
    placed before slot ``now``, and at most ``most`` are placed here. Slots stay free when
    a source that has run out would have had them.
    """
    period, blocks = sum(parts.values()), blocks or parts
    placed = {s: (done or {}).get(s, 0) for s in parts}
    slots: dict[str, list[int]] = {s: [] for s in parts}
    waiting = [(placed[s] * period // parts[s], s) for s in parts if placed[s] < blocks[s]]  # release time, source
    heapq.heapify(waiting)
    ready: list[tuple[int, str]] = []  # deadline, source
    left = sum(blocks[s] - placed[s] for s in parts)
    for _ in range(left if most is None else min(most, left)):
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            s = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(placed[s] + 1) * period // parts[s]), s))
        s = heapq.heappop(ready)[1]
        slots[s].append(now)
        placed[s] += 1
        now += 1
        if placed[s] < blocks[s]:
            heapq.heappush(waiting, (placed[s] * period // parts[s], s))
    return slots


def stretches(parts: dict[str, int], blocks: dict[str, int], most: int) -> Iterator[tuple[int, dict[str, int]]]:
    """First slot of each stretch of ``most`` blocks and each source's blocks before it."""
    now, done = 0, dict.fromkeys(parts, 0)
    while any(done[s] < blocks[s] for s in parts):
        yield now, dict(done)
        slots = schedule(parts, blocks, done, now, most)
        now = 1 + max(at[-1] for at in slots.values() if at)
        done = {s: done[s] + len(at) for s, at in slots.items()}


def scheduled(spark: SparkSession, parts: dict[str, int], blocks: dict[str, int]) -> DataFrame:
    """``source``, ``block`` and ``slot`` of every block."""
    most = STRETCH

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for now, before in zip(*(batch.column(c).to_pylist() for c in ("now", "done")), strict=True):
                done = dict(zip(parts, before, strict=True))
                for source, slots in schedule(parts, blocks, done, now, most).items():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([source] * len(slots), pa.string()),
                         pa.array(range(done[source], done[source] + len(slots)), pa.int64()), pa.array(slots, pa.int64())],
                        names=["source", "block", "slot"])

    ship_package(spark)
    starts = [(now, list(done.values())) for now, done in stretches(parts, blocks, most)]
    return (spark.createDataFrame(starts, "now long, done array<long>")
            .mapInArrow(placed, "source string, block long, slot long"))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``source``, ``block`` and ``position`` of every row.

    Reading by ``position`` keeps each source within one block of its target share until a
    source runs out; the others then go on in the same proportions. Positions are unique
    and may have gaps; no row is dropped or repeated. A NULL source counts as the source
    ''. Sources without a given weight get the smallest one given. Within a source the
    order is a hash of the id, and repeated rows follow each other. The driver holds one
    entry for each source and stretch of ``STRETCH`` blocks.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                       F.col("doc_id").alias("id"))
    counts = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    if weights:
        least = min(w for w in weights.values() if w > 0)
        target = {s: max(weights.get(s, least), least * 1e-6) for s in counts}
    else:
        target = {s: n ** FLATTENING for s, n in counts.items()}
    parts = whole_parts(target, PERIOD) if target else {}
    # Stored, so that its true size decides whether it is sent to every executor.
    plan = stored(scheduled(docs.sparkSession, parts, {s: -(-n // block_rows) for s, n in counts.items()}), "schedule")
    ranked = (running_total(rows, "source", F.col("id"), F.lit(1), "rank")
              .withColumn("block", F.floor(F.col("rank") / block_rows).cast("long")))
    return (ranked.join(plan, ["source", "block"])
            .select("row", "source", "block", (F.col("slot") * block_rows + F.col("rank") % block_rows).alias("position")))


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs``, all rows and columns, sorted so that reading in order follows the weights."""
    return mixed(docs, weights).orderBy("position").select("row.*")


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in the mixed order."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixed(docs).select("row.doc_id", "source", "block", "position")
