"""Documents packed into training sequences of a fixed number of tokens.

Best fit: each document, longest first, goes to the open sequence that it fills most
tightly. Sequences carry bitmaps of the sources and duplicate clusters they hold. One that
already has the document's cluster is passed over, and the search goes on to the next
larger gap. A sequence without the document's source is preferred to one with it.

Documents are packed with their neighbours, a window at a time, so memory is bounded.
Neighbours are those of the input's partitions or, where an order is given, of that order
across the whole table; then only token counts are shuffled, no text.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import textarrays as A
from lendspark.llm.exact_dedup import normalised
from lendspark.llm.storage import stored
from lendspark.llm.token_counts import PrefixCounter, default_model
from lendspark.session import ship_package
from lendspark.sources.tables import read_table

SEQUENCE_TOKENS = 4096
WINDOW_ROWS = 4096

SCHEMA = ("doc_id long, source string, piece int, n_tokens int, sequence long, start int")


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each item. Items of one cluster never share a bin, and no item may
    exceed ``capacity``."""
    bit = defaultdict(lambda: 1 << len(bit))
    gaps: list[tuple[int, int]] = []  # residual capacity and number of each open bin, in order
    held_sources, held_clusters = [], []
    placed = [(0, 0)] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        source, cluster = bit["source", sources[item]], bit["cluster", clusters[item]]
        chosen = None
        for at in range(bisect_left(gaps, (sizes[item], -1)), len(gaps)):
            number = gaps[at][1]
            if not held_clusters[number] & cluster:
                if not held_sources[number] & source:
                    chosen = at
                    break
                chosen = at if chosen is None else chosen
        if chosen is None:
            gap, number = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        else:
            gap, number = gaps.pop(chosen)
        placed[item] = number, capacity - gap
        held_sources[number] |= source
        held_clusters[number] |= cluster
        if gap > sizes[item]:
            insort(gaps, (gap - sizes[item], number))
    return placed


def pack(docs: DataFrame, model_file: str, capacity: int = SEQUENCE_TOKENS, window: int = WINDOW_ROWS,
         order: Sequence[Column] = (), cluster: Column | None = None) -> DataFrame:
    """The pieces of every row of ``docs`` with their sequence and first token in it.

    A text of more than ``capacity`` tokens is cut into full sequences and a rest; others
    are one piece. Nothing is dropped: NULL and empty texts are pieces of no tokens.
    Documents of one ``cluster`` never share a sequence, repeated rows included. It may be any
    column of ``docs``, such as the component ids of near duplicates; where it is NULL, only
    rows with the same id are kept apart. By default, documents that are equal but for the case
    of A-Z form a cluster. A NULL source is a source of its own. Other columns are not read.
    With ``order``, named columns of type long, windows are cut from the documents in that
    order and sequence numbers rise from window to window.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model_file)
        for batch in A.cut(batches):
            tokens = counter.counts([text or "" for text in batch.column("text").to_pylist()])
            yield batch.drop_columns("text").append_column("tokens", pa.array(tokens, pa.int64()))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, held = TaskContext.get().partitionId() << 33, []

        def emptied() -> pa.RecordBatch:
            nonlocal base, held
            pieces = [(doc_id, source, k, min(capacity, tokens - k * capacity), cluster)
                      for doc_id, source, cluster, tokens in held for k in range(max(1, -(-tokens // capacity)))]
            ids, sources, numbers, sizes, clusters = map(list, zip(*pieces, strict=True))
            placed = best_fit(sizes, sources, clusters, capacity)
            out = pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sources, pa.string()), pa.array(numbers, pa.int32()),
                 pa.array(sizes, pa.int32()), pa.array([base + n for n, _ in placed], pa.int64()),
                 pa.array([s for _, s in placed], pa.int32())],
                names=["doc_id", "source", "piece", "n_tokens", "sequence", "start"])
            base, held = base + 1 + max(n for n, _ in placed), []
            return out

        for batch in batches:
            for item in zip(*batch.to_pydict().values(), strict=True):
                held.append(item)
                if len(held) == window:
                    yield emptied()
        if held:
            yield emptied()

    ship_package(docs.sparkSession)
    cluster = normalised("text") if cluster is None else cluster
    # The hash passes over NULL, so a word keeps ids apart from clusters of the same number.
    cluster = F.when(cluster.isNull(), F.xxhash64(F.lit("id"), "doc_id")).otherwise(F.xxhash64(cluster))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), cluster.alias("cluster"), *order, "text")
    places = texts.columns[3:-1]
    sizes = texts.mapInArrow(counted, ", ".join(["doc_id long, source string, cluster long",
                                                 *(f"{place} long" for place in places), "tokens long"]))
    if places:
        sizes = stored(sizes, "document-sizes").repartitionByRange(*places).sortWithinPartitions(*places)
    return sizes.select("doc_id", "source", "cluster", "tokens").mapInArrow(packed, SCHEMA)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 4096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), default_model())
