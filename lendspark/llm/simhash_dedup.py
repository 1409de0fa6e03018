"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Fingerprints at most three bits apart agree on at least one of four blocks of bits, so
each fingerprint goes to the four shards that its blocks name. A shard that is still large
is split again by four blocks of its remaining bits, which by the same argument loses no
link, until every shard is small. Each shard's fingerprints form a BK-tree, whose children
are keyed by their Hamming distance to the parent; a search follows only the edges within
the radius. Shard trees travel with their shard's key instead of being broadcast, as their
total size grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import textarrays as A
from lendspark.llm.components import connected_components
from lendspark.llm.storage import stored
from lendspark.llm.survivors import keep_rows
from lendspark.session import ship_package
from lendspark.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: Most fingerprints in a shard, and so in a BK-tree.
SHARD_ROWS = 2048

_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, width: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``width`` words, A-Z in lower case and joined by one space.
    A text of fewer words is one run, and one without words has none."""
    parts = text.lower().split()
    if len(parts) <= width:
        return [xxhash.xxh64_intdigest(b" ".join(parts), HASH_SEED)] if parts else []
    joined = b" ".join(parts)
    starts = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    digest = xxhash.xxh64_intdigest
    return [digest(joined[s:e], HASH_SEED)
            for s, e in zip(starts[:-width].tolist(), (starts[width:] - 1).tolist(), strict=True)]


def fingerprint(hashes: list[int]) -> int:
    """The bits set in more than half of ``hashes``."""
    if not hashes:
        return 0
    values = np.array(hashes, dtype=np.uint64)
    # A byte holds the count of one bit over at most 255 hashes; eight shifts cover all bits.
    chunks = np.arange(0, len(values), 255)
    counts = np.stack([np.add.reduceat((values >> np.uint64(k)) & _LANES, chunks).view(np.uint8)
                       .reshape(-1, 8).sum(axis=0, dtype=np.int64) for k in range(8)], axis=1)
    return int(np.packbits(2 * counts.ravel() > len(values), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the text) and the signed 64-bit ``bits`` of each row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.cut(batches):
            data, offsets = A.utf8(batch.column("text"))
            data = data.tobytes()
            bits = [fingerprint(shingle_hashes(data[s:e], width))
                    for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"), pa.array(np.array(bits, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "content", "bits"])

    ship_package(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")
            .mapInArrow(hashed, "doc_id long, content long, bits long"))


def _split(mask: int, blocks: int) -> list[int]:
    """``mask`` with each of ``blocks`` near-equal parts of the other bits added."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in part) for part in np.array_split(free, blocks)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def shards(bits: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Lists of distinct fingerprints such that any two within ``radius`` share a list.

    No list is longer than ``SHARD_ROWS``: longer ones are split by further bits.
    """
    def dealt(rows: DataFrame, masks: list[int]) -> DataFrame:
        return (rows.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])))
                .withColumn("part", F.col("bits").bitwiseAND(F.col("mask"))))

    whole, masks = None, _split(0, radius + 1)
    rows = dealt(bits.select("bits"), masks)
    while True:
        rows = stored(rows, "fingerprint-shards")
        large = rows.groupBy("mask", "part").count().where(F.col("count") > SHARD_ROWS)
        small = rows.join(large, ["mask", "part"], "left_anti")
        whole = small if whole is None else whole.union(small)
        crowded = {row["mask"] for row in large.select("mask").distinct().collect()}
        if not crowded:
            return whole.groupBy("mask", "part").agg(F.collect_list("bits").alias("members")).where("size(members) > 1")
        left = rows.join(large, ["mask", "part"], "left_semi")
        rows = None
        for mask in sorted(crowded):
            more = dealt(left.where(F.col("mask") == mask).select("bits"), _split(mask % (1 << 64), radius + 1))
            rows = more if rows is None else rows.union(more)


class BKTree:
    """Fingerprints in a tree whose children are keyed by Hamming distance to the parent."""

    def __init__(self, radius: int = RADIUS):
        self.radius, self.root = radius, None

    def near(self, bits: int) -> list[int]:
        """Members within the radius of ``bits``."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            value, children = open_nodes.pop()
            distance = (value ^ bits).bit_count()
            if distance <= self.radius:
                found.append(value)
            for edge in range(distance - self.radius, distance + self.radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])
        return found

    def add(self, bits: int) -> None:
        node = self.root
        if node is None:
            self.root = (bits, {})
            return
        while True:
            distance = (node[0] ^ bits).bit_count()
            if distance not in node[1]:
                node[1][distance] = (bits, {})
                return
            node = node[1][distance]


def spanning_links(members: list[int], radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links that connect the members within ``radius`` of each other, fewer than members."""
    tree, parent, links = BKTree(radius), {}, []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for bits in members:
        parent[bits] = bits
        for other in tree.near(bits):
            root = top(other)
            if root != top(bits):
                parent[root] = top(bits)
                links.append((bits, other))
        tree.add(bits)
    return links


def fingerprint_links(bits: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` whose connected components are those of all pairs within ``radius``."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members in batch.column("members").to_pylist():
                found += spanning_links([m % (1 << 64) for m in members], radius)
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return shards(bits, radius).select("members").mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and component of every row of ``docs``, with its text's ``content`` hash
    and the component's ``root``, a fingerprint that no other component has.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and a
    component is named by its smallest ``doc_id``. NULL, empty and blank texts have the
    fingerprint zero and are linked like any other. Repeated rows share a fingerprint and
    so a component. A component whose ids are all NULL has the name NULL, and components
    that share their smallest id share a name; only ``root`` tells these apart. Other
    columns are not read.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, radius))
    named = (distinct.join(roots, distinct["bits"] == roots["node"], "left")
             .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(names, "root").select("bits", "root", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "content", "root"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, columns unchanged: the smallest id."""
    found = near_duplicates(docs)
    # Several texts of a component can share its smallest id; one of them stays.
    winners = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
               .groupBy("root", "doc_id").agg(F.min("content").alias("content")))
    return keep_rows(docs, winners, F.xxhash64("text"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("content", "root")
