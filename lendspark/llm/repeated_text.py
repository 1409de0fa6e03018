"""Removal of long passages that occur more than once anywhere in the corpus.

A passage of ``LENGTH`` bytes is repeated exactly when its neighbour in the order of all
suffixes shares that many bytes. The corpus is ordered in shards that are independent of
each other: every window of ``LENGTH`` bytes belongs to its *anchor*, the smallest hash of
``ANCHOR_BYTES`` bytes inside it. Equal windows have equal anchors, so they meet in one
shard. Runs of windows with one anchor travel as one piece of text, equal pieces as a
single one with their number, and pieces whose anchor occurs only once stay where they are.

Only hashes of the pieces are shuffled for all documents. Each shard's suffixes are then
ordered by recursive induction (``lendspark.llm.suffix_order``).

Around a passage that much of the corpus shares, such as a licence, every document has a
piece of its own with the same anchor. Other anchors would not part them, as windows that
differ in their last byte agree on nearly all that an anchor is chosen from. So the windows
of such a crowd are counted by their hashes, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import textarrays as A
from lendspark.llm.storage import stored
from lendspark.llm.suffix_order import suffix_ranks
from lendspark.session import ship_package
from lendspark.sources.tables import read_table

LENGTH = 400
ANCHOR_BYTES = 100
#: Bytes of pieces that are ordered together, and most bytes of one anchor that are ordered
#: at all, so that no shard is over twice as large.
SHARD_BYTES = 1 << 20
#: Most windows in a piece, which bounds pieces of periodic text.
PIECE_WINDOWS = 400


def pieces(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH,
           anchor_bytes: int = ANCHOR_BYTES) -> tuple[np.ndarray, ...]:
    """Document, start, number of windows, anchor, hash and periodicity of each piece of a slice.

    A piece is a run of consecutive window starts in one document with one anchor; its text
    goes on to the end of its last window. Only a piece that holds its anchor twice, which
    makes it periodic, can have equal windows itself.
    """
    count = len(data) - length + 1
    if count <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    rolling = A.RollingHash(data)
    at = np.arange(len(data) - anchor_bytes + 1)
    hashes, width = rolling.between(at, at + anchor_bytes), length - anchor_bytes + 1
    least, span = hashes, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    # Where the document of each start ends; windows that run past it belong to none.
    inside = np.ones(count, dtype=bool)
    for end in offsets[1:-1]:
        inside[max(0, end - length + 1):end] = False
    starts = np.flatnonzero(inside)
    anchors = least[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))
    new |= (np.arange(len(starts)) - first) % PIECE_WINDOWS == 0
    begin = np.flatnonzero(new)
    windows = np.diff(np.append(begin, len(starts)))
    start = starts[begin]
    # The first window that begins with its anchor, and the last one that ends with it.
    opening = np.append(np.flatnonzero(hashes[:count] == least), 2 * len(data))
    closing = np.append(-2 * len(data), np.flatnonzero(hashes[width - 1:] == least))
    opening = opening[np.searchsorted(opening, start)]
    closing = closing[np.searchsorted(closing, start + windows) - 1]
    periodic = (opening < start + windows) & (closing >= start) & (closing + width - 1 > opening)
    document = A.owner(start, offsets)
    return (document, start - offsets[document], windows, anchors[begin],
            rolling.between(start, start + windows + length - 1), periodic)


def repeated_windows(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text a mask over its windows: those that occur elsewhere in ``texts``."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join([*texts, b""]), dtype=np.uint8)
    begin = np.cumsum(sizes + 1) - sizes - 1
    symbols = data.astype(np.int64) + 2
    symbols[begin + sizes] = 1  # the ends of texts sort before any byte
    rank = suffix_ranks(np.append(symbols, 0))
    order = np.empty(len(rank), dtype=np.int64)
    order[rank] = np.arange(len(rank))
    whole = np.zeros(len(rank), dtype=bool)  # suffixes with a full window before their text ends
    left = np.repeat(begin + sizes, sizes + 1) - np.arange(len(data))
    whole[:-1] = left >= length
    order = order[whole[order]]
    prefixes = A.RollingHash(data).between(order, order + length)
    shared = np.zeros(len(order), dtype=bool)
    shared[1:] = prefixes[1:] == prefixes[:-1]
    shared[:-1] |= shared[1:].copy()
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order[shared]] = True
    return [repeated[b:b + max(0, s - length + 1)] for b, s in zip(begin, sizes, strict=True)]


def runs(mask: np.ndarray) -> np.ndarray:
    """First and past-the-end index of every run of true values, in turn."""
    edge = np.zeros(len(mask) + 2, dtype=np.int8)
    edge[1:-1] = mask
    return np.flatnonzero(np.diff(edge))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in A.cut(batches):
        document, start, windows, anchor, digest, periodic = pieces(*A.utf8(batch.column("text")))
        document = pa.array(document)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(document), batch.column("content").take(document), pa.array(start.astype(np.int32)),
             pa.array(windows.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)),
             pa.array(periodic)], names=["doc_id", "content", "start", "windows", "anchor", "digest", "periodic"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in A.cut(batches):
        data, offsets = A.utf8(batch.column("text"))
        wanted = batch.column("wanted")
        of = np.repeat(offsets[:-1], wanted.value_lengths().to_numpy())
        anchor, digest, start, windows, copies, crowded = wanted.flatten().flatten()
        begin = of + start.to_numpy()
        data, texts = data.tobytes(), []
        for b, e in zip(begin.tolist(), (begin + windows.to_numpy() + LENGTH - 1).tolist(), strict=True):
            texts.append(data[b:e])
        yield pa.RecordBatch.from_arrays([anchor, digest, copies, crowded, pa.array(texts, pa.binary())],
                                         names=["anchor", "digest", "copies", "crowded", "piece"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and 128 bits of hash of every window of the pieces."""
    for batch in A.cut(batches, "piece"):
        texts = batch.column("piece").to_pylist()
        sizes = np.array([len(t) for t in texts])
        count = sizes - LENGTH + 1
        of = np.repeat(np.arange(len(texts)), count)
        at = np.arange(len(of)) - (np.cumsum(count) - count)[of]
        begin = (np.cumsum(sizes) - sizes)[of] + at
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        hashes = [pa.array(A.RollingHash(data, table).between(begin, begin + LENGTH).view(np.int64)) for table in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(of)) for c in ("anchor", "digest", "copies")),
             pa.array(at.astype(np.int32)), *hashes],
            names=["anchor", "digest", "copies", "at", "window", "window2"])


def _in_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for at in batch.column("at").to_pylist():
            mask = np.zeros(PIECE_WINDOWS, dtype=bool)
            mask[at] = True
            found.append(runs(mask).tolist())
        yield pa.RecordBatch.from_arrays([batch.column("anchor"), batch.column("digest"), pa.array(found, pa.list_(pa.int32()))],
                                         names=["anchor", "digest", "repeated"])


def _repeated_in_crowds(found: DataFrame) -> DataFrame:
    """Repeated windows of pieces, by counting equal hashes."""
    windows = found.mapInArrow(_windows, "anchor long, digest long, copies long, at int, window long, window2 long")
    window = ["window", "window2"]
    again = windows.groupBy(window).agg(F.sum("copies").alias("met")).where("met > 1").select(window)
    return (windows.join(again, window, "left_semi").groupBy("anchor", "digest").agg(F.collect_list("at").alias("at"))
            .mapInArrow(_in_runs, "anchor long, digest long, repeated array<int>"))


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of pieces that arrive in the order of their anchors."""
    def settled() -> pa.RecordBatch:
        masks = repeated_windows([p for *_, p in held])
        found = [(a, d, runs(mask | (copies > 1)).tolist())
                 for (a, d, copies, _), mask in zip(held, masks, strict=True)]
        found = [f for f in found if f[2]]
        return pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
             pa.array([f[2] for f in found], pa.list_(pa.int32()))], names=["anchor", "digest", "repeated"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "copies", "piece")), strict=True):
            if held and row[:2] == held[-1][:2]:
                continue  # the same piece, taken from a repeated row
            if size >= SHARD_BYTES and row[0] != held[-1][0]:
                yield settled()
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield settled()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in A.cut(batches):
        data, offsets = A.utf8(batch.column("text"))
        sizes, removed, n_spans, kept = np.diff(offsets), [], [], []
        for begin, size, spans in zip(offsets[:-1], sizes, batch.column("spans"), strict=True):
            text = data[begin:begin + size]
            if not spans.is_valid:
                removed.append(0)
                n_spans.append(0)
                kept.append(text.tobytes())
                continue
            steps = np.zeros(size + 1, dtype=np.int64)
            starts, repeated = spans.values.flatten()
            bounds = repeated.flatten().to_numpy() + np.repeat(starts.to_numpy(), repeated.value_lengths().to_numpy())
            np.add.at(steps, bounds[::2], 1)
            np.add.at(steps, bounds[1::2] + LENGTH - 1, -1)
            gone = np.cumsum(steps[:-1]) > 0
            removed.append(int(gone.sum()))
            n_spans.append(len(runs(gone)) // 2)
            kept.append(text[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the bytes that lie in a passage of ``LENGTH`` bytes met twice or more.

    Texts are UTF-8 bytes, NULL being empty, and passages never cross documents; both
    places of a passage may be in one document and may overlap. All places are removed,
    judged on the texts as given. Returns for every row ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken removed runs) and the bytes ``kept``, which may
    begin or end inside a character. Repeated rows are documents like any other, so a long
    text that occurs twice is removed from both. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("content"), "text")
    places = stored(texts.where(F.octet_length("text") >= LENGTH).mapInArrow(
        _found, "doc_id long, content long, start int, windows int, anchor long, digest long, periodic boolean"),
        "text-pieces")

    # Most anchors occur once, and their pieces drop out before anything else is shuffled.
    size = F.sum(F.col("windows") + (LENGTH - 1))
    again = (places.groupBy("anchor")
             .agg(F.sum(F.col("periodic").cast("int") + 1).alias("met"), (size > SHARD_BYTES).alias("crowded"))
             .where("met > 1").select("anchor", "crowded"))
    shared = stored(places.drop("periodic").join(again, "anchor"), "shared-pieces")
    # One place and the number of copies of each piece. No function skips rows here, so the
    # first values of all columns are those of one row.
    first = [F.first(c).alias(c) for c in ("doc_id", "content", "start", "windows", "crowded")]
    distinct = shared.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), *first)
    wanted = distinct.groupBy("doc_id", "content").agg(
        F.collect_list(F.struct("anchor", "digest", "start", "windows", "copies", "crowded")).alias("wanted"))
    extracted = stored(_matched(texts, wanted, "inner").select("text", "wanted").mapInArrow(
        _extracted, "anchor long, digest long, copies long, crowded boolean, piece binary"), "piece-texts")
    ordered = (extracted.where("NOT crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor", "digest")
               .mapInArrow(_ordered, "anchor long, digest long, repeated array<int>"))
    crowds = extracted.where("crowded").dropDuplicates(["anchor", "digest"])
    found = stored(ordered.union(_repeated_in_crowds(crowds)), "repeated-pieces")

    spans = (shared.select("doc_id", "content", "start", "anchor", "digest").join(found, ["anchor", "digest"])
             .groupBy("doc_id", "content").agg(F.collect_set(F.struct("start", "repeated")).alias("spans")))
    return (_matched(texts, spans, "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def _matched(texts: DataFrame, more: DataFrame, how: str) -> DataFrame:
    """``texts`` with the other columns of ``more`` for the same id, NULL included, and content."""
    more = more.withColumnsRenamed({"doc_id": "other_id", "content": "other_content"})
    same = F.col("content").eqNullSafe(F.col("other_content")) & F.col("doc_id").eqNullSafe(F.col("other_id"))
    return texts.join(more, same, how)


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
