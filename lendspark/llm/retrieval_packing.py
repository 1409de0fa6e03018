"""Training sequences of documents that speak of the same things.

An inverted index with BM25 weights finds, for the document that opens a sequence, the
unused documents nearest to it, and these fill the sequence. The one that reaches the end is
cut there; its rest opens the next sequence and asks for neighbours in turn. So sequences
are full, and a document is cut only where a sequence ends.

The index is sharded. Documents with the same most characteristic terms lie side by side in
the order from which shards are cut, so near neighbours share a shard, while a term that a
third of all documents have is spread over many. Term weights come from the whole corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import textarrays as A
from lendspark.llm.storage import stored, written_order
from lendspark.llm.token_ids import token_ids
from lendspark.session import ship_package
from lendspark.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
#: A shard of the index is closed at so many documents or tokens; one document may exceed the latter.
SHARD_DOCS, SHARD_TOKENS = 2048, 1 << 22
K1, B = 1.2, 0.75

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def terms(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, id and count of each different id of each document, in this order."""
    pairs = np.sort(np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(32) | ids)
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    return ((pairs[first] >> np.uint64(32)).astype(np.int64), (pairs[first] & np.uint64(0xFFFFFFFF)).astype(np.int64),
            np.diff(np.append(first, len(pairs))))


class TermWeights:
    """BM25 weights from the number of documents, those that hold each term, and the mean length."""

    def __init__(self, docs: int, holding: np.ndarray, mean_size: float):
        self.rarity = np.log1p((docs - holding + 0.5) / (holding + 0.5))
        self.shared, self.mean_size = holding > 1, mean_size

    def of(self, doc: np.ndarray, term: np.ndarray, count: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[doc] / self.mean_size))

    def leading_terms(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One long per document with its two terms of the largest weight that another document has too."""
        doc, term, count = terms(ids, sizes)
        ranked = (self.of(doc, term, count, sizes) * self.shared[term] * 1e4).astype(np.int64) << 32 | term
        starts, found = np.searchsorted(doc, np.arange(len(sizes))), []
        for _ in range(2):
            best = np.maximum.reduceat(ranked, starts)
            found.append(best & 0xFFFFFFFF)
            ranked[ranked == best[doc]] = 0
        return found[0] << 32 | found[1]


class Index:
    """The inverted index of one shard."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, weights: TermWeights):
        doc, self.terms, count = terms(ids, sizes)
        self.held = np.searchsorted(doc, np.arange(len(sizes) + 1))
        by_term = np.argsort(self.terms, kind="stable")
        self.docs, self.weights = doc[by_term], weights.of(doc, self.terms, count, sizes)[by_term]
        self.lists = np.searchsorted(self.terms[by_term], np.arange(len(weights.rarity) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """How near each document of the shard is to the seed document."""
        asked = self.terms[self.held[seed]:self.held[seed + 1]]
        # Few long lists make up most entries, and copying them whole beats picking each entry.
        lists = [slice(*ends) for ends in zip(self.lists[asked].tolist(), self.lists[asked + 1].tolist(), strict=True)]
        return np.bincount(np.concatenate([self.docs[at] for at in lists]),
                           np.concatenate([self.weights[at] for at in lists]), len(self.held) - 1)


def reading_order(sizes: np.ndarray, scores: Callable[[int], np.ndarray], capacity: int) -> np.ndarray:
    """The order in which documents fill one sequence after another.

    The document that reaches into a sequence, or else the first unused one, is the seed.
    Unused documents follow by falling score, earlier ones first in a tie, until one reaches
    the sequence's end. Every document appears once; all ``sizes`` are positive.
    """
    free, order, filled = np.ones(len(sizes), dtype=bool), [], 0
    while len(order) < len(sizes):
        unused = np.flatnonzero(free)
        room = -filled % capacity
        if room:
            ranked = unused[np.argsort(-scores(order[-1])[unused], kind="stable")]
            taken = ranked[:np.searchsorted(np.cumsum(sizes[ranked]), room) + 1]
        else:
            taken = unused[:1]
        free[taken] = False
        order.extend(taken.tolist())
        filled += int(sizes[taken].sum())
    return np.array(order, dtype=np.int64)


def sequence_edges(total: int, capacity: int) -> np.ndarray:
    """Where sequences begin and the last one ends: full ones, then powers of two for the rest."""
    full, rest = divmod(total, capacity)
    powers = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    return np.cumsum([0, *[capacity] * full, *powers])


def pack_by_retrieval(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                      end_id: int = END_OF_TEXT) -> DataFrame:
    """Every row of ``docs`` as pieces of sequences of ``capacity`` tokens, related rows together.

    A row's tokens are the ids of its whole text and ``end_id``; NULL and empty texts are
    that id alone. A piece names its first token in the document (``start``), its
    ``length``, its sequence and ``offset`` there, and holds its ``ids`` as little-endian
    unsigned 32-bit numbers. No sequence needs padding: the few tokens that a shard has left
    form sequences whose lengths are powers of two. Repeated rows are packed one by one, a
    NULL id is kept, and columns other than ``doc_id`` and ``text`` are not read.
    ``tokenizer_file`` must be readable on every executor.
    """
    encoder = token_ids(tokenizer_file)
    dtype, vocabulary = encoder.dtype, max(encoder.size, end_id + 1)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_ids(tokenizer_file), np.array([end_id], dtype=dtype).tobytes()
        for batch in A.cut(batches, max_bytes=4 * A.SLICE_BYTES):
            ids = [found.tobytes() + end for found in encoder.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in A.cut(batches, "ids", 4 * A.SLICE_BYTES):
            yield batch, *tokens(batch.column("ids").to_pylist())

    def tokens(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(ids), dtype=dtype),
                np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // dtype.itemsize)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(vocabulary, dtype=np.int64)
        for _, ids, sizes in slices(batches):
            holding += np.bincount(terms(ids, sizes)[1], minlength=vocabulary)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(holding)), pa.array(holding[holding > 0])],
                                         names=["term", "docs"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, sizes in slices(batches):
            yield batch.append_column("terms", pa.array(weights.leading_terms(ids, sizes)))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
        doc_ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids) // dtype.itemsize
                if len(held) == SHARD_DOCS or size >= SHARD_TOKENS:
                    yield doc_ids, held
                    doc_ids, held, size = [], [], 0
        if held:
            yield doc_ids, held

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33
        for doc_ids, held in shards(batches):
            ids, sizes = tokens(held)
            order = reading_order(sizes, Index(ids, sizes, weights).scores, capacity)
            ids = np.frombuffer(b"".join([held[at] for at in order]), dtype=dtype).astype("<u4")
            begins = np.append(0, np.cumsum(sizes[order]))
            edges = sequence_edges(len(ids), capacity)
            starts = np.union1d(begins[:-1], edges[:-1])
            ends = np.append(starts[1:], len(ids))
            which = np.searchsorted(begins, starts, "right") - 1
            sequence = np.searchsorted(edges, starts, "right") - 1
            for k in range(0, len(starts), capacity):
                part = slice(k, k + capacity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_ids[at] for at in order[which[part]]], pa.int64()),
                     pa.array((starts - begins[which])[part]), pa.array((ends - starts)[part]),
                     pa.array(sizes[order[which[part]]]), pa.array(base + sequence[part]),
                     pa.array((starts - edges[sequence])[part]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts[part], ends[part], strict=True)], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            base += len(edges) - 1

    ship_package(docs.sparkSession)
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary"),
                   "document-ids")
    rows, mean_bytes = texts.agg(F.count("*"), F.avg(F.length("ids"))).first()
    # One row for each id of the vocabulary, whatever the size of the corpus.
    counted = texts.select("ids").mapInArrow(holders, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect()
    holding = np.zeros(vocabulary)
    for term, number in counted:
        holding[term] = number
    weights = TermWeights(rows, holding, (mean_bytes or 1) / dtype.itemsize)
    order = ["terms", "part", "file", "row"]
    return (texts.select("doc_id", "ids", *written_order())
            .mapInArrow(keyed, "doc_id long, ids binary, part long, file long, row long, terms long")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("doc_id", "ids").mapInArrow(packed, SCHEMA))


def related_packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (pack_by_retrieval(read_table(spark, tables_dir, "documents"), tokenizer_file)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
