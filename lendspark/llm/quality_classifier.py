"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each text is reduced to a dozen transformed statistics. Both label classes get a mean and
a covariance, the latter shrunk towards the pooled covariance and a ridge, so that a
statistic that hardly varies in one class cannot decide alone. A document's score is the
logistic of the difference of its two log densities (squared Mahalanobis distances from
the cached inverse Cholesky factors, and log determinants) plus the log prior odds.

Fitting sums moments on the executors, over all labelled rows: the driver receives one
number per class and pair of statistics, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import textarrays as A
from lendspark.llm.quality_rules import SYMBOLS
from lendspark.llm.storage import stored
from lendspark.session import ship_package
from lendspark.sources.tables import read_table

#: Documents that score below this are predicted to be of low quality.
THRESHOLD = 0.3
FOLDS = 5

_CODES = np.arange(256)
_LETTERS = np.isin(_CODES, [*range(65, 91), *range(97, 123)]) | (_CODES >= 0xC0)
_UPPER = (_CODES >= 65) & (_CODES < 91)
_DIGITS = (_CODES >= 48) & (_CODES < 58)
_STOPS = np.isin(_CODES, np.frombuffer(b".,;:?'\"", dtype=np.uint8))
_OTHER = (_CODES > 32) & (_CODES < 127) & ~(_LETTERS | _DIGITS | _STOPS | SYMBOLS)

STATISTICS = ("words", "word_length", "symbols", "bars", "capitals", "digits", "stops", "other_marks",
              "distinct_words", "doubled_words", "repeated_lines", "line_length")


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics for each document of a slice.

    Counts are taken as logarithms and shares as square roots, which brings both near
    the bell shape that the discriminant assumes. A text without words is all zeros.
    """
    documents = len(offsets) - 1
    rolling = A.RollingHash(data)
    starts, ends, of = A.words(data, offsets)
    n = np.bincount(of, minlength=documents)
    per_word = 1 / np.maximum(n, 1)
    size = np.bincount(of, ends - starts, documents)
    letters = np.maximum(A.total(_LETTERS[data], offsets), 1)
    share = lambda kind: np.sqrt(A.total(kind[data], offsets) * per_word)

    hashes = rolling.between(starts, ends)
    _, met = A.repeats(A.mix(hashes + A.mix(of.astype(np.uint64))))
    doubled = np.zeros(len(of), dtype=bool)
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    line_start, line_end, line_of = A.lines(data, offsets)
    full = line_end > line_start
    line_start, line_end, line_of = line_start[full], line_end[full], line_of[full]
    _, again = A.repeats(A.mix(rolling.between(line_start, line_end) + A.mix(line_of.astype(np.uint64))))
    n_lines = np.maximum(np.bincount(line_of, minlength=documents), 1)

    columns = [
        np.log1p(n), np.log1p(size * per_word), share(SYMBOLS), share(_CODES == ord("|")),
        np.sqrt(A.total(_UPPER[data], offsets) / letters), share(_DIGITS), share(_STOPS), share(_OTHER),
        # The share of distinct words falls with length; by Heaps' law its logarithm is near linear.
        np.log1p(n - np.bincount(of[met], minlength=documents)),
        np.sqrt(np.bincount(of[doubled], minlength=documents) * per_word),
        np.sqrt(np.bincount(line_of[again], minlength=documents) / n_lines),
        np.log1p(n / n_lines),
    ]
    return np.where(n[:, None] > 0, np.stack(columns, axis=1), 0.0)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Log prior odds of label 1, and for both labels the mean, the inverse Cholesky factor
    of the shrunk covariance and half its log determinant."""

    odds: float
    means: np.ndarray
    factors: np.ndarray
    half_dets: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
                     shrinkage: float = 0.3, ridge: float = 1e-3) -> QuadraticDiscriminant:
        """``counts`` by label, sums of the statistics and of their outer products."""
        width = sums.shape[1]
        known = np.maximum(counts, 1)
        means = np.where(counts[:, None] > 0, sums / known[:, None], sums.sum(0) / max(counts.sum(), 1))
        spread = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = spread.sum(0) / max(counts.sum(), 1) + ridge * np.eye(width)
        own = spread / known[:, None, None]
        lower = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled + ridge * np.eye(width))
        return cls(float(np.log((counts[1] + 1) / (counts[0] + 1))), means, np.linalg.inv(lower),
                   np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        density = [-0.5 * (((x - m) @ f.T) ** 2).sum(1) - h
                   for m, f, h in zip(self.means, self.factors, self.half_dets, strict=True)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.odds, -500, 500)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``stats`` for every row of ``docs``."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.cut(batches):
            x = statistics(*A.utf8(batch.column("text")))
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
            stats = pa.ListArray.from_arrays(ends, pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), stats], names=["doc_id", "stats"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measured, "doc_id long, stats array<double>")


def fit(labelled: DataFrame, shrinkage: float = 0.3) -> QuadraticDiscriminant:
    """The discriminant of ``labelled`` rows: ``stats`` and ``label``, which is 0 or 1.

    Rows with another or no label are left out. With rows of one label only, both classes
    share its mean and the prior odds decide; with none, every score is a half.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
        for batch in batches:
            if batch.num_rows:
                x = batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, -1)
                x = np.column_stack([np.ones(len(x)), x])
                label = batch.column("label").to_numpy()
                for k in (0, 1):
                    total[k] += x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    ship_package(labelled.sparkSession)
    rows = (labelled.where(F.col("label").isin(0, 1)).select("stats", F.col("label").cast("int").alias("label"))
            .mapInArrow(moments, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect())
    width = len(STATISTICS) + 1
    total = np.zeros(2 * width * width)
    for row in rows:
        total[row["at"]] = row["value"]
    total = total.reshape(2, width, width)
    return QuadraticDiscriminant.from_moments(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:], shrinkage)


def one_label(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``label``: the lowest quality given where a document has several."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
            .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("label")))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and predicted label of every row of ``docs``, learnt from ``labels``.

    Only labels of documents outside the held-out fifth are used, and only the text is
    scored: neither labels, ids, languages nor sources enter. NULL texts count as empty
    and are scored like any other; repeated rows get equal scores; an empty ``docs`` gives
    an empty result. Other columns of both tables are ignored.
    """
    stats = stored(document_statistics(docs), "quality-statistics")
    model = fit(stats.where(~held_out()).join(one_label(labels), "doc_id"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"),
                                              pa.array(model.score(x))], names=["doc_id", "held_out", "score"])

    return (stats.withColumn("held_out", held_out()).mapInArrow(scored, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that the classifier does not reject.

    The texts are read twice, to learn and to filter, and never shuffled.
    """
    model = fit(document_statistics(docs.where(~held_out())).join(one_label(labels), "doc_id"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.cut(batches):
            yield batch.filter(pa.array(model.score(statistics(*A.utf8(batch.column("text")))) >= THRESHOLD))

    return docs.mapInArrow(kept, docs.schema)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
