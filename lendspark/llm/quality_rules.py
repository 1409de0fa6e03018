"""Rule-based quality filter: repetition coverage of documents.

A document that repeats itself (boilerplate, keyword stuffing, loops) has many of its
characters inside runs of words, or lines, that occur again in the same document. Rolling
hashes of several run lengths find them in numpy, a slice of documents at a time; no row
leaves its partition, so the job has no shuffle and one hot source costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import textarrays as A
from lendspark.session import ship_package
from lendspark.sources.tables import read_table

MIN_WORDS = 20
WINDOW = 8
#: Largest share of words in repeated windows of eight words, in percent.
MAX_REPEATED_WORDS = 30
#: Largest share of word characters inside repeated runs of so many words, as published
#: for the MassiveText corpus.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters inside lines equal to an earlier one.
MAX_LINE_SHARE = 0.20

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, ngram_share double, line_share double, base_failed boolean, kept boolean")


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The rules' counts and verdicts for each document of a slice."""
    documents = len(offsets) - 1
    rolling = A.RollingHash(data)
    starts, ends, of = A.words(data, offsets)
    count = lambda which, weights=None: np.bincount(which, weights, documents)
    n_words = count(of).astype(np.int64)

    points = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    length = points[ends] - points[starts]
    word_chars = count(of, length).astype(np.int64)
    # Word characters before each byte, for the length of lines without their white space.
    inked = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(((data & 0xC0) != 0x80) & ~A.WHITE[data], out=inked[1:])

    line_start, line_end, line_of = A.lines(data, offsets)
    ink = inked[line_end] - inked[line_start]
    full = ink > 0
    line_start, line_end, line_of, ink = line_start[full], line_end[full], line_of[full], ink[full]
    keys = A.mix(rolling.between(line_start, line_end) + A.mix(line_of.astype(np.uint64)))
    _, again = A.repeats(keys)
    n_dup_lines = count(line_of[again]).astype(np.int64)
    per_char = 1 / np.maximum(word_chars, 1)
    line_share = count(line_of[again], ink[again]) * per_char

    hashes = rolling.between(starts, ends)
    n_repeat_words = np.zeros(documents, dtype=np.int64)
    worst = np.zeros(documents)
    failed = line_share > MAX_LINE_SHARE
    for n in sorted({WINDOW, *MAX_NGRAM_SHARE}):
        at, runs = A.ngrams(hashes, of, n)
        shared, later = A.repeats(runs)
        if n == WINDOW:
            n_repeat_words = count(of[A.covered(at[shared], n, len(of))]).astype(np.int64)
        if n in MAX_NGRAM_SHARE:
            inside = A.covered(at[later], n, len(of))
            share = count(of[inside], length[inside]) * per_char
            worst = np.maximum(worst, share)
            failed |= share > MAX_NGRAM_SHARE[n]
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_WORDS * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": A.total(SYMBOLS[data], offsets),
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "ngram_share": worst,
            "line_share": line_share, "base_failed": base_failed, "kept": ~base_failed & ~failed}


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in A.cut(batches):
        figures = measure(*A.utf8(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, figures.values())],
                                         names=["doc_id", *figures])


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict of the repetition rules, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Words are runs of
    characters other than ASCII white space. A NULL or empty text has no words and fails
    the base rules; repeated rows are judged one by one; a NULL id is passed on. Texts are
    judged whole, however long. ``kept`` is false where ``base_failed`` is true, or where
    the characters in repeated runs of 5 to 10 words (each after its first occurrence), or
    in repeated lines, exceed their share.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measured, SCHEMA)


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repetition rules applied to every document."""
    return repetition_rules(read_table(spark, tables_dir, "documents"))
