"""Words of a corpus that differ by one letter, and the usual form of each.

One edit leaves the first or the second half of a word as it is. So words meet only in
groups that share a half and a length. Groups are cut into blocks, and pairs of blocks are
compared as tiles: the code points of the words form padded matrices, and two words are one
edit apart if their common prefix and common suffix together reach the longer length less
one. Small groups share a tile, and a large one is spread over many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.exact_dedup import normalised
from lendspark.llm.storage import stored
from lendspark.session import ship_package

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: Words of one group in a block; a tile holds two blocks at most, or many small groups.
BLOCK = 256


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for runs of Latin letters, A-Z in lower case, that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all(normalised("text"), F.lit(LETTERS), F.lit(0))).alias("word"))
    return (runs.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def common_prefix(chars: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each wanted pair of rows of a padded code-point matrix."""
    length = np.zeros(pairs.shape, dtype=np.int32)
    for column in chars.T:
        pairs = pairs & (column[:, None] == column)
        if not pairs.any():
            break
        length += pairs
    return length


def near_pairs(words: list[str], tile: np.ndarray, tail: np.ndarray, longer: np.ndarray,
               side: np.ndarray) -> np.ndarray:
    """Which words are one edit apart, as a symmetric matrix.

    Words are compared if they have one ``tile`` but not one ``side`` of it (0 if it has no
    sides), and not if both are ``longer``. In groups by the ``tail``, pairs with the same
    first half are left out, as they meet in another group.
    """
    wanted = (tile[:, None] == tile) & ~(longer[:, None] & longer) & ((side[:, None] != side) | (side == 0))
    np.fill_diagonal(wanted, False)
    prefix = common_prefix(_code_points(words), wanted)
    suffix = common_prefix(_code_points([word[::-1] for word in words]), wanted)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    near = wanted & (prefix + suffix >= np.maximum(sizes[:, None], sizes) - 1)
    return near & ~(tail & (prefix >= np.minimum(sizes[:, None], sizes) // 2))


def _code_points(words: list[str]) -> np.ndarray:
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _tiles(words: DataFrame) -> DataFrame:
    """The rows of every tile: words with their group, the two blocks and the side they are on."""
    group, places = ["size", "tail", "half"], []
    # A word meets those of its own length and the next, and as the longer one those of the length before.
    for longer in (0, 1):
        size = F.length("word") - longer
        for tail in (False, True):
            cut = F.floor(size / 2).cast("int")
            half = F.right("word", size - cut) if tail else F.left("word", cut)
            places.append(F.struct(size.alias("size"), F.lit(tail).alias("tail"), half.alias("half"),
                                   F.lit(longer == 1).alias("longer")))
    rows = words.select("word", "n", F.inline(F.array(*places)))
    large = (rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"))
    block = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    return (rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "longer", F.signum(F.col("block") - F.col("other")).cast("int").alias("side"), "word", "n"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, its number of near words ``n_near``, and the most frequent of them with its count.

    ``words`` has distinct ``word`` and their ``n``; words without a near one are left out.
    No pair is written: a tile reports one row for each of its words. Of equally frequent
    near words the first in code-point order is taken.
    """
    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Whole tiles, small ones together until they have as many rows as a block."""
        held, tile = [], []
        for batch in batches:
            for row in zip(*batch.to_pydict().values(), strict=True):
                if tile and tile[0][:5] != row[:5]:
                    held += tile if len(tile) > 1 else []
                    tile = []
                    if len(held) >= BLOCK:
                        yield held
                        held = []
                tile.append(row)
        held += tile if len(tile) > 1 else []
        if held:
            yield held

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filled(batches):
            *_, longer, side, words, counts = zip(*rows, strict=True)
            tile = np.cumsum([a[:5] != b[:5] for a, b in zip(rows, [rows[0], *rows], strict=False)])
            near = near_pairs(list(words), tile, np.array([row[1] for row in rows]), np.array(longer), np.array(side))
            order = np.array(sorted(range(len(words)), key=lambda at: (-counts[at], words[at])))
            found = np.flatnonzero(near.any(axis=1))
            best = order[near[np.ix_(found, order)].argmax(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[at] for at in found], pa.string()), pa.array(near[found].sum(axis=1), pa.int64()),
                 pa.array([counts[at] for at in best], pa.int64()), pa.array([words[at] for at in best], pa.string())],
                names=["word", "near", "near_n", "near_word"])

    ship_package(words.sparkSession)
    tiles = _tiles(words)
    tile = tiles.columns[:5]
    return (tiles.repartition(*tile).sortWithinPartitions(*tile)
            .mapInArrow(compared, "word string, near long, near_n long, near_word string")
            .groupBy("word").agg(F.sum("near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("less"), "near_word")).alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near_word").alias("near_word")))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for ``forms`` (``word``, ``form``): where following forms from word to word ends.

    Every round doubles the steps taken. A form is at least twice as frequent as its word, so
    chains are short and have no circles.
    """
    known = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if known.join(further, "root", "left_semi").isEmpty():
            return known
        known = stored(known.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                       "word-roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of ``docs`` with its near words, usual form and root.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF in whole texts, with A-Z in
    lower case, of at least five letters and three occurrences. Words are near if one
    inserted, deleted or replaced letter parts them. ``form`` is the near word of the largest
    count if that is at least twice the word's own, else NULL; ``root`` is the last word on
    the way from form to form. Rows count as often as they are repeated, NULL texts have no
    words, and only ``text`` is read.
    """
    words = stored(word_counts(docs), "word-counts")
    usual = F.col("near_n") >= 2 * F.col("n")
    found = stored(words.join(neighbours(words), "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(usual, F.col("near_word")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")),
                   "word-forms")
    return (found.join(roots(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
