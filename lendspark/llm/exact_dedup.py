"""Exact de-duplication that no single text can slow down.

Equal texts meet in three steps: within each input partition, within salted groups of a
digest, and among the winners of the salts. A text that a third of all documents repeat is
one row per partition after the first step and at most ``SALTS`` rows after the second.
Every step groups by the digest *and* the text, so texts are only merged when their full
content is equal; the digest merely spreads them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.survivors import keep_rows
from lendspark.sources.tables import read_table

SALTS = 16

#: For each document the largest id among equal texts (A-Z lower-cased) and their number.
EXACT_COPIES_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM d WINDOW w AS (PARTITION BY t)
"""


def normalised(text: str | Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; NULL is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _salt(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SALTS))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the id that stays for its text, and the group's size.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty. Of equal
    texts the largest ``doc_id`` stays, so ``kept`` is ``doc_id = keep_id``; rows that
    repeat the winner's id as well all say so. A NULL id loses to any other. Other columns
    are not read, and an empty table gives an empty result.
    """
    text = normalised("text")
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
            .select("doc_id", "text", F.sha2("text", 256).alias("digest"), _salt("doc_id").alias("salt")))
    salted = rows.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    winners = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    # Each winner goes back to the salts that its group can have, so no join key is hot.
    alone = F.array(_salt("keep_id"))
    found = winners.select("digest", "keep_id", "group_size", F.xxhash64("text").alias("content"), F.explode(
        F.when(F.col("group_size") == 1, alone).otherwise(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))),
    ).alias("salt"))
    return (rows.select("doc_id", "digest", "salt", F.xxhash64("text").alias("content"))
            .join(found, ["digest", "salt", "content"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, columns unchanged: the one with the largest id."""
    content = F.sha2(normalised("text"), 256)
    winners = exact_copies(docs).where("kept").select("doc_id", F.col("text_sha256").alias("content"))
    return keep_rows(docs, winners, content)


def exact_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text of the corpus."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
