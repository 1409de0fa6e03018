"""Keeping the chosen rows of a table of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_rows(docs: DataFrame, winners: DataFrame, content: Column) -> DataFrame:
    """The rows of ``docs`` named by ``winners``, columns unchanged, each once.

    ``winners`` has ``doc_id`` and ``content``, a hash of the text that ``content``
    computes for ``docs``; the pair tells apart texts that share an id. Rows that repeat
    both are one document. A NULL id is an id like any other.
    """
    # Keys without NULLs let the join and the window share one shuffle of the rows.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")
    rows = docs.select(F.struct("*").alias("row"), key, content.alias("content"))
    once = Window.partitionBy("content", "id").orderBy("content")
    return (rows.join(winners.select(key, "content"), ["content", "id"], "left_semi")
            .withColumn("copy", F.row_number().over(once)).where("copy = 1").select("row.*"))
