"""A training corpus in five steps: good documents, once each, mixed and packed.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents. All but the last keep the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.llm.exact_dedup import drop_exact_copies
from lendspark.llm.packing import pack
from lendspark.llm.quality_classifier import keep_good_documents
from lendspark.llm.simhash_dedup import drop_near_duplicates
from lendspark.llm.source_mixing import in_mixed_order
from lendspark.llm.storage import stored, written_order
from lendspark.llm.token_counts import default_model
from lendspark.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labels, does not reject."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in an order that follows the sources' target weights."""
    return in_mixed_order(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences, which follow the stored order."""
    return pack(docs, default_model(), order=written_order())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("near-duplicate dedup", without_near_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored once."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
