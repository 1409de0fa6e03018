"""Reading the lending tables.

Every table is one Parquet dataset under a tables folder, named after the table.
Readers return lazy DataFrames; callers select the columns they need so that the
scan reads only those.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("loan_amnt", T.DoubleType()),
    T.StructField("term", T.StringType()),
    T.StructField("int_rate", T.StringType()),
    T.StructField("installment", T.DoubleType()),
    T.StructField("grade", T.StringType()),
    T.StructField("sub_grade", T.StringType()),
    T.StructField("emp_title", T.StringType()),
    T.StructField("emp_length", T.StringType()),
    T.StructField("home_ownership", T.StringType()),
    T.StructField("annual_inc", T.DoubleType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("addr_state", T.StringType()),
    T.StructField("dti", T.DoubleType()),
    T.StructField("delinq_2yrs", T.DoubleType()),
    T.StructField("inq_last_6mths", T.DoubleType()),
    T.StructField("desc", T.StringType()),
])

LOAN_COLUMNS = [f.name for f in LOAN_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named table as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_rows(df: DataFrame, key: list[str] | str) -> DataFrame:
    """One row per key value.

    The tables promise that rows sharing the key are full copies, so the distinct
    rows of any projection that keeps the key are exactly one per key. ``distinct``
    is a hash aggregate on every column with a map-side partial step (a key-only
    ``dropDuplicates`` keeps ``first`` of each string column, which Spark can only
    run as a sort aggregate, sorting the whole input on both sides of the shuffle),
    and filters on any column are pushed below it, down to the scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns missing from the projection: {missing}")
    return df.distinct()


def distinct_loans(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Loans, one row per id, restricted to ``columns`` (id is always kept) before
    de-duplication so that the scan is pruned to them."""
    df = read_table(spark, tables_dir, "loan_records")
    if columns is not None:
        wanted = ["id"] + [c for c in columns if c != "id"]
        df = df.select(*wanted)
    return distinct_rows(df, "id")


def select_present(df: DataFrame, wanted: list[str], required: tuple[str, ...] = ()) -> DataFrame:
    """The wanted columns that exist, in the requested order; a missing required column fails."""
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise ValueError(f"required columns missing from input: {missing}")
    return df.select(*[c for c in wanted if c in have])


def select_by_type(df: DataFrame, kind: str, exclude: tuple[str, ...] = ("target",)) -> list[str]:
    """Names of the numeric or string columns, less ``exclude``. Booleans are not numeric."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if kind == "numeric" and isinstance(f.dataType, T.NumericType):
            out.append(f.name)
        elif kind == "string" and isinstance(f.dataType, T.StringType):
            out.append(f.name)
    return out


def nan_to_null(col):
    """A floating NaN becomes NULL; other values pass."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
