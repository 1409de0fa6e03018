"""Exact, reproducible stratified splits without a one-task window.

Each row gets a 52-bit hash of (seed, salt, key). Within each stratum the rows with
the smallest (hash, key) are chosen, up to the stratum's quota, so membership
depends only on the seed and the key. The quota of a draw of ceil(f x n) rows is
shared among strata by largest remainder (ties to the smaller stratum value), so
each stratum gets the floor or the ceiling of its proportional share.

The cut is found without ranking all rows: rows are counted per (stratum, hash
bucket) into a small table whose prefix sums locate the bucket holding each
stratum's cut, and only that bucket's rows are ranked. The final membership test
is a projection against a one-row-per-stratum threshold table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.hashing import HASH_BITS, key_hash
from lendspark.session import materialize

BUCKET_BITS = 20  # 2^20 hash buckets: bounded bucket table, about n / 2^20 rows per bucket


def stratum_quotas(sizes: DataFrame, by: str, fraction: float) -> DataFrame:
    """Per stratum: ``_q``, its share of ceil(fraction x n) by largest remainder.

    ``sizes`` has one row per stratum with ``_nc``; the window runs over strata only.
    """
    dec = "decimal(38,0)"
    everything = Window.partitionBy()
    n = F.sum("_nc").over(everything)
    # ceil(fraction x n) computed in exact decimal arithmetic.
    frac = F.lit(str(fraction)).cast("decimal(38,18)")
    total = F.ceil(n.cast("decimal(38,0)") * frac).cast(dec)
    s = sizes.select(by, "_nc", total.alias("_T"), n.alias("_n"))
    prod = F.col("_T") * F.col("_nc").cast(dec)
    s = s.select(by, "_nc", "_T", "_n", F.floor(prod / F.col("_n")).cast("long").alias("_fl"),
                 (prod - F.floor(prod / F.col("_n")) * F.col("_n")).alias("_rem"))
    left = F.col("_T").cast("long") - F.sum("_fl").over(everything)
    order = F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col(by).asc()))
    return s.select(by, "_nc", (F.col("_fl") + F.when(order <= left, 1).otherwise(0)).alias("_q"))


def cut_points(keys: DataFrame, key: str, by: str, fraction: float, seed: int, salt: str) -> DataFrame:
    """The last chosen row of each stratum: ``by``, its hash ``_th`` and its key ``_tk``.

    Stored, as one row per stratum. Strata with a quota of zero have none. Only the ``key``
    and ``by`` columns are read.
    """
    hashed = keys.select(key, by, key_hash(key, seed, salt).alias("_h")).withColumn(
        "_b", F.shiftright(F.col("_h"), HASH_BITS - BUCKET_BITS))
    cells = hashed.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    quotas = stratum_quotas(cells.groupBy(by).agg(F.sum("_c").alias("_nc")), by, fraction)
    running = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = cells.withColumn("_before", F.coalesce(F.sum("_c").over(running), F.lit(0)))
    cut = (cum.join(quotas, by)
           .where((F.col("_before") < F.col("_q")) & (F.col("_q") <= F.col("_before") + F.col("_c")))
           .select(by, "_b", (F.col("_q") - F.col("_before")).alias("_k")))
    # Rank only the rows of each stratum's cut bucket (about n / 2^20 rows each).
    rank = F.row_number().over(Window.partitionBy(by).orderBy("_h", key))
    return materialize(hashed.join(F.broadcast(cut), [by, "_b"]).withColumn("_r", rank).where(F.col("_r") == F.col("_k"))
                       .select(by, F.col("_h").alias("_th"), F.col(key).alias("_tk")))


def with_flag(df: DataFrame, cuts: DataFrame, key: str, by: str, seed: int, salt: str, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: the row comes no later than its stratum's cut."""
    h, last = key_hash(key, seed, salt), F.col("_th")
    chosen = (h < last) | ((h == last) & (F.col(key) <= F.col("_tk")))
    return (df.join(F.broadcast(cuts), by, "left").withColumn(flag, F.coalesce(chosen, F.lit(False)))
            .drop("_th", "_tk"))


def stratified_flag(df: DataFrame, key: str, by: str, fraction: float, seed: int, salt: str,
                    flag: str = "_chosen") -> DataFrame:
    """``df`` with a boolean ``flag``: the row is among its stratum's chosen rows."""
    return with_flag(df, cut_points(df, key, by, fraction, seed, salt), key, by, seed, salt, flag)


def stratified_split(df: DataFrame, key: str, by: str, test_size: float = 0.2, seed: int = 42,
                     salt: str = "split", hit: str = "test", miss: str = "train",
                     split_col: str = "split") -> DataFrame:
    """Label each row ``hit`` (ceil(test_size x n) rows, stratified) or ``miss``."""
    out = stratified_flag(df, key, by, test_size, seed, salt, "_hit")
    return out.withColumn(split_col, F.when(F.col("_hit"), F.lit(hit)).otherwise(F.lit(miss))).drop("_hit")


def three_way_split(df: DataFrame, key: str, by: str, test: float = 0.2, val: float = 0.1,
                    seed: int = 42, split_col: str = "split") -> DataFrame:
    """'test' for ceil(test x n) rows, then 'val' for ceil(val x r) of the r others, else 'train'.

    Both cuts are found on the keys alone; the rows themselves are labelled in one pass.
    """
    keys = df.select(key, by)
    first = cut_points(keys, key, by, test, seed, "test")
    rest = with_flag(keys, first, key, by, seed, "test", "_test").where(~F.col("_test"))
    second = cut_points(rest, key, by, val, seed, "val")
    both = with_flag(with_flag(df, first, key, by, seed, "test", "_test"), second, key, by, seed, "val", "_val")
    label = F.when(F.col("_test"), F.lit("test")).when(F.col("_val"), F.lit("val")).otherwise(F.lit("train"))
    return both.withColumn(split_col, label).drop("_test", "_val")
