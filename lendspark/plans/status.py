"""Servicing-status merge: apply the status feed to the loans, newest update wins.

An update's order is (event_time, received_at, update_id): a late-arriving update
that took effect earlier never replaces a newer one, and a redelivered update
(same update_id) counts once. The per-loan winner is an aggregate of max(struct),
which folds map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions.calendar import utc_date
from lendspark.functions.labels import label_broad
from lendspark.session import materialize, work_dir
from lendspark.sources.buckets import BUCKETS, BucketedTables
from lendspark.sources.tables import distinct_loans, distinct_rows, read_table

NEWEST_TYPE = "struct<event_time:timestamp,received_at:timestamp,update_id:bigint,loan_status:string>"
STATUS_TABLES = {
    "loans": f"loan_id long, exported string, newest {NEWEST_TYPE}, n_updates long",
    "unmatched_updates": "update_id long, loan_id long, loan_status string, event_time timestamp, "
                         "received_at timestamp, source string",
    "applied_updates": "update_id long, loan_id long"}


def usable_updates(updates: DataFrame) -> DataFrame:
    """Updates once per update_id, without NULL statuses."""
    return distinct_rows(updates, "update_id").where(F.col("loan_status").isNotNull())


def latest_per_loan(updates: DataFrame) -> DataFrame:
    """Per loan: the winning update and the number of usable distinct updates."""
    return updates.groupBy("loan_id").agg(
        F.max(F.struct("event_time", "received_at", "update_id", "loan_status")).alias("newest"),
        F.count(F.lit(1)).alias("n_updates"))


def upsert_statuses(spark: SparkSession, loans: DataFrame, updates: DataFrame, home: str,
                    buckets: int = BUCKETS) -> DataFrame:
    """Apply a batch of updates to the loans table kept in the folder ``home``.

    ``loans`` (id, loan_status) adds new loans and sets the status of those without any
    update; a loan that the table has already stays in it. The table is kept in ``buckets``
    by loan, and a batch rewrites those in which something changed; take more for larger
    tables. Updates that were applied before change nothing, so batches may overlap, repeat
    and arrive in any order. Updates of unknown loans wait in a side table for their loan.
    """
    store = BucketedTables(spark, home, STATUS_TABLES, buckets)
    columns = ["update_id", "loan_id", "loan_status", "event_time", "received_at", "source"]
    fresh = store.unseen(usable_updates(updates.select(columns)), "update_id", "loan_id", ["applied_updates", "unmatched_updates"])
    exported = loans.select(F.col("id").alias("loan_id"), F.col("loan_status").alias("_exported"), F.lit(True).alias("_new"))
    if store.number:
        known = store.read("loans").select("loan_id", "exported", F.lit(True).alias("_known"))
        exported = exported.join(known, "loan_id", "left").where(
            F.col("_known").isNull() | ~F.col("exported").eqNullSafe(F.col("_exported"))).select("loan_id", "_exported", "_new")
    exported = materialize(exported)

    touched = store.touched(fresh, "loan_id") | store.touched(exported, "loan_id")
    if touched or not store.number:
        updates = fresh.unionByName(store.read("unmatched_updates", touched))
        table = store.read("loans", touched).join(exported, "loan_id", "full").withColumn(
            "exported", F.when(F.col("_new"), F.col("_exported")).otherwise(F.col("exported")))
        newer = latest_per_loan(updates).select("loan_id", F.col("newest").alias("_newest"), F.col("n_updates").alias("_more"))
        merged = table.join(newer, "loan_id", "left").select(
            "loan_id", "exported", F.greatest("newest", "_newest").alias("newest"),
            (F.coalesce("n_updates", F.lit(0)) + F.coalesce("_more", F.lit(0))).cast("long").alias("n_updates"))
        matched = table.select("loan_id")
        store.commit("loan_id", touched,
                     {"loans": merged, "unmatched_updates": updates.join(matched, "loan_id", "left_anti").select(columns)},
                     {"applied_updates": updates.join(matched, "loan_id", "left_semi").select("update_id", "loan_id")})
    status = F.coalesce("newest.loan_status", "exported")
    return store.read("loans").select(
        F.col("loan_id").alias("id"), status.alias("loan_status"), F.col("newest.event_time").alias("status_time"),
        label_broad(status).alias("target"), "n_updates")


def merge_status_updates(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Upsert the status feed into the loans table kept under ``output`` and return it.

    Merging the same updates again changes nothing. Without ``output`` the table starts
    from the loan export in a fresh folder.
    """
    return upsert_statuses(spark, distinct_loans(spark, tables_dir, ["loan_status"]),
                           read_table(spark, tables_dir, "status_updates"), output or work_dir(spark, "status_merge"))


MERGE_STATUS_UPDATES_SQL = """
WITH loans AS (SELECT DISTINCT id, loan_status FROM loan_records),
u AS (SELECT DISTINCT * FROM status_updates WHERE loan_status IS NOT NULL),
a AS (SELECT loan_id, arg_max(loan_status, (event_time, received_at, update_id)) AS s,
             max({'t': event_time, 'r': received_at, 'u': update_id}).t AS t, count(*) AS n
      FROM u GROUP BY loan_id),
m AS (SELECT l.id, coalesce(a.s, l.loan_status) AS loan_status, a.t AS status_time, coalesce(a.n, 0) AS n_updates
      FROM loans l LEFT JOIN a ON l.id = a.loan_id)
SELECT id, loan_status, status_time,
       CASE WHEN contains(loan_status, 'Fully Paid') THEN 0
            WHEN contains(loan_status, 'Charged Off') OR contains(loan_status, 'Default')
              OR contains(loan_status, 'Does not meet the credit policy') THEN 1 END AS target,
       n_updates
FROM m
"""

LATEST_STATUS_SQL = """
WITH u AS (SELECT DISTINCT * FROM status_updates WHERE loan_status IS NOT NULL)
SELECT loan_id, max({'t': event_time, 'r': received_at, 'u': update_id}).u AS update_id,
       arg_max(loan_status, (event_time, received_at, update_id)) AS loan_status,
       max({'t': event_time, 'r': received_at, 'u': update_id}).t AS event_time, count(*) AS n_updates
FROM u GROUP BY loan_id
"""


def status_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly roll rates of the servicing feed: per calendar month (UTC) of the later
    update, how many of a loan's consecutive usable updates moved from one status to
    another, and that count's share of all moves out of the same status that month.

    Updates are ordered per loan by (event_time, received_at, update_id), statuses as
    stored. A whole-loan window would put a loan's entire history in one task, so the
    predecessor is found per (loan, day): a window inside the day, and for the day's
    first update, the last update of the loan's previous day with updates, taken from
    a per-(loan, day) aggregate whose size is bounded by the days of history.
    """
    order = ["event_time", "received_at", "update_id"]
    u = materialize(usable_updates(read_table(spark, tables_dir, "status_updates")).select(
        "loan_id", *order, "loan_status", utc_date("event_time").alias("_day")))
    within = u.withColumn("_prev", F.lag("loan_status").over(
        Window.partitionBy("loan_id", "_day").orderBy(*order)))
    day_last = u.groupBy("loan_id", "_day").agg(F.max(F.struct(*order, "loan_status")).alias("_last"))
    carry = day_last.select("loan_id", "_day", F.lag(F.col("_last.loan_status")).over(
        Window.partitionBy("loan_id").orderBy("_day")).alias("_carry"))
    moves = within.join(carry, ["loan_id", "_day"]).select(
        F.trunc("_day", "month").alias("month"),
        F.coalesce(F.col("_prev"), F.col("_carry")).alias("from_status"),
        F.col("loan_status").alias("to_status")).where(F.col("from_status").isNotNull())
    counts = moves.groupBy("month", "from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    # The window runs over the count table: months x statuses x statuses rows.
    out_of = F.sum("transitions").over(Window.partitionBy("month", "from_status"))
    return counts.select("month", "from_status", "to_status", "transitions",
                         (F.col("transitions") / out_of).alias("share"))


STATUS_ROLL_RATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM status_updates WHERE loan_status IS NOT NULL),
t AS (SELECT event_time, loan_status AS to_status,
             lag(loan_status) OVER (PARTITION BY loan_id ORDER BY event_time, received_at, update_id) AS from_status
      FROM u),
c AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, from_status, to_status,
             count(*) AS transitions FROM t WHERE from_status IS NOT NULL GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY month, from_status) AS share FROM c
"""
