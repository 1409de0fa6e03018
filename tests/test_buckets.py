"""Bucketed tables: small commits leave most files alone, appended parts are merged, stops lose nothing."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lendspark.plans import status as S
from lendspark.sources import buckets as B
from lendspark.sources.tables import distinct_loans, read_table
from lendspark.streaming import jobs as J
from tests.compare import assert_rows_match
from tests.conftest import duck_for

SCHEMAS = {"state": "k long, v long", "ids": "id long, k long"}


def put(spark, home, first, last):
    """Rows first..last with key id % 10 added to the sum of their key."""
    store = B.BucketedTables(spark, home, SCHEMAS, 8)
    rows = store.unseen(spark.range(first, last).select("id", (F.col("id") % 10).alias("k")), "id", "k", ["ids"])
    touched = store.touched(rows, "k")
    state = rows.select("k", F.col("id").alias("v")).union(store.read("state", touched)).groupBy("k").agg(F.sum("v").alias("v"))
    store.commit("k", touched, {"state": state}, {"ids": rows})
    return touched


def test_commits_touch_their_buckets_only(spark, monkeypatch):
    monkeypatch.setattr(B, "MOST_PARTS", 3)
    home = tempfile.mkdtemp(prefix="buckets-") + "/table"
    put(spark, home, 0, 40)
    before = B.BucketedTables(spark, home, SCHEMAS).folders
    touched = put(spark, home, 40, 41)
    after = B.BucketedTables(spark, home, SCHEMAS)
    assert len(touched) == 1 and after.buckets == 8
    assert {at for at in after.folders if after.folders[at] != before.get(at)} == {(n, b) for n in SCHEMAS for b in touched}
    for start in range(41, 100, 7):  # overlapping batches
        put(spark, home, start - 5, start + 7)
    store = B.BucketedTables(spark, home, SCHEMAS)
    last = max(r.id for r in store.read("ids").collect())
    assert sorted(r.id for r in store.read("ids").collect()) == list(range(last + 1))
    assert {r.k: r.v for r in store.read("state").collect()} == {k: sum(range(k, last + 1, 10)) for k in range(10)}
    assert max(len(parts) for parts in store.folders.values()) <= 3


def test_small_status_batch_leaves_most_files(spark, sf001):
    home = tempfile.mkdtemp(prefix="merge-") + "/loans"
    loans, updates = distinct_loans(spark, sf001, ["loan_status"]), read_table(spark, sf001, "status_updates")
    one = updates.where("loan_status IS NOT NULL").join(loans.select(F.col("id").alias("loan_id")), "loan_id").agg(F.max("loan_id")).first()[0]
    S.upsert_statuses(spark, loans, updates.where(F.col("loan_id") != one), home)
    files = lambda: set(glob.glob(f"{home}/**/loans/**/*.parquet", recursive=True))
    before = files()
    got = S.upsert_statuses(spark, loans, updates, home)
    assert len(before) > 25 and len(files() - before) == 1
    assert_rows_match(got, duck_for(sf001).sql(S.MERGE_STATUS_UPDATES_SQL), key=["id"])
    S.upsert_statuses(spark, loans, updates, home)
    assert len(files() - before) == 1


def test_batch_is_folded_once_when_a_stop_cuts_its_commit(spark, sf001, monkeypatch):
    """The first attempt fails after it has written its files; the stream then goes on from its checkpoint."""
    out = tempfile.mkdtemp(prefix="stream-")
    real = B.build_once

    def stopped(session, home, build):
        build(os.path.join(home, "attempt-cut-short"))
        raise RuntimeError("stopped")
    monkeypatch.setattr(B, "build_once", stopped)
    with pytest.raises(Exception, match="stopped"):
        J.latest_status_stream(spark, sf001, out)
    monkeypatch.setattr(B, "build_once", real)
    for _ in range(2):
        got = J.latest_status_stream(spark, sf001, out)
    assert_rows_match(got, duck_for(sf001).sql(S.LATEST_STATUS_SQL), key=["loan_id"])
