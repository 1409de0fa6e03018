"""The store of models and tables, balanced training shards, and the network jobs' laws."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from lendspark.plans import features as FE
from lendspark.plans.summary import run_summary
from lendspark.sources.store import build_once, published, stable_home


def auc(rows) -> float:
    p, y = np.array([r.prob for r in rows]), np.array([r.target for r in rows])
    below = (p[y == 1][:, None] > p[y == 0]).sum() + 0.5 * (p[y == 1][:, None] == p[y == 0]).sum()
    return below / (y == 1).sum() / (y == 0).sum()


def test_interrupted_builds_are_ignored_and_finished_ones_kept(spark):
    home, runs = tempfile.mkdtemp(prefix="store-"), []

    def build(out, fail):
        runs.append(out)
        spark.range(3).write.parquet(os.path.join(out, "part"))
        if fail:
            raise RuntimeError("interrupted")

    with pytest.raises(RuntimeError):
        build_once(spark, home, lambda out: build(out, True))
    assert published(spark, home) is None
    done = build_once(spark, home, lambda out: build(out, False))
    assert build_once(spark, home, lambda out: build(out, False)) == done
    assert len(runs) == 2 and spark.read.parquet(os.path.join(done, "part")).count() == 3


def test_added_loans_reach_the_prepared_features(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="tables-")
    loans = spark.read.parquet(os.path.join(sf0001, "loan_records.parquet"))
    loans.write.parquet(os.path.join(tables, "loan_records.parquet"))
    home = stable_home(spark, tables, "x")
    before = FE.prepare_features_full(spark, tables).count()
    loans.withColumn("id", F.col("id") + 10**9).write.mode("append").parquet(os.path.join(tables, "loan_records.parquet"))
    assert FE.prepare_features_full(spark, tables).count() == 2 * before
    assert stable_home(spark, tables, "x") != home
