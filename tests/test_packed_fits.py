"""Fits read their rows once, and wide feature rows are neither sorted nor stored on the way."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from lendspark.ml.blocks import pack_rows, unpack
from lendspark.plans import features as FE
from lendspark.plans import history, monitoring
from lendspark.session import materialize


def test_blocks_hold_every_row(spark):
    rows = spark.range(50, numPartitions=3).select("id", F.array(F.col("id") * 0.1, F.lit(1.0)).alias("x"))
    got = np.vstack([unpack(block) for block in pack_rows(rows, "x", F.col("id")).collect()])
    assert got[got[:, 2].argsort()].tolist() == [[i * 0.1, 1.0, i] for i in range(50)]


def test_rows_are_sorted_by_split_before_they_get_features(spark, sf0001):
    for build in (FE.build_full, FE.build_basic):
        above, below = build(spark, sf0001).table._jdf.queryExecution().optimizedPlan().toString().split("Sort [split", 1)
        assert "AS features" in above and "AS features" not in below


@pytest.mark.parametrize("plans, job, most", [(monitoring, "out_of_time_validation", 0),
                                              (history, "score_with_borrower_history", 0),
                                              ])
def test_feature_rows_are_not_stored_for_each_fit(spark, sf0001, monkeypatch, plans, job, most):
    stored = []
    monkeypatch.setattr(plans, "materialize", lambda df: stored.append("features" in df.columns) or materialize(df))
    getattr(plans, job)(spark, sf0001)
    assert sum(stored) <= most
