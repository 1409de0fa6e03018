"""Learned policies against the laws of their values and decisions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from lendspark.plans.loans import nth_smallest
from lendspark.sources.store import build_once


def test_nth_smallest_of_dense_sparse_and_far_apart_keys(spark):
    keys = [-5, 0, 3, *range(10_000_000, 10_000_500), 2**61]
    table = spark.createDataFrame([(k,) for k in keys], "id long")
    for n in (1, 4, 250, len(keys)):
        assert nth_smallest(table, "id", n) == keys[n - 1]
    assert nth_smallest(table, "id", len(keys) + 1) is None
    assert nth_smallest(table.limit(0), "id", 1) is None
