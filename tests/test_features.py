"""Splits and feature preparation: exact sizes, determinism and fitted statistics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lendspark.functions.hashing import key_hash
from lendspark.ml.preparation import fit_preparation, feature_array
from lendspark.operators.split import stratified_split, three_way_split
from lendspark.plans import features as FE
from tests.compare import assert_rows_match
from tests.conftest import duck_for


def test_key_hash_value(spark):
    row = spark.range(7, 8).select(key_hash("id", 42, "split").alias("h")).collect()[0]
    assert row.h == 4140033937978777


def _frame(spark, n=1000, defaults=200):
    rows = [(i, 1 if i % (n // defaults) == 0 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "id long, target int")


def test_stratified_split_sizes_and_determinism(spark):
    df = _frame(spark)
    a = stratified_split(df, "id", "target", 0.2, 42, "test")
    counts = {(r.split, r.target): r["count"] for r in a.groupBy("split", "target").count().collect()}
    assert counts[("test", 1)] == 40 and counts[("test", 0)] == 160
    b = stratified_split(df.repartition(7), "id", "target", 0.2, 42, "test")
    assert sorted(a.where("split = 'test'").select("id").collect()) == \
        sorted(b.where("split = 'test'").select("id").collect())
    c = stratified_split(df, "id", "target", 0.2, 43, "test")
    assert sorted(a.where("split = 'test'").select("id").collect()) != \
        sorted(c.where("split = 'test'").select("id").collect())


def test_three_way_split_example(spark):
    out = three_way_split(_frame(spark), "id", "target", 0.2, 0.1, 42)
    got = {r.split: (r["n"], r["d"]) for r in
           out.groupBy("split").agg(F.count("*").alias("n"), F.sum("target").alias("d")).collect()}
    assert got == {"train": (720, 144), "val": (80, 16), "test": (200, 40)}


def test_split_laws_on_tables(spark, sf001):
    out = FE.three_way_split(spark, sf001)
    n = out.count()
    d = out.agg(F.sum("target")).collect()[0][0]
    per = {r.split: (r["n"], r["d"]) for r in
           out.groupBy("split").agg(F.count("*").alias("n"), F.sum("target").alias("d")).collect()}
    t = math.ceil(0.2 * n)
    r = n - t
    assert per["test"][0] == t and per["val"][0] == math.ceil(0.1 * r)
    assert sum(v[1] for v in per.values()) == d
    assert abs(per["test"][1] - t * d / n) < 1
    assert out.select("id").distinct().count() == n


def test_fit_state_matches_reference_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_rows_match(FE.fit_preparation_state(spark, d), duck_for(d).sql(FE.FIT_PREPARATION_STATE_SQL),
                          key=["column", "level"], rel=1e-9)


def test_population_std_and_dropped_level(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "missing"), (3.0, "Z"), (10.0, None)], "x double, c string")
    st = fit_preparation(df, ["x"], ["c"])
    assert st.mean["x"] == pytest.approx(4.0)
    assert st.std["x"] == pytest.approx(3.535534, abs=1e-6)
    assert st.dropped["c"] == "Z" and st.levels["c"] == ["b", "missing"]
    feats = df.select(feature_array(st).alias("f")).collect()
    assert [r.f[1:] for r in feats] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 1.0]]


def test_prepare_full_shape(spark, sf001):
    t = FE.prepare_features_full(spark, sf001)
    widths = {r[0] for r in t.select(F.size("features")).distinct().collect()}
    state = FE.fit_preparation_state(spark, sf001)
    kept = state.where("kind = 'level' AND NOT dropped").count()
    assert widths == {9 + kept}
    assert t.count() == t.select("id").distinct().count()
