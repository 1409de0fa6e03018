"""The corpus pipeline, stage by stage, over a small corpus."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline as P
from lendspark.llm.simhash_dedup import near_duplicates
from lendspark.llm.storage import stored, written_order
from lendspark.sources.tables import read_table


def test_stages_follow_each_other(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = read_table(spark, sf0001, "documents")
    columns, kept = docs.columns, [{r["doc_id"]: r for r in docs.collect()}]
    for name, stage in P.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), name.replace(" ", "-"))
        assert docs.columns == columns
        rows = docs.collect()
        kept.append({r["doc_id"]: r for r in rows})
        assert len(kept[-1]) == len(rows) and kept[-1].items() <= kept[-2].items()
    every, good, single, apart, mixed = kept
    assert len(every) > len(good) > len(single) >= len(apart) == len(mixed) > 0
    texts = lambda rows: Counter((r["text"] or "").lower() for r in rows.values())
    assert max(texts(single).values()) == 1 and texts(single).keys() == texts(good).keys()
    groups = near_duplicates(spark.createDataFrame(list(single.values()), docs.schema)).select("doc_id", "component_id").collect()
    assert Counter(r["component_id"] for r in groups if r["doc_id"] in apart) == {r["component_id"]: 1 for r in groups}

    packed = P.STAGES[-1][1](spark, docs, sf0001).collect()
    assert {r["doc_id"] for r in packed} == set(mixed)
    order = [r["doc_id"] for r in docs.select("doc_id", *written_order()).orderBy("part", "file", "row").collect()]
    assert sorted(order) == sorted(mixed)
