"""Exact and near-duplicate groups against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations

import duckdb
import pytest
import xxhash
from pyspark.sql import functions as F

from lendspark.llm import exact_dedup as E
from lendspark.llm import simhash_dedup as S
from lendspark.llm.components import connected_components
from tests.compare import assert_rows_match
from tests.conftest import data_root
from tests.llm.conftest import DOCUMENTS


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_exact_copies_match_sql(spark, tables):
    folder = os.path.join(data_root(), tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert_rows_match(E.exact_copy_report(spark, folder), con.sql(E.EXACT_COPIES_SQL))


def test_exact_copies_on_odd_texts(docs):
    lowered = lambda t: (t or "").encode().lower()
    groups: dict = {}
    for r in docs.collect():
        groups.setdefault(lowered(r["text"]), []).append(r["doc_id"])
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in E.exact_copies(docs).collect()} == want


def test_dropping_exact_copies_keeps_whole_rows_once(repeated_docs, no_docs):
    kept = E.drop_exact_copies(repeated_docs)
    assert kept.schema == repeated_docs.schema
    rows = kept.collect()
    texts = [(r["text"] or "").encode().lower() for r in rows]
    assert len(set(texts)) == len(texts) == len({(r["text"] or "").encode().lower() for r in repeated_docs.collect()})
    assert E.drop_exact_copies(no_docs).collect() == []


def test_one_hot_text_is_spread_over_salts(spark):
    hot = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    rows = E.exact_copies(hot).where("group_size > 1").collect()
    assert len(rows) == 1000 and {r["keep_id"] for r in rows} == {2997}


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    parent = {i: i for i in prints}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {i: top(i) for i in prints}


def test_near_duplicates_match_all_pairs(docs):
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    want = {(i, f"{prints[i]:016x}", c) for i, c in plain_components(prints, 3).items()}
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in S.near_duplicates(docs).collect()} == want


def test_near_duplicates_on_odd_tables(repeated_docs, no_docs):
    assert S.near_duplicates(no_docs).collect() == []
    assert S.drop_near_duplicates(no_docs).collect() == []
    rows = S.near_duplicates(repeated_docs).collect()
    assert len(rows) == repeated_docs.count()
    kept = S.drop_near_duplicates(repeated_docs)
    assert kept.schema == repeated_docs.schema
    assert kept.count() == len({r["component_id"] for r in rows})


@pytest.mark.parametrize("shared_id", [None, 1])
def test_unrelated_texts_under_one_id_all_stay(spark, shared_id):
    texts = ["the loan was paid late", "rates of banks rise again this year", "a term of risk", "nothing in common here"]
    rows = [(shared_id, t, None, None, None) for t in [*texts, texts[0]]]
    kept = S.drop_near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_crowded_shards_are_split_without_losing_links(spark, monkeypatch):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    near = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for _ in range(300)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    bits = spark.createDataFrame([(signed(x),) for x in near], "bits long")
    monkeypatch.setattr(S, "SHARD_ROWS", 20)
    lists = [r["members"] for r in S.shards(bits).collect()]
    assert max(map(len, lists)) <= 20
    together = {frozenset(p) for members in lists for p in combinations(members, 2)}
    close = {frozenset((signed(a), signed(b))) for a, b in combinations(near, 2) if (a ^ b).bit_count() <= 3}
    assert close and close <= together


def test_bk_tree_finds_all_members_in_the_radius():
    rng = random.Random(4)
    members = [rng.getrandbits(10) for _ in range(200)]
    tree = S.BKTree(3)
    for m in set(members):
        tree.add(m)
    for query in range(0, 1024, 37):
        assert sorted(tree.near(query)) == sorted(m for m in set(members) if (m ^ query).bit_count() <= 3)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 60)] + [(3, 3)]
    random.Random(0).shuffle(links)
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{k: 7 for k in range(7, 60)}}
