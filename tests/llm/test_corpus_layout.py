"""Token counts, shards, mixing, packing and archives against plain versions and round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from itertools import combinations_with_replacement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendspark.llm import packing as P
from lendspark.llm import sharding as H
from lendspark.llm import source_mixing as M
from lendspark.llm import token_counts as T
from lendspark.llm import warc as W
from lendspark.llm.storage import written_order
from lendspark.session import work_dir


@pytest.fixture(scope="session")
def model_file() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return T.default_model()


def test_counts_match_the_library(docs, model_file):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = {r["doc_id"]: r for r in T.token_counts(docs, model_file, limit=50).collect()}
    for r in docs.collect():
        text, got = r["text"] or "", rows[r["doc_id"]]
        n = len(library.encode(text))
        assert (got["n_bytes"], got["n_tokens"], got["over_limit"]) == (len(text.encode()), n, n > 50)
        assert len(library.encode(text[:got["chars_in_limit"]])) <= 50
        if n > 50:
            assert len(library.encode(text[:got["chars_in_limit"] + 1])) > 50


@settings(max_examples=150, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab eE \n\t▁é期🙂.\x00"), max_size=30))
def test_every_prefix_count_matches_the_library(text):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    counter = _counter()
    prefixes = [text[:i] for i in range(len(text) + 1)]
    expected = [len(counter.model.encode(prefix)) for prefix in prefixes]
    assert counter.prefix_counts(text) == expected
    assert counter.counts(prefixes) == expected


def test_long_unbroken_texts_are_cut_at_the_limit(spark, model_file):
    """Made-up base64 and Chinese text, one word each."""
    encoded = base64.b64encode(b"".join(hashlib.sha256(bytes([k % 256, k // 256])).digest() for k in range(8000))).decode()
    chinese = "".join(chr(0x4E00 + k * k % 5000) for k in range(100_000))
    texts = [encoded, chinese, " " * 100_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count = lambda text: len(_counter().model.encode(text))
    for r in T.token_counts(table, model_file).collect():
        text, fit = texts[r["doc_id"]], r["chars_in_limit"]
        assert r["n_tokens"] == count(text) and r["over_limit"] == (count(text) > 4096)
        assert count(text[:fit]) <= 4096 and (fit == len(text) or count(text[:fit + 1]) > 4096)


def _counter(kept: list = []) -> T.PrefixCounter:
    if not kept:
        kept.append(T.PrefixCounter(T.default_model()))
    return kept[0]


def test_cuts_reach_the_smallest_largest_shard():
    for sizes in ([5, 1, 1, 1, 9, 2, 2], [1] * 10, [0, 0, 7], [3], [100, 1, 1, 1]):
        for shards in (1, 2, 3, 5):
            load = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True))
            cuts = H.minimax_cuts(sizes, shards)
            best = min(load(c) for c in combinations_with_replacement(range(len(sizes) + 1), shards - 1))
            assert len(cuts) == shards - 1 and cuts == sorted(cuts) and load(cuts) == best


def test_shards_are_even_whole_and_keep_equal_texts_together(docs, repeated_docs, no_docs):
    assert H.shard_documents(no_docs).collect() == []
    for table in (docs, repeated_docs):
        texts = {r["doc_id"]: r["text"] or "" for r in table.collect()}
        rows = H.shard_documents(table, 4).collect()
        assert len(rows) == table.count()
        slots, places = {}, {}
        for r in rows:
            text = texts[r["doc_id"]].encode()
            assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
            slots.setdefault(r["shard"], []).append(r["slot"])
            places.setdefault(text, set()).add(r["shard"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert set(slots) <= set(range(4)) and all(len(p) == 1 for p in places.values())


def test_schedule_stays_within_one_block_of_the_weights():
    parts = M.whole_parts({"a": 0.6, "b": 0.25, "c": 0.1, "d": 0.05, "e": 0.001}, 1000)
    slots = M.schedule(parts)
    assert sum(parts.values()) == 1000 and sorted(s for at in slots.values() for s in at) == list(range(1000))
    for source, at in slots.items():
        for now in range(1, 1001):
            assert abs(sum(s < now for s in at) - now * parts[source] / 1000) < 1


def test_shares_do_not_drift_over_a_long_order():
    weights = {"large": 0.9} | {f"s{k}": 0.1 / 19 for k in range(18)} | {"tiny": 0.1 / 19 - 1e-5, "rare": 1e-5}
    parts, n = M.whole_parts(weights, M.PERIOD), 60_000
    blocks = {s: int(n * w) + 2 for s, w in weights.items()}
    slots: dict = {s: [] for s in weights}
    for now, done in M.stretches(parts, blocks, 7001):
        for source, at in M.schedule(parts, blocks, done, now, 7001).items():
            slots[source] += at
    assert {s: len(at) for s, at in slots.items()} == blocks
    assert len({slot for at in slots.values() for slot in at}) == sum(blocks.values())
    for source, at in slots.items():
        for k, slot in enumerate(at):
            if slot < n:
                assert abs(k - slot * weights[source]) < 1.001 and abs(k + 1 - (slot + 1) * weights[source]) < 1.001


def test_mixed_positions_follow_the_given_weights_to_the_end(spark, monkeypatch):
    monkeypatch.setattr(M, "STRETCH", 1000)
    weights = {"a": 0.2029, "b": 0.7971}
    docs = spark.range(12_000).selectExpr("id AS doc_id", "IF(id % 10000 < 2029, 'a', 'b') AS source")
    rows = M.mixed(docs, weights, block_rows=1).orderBy("position").collect()
    assert len({r["position"] for r in rows}) == 12_000
    met = 0
    for n, r in enumerate(rows[:9900], 1):
        met += r["source"] == "a"
        assert abs(met - n * weights["a"]) < 1.001


def test_mixing_follows_weights_and_keeps_every_row(repeated_docs, no_docs, docs):
    assert M.mixed(no_docs).collect() == [] and M.in_mixed_order(no_docs).collect() == []
    ordered = M.in_mixed_order(repeated_docs)
    assert ordered.schema == repeated_docs.schema
    assert sorted(map(str, ordered.collect())) == sorted(map(str, repeated_docs.collect()))
    rows = M.mixed(docs, {"big": 3.0, "s0": 1.0, "s3": 1.0}, block_rows=2).orderBy("position").collect()
    assert len({r["position"] for r in rows}) == docs.count()
    share = sum(r["source"] == "big" for r in rows[:40]) / 40
    assert abs(share - 3 / 7) < 0.1  # the source '' has one row, the other five weigh 3 + 4 x 1


def test_best_fit_respects_capacity_and_conflicts():
    sizes, clusters, sources = [5, 5, 4, 3, 3, 2, 0, 10], list("aabcadbe"), list("xyxyxyxy")
    placed = P.best_fit(sizes, sources, clusters, 10)
    bins: dict = {}
    for i, (number, start) in enumerate(placed):
        bins.setdefault(number, []).append((start, sizes[i], clusters[i]))
    for held in bins.values():
        held.sort()
        assert sum(s for _, s, _ in held) <= 10 and len({c for *_, c in held}) == len(held)
        assert all(a[0] + a[1] <= b[0] for a, b in zip(held, held[1:], strict=False))
    # 5 and 5 are copies, so each takes the tightest other item that still fits.
    assert placed[0][0] != placed[1][0]


@settings(max_examples=200, deadline=None)
@given(items=st.lists(st.tuples(st.integers(0, 10), st.sampled_from("ab"), st.integers(0, 4)), max_size=25))
def test_best_fit_takes_the_tightest_compatible_bin(items):
    sizes, sources, clusters = map(list, zip(*items, strict=True)) if items else ([], [], [])
    placed, bins = P.best_fit(sizes, sources, clusters, 10), []
    for i in sorted(range(len(items)), key=lambda i: (-sizes[i], i)):
        room = lambda b: 10 - sum(sizes[j] for j in b)
        # A full bin is closed, also to items of no size.
        fits = [b for b in bins if room(b) >= max(sizes[i], 1) and clusters[i] not in {clusters[j] for j in b}]
        fits = [b for b in fits if sources[i] not in {sources[j] for j in b}] or fits
        number, start = placed[i]
        if fits:
            assert bins[number] in fits and room(bins[number]) == min(map(room, fits))
        else:
            assert number == len(bins)
            bins.append([])
        assert start == 10 - room(bins[number])
        bins[number].append(i)


def test_given_clusters_never_share_a_sequence(spark, model_file):
    """Made-up texts, of which every third one is marked as a near copy."""
    rows = [(i, "web", f"near copy number {i}", 7 if i % 3 == 0 else None) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, component long").coalesce(1)
    packed = {r.doc_id: r.sequence for r in P.pack(docs, model_file, cluster=F.col("component")).collect()}
    assert len({packed[i] for i in range(0, 30, 3)}) == 10
    assert len(set(packed.values())) == 10  # the others join them


def test_packing_places_every_token_once(repeated_docs, no_docs, docs, model_file):
    assert P.pack(no_docs, model_file).collect() == []
    counts = {r["doc_id"]: r["n_tokens"] for r in T.token_counts(docs, model_file).collect()}
    rows = P.pack(docs, model_file, capacity=256, window=50).collect()
    packed: dict = {}
    for r in rows:
        packed[r["doc_id"]] = packed.get(r["doc_id"], 0) + r["n_tokens"]
        assert r["start"] + r["n_tokens"] <= 256
    assert packed == counts
    repeated = P.pack(repeated_docs, model_file).where("piece = 0")
    assert repeated.count() == repeated_docs.count()


def test_sequences_follow_the_written_order_of_many_files(spark, model_file):
    path = work_dir(spark, "order-test")
    # Later files are larger, and reading begins with the largest.
    docs = spark.range(0, 60, 1, 6).selectExpr("id AS doc_id", "'s' AS source", "repeat(sha2(string(id), 256), int(id)) AS text")
    docs.write.parquet(path)
    rows = P.pack(spark.read.parquet(path), model_file, capacity=1 << 20, window=1, order=written_order()).collect()
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: r["sequence"])] == list(range(60))


def pages(spark):
    """Invented pages: repeated payloads, one that looks like a record, NULLs and repeated rows."""
    tricky = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a/", "x"), (5, "http://b/", "x"), (3, None, "x"), (4, "http://c/ d\r\ne", tricky), (9, "u", None),
            (8, "u", ""), (None, "u", "alone"), (None, "u", "x"), (7, "u", "é" * 50_000), (6, "v", "y"), (6, "v", "y")]
    return spark.createDataFrame([(*r, "taken") for r in rows], "page_id long, url string, html string, digest string")


@pytest.mark.parametrize("least", [0, 2])
def test_archives_return_every_page(spark, least):
    table, path = pages(spark), work_dir(spark, "archive-test")
    W.write_archives(table, path, least)
    got = sorted(map(str, (tuple(r) for r in W.resolve(W.read_archives(spark, path)).collect())))
    rows, want = table.collect(), []
    for r in rows:
        payload = (r["html"] or "").encode()
        ids = [x["page_id"] for x in rows if (x["html"] or "").encode() == payload and x["page_id"] is not None]
        best = max(ids) if ids else None
        revisit = len(payload) >= least and best is not None and best != r["page_id"]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((r["page_id"], len(payload), digest, "revisit" if revisit else "response", best if revisit else None))
    assert got == sorted(map(str, want))


def test_no_pages_make_an_empty_archive(spark):
    path = work_dir(spark, "archive-test")
    W.write_archives(pages(spark).where("false"), path)
    assert W.read_archives(spark, path).collect() == []
