"""Suffix order and repeated passages against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendspark.llm import repeated_text as R
from lendspark.llm import suffix_order as S

DOCUMENTS = "doc_id long, text string, content string"


def plain_ranks(symbols: list[int]) -> list[int]:
    order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    ranks = [0] * len(symbols)
    for rank, at in enumerate(order):
        ranks[at] = rank
    return ranks


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=80), st.integers(1, 3), st.sampled_from([5, 1 << 20]))
def test_suffix_ranks_match_a_plain_sort(symbols, times, rows):
    symbols, held = symbols * times + [0], S.QUEUE_ROWS
    S.QUEUE_ROWS = rows
    try:
        assert S.suffix_ranks(np.array(symbols)).tolist() == plain_ranks(symbols)
    finally:
        S.QUEUE_ROWS = held


def test_queue_returns_spilled_tuples_in_order():
    queue, keys = S.SuffixQueue(100), np.random.default_rng(0).integers(0, 500, 2345)
    for part in np.array_split(keys, 9):
        queue.push(part, part * 2)
    blocks = list(queue.drain())
    assert queue.runs > 5 and max(len(k) for k, _ in blocks) < 1000
    assert np.concatenate([k for k, _ in blocks]).tolist() == sorted(keys)
    assert all((i == 2 * k).all() for k, i in blocks)


def plain_removal(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((len(t), int(gone.sum()), len(R.runs(gone)) // 2,
                    bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    """Invented texts that share passages of just under, exactly and well over the length."""
    rng = random.Random(8)
    fresh = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passage, common = fresh(700), fresh(200)
    exact = "".join(rng.choice("xyz") for _ in range(400))
    texts = [None, "", "short", fresh(900) + passage + fresh(50), passage[100:], fresh(30) + passage[:390].replace("é", "e"),
             "A" + exact + "B", fresh(800) + exact, exact[1:] + "C", "so " * 900, "é" * 250, "q" * 400, "r" * 401]
    texts += [fresh(rng.randrange(250)) + common + fresh(rng.randrange(900)) for _ in range(40)]
    texts += [texts[3], texts[20], texts[20]]
    return texts


def test_removed_bytes_match_brute_force(spark, odd_texts):
    rows = [(i, t, "taken") for i, t in enumerate(odd_texts)]
    got = R.without_repeats(spark.createDataFrame(rows, DOCUMENTS).repartition(4)).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == [(a, b, c, bytearray(d)) for a, b, c, d in plain_removal(odd_texts, R.LENGTH)]


def test_pieces_around_a_common_passage_are_not_ordered_in_one_task(spark, odd_texts, monkeypatch):
    rng, limit, ordered = random.Random(3), 20_000, R._ordered
    fresh = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    common = fresh(600)
    texts = odd_texts + [fresh(100) + common + fresh(300) for _ in range(80)]

    def checked(batches):
        sizes = Counter()

        def seen():
            for batch in batches:
                for anchor, piece in zip(batch.column("anchor").to_pylist(), batch.column("piece").to_pylist(), strict=True):
                    sizes[anchor] += len(piece)
                    assert sizes[anchor] <= limit
                yield batch

        yield from ordered(seen())

    monkeypatch.setattr(R, "SHARD_BYTES", limit)
    monkeypatch.setattr(R, "_ordered", checked)
    got = R.without_repeats(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS)).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == [(a, b, c, bytearray(d)) for a, b, c, d in plain_removal(texts, R.LENGTH)]


def test_repeated_rows_and_null_ids_are_documents(spark, odd_texts):
    rows = [(None, odd_texts[3], None), (None, odd_texts[7], None), (1, odd_texts[25] * 2, None), (1, odd_texts[25] * 2, None)]
    got = R.without_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()
    want = plain_removal([r[1] for r in rows], R.LENGTH)
    assert sorted(tuple(r)[1:4] for r in got) == sorted(w[:3] for w in want)
    assert R.without_repeats(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_many_equal_rows_of_one_document(spark, odd_texts):
    """Work grows with the number of copies, not with its square."""
    text = odd_texts[3] * 2
    row = spark.createDataFrame([(1, text, None)], DOCUMENTS)
    table = row.crossJoin(spark.range(10_000)).select(row.columns)
    got = R.without_repeats(table).groupBy("n_bytes", "n_removed", "n_spans").count().collect()
    assert [tuple(r) for r in got] == [(len(text.encode()), len(text.encode()), 1, 10_000)]


def test_repeated_windows_match_counts(odd_texts):
    texts = [t.encode() for t in odd_texts if t]
    whole = R.repeated_windows(texts)
    count = Counter(t[i:i + R.LENGTH] for t in texts for i in range(len(t) - R.LENGTH + 1))
    for text, mask in zip(texts, whole, strict=True):
        assert mask.tolist() == [count[text[i:i + R.LENGTH]] > 1 for i in range(len(text) - R.LENGTH + 1)]
