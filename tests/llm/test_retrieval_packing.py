"""Token ids by word and sequences of related documents."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest

from lendspark.llm import retrieval_packing as R
from lendspark.llm.token_ids import TokenIds
from tests.llm.conftest import DOCUMENTS


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(tokenizer_file, texts):
    from tokenizers import Tokenizer
    return [found.ids for found in
            Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_library(tokenizer_file, texts):
    odd = ["<|endoftext|>x <|ENDOFTEXT|> y", "it's O'Neill's, can't.", "a.b, c., d,. e.'s", "été É",
           "ΣΑΣ σας ΟΔΟΣ. İstanbul", "x\x1cy\x85z\xa0w　v", "Ünder. straße, 期限. 12.5 3rd.", "\tA\r\nB", "ǅ ǅ,", " ,  . "]
    encoder = TokenIds(tokenizer_file)
    for _ in range(2):
        got = encoder.encode(pa.array([*texts, *odd]))
        assert [ids.tolist() for ids in got] == library_ids(tokenizer_file, [*texts, *odd])
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts)[20:60])] == library_ids(tokenizer_file, texts[20:60])


def test_rare_words_are_forgotten_and_common_ones_are_not(tokenizer_file, monkeypatch):
    monkeypatch.setattr("lendspark.llm.token_ids._MOST_WORDS", 50)
    encoder, learned = TokenIds(tokenizer_file), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    for k in range(30):
        batch = ["common, words " + " ".join(f"rare{k}x{i}" for i in range(20))]
        assert [ids.tolist() for ids in encoder.encode(pa.array(batch))] == library_ids(tokenizer_file, batch)
        assert len(encoder.known) + len(encoder.older) < 200
    assert learned.count("words") == learned.count("common,") == 1


def check_pieces(rows, docs, tokenizer_file, capacity):
    """Each id of each document lies in one piece, and sequences are gapless and full or a power of two."""
    want = Counter((doc_id, tuple([*ids, 2])) for (doc_id, _), ids in
                   zip(docs, library_ids(tokenizer_file, [text for _, text in docs]), strict=True))
    sequences = defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert len(ids) == row.length > 0
        sequences[row.sequence_id].append((row.offset, row.length, row.doc_id, row.start, row.doc_tokens, ids))
    stream = []
    for number in sorted(sequences):
        at = 0
        for offset, length, *piece in sorted(sequences[number]):
            assert offset == at
            at += length
            stream.append(piece)
        assert at == capacity or at & (at - 1) == 0
    got, ids = Counter(), []
    for doc_id, start, size, part in stream:
        assert start == len(ids)
        ids += part
        if len(ids) == size:
            got[doc_id, tuple(ids)] += 1
            ids = []
    assert not ids and got == want


@pytest.mark.parametrize("capacity", [64, 4096])
def test_every_token_is_packed_once(spark, repeated_docs, tokenizer_file, capacity):
    docs = [(row.doc_id, row.text) for row in repeated_docs.select("doc_id", "text").collect()]
    got = R.pack_by_retrieval(repeated_docs, tokenizer_file, capacity)
    assert got.columns == ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    check_pieces(got.collect(), docs, tokenizer_file, capacity)


def test_no_documents(no_docs, tokenizer_file):
    assert R.pack_by_retrieval(no_docs, tokenizer_file).collect() == []


def test_scores_are_bm25():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 30, rng.integers(1, 40)).tolist() for _ in range(25)]
    holding = np.array([sum(term in text for text in texts) for term in range(30)])
    mean = sum(map(len, texts)) / len(texts)
    weights = R.TermWeights(len(texts), holding, mean)
    index = R.Index(np.concatenate(texts).astype(np.uint16), np.array([len(t) for t in texts]), weights)
    for seed, asked in enumerate(texts):
        plain = [sum(log(1 + (len(texts) - holding[t] + .5) / (holding[t] + .5)) * text.count(t) * 2.2
                     / (text.count(t) + 1.2 * (.25 + .75 * len(text) / mean)) for t in set(asked)) for text in texts]
        assert np.allclose(index.scores(seed), plain)


def test_best_unused_neighbours_follow_the_seed():
    near = np.array([[9, 1, 5, 3], [1, 9, 2, 8], [5, 2, 9, 1], [3, 8, 1, 9]])
    # The first fills 4 of 10; its neighbours by score are 2, then 3, which reaches the end and asks next.
    assert R.reading_order(np.array([4, 4, 4, 4]), near.__getitem__, 10).tolist() == [0, 2, 3, 1]
    # Full sequences leave nothing to ask for.
    assert R.reading_order(np.array([5, 10, 5]), lambda seed: np.zeros(3), 5).tolist() == [0, 1, 2]


def test_topics_share_sequences(spark, tokenizer_file):
    """Invented documents on eight topics, dealt in random order: neighbours are mostly of one topic."""
    rng = random.Random(1)
    topics = [[f"{a}{b}" for b in ("ton", "mark", "ville", "shire", "berg")] for a in
              ("ash", "bram", "col", "dur", "elk", "fern", "gil", "hart")]
    rows = [(i, " ".join(rng.choice(topics[i % 8] + ["the", "of", "and"]) for _ in range(60)), "en", "web", 1)
            for i in range(400)]
    rng.shuffle(rows)
    got = R.pack_by_retrieval(spark.createDataFrame(rows, DOCUMENTS).repartition(3), tokenizer_file, 1024).collect()
    held = defaultdict(list)
    for row in got:
        held[row.sequence_id].append(row.doc_id % 8)
    same = [a == b for topic in held.values() for i, a in enumerate(topic) for b in topic[:i]]
    assert sum(same) > 0.6 * len(same)
