"""Repetition rules against a plain word-by-word version; the classifier on planted junk."""

from __future__ import annotations

import random
import re

import numpy as np

from lendspark.llm import quality_classifier as C
from lendspark.llm import quality_rules as Q
from lendspark.llm import textarrays as A
from tests.llm.conftest import DOCUMENTS


def plain_rules(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows: dict = {}
    for i in range(len(found) - 7):
        windows.setdefault(tuple(found[i:i + 8]), []).append(i)
    inside = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside),
            len(found) < 20 or 100 * len(inside) > 30 * len(found))


def test_counts_match_plain_version(docs):
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
           for r in Q.repetition_rules(docs).collect()}
    assert got == {r["doc_id"]: plain_rules(r["text"]) for r in docs.collect()}


def test_verdicts():
    rng = random.Random(1)
    fresh = " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))
    line = " ".join(f"v{i}" for i in range(25))
    texts = [fresh, fresh + "\n" + "\n".join([line] * 8), "same six words come again now " * 60, "", fresh[:50]]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *[len(t.encode()) for t in texts]])
    assert Q.measure(np.frombuffer(data, np.uint8), offsets)["kept"].tolist() == [True, False, False, False, False]


def test_rules_on_odd_tables(repeated_docs, no_docs):
    assert Q.repetition_rules(no_docs).collect() == []
    rows = Q.repetition_rules(repeated_docs).collect()
    assert len(rows) == repeated_docs.count()
    assert [r["kept"] for r in rows if r["doc_id"] is None] == [False]


def test_substring_hashes_depend_on_content_only():
    data = np.frombuffer("abc xyz abc xyz abd".encode(), np.uint8)
    h = A.RollingHash(data).between(np.array([0, 8, 4, 16]), np.array([3, 11, 7, 19]))
    assert h[0] == h[1] and len(set(h.tolist())) == 3


def labelled_corpus(spark, n=600, seed=3):
    """Invented prose (label 1) and invented junk, shouting or symbol soup (label 0)."""
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        parts = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 300))]
        good = i % 4 > 0
        if not good:
            parts = [p.upper() + "!!" for p in parts] if i % 8 else [p + "###" for p in parts]
        rows.append((i, " ".join(parts) + ".", None, "s", 0))
        labels.append((i, int(good), None))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), \
        spark.createDataFrame([*labels, (None, 1, 1), (5, None, 0), (10**9, 0, 0)], "doc_id long, quality int, toxic int")


def test_lines_of_a_pattern_and_its_complement_differ(spark):
    """Two lines that no rolling hash modulo a power of two can tell apart."""
    line, other = "a", "b"
    while len(line) < 4096:
        line, other = line + other, other + line
    rows = [(n, f"{line[:n]}\n{other[:n]}\n{line[:n]}", None, None, None) for n in (512, 1024, 2048, 4096)]
    got = Q.repetition_rules(spark.createDataFrame(rows, DOCUMENTS))
    assert {r["doc_id"]: r["n_dup_lines"] for r in got.collect()} == {n: 1 for n, *_ in rows}


def test_classifier_separates_held_out_rows(spark):
    docs, labels = labelled_corpus(spark)
    truth = {r["doc_id"]: r["quality"] for r in labels.where("quality is not null").collect()}
    rows = C.quality_scores(docs, labels).collect()
    tested = [r for r in rows if r["held_out"]]
    assert len(rows) == 600 and 60 < len(tested) < 180
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows)


def test_filter_keeps_rows_that_the_classifier_accepts(spark):
    docs, labels = labelled_corpus(spark, 200)
    kept = C.keep_good_documents(docs, labels)
    wanted = C.quality_scores(docs, labels).where("predicted = 1").select("doc_id")
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in wanted.collect())


def test_classifier_on_odd_tables(spark, repeated_docs, no_docs):
    _, labels = labelled_corpus(spark, 100)
    assert C.quality_scores(no_docs, labels).collect() == []
    rows = C.quality_scores(repeated_docs, labels.where("false")).collect()
    assert len(rows) == repeated_docs.count() and {r["score"] for r in rows} == {0.5}
    one_class = C.quality_scores(repeated_docs, labels.where("quality = 1"))
    assert one_class.where("score > 0.5").count() == len(rows)


def test_cholesky_scores_match_plain_densities():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 3))
    moments = [np.column_stack([np.ones(len(p)), p]) for p in (rng.normal(size=(40, 3)) * 2, rng.normal(1, 1, (90, 3)))]
    moments = np.stack([m.T @ m for m in moments])
    model = C.QuadraticDiscriminant.from_moments(moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:])
    log_density = []
    for mean, factor in zip(model.means, model.factors, strict=True):
        covariance = np.linalg.inv(factor.T @ factor)
        off = x - mean
        log_density.append(-0.5 * np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance), off)
                           - 0.5 * np.linalg.slogdet(covariance)[1])
    assert np.allclose(model.score(x), 1 / (1 + np.exp(log_density[0] - log_density[1] - np.log(91 / 41))))
