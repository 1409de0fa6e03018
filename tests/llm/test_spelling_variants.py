"""Near words, forms and roots against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lendspark.llm import spelling_variants as S
from tests.llm.conftest import DOCUMENTS


def one_edit(a, b):
    """By trying every deletion and replacement."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in runs.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if other != word and one_edit(word, other)] for word in words}
    best = {word: min(others, key=lambda w: (-words[w], w)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if words[other] >= 2 * words[word]}

    def root(word):
        return root(form[word]) if word in form else word
    return {(word, form.get(word), root(word), n, len(near[word]), words.get(form.get(word))) for word, n in words.items()}


@pytest.fixture(scope="module")
def misspelt():
    """Invented texts of a few stems with letters lost, added and changed, so that most words have near ones."""
    rng = random.Random(4)
    stems = ["payment", "paiment", "interest", "àéîõüs", "loans", "loanss", "aaaaa", "aaaaaa", "aaaaaaa", "deposit", "x" * 70]

    def word():
        letters = list(rng.choice(stems))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randrange(2)] = rng.choice(["", "a", "é", "s", "P"])
        return "".join(letters)
    chain = "kkkaa " * 3 + "kkkab " * 7 + "kkkbb " * 15
    return [None, "", " 12 ", chain, *(" ".join(word() for _ in range(rng.randrange(1, 90))) + "×÷ß." for _ in range(60))]


@pytest.mark.parametrize("block", [4, 256])
def test_variants_equal_a_comparison_of_all_words(spark, misspelt, monkeypatch, block):
    monkeypatch.setattr(S, "BLOCK", block)
    docs = spark.createDataFrame([(i, text, "en", "web", 1) for i, text in enumerate(misspelt)], DOCUMENTS)
    got = S.spelling_variants(docs.selectExpr("*", "'taken' AS word", "1 AS n").repartition(4))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows, want = [tuple(row) for row in got.collect()], plain_variants(misspelt)
    assert len(rows) == len(want) > 50 and set(rows) == want
    assert any(root not in (word, form) for word, form, root, *_ in want)


def test_repeated_rows_and_other_scripts(repeated_docs):
    texts = [row.text for row in repeated_docs.select("text").collect()]
    assert {tuple(row) for row in S.spelling_variants(repeated_docs).collect()} == plain_variants(texts)


def test_no_documents(no_docs):
    assert S.spelling_variants(no_docs).collect() == []
