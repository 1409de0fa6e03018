"""Small document tables that the operators of ``lendspark.llm`` are tested with."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n: int = 120, seed: int = 5) -> list[str | None]:
    """Invented texts: plain, copied, nearly copied, repetitive, blank, odd and long ones."""
    rng = random.Random(seed)
    vocabulary = ["loan", "Bank", "rate", "übrig", "naïve", "the", "of", "term", "期限", "risk", "paid", "late", "a"]
    word = lambda: rng.choice(vocabulary) + rng.choice(["", "s", "ed", "", str(rng.randrange(50))])
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "two words", "ONE", "\x00 \x0b\x0c\t odd\r\nspaces  here ",
                               "ÀÉ é", "àé é", "<s> </s> ▁▁ <unk>", "x" * 3000, "so " * 2000, "emoji 🙂 🙂🙂\n" * 3]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.2:
            copy = rng.choice(texts) or ""
            texts.append(copy.upper() if copy.isascii() and rng.random() < 0.5 else copy)
        elif kind < 0.35 and len(parts := (rng.choice(texts) or "").split(" ")) > 30:
            parts[rng.randrange(len(parts))] = "changed"
            texts.append(" ".join(parts))
        else:
            line = lambda: " ".join(word() for _ in range(rng.randrange(1, 25)))
            common = line()
            texts.append("\n".join(common if rng.random() < 0.2 else line() for _ in range(rng.randrange(1, 15))))
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Ids in a scattered order, skewed sources with a NULL, over several partitions."""
    rows = [((i * 37) % 1009, t, "en" if i % 3 else None, None if i == 9 else "big" if i % 3 else f"s{i % 4}", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def repeated_docs(docs):
    """The documents with every row twice, a row of NULLs, and columns with clashing names."""
    from pyspark.sql import functions as F
    nulls = docs.sparkSession.createDataFrame([(None, None, None, None, None)], DOCUMENTS)
    all_rows = docs.union(docs).union(nulls)
    for name in ("digest", "content", "id", "row", "rank", "position", "bits", "keep_id", "atom", "shard", "score"):
        all_rows = all_rows.withColumn(name, F.lit("taken"))
    return all_rows
