"""Exact token counts of texts and of all their prefixes.

A SentencePiece vocabulary in which no piece runs past the end of a word encodes each word
on its own. So the count of a prefix is the count of the prefix one word shorter plus that
of the last, perhaps cut, word. Word counts are looked up in a table that fills as texts go
by, and running sums hold the count at every word end. A truncation or budget question then
costs a search in these sums and one pass over the word at the limit, which counts all its
prefixes: the last token of a prefix is the one piece that stays apart from the last token
of the shorter prefix before it.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import textarrays as A
from lendspark.session import ship_package
from lendspark.sources.tables import read_table

TOKEN_LIMIT = 4096
SPACE = "▁"
#: Spaces with the word behind them, or a line feed with the rest of a word behind it.
_UNITS = re.compile(r" +[^ \n]*|\n[^ \n]*")
_MOST_WORDS, _LONGEST_WORD = 400_000, 64


class WordCounts(dict):
    """Tokens of the words met so far. A word stands for itself with a space before it,
    unless it begins with a line feed."""

    def __init__(self, model):
        super().__init__({"": 1})
        self.model = model

    def __missing__(self, word: str) -> int:
        count = self._less_start(word, self.model.encode(word))
        if len(word) < _LONGEST_WORD:
            self[word] = count
        return count

    @staticmethod
    def _less_start(word: str, tokens: list[int]) -> int:
        """The model puts a space before a text; before a line feed it is a token too many."""
        return len(tokens) - (word[0] == "\n")

    def learn(self, words: Iterable[str]) -> None:
        """Count many words in one call, which takes half the time of a call for each."""
        short = [word for word in words if 0 < len(word) < _LONGEST_WORD]
        self.update(zip(short, map(self._less_start, short, self.model.encode(short, num_threads=1)), strict=True))


class PrefixCounter:
    """Token counts of one SentencePiece model, without begin or end tokens."""

    def __init__(self, model_file: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("pieces of this model run across words, so prefixes can't be counted by word")
        self.known = WordCounts(self.model)
        special = (self.model.is_unknown, self.model.is_control, self.model.is_byte, self.model.is_unused)
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in range(self.model.get_piece_size())
                       if not any(of(i) for of in special)}
        self.longest = max(map(len, self.scores))
        self.whole = {piece for piece in self.scores if self._merged(piece) == [piece]}
        self.apart: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best pair of neighbours is joined until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _stay_apart(self, a: str, b: str) -> bool:
        if (a, b) not in self.apart:
            if len(self.apart) > _MOST_WORDS:
                self.apart.clear()
            self.apart[a, b] = self._merged(a + b) == [a, b]
        return self.apart[a, b]

    def unit_prefixes(self, unit: str) -> list[int]:
        """Tokens of ``unit[:i]`` for each i from 0 to its length, in one pass."""
        text, counts, last = unit.replace(" ", SPACE), [0], [""]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if (piece in self.whole or start == end - 1) and (not start or self._stay_apart(last[start], piece)):
                    break
            last.append(piece)
            # A character without a piece is spelt in bytes.
            counts.append(counts[start] + (1 if piece in self.scores else len(piece.encode())))
        return counts

    def _unit(self, unit: str) -> int:
        return self.known[unit[1:] if unit[0] == " " else unit]

    def sums(self, text: str) -> tuple[list[str], list[int]]:
        """The units of the text and the token count of the prefix that ends with each."""
        units = _UNITS.findall(" " + text.replace(SPACE, " ")) if text else []
        return units, list(accumulate(map(self._unit, units)))

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        if len(self.known) > _MOST_WORDS:
            self.known = WordCounts(self.model)
        split = []
        for text in texts:
            text = text.replace(SPACE, " ")
            # Between single spaces the units are plain words, which split() finds faster.
            plain = text and text[0] != " " and "  " not in text
            split.append(text.replace("\n", " \n").split(" ") if plain else None)
        self.known.learn(set().union(*filter(None, split)) - self.known.keys())
        return [sum(map(self.known.__getitem__, words)) if words else (self.sums(text)[1] or [0])[-1]
                for text, words in zip(texts, split, strict=True)]

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        return self.counts([text])[0]

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of ``text[:i]`` for each i from 0 to its length."""
        units, sums = self.sums(text)
        counts = [0]
        for unit, done in zip(units, [0, *sums], strict=False):
            counts += [done + count for count in self.unit_prefixes(unit)[1:]]
        return [0, *counts[2:]]  # without the space that was put before the text

    def fitting(self, units: list[str], sums: list[int], budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens."""
        whole = bisect_right(sums, budget)
        size = sum(map(len, units[:whole]))
        if whole < len(units):
            room, unit = budget - (sums[whole - 1] if whole else 0), units[whole]
            # No token is longer than the longest piece, so no longer prefix can fit.
            counts = self.unit_prefixes(unit[:min(len(unit) - 1, room * self.longest)])
            size += max(k for k, count in enumerate(counts) if count <= room)
        return max(size - 1, 0)


def token_counts(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every row's text, and how much of it ``limit`` tokens hold.

    Counts equal those of the SentencePiece library for the whole text, without begin or
    end tokens. NULL is empty and has none. ``chars_in_limit`` is the length in characters
    of the longest prefix within the limit. Repeated rows are counted one by one; other
    columns are not read. ``model_file`` must be readable on every executor.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model_file)
        for batch in A.cut(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = counter.counts(texts)
            fits = [len(text) if n <= limit else counter.fitting(*counter.sums(text), limit)
                    for text, n in zip(texts, tokens, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()),
                 pa.array(np.array(tokens) > limit), pa.array(fits, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "chars_in_limit"])

    ship_package(docs.sparkSession)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text")
            .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_in_limit long"))


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document."""
    return token_counts(read_table(spark, tables_dir, "documents"), default_model())
