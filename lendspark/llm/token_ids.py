"""Token ids of whole texts, by way of a table of the words met so far.

For vocabularies that drop white space and ignore case, the ids of a text are those of its
words, one after another. Arrow splits a batch of texts and lists its different words;
only words that the worker has not met lately are encoded.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Once so many words are kept, a new table is begun; the words of the one before that are forgotten.
_MOST_WORDS, _LONGEST_WORD = 250_000, 64


class _Spelling(dict):
    """The characters that stand for the bytes of each character in a byte-level vocabulary."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel
        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class TokenIds:
    """Ids of one tokenizer file, without added special tokens."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        if self._plain(" Up \n\n and,down ") != self._plain("up") + self._plain("and,") + self._plain("down"):
            raise ValueError("this tokenizer keeps case or white space, so texts can't be encoded by word")
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.spelling, self.known, self.older = _Spelling(), {"": b""}, {}
        self.marks = {mark: self._plain(mark) for mark in ",."}

    def _plain(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _bytes(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def _learn(self, words: list[str]) -> None:
        """Words of letters alone go to the model itself, which takes a third of the time."""
        known, model, others, marked = self.known, self.tokenizer.model, [], []
        for word in words:
            stem = word
            if word[-1:] in self.marks and word[-2:-1].isalpha():
                stem = word[:-1]
                marked.append(word)
            if stem in known:
                continue
            if stem.isascii() and stem.isalpha():
                known[stem] = self._bytes([token.id for token in model.tokenize(stem)])
            elif stem.isalpha() and stem == stem.lower() and is_normalized("NFC", stem):
                known[stem] = self._bytes([token.id for token in model.tokenize(stem.translate(self.spelling))])
            else:
                others.append(stem)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[word] = self._bytes(found.ids)
        for word in marked:
            known[word] = known[word[:-1]] + self.marks[word[-1]]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. NULL is empty and has none."""
        if len(self.known) > _MOST_WORDS:
            self.known, self.older = {"": b""}, self.known
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        # ascii_lower misreads slices of an array; what replace_substring returns is a whole one.
        lowered = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        special = np.zeros(len(texts), dtype=bool)
        for content in self.special:
            special |= pc.match_substring(lowered, content).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(special), "", lowered), " ")
        listed = split.flatten().dictionary_encode()
        # By way of NumPy, as to_pylist takes ten times as long for short strings.
        words = listed.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [word for word in words if word not in self.known]
        self.known.update((word, self.older[word]) for word in missing if word in self.older)
        self._learn([word for word in missing if word not in self.older])
        pieces = [self.known[word] for word in words]
        for word in words:
            if len(word) > _LONGEST_WORD:
                del self.known[word]

        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // self.dtype.itemsize
        starts = np.cumsum(sizes) - sizes
        at = listed.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[at]))
        ids = np.frombuffer(b"".join(pieces), dtype=self.dtype)[
            np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes[at])]
        edges = split.offsets.to_numpy()
        found = np.split(ids, ends[edges - edges[0]][1:-1])
        for row in np.flatnonzero(special):
            found[row] = np.frombuffer(self._plain(texts[row].as_py()), dtype=self.dtype)
        return found


@lru_cache(maxsize=1)
def token_ids(tokenizer_file: str) -> TokenIds:
    """The encoder of a file, kept with its words for as long as the Python worker lives."""
    return TokenIds(tokenizer_file)
