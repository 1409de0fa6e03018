"""Cheapest repair of conversations whose turns are lost, blank, repeated, cut off or mislabelled.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept, given another role, deleted, or put in with no text;
each edit has a price, and the cheapest sequence of edits is found.

Only a turn's role and fault matter to the price, so a conversation is a short word over
nine symbols, and conversations share most of theirs. Re-Pair turns pairs of symbols that
recur across the conversations of a task into rules. Each rule has one transfer matrix: the
least cost, and the edits that reach it, from every state of the dialogue to every other. A
matrix is the min-plus product of the two below it and is worked out once. Edits are ropes,
pairs of ropes down to the letters of one turn, and are only spelt out for the answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.session import ship_package

RETOLD, DELETED, PUT_IN, CUT_OFF = 2, 3, 2, 1

#: What has been said so far: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The states in which a conversation may end.
COMPLETE = (NOTHING, ASSISTANT)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

WHITE = " \t\n\x0b\x0c\r"
#: Conversations are solved together, at most so many or so many characters at a time.
BATCH, BATCH_CHARS = 8192, 1 << 24
#: A pair becomes a rule while it makes up at least this share of all symbols.
RULE_SHARE = 1 / 1000

SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired string")

Rope = str | tuple
Matrix = tuple[tuple[tuple[int, Rope] | None, ...], ...]


def letters(rope: Rope) -> Iterator[str]:
    """The strings at the leaves of a rope, from left to right."""
    ahead = [rope]
    while ahead:
        rope = ahead.pop()
        if isinstance(rope, str):
            yield rope
        else:
            ahead += rope[1], rope[0]


def better(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper of two ways, or the one whose edits come first in the alphabet."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda way: way[0])
    # Of two ways through the same turns at one price, neither can begin with the whole other.
    pairs = zip(chain.from_iterable(letters(a[1])), chain.from_iterable(letters(b[1])), strict=False)
    return next((a if x < y else b for x, y in pairs if x != y), a)


def product(first: Matrix, second: Matrix) -> Matrix:
    """The best way from each state through what ``first`` and then ``second`` stand for."""
    def way(start: int, end: int) -> tuple[int, Rope] | None:
        best = None
        for middle in range(4):
            a, b = first[start][middle], second[middle][end]
            if a is not None and b is not None:
                best = better(best, (a[0] + b[0], (a[1], b[1])))
        return best
    return tuple(tuple(way(start, end) for end in range(4)) for start in range(4))


def _matrix(ways: Iterable[tuple[int, int, int, str]]) -> Matrix:
    best = [[None] * 4 for _ in range(4)]
    for start, end, cost, edits in ways:
        best[start][end] = better(best[start][end], (cost, edits))
    return tuple(map(tuple, best))


#: Turns put in before a turn or at the end; more than two in a row never pay.
_ONE = [(start, end, PUT_IN, "I") for (start, role), end in NEXT.items() if role != "s"]
INSERTS = _matrix([*((state, state, 0, "") for state in range(4)), *_ONE,
                   *((a, d, 2 * PUT_IN, "II") for a, b, _, _ in _ONE for c, d, _, _ in _ONE if b == c)])
MUST_GO = 8


def symbol(role: str, lost: bool, cut_off: bool) -> int:
    """The symbol of a turn: whether it must go, else its role and whether it is cut off."""
    return MUST_GO if lost else "sua".find(role[:1] or " ") % 4 + 4 * cut_off


def _turn(code: int) -> Matrix:
    """Every edit of one turn, after any turns put in before it."""
    ways = [(state, state, DELETED, "D") for state in range(4)]
    if code != MUST_GO:
        extra = CUT_OFF * (code >= 4)
        for (start, role), end in NEXT.items():
            if role == "sua "[code % 4]:
                ways.append((start, end, extra, "K"))
            if role != "s":
                ways.append((start, end, RETOLD + extra, "R"))
    return product(INSERTS, _matrix(ways))


class Grammar:
    """Rules over turn symbols with their transfer matrices."""

    def __init__(self):
        self.matrices = [_turn(code) for code in range(MUST_GO + 1)]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, first: int, second: int) -> int:
        if (first, second) not in self.rules:
            self.rules[first, second] = len(self.matrices)
            self.matrices.append(product(self.matrices[first], self.matrices[second]))
        return self.rules[first, second]

    def compress(self, words: list[bytes]) -> list[np.ndarray]:
        """Re-Pair: the most frequent pair of neighbours in all words becomes one symbol, again and again."""
        text = np.concatenate([part for word in words for part in (np.frombuffer(word, np.uint8), [-1])]).astype(np.int64)
        while True:
            pairs = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] << 32 | text[1:], -1)
            found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(found) or counts.max() < max(2, RULE_SHARE * len(text)):
                return np.split(text, np.flatnonzero(text < 0) + 1)[:-1]
            pair = int(found[counts.argmax()])
            at = np.flatnonzero(pairs == pair)
            if pair >> 32 == pair & 0xFFFFFFFF:  # of overlapping pairs, every other one
                begins = np.append(True, np.diff(at) > 1)
                run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            text[at] = self.rule(pair >> 32, pair & 0xFFFFFFFF)
            text = np.delete(text, at + 1)

    def cheapest(self, words: list[bytes]) -> dict[bytes, tuple[int, str]]:
        """Cost and edits of the best repair of each word of turn symbols."""
        best = {}
        for word, symbols in zip(words, self.compress(words) if words else [], strict=True):
            parts = [self.matrices[code] for code in symbols[:-1]] or [INSERTS]
            while len(parts) > 1:
                parts = [product(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
            ends = product(parts[0], INSERTS)[NOTHING]
            cost, edits = reduce(better, (ends[state] for state in COMPLETE))
            best[word] = cost, "".join(letters(edits))
        return best


@lru_cache(maxsize=1)
def grammar() -> Grammar:
    """The rules met so far, kept for as long as the Python worker lives."""
    return Grammar()


class Conversation:
    """The turns of one conversation in order, with their faults."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.numbers, self.seen = conv_id, [], set(), set()
        self.faults, self.symbols = {"blank": 0, "duplicate": 0, "truncated": 0}, bytearray()

    def add(self, number: int | None, role: str, text: str) -> None:
        last = text.rstrip(WHITE)[-1:]
        fault = ("blank" if not last else "duplicate" if (role, text) in self.seen
                 else "truncated" if last not in ".!?" else None)
        if fault:
            self.faults[fault] += 1
        self.seen.add((role, text))
        self.symbols.append(symbol(role, fault in ("blank", "duplicate"), fault == "truncated"))
        self.numbers.add(number)
        self.turns.append((role, text))

    def repaired(self, edits: str) -> str:
        """The conversation after the edits, a line ``role:text`` for each turn."""
        turns, lines, state = iter(self.turns), [], NOTHING
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(turns)
            if edit != "D":
                if edit != "K":
                    role = "assistant" if state == USER else "user"
                state = NEXT[state, role[0]]
                lines.append(f"{role}:{text}")
        return "\n".join(lines)

    def row(self, cost: int, edits: str) -> tuple:
        numbers = self.numbers - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [role[:1] for role, _ in self.turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        return self.conv_id, gaps, *self.faults.values(), illegal, cost, edits, self.repaired(edits)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired text of every conversation in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's rows are
    taken by turn, rows without one first, then by role and text. A NULL role or text counts
    as one space. A turn is blank if it has only white space, else a duplicate if an earlier
    one has its role and text, else truncated if it does not end in ``.``, ``!`` or ``?``.
    Blank turns and duplicates must go. ``audit`` has one letter for each edit in order: K
    kept, R given the role of user or assistant, D deleted, I put in; of equally cheap
    repairs the first in the alphabet is taken. ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles don't follow each other. Repeated rows are
    duplicates, a NULL ``conv_id`` is a conversation of its own, other columns are not read.
    A conversation's text is one value of the result, so one task holds all its turns.
    """
    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, int]]:
        held, chars = None, 0
        for batch in batches:
            for conv_id, number, role, text in zip(*batch.to_pydict().values(), strict=True):
                if held is None or conv_id != held.conv_id:
                    if held:
                        yield held, chars
                    held, chars = Conversation(conv_id), 0
                held.add(number, role, text)
                chars += len(text)
        if held:
            yield held, chars

    def solved(held: list[Conversation]) -> pa.RecordBatch:
        best = grammar().cheapest(list({bytes(c.symbols): None for c in held}))
        rows = zip(*(c.row(*best[bytes(c.symbols)]) for c in held), strict=True)
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(rows, kinds, strict=True)],
                                          names=[field.split()[0] for field in SCHEMA.split(", ")])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for conversation, chars in conversations(batches):
            held.append(conversation)
            size += chars
            if len(held) == BATCH or size > BATCH_CHARS:
                yield solved(held)
                held, size = [], 0
        if held:
            yield solved(held)

    ship_package(turns.sparkSession)
    space = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions(*rows.columns).mapInArrow(repaired, SCHEMA)
