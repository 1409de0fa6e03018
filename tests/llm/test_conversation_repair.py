"""Conversation repair against every possible repair. All chat turns here are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from lendspark.llm import conversation_repair as C

TURNS = "conv_id long, turn long, role string, text string"


def every_repair(turns):
    """Cost, edits and text of the best of all repairs; ``turns`` are (role, text, must go, cut off)."""
    between = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    best = float("inf"), "", ""
    for inserts in product(between, repeat=len(turns) + 1):
        for edits in product(*[["D"] if gone else ["K", "Ruser", "Rassistant", "D"] for _, _, gone, _ in turns]):
            lines, cost, audit = [(role, "") for role in inserts[0]], 2 * len(inserts[0]), "I" * len(inserts[0])
            for (role, text, _, cut_off), edit, after in zip(turns, edits, inserts[1:], strict=True):
                audit += edit[0] + "I" * len(after)
                cost += {"K": 0, "R": 2, "D": 3}[edit[0]] + (cut_off and edit != "D") + 2 * len(after)
                lines += [] if edit == "D" else [(edit[1:] or role, text)]
                lines += [(role, "") for role in after]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in lines)):
                best = min(best, (cost, audit, "\n".join(f"{r}:{t}" for r, t in lines)))
    return best


def plain_row(conv_id, rows):
    """The expected result for one conversation, straight from the rules."""
    rows = sorted(((n is not None, n or 0, " " if r is None else r, " " if t is None else t) for n, r, t in rows))
    count, turns, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for _, _, role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            count[fault] += 1
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {n for known, n, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return conv_id, gaps, *count.values(), illegal, *every_repair(turns)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    roles = ["user", "assistant", "system", "user", "assistant", None, "tool", ""]
    texts = ["Hi.", "Why?", "cut off", "", " \n", None, "é!", "Yes. "]
    return {conv_id: [(rng.choice([None, *range(5)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 4))]
            for conv_id in [None, *range(40)]}


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    got = C.repair_conversations(turns.selectExpr("*", "1 AS cost", "'taken' AS audit"))
    assert got.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    want = [plain_row(conv_id, turns) for conv_id, turns in conversations.items()]
    key = lambda row: (row[0] is not None, row[0] or 0)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


def turn_by_turn(word):
    """Best repair of a word by going through its turns, with whole strings."""
    best = {C.NOTHING: (0, "")}
    for matrix in [*(C._turn(code) for code in word), C.INSERTS]:
        ways = [(end, (cost + way[0], edits + "".join(C.letters(way[1])))) for start, (cost, edits) in best.items()
                for end, way in enumerate(matrix[start]) if way]
        best = {end: min(way for at, way in ways if at == end) for end, _ in ways}
    return min(best[state] for state in C.COMPLETE if state in best)


def test_rules_give_what_single_turns_give():
    rng = random.Random(2)
    words = [bytes(rng.choices([1, 2, 1, 2, 0, 3, 5, 6, 8], k=rng.randrange(1, 40))) for _ in range(300)]
    words += [b"\x01\x02" * 3000, b"\x08" * 999, b"\x01" * 500]
    grammar = C.Grammar()
    assert grammar.cheapest(words) == {word: turn_by_turn(word) for word in words}
    assert len(grammar.rules) > 20 and grammar.cheapest(words[:5]) == {word: turn_by_turn(word) for word in words[:5]}


def test_rules_spell_the_words():
    grammar = C.Grammar()
    words = [b"\x01\x01\x01\x01\x01", b"\x01\x02\x01\x02\x01", b"\x02\x01\x01\x01"] * 2
    compressed = grammar.compress(words)
    parts = {code: pair for pair, code in grammar.rules.items()}
    spell = lambda code: spell(parts[code][0]) + spell(parts[code][1]) if code in parts else [code]
    assert [bytes(x for code in symbols[:-1].tolist() for x in spell(code)) for symbols in compressed] == words


def test_no_conversations(spark):
    assert C.repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
