"""Repairs against trying all edits. All conversations here are made up, and broken on purpose."""

import random
import re

from dayloom.llm import turns
from dayloom.llm.turns import FAULTS, INITIALS, Tables, repair


def cheapest(symbols):
    """The least (cost, edits) of all edits with few insertions that give a sound conversation."""
    best = (10**9, "")
    stack = [(0, 0, "", "")]
    while stack:
        at, cost, edits, roles = stack.pop()
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if edits[-2:] != "II":
            stack += [(at, cost + 5, edits + "I", roles + r) for r in "ua"]
        if at < len(symbols):
            role, fault = INITIALS[symbols[at] % 4], FAULTS[symbols[at] // 4]
            stack.append((at + 1, cost + 2, edits + "D", roles))
            if fault in ("none", "truncated"):
                more = cost + 5 * (fault == "truncated")
                stack.append((at + 1, more, edits + "K", roles + role))
                stack += [(at + 1, more + 1, edits + "R", roles + r) for r in "ua"]
    return best


def test_cheapest_edits_and_ties():
    rng, tables = random.Random(4), Tables()
    for n in range(10):
        for _ in range(25):
            symbols = bytes(rng.choice([0, 1, 1, 2, 2, 3, 5, 10, 13, 14]) for _ in range(n))
            assert tables.repair(symbols) == cheapest(symbols)
    assert len(tables.vectors) < 200


def by_hand(rows):
    """Report and repaired turns of one conversation, row by row."""
    rows = sorted(rows, key=lambda r: tuple((v is not None, v or type(v or "")()) if not isinstance(v, int) else (True, v) for v in r))
    seen, faults, symbols = set(), [], []
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "none" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        symbols.append(4 * FAULTS.index(fault) + INITIALS.index(role[0] if role and role[0] in "sua" else "o"))
    cost, audit = cheapest(symbols)
    initials = [INITIALS[s % 4] for s in symbols]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    out, left = [], iter(rows)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit in "IR":
            role = "assistant" if out and out[-1][0] == "user" else "user"
        if edit != "D":
            out.append((role, text))
    return (gaps, *(faults.count(f) for f in FAULTS[1:]), illegal, cost, audit), out


def test_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(turns, "CHUNK", 5)
    rng, texts = random.Random(1), ["Yes.", "No!", "Broken off", "", None, " \n", "Why? ", "é" * 3000 + "."]
    rows = {c: [(rng.choice([None, *range(7)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), rng.choice(texts))
                for _ in range(rng.randrange(1, 9))] for c in [None, *range(40)]}
    table = spark.createDataFrame([(c, *r, "x", 1) for c, some in rows.items() for r in some], "conv_id long, turn long, role string, text string, symbols string, n int")
    report, repaired = repair(table)
    expected = {c: by_hand(r) for c, r in rows.items()}
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {c: e[0] for c, e in expected.items()}
    got = {c: [] for c in rows}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        got[r.conv_id].append((r.role, r.text))
    assert got == {c: e[1] for c, e in expected.items()}


def test_no_rows_and_a_long_conversation(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert [d.count() for d in repair(spark.createDataFrame([], schema))] == [0, 0]
    rows = spark.range(20000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    report, repaired = repair(rows)
    assert report.first() == (7, 0, 0, 0, 0, 0, 0, "K" * 20000) and repaired.count() == 20000
