"""Conversation repair against a search through all edits, on small made-up conversations."""

import hashlib
import random
import re
from heapq import heappop, heappush

from skein.llm.conversations import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place int, seen string"


def by_search(turns):
    """The report and the repaired lines of one conversation, from its definition."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0))
    seen, faults = set(), []
    for _, role, text in turns:
        words = re.findall(r"[^ \t-\r]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap = [(0, "", 0, "", ())]
    while True:                                    # the cheapest edits first, equal ones in ASCII order
        cost, audit, i, roles, lines = heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        ways = [(5, "I", i, name, "") for name in ("user", "assistant")]
        if i < len(turns):
            heappush(heap, (cost + 2, audit + "D", i + 1, roles, lines))
            if faults[i] not in ("blank", "duplicate"):
                price = 5 * (faults[i] == "truncated")
                ways += [(price, "K", i + 1, turns[i][1], turns[i][2])]
                ways += [(price + 1, "R", i + 1, name, turns[i][2]) for name in ("user", "assistant")]
        for price, edit, on, name, text in ways:
            if name and re.fullmatch("s?(ua)*u?", roles + name[0]):
                heappush(heap, (cost + price, audit + edit, on, roles + name[0], (*lines, (name, text, edit))))
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    text = "\n".join(f"{name}:{text}" for name, text, _ in lines)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest()), lines


def made_up(n=400, seed=4):
    """Short made-up conversations with every kind of fault."""
    draw = random.Random(seed)
    texts = ["Lo mi.", "Ka?", "Ka?", "Re so!\n", "Do", "fa. sol", "", " \t\v", None, "é…", "Ti. "]
    return {i: [(None if draw.random() < 0.05 and k == 0 else k + draw.choice([0, 0, 0, 2]) * (k > 3),
                 draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), draw.choice(texts))
                for k in range(draw.randint(1, 6))] for i in range(n)}


def distinct_turns(turns):
    """Turns whose order is settled: one for each number."""
    return list({t[0]: t for t in turns}.values())


def test_equals_a_search_through_all_edits(spark):
    given = {i: distinct_turns(turns) for i, turns in made_up().items()}
    rows = [(i, *turn, 1, "x") for i, turns in given.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    expected = {i: by_search(t) for i, t in given.items()}
    assert {r.conv_id: tuple(r)[1:] for r in report_repairs(turns).collect()} == {i: e[0] for i, e in expected.items()}
    repaired = {}
    for r in repair_conversations(turns).orderBy("conv_id", "place").collect():
        assert r.place == len(repaired.setdefault(r.conv_id, []))
        repaired[r.conv_id].append((r.role, r.text, r.edit))
    assert repaired == {i: list(e[1]) for i, e in expected.items() if e[1]}


def test_long_and_repeated(spark):
    # made-up turns: one conversation far longer than a batch, one with a long text, one of equal rows without an id
    long = [(1, i, ("user", "assistant")[i % 2], f"Mi {i}.", 0, "") for i in range(30_001)]
    rows = [*long, (2, 0, "user", "a" * 3_000_000, 0, ""), *[(None, 5, "user", "Ka.", 0, "")] * 3]
    found = {r.conv_id: r for r in report_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].cost == 2 and found[1].audit == "K" * 30_000 + "D"
    assert (found[2].truncated, found[2].cost, found[2].audit) == (1, 2, "D")
    assert (found[None].duplicate, found[None].illegal, found[None].cost, found[None].audit) == (2, 2, 6, "DDD")


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert report_repairs(empty).count() == repair_conversations(empty).count() == 0
