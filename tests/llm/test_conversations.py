"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from rowtide.llm import conversations
from rowtide.llm.queries import conversation_repairs

TEXTS = ["Hello there.", "Why?", "cut off in the", "", " \t\n", "Fine! \n", None]
ROLES = ["user", "assistant", "system", "tool", None, ""]


def made_up(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for conv in range(count):
        turns = rng.choice([1, 2, 4, 7])
        for t in range(turns):
            role = ROLES[t % 2] if rng.random() < 0.7 else rng.choice(ROLES)
            rows += [(conv, t if rng.random() < 0.9 else None, role, rng.choice(TEXTS) if rng.random() < 0.6 else f"Line {t}.", "x")
                     ] * rng.choice([1, 1, 1, 2])
    return rows


def expected(rows: list[tuple]) -> tuple:
    """By trying the cheapest edit sequences first, then those that come first in ASCII order."""
    rows = sorted(((r[1] is not None, r[1] or 0), r[2] or "", hashlib.md5((r[3] or "").encode()).hexdigest(), r[3] or "")
                  for r in rows)
    faults, seen = [], set()
    for _, role, _, text in rows:
        full = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not full else "duplicate" if (role, text) in seen else
                      "truncated" if full[-1] not in ".!?" else "")
        seen.add((role, text))
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if len(roles) < len(rows) + 4:
            for new in ("user", "assistant"):
                heapq.heappush(heap, (cost + 2, audit + "I", at, roles + new[0], (*lines, new + ":")))
        if at < len(rows):
            role, text = rows[at][1], rows[at][3]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + (faults[at] == "truncated")
                heapq.heappush(heap, (more, audit + "K", at + 1, roles + (role[:1] or "-"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (more + 2, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))
    turns = [r[0][1] for r in rows if r[0][0]]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_every_column_equals_a_search_over_all_edits(spark):
    rows = made_up(5, 150)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, signature string")
    wanted = spark.range(152).withColumnRenamed("id", "conv_id")
    found = {r[0]: tuple(r[1:]) for r in conversation_repairs(turns, wanted).collect()}
    assert len(found) == 152
    for conv in range(150):
        assert found[conv] == expected([r for r in rows if r[0] == conv]), [r for r in rows if r[0] == conv]
    assert found[151] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_long_conversations_are_repaired_whole(spark):
    # Made-up turns: every hundredth assistant turn is missing.
    rows = [(1, t, "assistant" if t % 2 else "user", f"Turn {t}.") for t in range(3000) if t % 100 != 99]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    repairs = conversations.repair(turns)
    found = repairs.first()
    assert (found.gaps, found.illegal, found.cost) == (29, 29, 60)
    repaired = conversations.repaired_turns(turns, repairs).orderBy("place").collect()
    assert [r.role for r in repaired] == ["user", "assistant"] * 1500
    assert sum(r.text == "" for r in repaired) == 30


def test_no_rows_give_no_repairs(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    repairs = conversations.repair(none)
    assert repairs.count() == 0
    assert conversations.repaired_turns(none, repairs).count() == 0
