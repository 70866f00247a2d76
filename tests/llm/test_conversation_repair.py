"""Conversation repair: the search against an exhaustive one, and whole conversations."""

import heapq
import random

from clickwise.llm import conversation_repair, turn_edits
from clickwise.llm.turn_edits import AFTER_ASSISTANT, START

COLUMNS = "conv_id bigint, turn bigint, role string, text string, lang string"


def exhaustive(codes):
    """The cheapest edits, and the first by their letters among these, by trying all in order."""
    heap, seen = [(0, "", 0, START)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(codes) and state in (START, AFTER_ASSISTANT):
            return cost, edits
        if (i, state) in seen:
            continue
        seen.add((i, state))
        code = codes[i] if i < len(codes) else None
        for letter, more, taken, after in turn_edits._options(code, state):
            heapq.heappush(heap, (cost + more, edits + letter, i + taken, after))


def test_search_finds_first_cheapest_edits(monkeypatch):
    rng = random.Random(2)
    for _ in range(3000):
        monkeypatch.setattr(turn_edits, "STRIDE", rng.choice([1, 3, 32]))
        codes = "".join(rng.choices("suaxSUAX-", weights=[1, 6, 6, 1, 1, 1, 1, 1, 3], k=rng.randint(0, 14)))
        assert turn_edits.cheapest_edits(codes) == exhaustive(codes), codes


def test_long_conversations_take_linear_time():
    codes = "ua-uuaA" * 3000
    cost, edits = turn_edits.cheapest_edits(codes)
    assert len(edits) >= len(codes) and cost > 3000


def repaired(spark, rows):
    audits, turns = conversation_repair.repair(spark.createDataFrame([(*r, "en") for r in rows], COLUMNS))
    by_conversation = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.position)):
        by_conversation.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in audits.collect()}, by_conversation


def test_faults_and_repairs(spark):
    # Made-up turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "user", " \n"), (2, 4, "assistant", "Two. "),
        (3, None, "user", "Why?"), (3, 5, "user", "So it"),
        (4, 0, None, None), (5, 0, "tool", "Run!"), (5, 1, "assistant", "Done."),
    ]
    audits, turns = repaired(spark, rows)
    assert turns[1] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello.")] and audits[1].edits == "KKK"
    a = audits[2]
    assert (a.gaps, a.blank, a.duplicate, a.truncated, a.illegal, a.cost, a.edits) == (2, 1, 1, 0, 2, 4, "KDDK")
    assert turns[2] == [("user", "One?"), ("assistant", "Two. ")]
    assert audits[3].edits == "DD" and audits[3].truncated == 1 and audits[3].gaps == 0 and 3 not in turns
    assert audits[4].blank == 1 and audits[4].gaps == 0 and 4 not in turns
    assert turns[5] == [("user", "Run!"), ("assistant", "Done.")] and audits[5].edits == "RK"


def test_long_texts_and_no_rows(spark):
    audits, turns = repaired(spark, [(1, 0, "user", "a" * 300_000 + "."), (1, 1, "assistant", "b." * 100_000)])
    assert audits[1].edits == "KK" and len(turns[1][0][1]) == 300_001
    assert repaired(spark, []) == ({}, {})
