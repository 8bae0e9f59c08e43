"""Conversation repair against a search over all edits; every conversation here is made up for the test."""

import hashlib
import heapq
import random

from surveyweave.llm.conversations import cheapest, conversation_summary, repair_conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, part string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def by_search(rows):
    """Dijkstra over (cost, audit): the cheapest edits, ASCII-least among equals."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen = [], set()
    for _, *said in rows:
        end = said[1].strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (*said,) in seen else "truncated" if end not in ".!?" else None)
        seen.add((*said,))
    first = [r[1][:1] for r in rows]
    illegal = sum((a, b) not in {("s", "u"), ("u", "a"), ("a", "u")} for a, b in zip(first, first[1:]))
    turns = {r[0] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, k, last, lines = heapq.heappop(heap)
        if k == len(rows) and last in ("", "a"):
            return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (k, last) in done:
            continue
        done.add((k, last))
        role = {"u": "user", "a": "assistant"}
        steps = [(2, "I", 0, x, (f"{role[x]}:",)) for x in NEXT[last] if x in role]
        if k < len(rows):
            _, own, text = rows[k]
            steps.append((3, "D", 1, last, ()))
            if faults[k] in (None, "truncated"):
                cut = faults[k] is not None
                steps += [(2 + cut, "R", 1, x, (f"{role[x]}:{text}",)) for x in NEXT[last] if x in role]
                steps += [(cut, "K", 1, first[k], (f"{own}:{text}",))] * (first[k] != "" and first[k] in NEXT[last])
        for paid, edit, moved, state, more in steps:
            heapq.heappush(heap, (cost + paid, audit + edit, k + moved, state, lines + more))


def invented(seed, n):
    draw = random.Random(seed)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No", " \n", None, *(f"Line {i}!" for i in range(n)), *(f"Cut {i}" for i in range(n // 3))]
    return [(draw.choice([None, *range(n), *range(n)]), draw.choice(roles), draw.choice(texts)) for _ in range(n)]


def test_repair_equals_search_over_all_edits(spark):
    talks = {i: invented(i, 1 + i % 11) for i in range(150)} | {None: invented(900, 6), 901: [(0, "user", "Same.")] * 40, 902: [(5, "", None)]}
    rows = [(i, *row, "clash") for i, talk in talks.items() for row in talk]
    got = {r[0]: tuple(r)[1:] for r in conversation_summary(repair_conversations(spark.createDataFrame(rows, TURNS).repartition(3))).collect()}
    assert got == {i: by_search(talk) for i, talk in talks.items()}


def test_one_long_conversation_over_many_partitions(spark):
    talk = invented(1, 3000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edited = repair_conversations(spark.createDataFrame([(7, *row, None) for row in talk] + [(8, *row, None) for row in talk[:5]], TURNS))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert edited.where("conv_id = 7").select("part").distinct().count() > 1
    got = {r[0]: tuple(r)[1:] for r in conversation_summary(edited.coalesce(1)).collect()}
    assert got == {7: by_search(talk), 8: by_search(talk[:5])}


def test_equal_costs_take_the_first_initials():
    user = bytes([5])
    assert cheapest(user * 2, 0, (0, 4, 2, 0)) == (["K", "R"], 3)
    assert cheapest(b"", 0, (0, 4, 2, 0)) == ([], 0)


def test_repair_of_an_empty_table(spark):
    assert conversation_summary(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0
