"""Conversation repair against a search over all edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from riskflow.llm import conversations, edit_paths

SCHEMA = "conv_id long, turn long, role string, text string, role_text string"


def cheapest_by_search(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the repair of (role, text, must go, cut off) rows: the first in the order of cost, then edits."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, lines = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, edits, list(lines)
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, edits + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(rows):
            own, text, must_go, cut = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, lines))
            if not must_go:
                heapq.heappush(heap, (cost + 2 + cut, edits + "R", at + 1, role[0], (*lines, f"{role}:{text}")))
                if own[:1] == role[0] or own[:1] == "s" and last == "":
                    heapq.heappush(heap, (cost + cut, edits + "K", at + 1, own[0], (*lines, f"{own}:{text}")))
    raise AssertionError


def made_up_turns() -> list[tuple]:
    random.seed(13)
    texts = ["Yes.", "No!", "Why?", "and then", " \t\n", "", None, "Well. ", "é…"]
    rows = []
    for conv in range(60):
        rows += [(conv, random.choice([None, *range(9)]), random.choice(["user", "assistant", "system", "tool", None]), random.choice(texts)) for _ in range(random.randint(1, 9))]
    rows += [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (99, 5, "user", "x" * 100_000)]
    rows += [(100, k, random.choice(["user", "user", "assistant"]), f"Turn {k}{random.choice('.x')}") for k in range(120)]
    return rows + rows[:5]


@pytest.mark.parametrize("part", [4096, 7])
def test_repair_equals_search(spark, monkeypatch, part):
    """Also with parts of seven turns, so that most conversations are joined from several."""
    monkeypatch.setattr(conversations, "PART", part)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "another column") for r in rows], SCHEMA).repartition(5)
    report, repaired = conversations.repair_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversations.digest_conversations(repaired).collect()}
    got = {r.conv_id: r for r in report.collect()}
    by_conversation = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conversation[conv].append((turn, role or "", text or ""))
    assert set(got) == set(by_conversation)
    for conv, found in by_conversation.items():
        found.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        coded, counts = [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for k, (_, role, text) in enumerate(found):
            visible = re.findall("[^\x20\x09-\x0D]", text)
            fault = ("blank" if not visible else "duplicate" if (role, text) in [f[1:] for f in found[:k]]
                     else "truncated" if visible[-1] not in ".!?" else None)
            if fault:
                counts[fault] += 1
            coded.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {t for t, _, _ in found if t is not None}
        counts["gaps"] = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts["illegal"] = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:], strict=False))
        cost, edits, lines = cheapest_by_search(coded)
        r = got[conv]
        assert (r.cost, r.audit) == (cost, edits)
        assert {k: r[k] for k in counts} == counts
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_turns(spark):
    report, repaired = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.collect() == repaired.collect() == []


def test_equal_hashes_are_not_trusted(monkeypatch):
    """With a rolling hash of seven values nearly every comparison meets a collision."""
    random.seed(2)
    codes = ["".join(random.choices("suaxSUAXD", k=12)) for _ in range(80)]
    edit_paths.cheapest.cache_clear()
    want = [edit_paths.cheapest(c) for c in codes]
    monkeypatch.setattr(edit_paths, "_PRIME", 7)
    edit_paths.cheapest.cache_clear()
    assert [edit_paths.cheapest(c) for c in codes] == want
    edit_paths.cheapest.cache_clear()
