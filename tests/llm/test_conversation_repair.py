"""Conversation repair against a shortest-path search over made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
from collections import defaultdict

import pytest

from shopspark.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place int, left string, stretch int"


def cheapest(messages: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits for (role initial, fault) pairs: least cost, then smallest letters."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(messages) and last in ("", "a"):
            return cost, audit
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, due))
        if at < len(messages):
            role, fault = messages[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if fault in "-t":
                cut = int(fault == "t")
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", at + 1, due))
                if role == due or (role == "s" and not last):
                    heapq.heappush(heap, (cost + cut, audit + "K", at + 1, role))
    raise AssertionError("no repair")


def expected(rows: list[tuple]) -> dict:
    """Figures and digest of each conversation, message by message."""
    conversations, found = defaultdict(list), {}
    for conv_id, turn, role, text, *_ in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        seen, kinds = set(), []
        for _, _, role, text in sorted(messages):
            body = text.strip(" \t\n\v\f\r")
            fault = "b" if not body else "d" if (role, text) in seen else "-" if body[-1] in ".!?" else "t"
            seen.add((role, text))
            kinds.append((role[:1], fault))
        cost, audit = cheapest(kinds)
        turns = {turn for known, turn, *_ in messages if known}
        lines, last, left = [], "", iter(sorted(messages))
        for edit in audit:
            due = "assistant" if last == "u" else "user"
            _, _, role, text = next(left) if edit != "I" else (0, 0, "", "")
            if edit != "D":
                role = role if edit == "K" else due
                last = role[0]
                lines.append(f"{role}:{text}")
        found[conv_id] = (
            max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(sum(f == x for _, f in kinds) for x in "bdt"),
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(kinds)), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    return found


def results(messages) -> dict:
    conversations, repaired = repair.repair_conversations(messages)
    digests = {r.conv_id: r.sha256 for r in repair.digest_conversations(repaired).collect()}
    return {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id)) for r in conversations.collect()}


def made_up_messages(rng: random.Random, conversations: int, most: int) -> list[tuple]:
    """Invented chat turns with every fault, repeated rows, ties and nulls."""
    rows = []
    for conv_id in [*range(conversations), None]:
        for turn in range(rng.randint(1, most)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["One.", "Two!", "Three?", "cut off", "more \n", "Yes. \t", "", "  \n", " ", None, f"Turn {turn}."])
            rows += [(conv_id, rng.choice([turn, turn, turn, turn + 1, None]), role, text, 1, "x", 2)] * rng.choice([1, 1, 1, 2])
    return rows


def test_every_short_conversation_takes_the_cheapest_edits():
    rng, kinds = random.Random(1), list(repair.CODES)
    long_ones = [rng.choices(range(len(kinds)), k=rng.randint(4, 13)) for _ in range(500)]
    for codes in itertools.chain(itertools.product(range(len(kinds)), repeat=2), long_ones):
        symbols = bytes(codes).translate(repair.TO_SYMBOL.ljust(256))
        assert repair.blocks().repair(symbols)[:2] == cheapest([kinds[i] for i in codes])


def test_repairs_match_the_search(spark):
    rows = made_up_messages(random.Random(2), 60, 12)
    assert results(spark.createDataFrame(rows, SCHEMA).repartition(3)) == expected(rows)


def test_a_conversation_may_span_many_tasks(spark):
    rows = made_up_messages(random.Random(3), 2, 300)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        assert results(spark.createDataFrame(rows, SCHEMA)) == expected(rows)
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("text", ["word " * 200_000 + "end.", "x" * 1_000_000])
def test_long_texts(spark, text):
    rows = [(1, 0, "user", text), (1, 1, "user", text)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert results(messages) == expected(rows)


def test_no_messages_give_no_conversations(spark):
    assert results(spark.createDataFrame([], SCHEMA)) == {}
