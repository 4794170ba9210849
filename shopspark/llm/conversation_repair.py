"""Repair the order of speakers in conversations with as few changes as possible.

A sound conversation is empty, or an optional system message followed by pairs
of a user's and an assistant's message. Messages can be kept, given to the other
speaker, deleted or inserted, each at a price; blank and repeated ones must go.

The cheapest repair is found as an edit distance to a small automaton. Going
from the last message to the first, four numbers say what the rest costs from
each state of the automaton. Less their minimum, only a few such vectors exist.
So the step over every block of four messages is worked out once, for every
vector, and a conversation takes one table lookup per block. The edits are then
read off block by block from the vectors kept between them, the smallest letter
first among edits that cost the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.operators.components import settle

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
ROLES = "sua?"  # initials of system, user and assistant; anything else
BLOCK = 4

# States: nothing yet, after the system message, after a user's and after an assistant's.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
DUE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
REACHED = {"u": USER, "a": ASSISTANT}
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
END = (0, 4, 2, 0)  # cost of ending a conversation in each state

# What a message means to a repair: its role and whether it is cut short, or that it must go.
SYMBOLS = [(role, fault) for role in ROLES for fault in (SOUND, TRUNCATED)] + [("?", BLANK)]
# A message is one byte: its role and its fault.
CODES = {(role, fault): i for i, (role, fault) in enumerate((r, f) for r in ROLES for f in (SOUND, TRUNCATED, BLANK, DUPLICATE))}
TO_SYMBOL = bytes(SYMBOLS.index((role, fault)) if (role, fault) in SYMBOLS else len(SYMBOLS) - 1 for role, fault in CODES)
TO_ROLE = "".join(role for role, _ in CODES).encode()


def moves(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """Edits that take in a message: letter, cost and next state."""
    role, fault = SYMBOLS[symbol]
    yield "D", DELETE, state
    if fault == BLANK:
        return
    extra = int(fault == TRUNCATED)
    if role == DUE[state]:
        yield "K", KEEP + extra, REACHED[role]
    elif role == "s" and state == START:
        yield "K", KEEP + extra, SYSTEM
    yield "R", REROLE + extra, REACHED[DUE[state]]


def before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """What the rest costs from each state before a message, given the costs after it."""
    found = [min(cost + costs[state] for _, cost, state in moves(start, symbol)) for start in STATES]
    for _ in STATES:  # insertions may follow each other
        found = [min(found[s], INSERT + found[REACHED[DUE[s]]]) for s in STATES]
    return tuple(found)


class Blocks:
    """For every vector of costs and block of messages: the vector before it, and what was taken off."""

    def __init__(self):
        self.vectors, steps, taken = [END], [], []
        for vector in self.vectors:  # grows while new vectors turn up
            costs = [before(vector, symbol) for symbol in range(len(SYMBOLS))]
            least = [min(c) for c in costs]
            reduced = [tuple(x - low for x in c) for c, low in zip(costs, least, strict=True)]
            self.vectors += [v for v in dict.fromkeys(reduced) if v not in self.vectors]
            steps.append([self.vectors.index(v) for v in reduced])
            taken.append(least)
        self.step, self.taken = np.array(steps), np.array(taken)
        block, total = self.step, self.taken
        for _ in range(BLOCK - 1):  # one more message in front of the blocks so far
            total = (total[:, None, :] + self.taken[block].transpose(0, 2, 1)).reshape(len(block), -1)
            block = self.step[block].transpose(0, 2, 1).reshape(len(block), -1)
        self.block_step, self.block_taken = block.tolist(), total.tolist()
        self.powers = len(SYMBOLS) ** np.arange(BLOCK)[::-1]

    @cache
    def trace(self, vector: int, symbols: bytes, state: int) -> tuple[str, tuple[str, ...], int]:
        """Edits of one block from ``state``, the messages each leaves, and the state after it.

        ``vector`` holds the costs after the block; the block is expanded back from there.
        Of edits that cost the same, the one with the smallest letter is taken.
        """
        after = [self.vectors[vector]]
        for symbol in reversed(symbols):
            after.append(before(after[-1], symbol))
        audit, left, inserted = "", [], ""
        for symbol in symbols:
            costs = after.pop()
            while True:
                edits = [(letter, cost + after[-1][to], to) for letter, cost, to in moves(state, symbol)]
                due = DUE[state]
                edits.append(("I", INSERT + costs[REACHED[due]], REACHED[due]))
                letter, _, to = min(e for e in edits if e[1] == costs[state])
                audit, state = audit + letter, to
                if letter != "I":
                    break
                inserted += due
            left.append(inserted + {"K": "K", "D": "", "R": due.upper()}[letter])
            inserted = ""
        return audit, tuple(left), state

    def repair(self, symbols: bytes) -> tuple[int, str, list[str]]:
        """Cost, edits, and what stands in place of each message.

        There, K is the message itself, U and A the message as a user's or an
        assistant's, and u and a an inserted one.
        """
        whole = len(symbols) - len(symbols) % BLOCK
        vector, cost, kept = 0, 0, [0]
        for symbol in reversed(symbols[whole:]):
            cost += int(self.taken[vector, symbol])
            vector = int(self.step[vector, symbol])
        kept.append(vector)
        numbers = np.frombuffer(symbols[:whole], np.uint8).reshape(-1, BLOCK).astype(np.int64) @ self.powers
        for number in numbers[::-1].tolist():
            cost += self.block_taken[vector][number]
            vector = self.block_step[vector][number]
            kept.append(vector)
        cost += self.vectors[vector][START]
        kept.pop()
        state, audit, left = START, [], []
        for start in range(0, len(symbols), BLOCK):
            edits, messages, state = self.trace(kept.pop(), symbols[start:start + BLOCK], state)
            audit.append(edits)
            left += messages
        while END[state]:
            audit.append("I")
            left[-1] += DUE[state]
            state = REACHED[DUE[state]]
        return cost, "".join(audit), left


@cache
def blocks() -> Blocks:
    return Blocks()


def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of each conversation in the row of its first stretch, and what each stretch becomes."""
    repair = blocks().repair
    for batch in batches:
        rows = []
        for conv_id, stretches in zip(batch.column("conv_id").to_pylist(), batch.column("stretches").to_pylist(), strict=True):
            codes = b"".join(bytes.fromhex(s["codes"]) for s in stretches)
            roles = codes.translate(TO_ROLE.ljust(256))
            faults = [sum(codes.count(CODES[r, fault]) for r in ROLES) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            illegal = len(codes) - 1 - sum(map(roles.count, (b"su", b"ua", b"au")))
            cost, audit, left = repair(codes.translate(TO_SYMBOL.ljust(256)))
            figures, at = (*faults, illegal, cost, audit), 0
            for stretch in stretches:
                size = len(stretch["codes"]) // 2
                rows.append((conv_id, *figures, stretch["start"], ",".join(left[at:at + size])))
                figures, at = (None,) * 6, at + size
        names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "start", "left"]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        types = [*[pa.int64()] * 6, pa.string(), pa.int64(), pa.string()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conversations, repaired) for messages with conv_id, turn, role and text.

    ``conversations`` has one row per conv_id: gaps (turn numbers left out
    between the first and the last), the number of blank, duplicate (role and
    text seen earlier) and truncated messages (not ending in ``.``, ``!`` or
    ``?``), each counted under its first fault, illegal (neighbours whose roles
    may not follow each other), cost of the repair, and audit: the edits in order
    as K(eep), R(erole), D(elete) and I(nsert). Deleting costs 3, the others but
    keeping 2, and a truncated message that stays 1 more.

    ``repaired`` has the messages left: conv_id, place (their order), role, text.

    Messages stand in the order of their turn, null first, then of role and
    text. A null role is none of the three, a null text is blank. Messages
    without conv_id form one conversation. Other columns are ignored.

    One sorted table spreads long conversations over many tasks. What meets in
    one task is one byte per message and the edits.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    keys = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "row"]
    rows = settle(messages.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
                  .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row")
                  .withColumn("place", F.monotonically_increasing_id()), "messages")

    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    initial = F.substring("role", 1, 1)
    judged = rows.select(
        "conv_id", "place", F.when(initial.isin(*ROLES[:3]), initial).otherwise(ROLES[3]).alias("role"),
        F.when(blank, BLANK).when(ended, SOUND).otherwise(TRUNCATED).alias("fault"),
        F.unhex(F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)).alias("same"))
    first = (judged.where(F.col("fault") != BLANK).groupBy("conv_id", "same").agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    fault = F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    code = F.create_map(*[F.lit(x) for (r, f), i in CODES.items() for x in (r + f, f"{i:02x}")])
    coded = judged.join(first, "place", "left").select("conv_id", "place", code[F.concat("role", fault)].alias("code"))
    # The messages of one conversation in one part of the sorted table follow each other without a gap.
    stretches = (coded.groupBy("conv_id", F.shiftright("place", 33).alias("part"))
                 .agg(F.min("place").alias("start"), F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes"))
                 .select("conv_id", F.struct("start", F.array_join("codes.code", "").alias("codes")).alias("stretch")))
    plans = settle(stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list("stretch")).alias("stretches"))
                   .mapInArrow(plan, "conv_id long, blank long, duplicate long, truncated long, "
                               "illegal long, cost long, audit string, start long, left string"), "repairs")

    turns = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    conversations = (plans.where("audit IS NOT NULL").drop("start", "left").alias("p")
                     .join(turns.alias("t"), F.col("p.conv_id").eqNullSafe(F.col("t.conv_id")))
                     .select("p.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    left = (plans.select("start", F.posexplode(F.split("left", ","))).where("col <> ''")
            .select((F.col("start") + F.col("pos")).alias("place"), F.col("col").alias("left")))
    speaker = F.when(F.col("col") == "K", F.col("role")).when(F.lower("col") == "u", "user").otherwise("assistant")
    repaired = (rows.join(left, "place").select("conv_id", "place", "role", "text", F.posexplode(F.split("left", "")))
                .select("conv_id", F.struct("place", F.col("pos").alias("step")).alias("place"), speaker.alias("role"),
                        F.when(F.col("col").isin("u", "a"), "").otherwise(F.col("text")).alias("text")))
    return conversations, repaired


def digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple[int | None, str]]:
        lines = (line for batch in batches for line in zip(*(c.to_pylist() for c in batch.columns[:2]), strict=True))
        for conv_id, group in groupby(lines, key=itemgetter(0)):
            digest = hashlib.sha256(next(group)[1].encode())
            for _, line in group:
                digest.update(b"\n" + line.encode())
            yield conv_id, digest.hexdigest()

    for some in batched(digests(), 10_000):
        ids, found = zip(*some, strict=True)
        yield pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "sha256": pa.array(found)})


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines.

    A digest takes in its text in order, so one task reads each conversation,
    one batch of messages at a time.
    """
    lines = repaired.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "place")
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(digest_lines, "conv_id long, sha256 string"))
