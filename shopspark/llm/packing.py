"""Pack tokenized documents into training sequences of one length.

A document longer than a sequence is first cut into full ones. What remains is
packed best-fit decreasing: the longest piece first, each into the open
sequence that it fills most tightly. A tree over remaining capacities finds
that sequence in a few steps.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.hashing import ragged
from shopspark.llm.token_counts import PIECES, TOKENIZER, byte_letters

TOKENS_AT_ONCE = 8_000_000
KNOWN_PIECES = 400_000


class Encoder:
    """Token ids of texts; the ids of pieces seen before are looked up."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        self.added = {token["content"]: token["id"] for token in rules["added_tokens"]}
        # Ids of a byte-level vocabulary follow the order of its merges, so they serve as ranks.
        ranks = {bytes(map(byte_of.get, token)): rank for token, rank in rules["model"]["vocab"].items() if token not in self.added}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_token = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if self.added else None
        self.forget()

    def split(self, text: str) -> list[str]:
        """Pieces of a text; the strings of added tokens are pieces of their own."""
        if not self.added_token or not self.added_token.search(text):
            return PIECES.findall(text)
        parts = self.added_token.split(text)
        return [piece for part in parts for piece in ([part] if part in self.added else PIECES.findall(part))]

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(1 << 20, np.uint32)
        self.starts = np.zeros(KNOWN_PIECES * 2, np.int64)
        self.used = 0

    def learn(self, piece: str) -> int:
        ids = [self.added[piece]] if piece in self.added else self.bpe.encode_ordinary(piece)
        number = len(self.known)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        if number + 2 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        self.starts[number + 1] = self.used
        self.known[piece] = number
        return number

    def encode(self, text: str) -> np.ndarray:
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        known, learn = self.known, self.learn
        pieces = self.split(text)
        numbers = np.array([known[p] if p in known else learn(p) for p in pieces], np.int64)
        starts = self.starts[numbers]
        return self.ids[ragged(starts, self.starts[numbers + 1] - starts)]


@cache
def encoder(path: str) -> Encoder:
    return Encoder(path)


class OpenSequences:
    """Open sequences by remaining capacity, in a tree that knows which capacities occur."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.held: list[list[int]] = [[] for _ in range(size + 1)]

    def change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, sequence: int, capacity: int) -> None:
        self.held[capacity].append(sequence)
        self.change(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least capacity of at least ``length``, and that capacity."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: go up to the next subtree on the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self.change(capacity, -1)
        return self.held[capacity].pop(), capacity


def best_fit(lengths: Sequence[int], size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(sequence, offset) of pieces given from long to short, and the number of sequences."""
    places, offsets, used, open_ones = [], [], 0, OpenSequences(size)
    for length in lengths:
        found = open_ones.take(length)
        sequence, capacity = found or (used, size)
        used += found is None
        places.append(sequence)
        offsets.append(size - capacity)
        if capacity > length:
            open_ones.add(sequence, capacity - length)
    return np.array(places, np.int64), np.array(offsets, np.int64), used


def packer(path: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per piece; sequences never span tasks, so their numbers start with the task's."""
        encode, sequence = encoder(path).encode, TaskContext.get().partitionId() << 40
        ids: list[np.ndarray] = []
        about: list[tuple] = []  # doc_id, start, tokens of the document

        def pack() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            order = sorted(range(len(ids)), key=lambda i: -len(ids[i]))
            places, offsets, used = best_fit([len(ids[i]) for i in order], size)
            for begin in range(0, len(order), 1000):
                part = order[begin:begin + 1000]
                docs, starts, totals = zip(*[about[i] for i in part], strict=True)
                yield pa.record_batch({
                    "doc_id": pa.array(docs, pa.int64()), "start": pa.array(starts, pa.int64()),
                    "length": pa.array([len(ids[i]) for i in part], pa.int64()),
                    "ids": pa.array([ids[i].tobytes() for i in part], pa.binary()),
                    "doc_tokens": pa.array(totals, pa.int64()),
                    "sequence_id": places[begin:begin + 1000] + sequence, "offset": offsets[begin:begin + 1000]})
            sequence += used
            ids.clear()
            about.clear()

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                tokens = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                for start in range(0, len(tokens), size):
                    ids.append(tokens[start:start + size])
                    about.append((doc_id, start, len(tokens)))
                held += len(tokens)
                if held >= TOKENS_AT_ONCE:
                    yield from pack()
                    held = 0
        if ids:
            yield from pack()
    return run


def pack_documents(documents: DataFrame, size: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: where it comes from, its ids and where it lies.

    Columns: doc_id, start (ids of the document before the piece), length, ids
    (unsigned little-endian 32-bit numbers), doc_tokens (ids of the document,
    with ``end_id`` at its end), sequence_id and offset in the sequence.
    Sequences hold at most ``size`` ids and are filled from 0 without gaps.
    Null and empty texts are one piece with only ``end_id``; rows that repeat are packed
    each; other columns are ignored. ``tokenizer`` is a JSON file of a byte-level BPE
    vocabulary, by default the one in the folder that TOKENIZER_DIR names; workers
    read it at the same path. Added tokens that a text spells out get their own ids.

    Every task packs its own rows, 8 million ids at a time, so nothing is
    shuffled and memory is bounded; only the last few sequences of each lot
    stay partly empty.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        packer(path, size, end_id), "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long")


def pack_stored_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where every piece of the stored documents lies, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{location}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
