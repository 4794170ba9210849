"""Number of byte-pair tokens of texts, without their ids.

A text is split into pieces, and each piece starts as its single bytes. The
neighbours that stand first in the list of merges are joined until no listed
pair is left. A heap gives the next pair and a linked list its neighbours, so a
piece of any length takes little more than linear time. Each merge leaves one
symbol less: the count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER = "byte_bpe_50k.json"
# How byte-level BPE splits a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_PIECES = 400_000
LONG_PIECE = 100
LONG_TEXT = 1_000_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Bytes that Latin-1 prints stand for themselves; the others take the letters from U+0100 on.
    """
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printed]
    return {byte: chr(byte) for byte in printed} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class TokenCounter(dict):
    """Token counts of pieces, worked out when first asked for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        if rules["model"]["type"] != "BPE" or (rules["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} does not hold a byte-level BPE vocabulary")
        merges = (pair.split(" ") if isinstance(pair, str) else pair for pair in rules["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.letters = byte_letters()
        # Strings of added tokens are one token each wherever they stand in a text.
        added = sorted((token["content"] for token in rules["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def __missing__(self, piece: str) -> int:
        count = self.merge(piece)
        if len(piece) <= LONG_PIECE:
            self[piece] = count
        return count

    def merge(self, piece: str) -> int:
        symbols = list(piece.encode().decode("latin-1").translate(self.letters))
        ranks, size, merges = self.ranks, len(symbols), 0
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(ranks[pair], at) for at, pair in enumerate(pairwise(symbols)) if pair in ranks]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            other = after[at]
            # The pair may be gone: one of its symbols was joined with another since.
            if other == size or ranks.get((symbols[at], symbols[other])) != rank:
                continue
            merges += 1
            symbols[at] += symbols[other]
            symbols[other] = ""
            last = after[at] = after[other]
            if last < size:
                before[last] = at
                if (rank := ranks.get((symbols[at], symbols[last]))) is not None:
                    heappush(heap, (rank, at))
            if (first := before[at]) >= 0 and (rank := ranks.get((symbols[first], symbols[at]))) is not None:
                heappush(heap, (rank, first))
        return size - merges

    def count(self, text: str) -> int:
        if len(self) > KNOWN_PIECES:
            self.clear()
        total, parts = 0, [text]
        if self.added and self.added.search(text):
            parts = self.added.split(text)
            total = len(parts) - 1
        for part in parts:
            pieces = PIECES.findall(part) if len(part) < LONG_TEXT else (m[0] for m in PIECES.finditer(part))
            total += sum(map(self.__getitem__, pieces))
        return total


@cache
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents``.

    n_bytes is the length in UTF-8. Null and empty texts have no bytes and no
    tokens; rows that repeat are counted each; other columns are ignored.
    ``tokenizer`` is a JSON file of a byte-level BPE vocabulary, by default the
    one in the folder that TOKENIZER_DIR names; workers read it at the same path.
    Added tokens that a text spells out count as one; none are put around it.

    Nothing is shuffled. A piece without any break, such as a long run of
    letters, takes some 300 bytes of memory for each of its bytes.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(path).count
        for batch in batches:
            counts = [count(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                   "n_tokens": pa.array(counts, pa.int64())})

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                            text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def count_stored_documents(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of all stored documents, and which exceed a context of 1,024 tokens."""
    counts = count_tokens(spark.read.parquet(f"{location}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
