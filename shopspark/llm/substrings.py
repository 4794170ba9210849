"""Cut passages that an earlier document already has, byte by byte.

The suffixes of all texts are ordered only as deep as the shortest passage
that counts (50 bytes), by most-significant-digit passes: each pass groups what
is still equal by one more digit, drops what stands alone, and the groups left
after the last digit are exactly the repeated 50-byte strings.

To keep the first pass small, neighbouring suffixes travel together. The first
digit of a suffix is the lowest hash among the 24-byte pieces within its 50
bytes; a run of suffixes with the same digit is one row with one hash for all
its bytes. Runs that are equal as a whole are settled at once. Only where runs
share the digit but differ does the second pass look at single 50-byte strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.hashing import CHUNK, mix, prefix_sums, ragged, range_hashes
from shopspark.operators.components import settle

PIECE = 24
DIGITS = "digit long, run long, doc_id long, sure boolean"


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def suffix_runs(text: bytes, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of suffixes with one first digit: (offset, prefix sums, first, end, digit, hash of the run's bytes).

    Long texts come in parts; runs end at the parts' edges, which the second
    pass makes up for.
    """
    for offset in range(0, len(text) - size + 1, CHUNK):
        data = np.frombuffer(text, np.uint8, min(CHUNK + size - 1, len(text) - offset), offset)
        sums, places = prefix_sums(data), np.arange(len(data) - PIECE + 1)
        digit = lowest(range_hashes(sums, places, places + PIECE), size - PIECE + 1)
        first = np.flatnonzero(np.append(True, digit[1:] != digit[:-1]))
        end = np.append(first[1:], len(digit))
        yield offset, sums, first, end, digit[first], range_hashes(sums, first, end + (size - 1))


def digit_rows(digits: list[np.ndarray], runs: list[np.ndarray], docs: list[int]) -> pa.RecordBatch:
    """Rows for one pass. Of equal rows only that of the smallest document competes; the others are sure repeats."""
    digit = np.concatenate([np.empty(0, np.uint64), *digits])
    run = np.concatenate([np.empty(0, np.uint64), *runs])
    doc = np.repeat(np.array(docs, np.int64), [len(x) for x in runs])
    order = np.lexsort((doc, run, digit))
    digit, run, doc = digit[order], run[order], doc[order]
    starts = np.ones(len(run), bool)
    starts[1:] = (run[1:] != run[:-1]) | (digit[1:] != digit[:-1])
    again = ~starts
    again[1:] &= doc[1:] == doc[:-1]  # a second time in one document adds nothing
    leader = doc[np.maximum.accumulate(np.where(starts, np.arange(len(doc)), 0))] if len(doc) else doc
    sure = ~starts & (doc != leader)
    digit = np.where(sure, mix(run ^ doc.view(np.uint64)), digit)  # spread: they need no comparison
    keep = ~again
    return pa.record_batch({"digit": digit[keep].view(np.int64), "run": run[keep].view(np.int64),
                            "doc_id": doc[keep], "sure": sure[keep]})


def first_digits(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digits, runs, docs, held = [], [], [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                for _, _, _, _, digit, whole in suffix_runs(text.as_py() or b"", size):
                    digits.append(digit)
                    runs.append(whole)
                    docs.append(doc)
                    held += len(digit)
                if held > 1_000_000:
                    yield digit_rows(digits, runs, docs)
                    digits, runs, docs, held = [], [], [], 0
            yield digit_rows(digits, runs, docs)
    return run


def settle_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What one pass decides, from rows sorted by digit, run and document.

    A run that a smaller document has is a repeat. The first document of a run
    is left ``open`` when its digit has other runs. Only the last run of a
    batch is carried on, so a digit may have any number of rows.
    """
    digit, run, doc = (np.empty(0, np.int64) for _ in range(3))
    shared_before = told = False
    for batch in batches:
        if not batch.num_rows:
            continue
        sure = np.append(np.zeros(len(doc), bool), batch.column("sure").to_numpy(zero_copy_only=False))
        digit = np.append(digit, batch.column("digit").to_numpy())
        run = np.append(run, batch.column("run").to_numpy())
        doc = np.append(doc, batch.column("doc_id").to_numpy())
        starts = np.ones(len(run), bool)
        starts[1:] = (run[1:] != run[:-1]) | (digit[1:] != digit[:-1])
        first = np.flatnonzero(starts)
        joined = digit[first][1:] == digit[first][:-1]
        before, after = np.append(shared_before, joined), np.append(joined, False)
        opened = (before | after) & ~sure[first]
        opened[0] &= not told
        leader = doc[first][np.cumsum(starts) - 1]
        repeat = sure | (~starts & (doc != leader))
        left = first[opened]
        yield pa.record_batch({"doc_id": np.append(doc[repeat], doc[left]), "run": np.append(run[repeat], run[left]),
                               "open": np.append(np.zeros(repeat.sum(), bool), np.ones(len(left), bool))})
        told = bool(opened[-1]) or (len(first) == 1 and told)
        last = first[-1]
        shared_before = bool(before[-1])
        digit, run, doc = digit[last:last + 1], run[last:last + 1], doc[last:last + 1]


def one_pass(rows: DataFrame, name: str) -> DataFrame:
    order = ["digit", "run", "doc_id"]
    return settle(rows.repartition("digit").sortWithinPartitions(*order)
                  .mapInArrow(settle_groups, "doc_id long, run long, open boolean"), name)


def numbers(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False).view(np.uint64) if value.is_valid else np.empty(0, np.uint64)


def second_digits(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every single string of the open runs."""
        for batch in batches:
            strings, docs, held = [], [], 0
            for doc, text, opened in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()),
                                         batch.column("opened"), strict=True):
                wanted = numbers(opened)
                for _, sums, first, end, _, whole in suffix_runs(text.as_py(), size):
                    chosen = np.isin(whole, wanted)
                    places = ragged(first[chosen], (end - first)[chosen])
                    strings.append(range_hashes(sums, places, places + size))
                    docs.append(doc)
                    held += len(places)
                if held > 1_000_000:
                    yield digit_rows(strings, strings, docs)
                    strings, docs, held = [], [], 0
            yield digit_rows(strings, strings, docs)
    return run


def covered_spans(text: bytes, size: int, runs: np.ndarray, opened: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Maximal covered stretches as rows (start, end)."""
    starts, ends = [], []
    for offset, sums, first, end, _, whole in suffix_runs(text, size) if len(runs) or len(strings) else ():
        repeated = np.isin(whole, runs)
        starts.append(first[repeated] + offset)
        ends.append(end[repeated] + offset + size - 1)
        chosen = np.isin(whole, opened)
        places = ragged(first[chosen], (end - first)[chosen])
        places = places[np.isin(range_hashes(sums, places, places + size), strings)]
        starts.append(places + offset)
        ends.append(places + offset + size)
    begin = np.concatenate([np.empty(0, np.int64), *starts])
    if not len(begin):
        return np.empty((0, 2), np.int64)
    order = np.argsort(begin, kind="stable")
    begin, stop = begin[order], np.maximum.accumulate(np.concatenate(ends)[order])
    fresh = np.append(True, begin[1:] > stop[:-1])
    return np.stack([begin[fresh], stop[np.append(np.flatnonzero(fresh)[1:] - 1, len(stop) - 1)]], axis=1)


def cutter(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, lengths = [], [], []
            for value, runs, opened, strings in zip(*[batch.column(c) for c in ("text", "runs", "opened", "strings")], strict=True):
                text = (value.as_py() or "").encode()
                found = covered_spans(text, size, numbers(runs), numbers(opened), numbers(strings))
                edges = [0, *found.ravel().tolist(), len(text)]
                kept.append(b"".join([text[a:b] for a, b in zip(edges[0::2], edges[1::2], strict=True)]))
                spans.append([{"start": a, "end": b} for a, b in found.tolist()])
                lengths.append(len(text))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(lengths, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})
    return run


def remove_repeated_strings(documents: DataFrame, size: int = 50) -> DataFrame:
    """doc_id, n_bytes, spans (removed start and end, in bytes) and kept (the remaining bytes) of every row.

    A byte goes when it lies in a string of ``size`` bytes that also starts in a
    document with a smaller doc_id; overlaps count, and texts are judged as they
    came. Null texts count as empty, shorter texts stay whole. Rows that share
    a doc_id are no source for each other. Rows without doc_id stay whole and
    are no source. Cuts may fall inside a character, so ``kept`` is binary.
    Other columns are ignored. ``size`` must be at least 24.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= size))
    coarse = one_pass(known.mapInArrow(first_digits(size), DIGITS), "suffix_runs")
    marks = coarse.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set(F.when(~F.col("open"), F.col("run"))).alias("runs"),
        F.collect_set(F.when(F.col("open"), F.col("run"))).alias("opened"))
    unsettled = known.join(marks.where(F.size("opened") > 0), F.col("doc_id") == F.col("_doc"))
    fine = one_pass(unsettled.mapInArrow(second_digits(size), DIGITS), "suffix_strings")
    strings = fine.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("run").alias("strings"))
    return (texts.join(marks.join(strings, "_doc", "left"), F.col("doc_id") == F.col("_doc"), "left")
            .mapInArrow(cutter(size), "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))


def deduplicate_strings(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every stored document without passages of earlier ones, as sizes and a checksum."""
    cut = remove_repeated_strings(spark.read.parquet(f"{location}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
