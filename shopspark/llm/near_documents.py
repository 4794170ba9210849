"""Near-duplicate documents by word-shingle similarity.

A document is the set of its five-word shingles. Each distinct set gets a
sketch by fast similarity sketching: in every round each shingle falls into one
bin, drawn by a hash of shingle and round; the first rounds draw bins at
random, the later ones fill bin after bin, so no coordinate stays empty. The
share of equal coordinates estimates the similarity of two sets, and bands of
coordinates bring similar sets together. Sets that share a band, directly or
through others, form a cluster, and within a cluster all pairs are compared on
their full sets, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.graph import block_pairs, in_blocks, lowest_linked, sorted_groups
from shopspark.llm.hashing import BASE, mix, powers, shingle_sets
from shopspark.operators.components import connected_components, settle

BANDS, ROWS = 32, 7
EMPTY = np.uint64(2**64 - 1)
TEXTS_AT_ONCE = 500


def sketches(shingles: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per non-empty set; ``shingles`` holds the sets one after another."""
    out = np.full(len(sizes) * bins, EMPTY)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(2 * bins):
        drawn = mix(shingles + np.uint64((turn + 1) * int(BASE) % 2**64))
        place = ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) \
            if turn < bins else np.full(len(drawn), turn - bins)
        np.minimum.at(out, owner * bins + place, np.uint64(turn << 54) | (drawn >> np.uint64(10)))
        open_sets = (out.reshape(-1, bins) == EMPTY).any(axis=1)
        keep = open_sets[owner]
        if not keep.all():
            shingles, owner = shingles[keep], owner[keep]
        if not len(owner):
            break
    return out.reshape(-1, bins)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def set_numbers(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number per non-empty set, equal for equal sets."""
    starts = np.cumsum(sizes) - sizes
    sums = np.add.reduceat(mix(shingles ^ BASE), starts) if len(sizes) else np.empty(0, np.uint64)
    return mix(sums + sizes.astype(np.uint64)).view(np.int64)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = powers(int(BASE), BANDS * ROWS)
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            shingles, sizes = shingle_sets(as_bytes(part.column("text")))
            full = sizes > 0
            numbers, bands = np.zeros(len(sizes), np.int64), np.zeros((len(sizes), BANDS), np.int64)
            if full.any():
                numbers[full] = set_numbers(shingles, sizes[full])
                parts = (sketches(shingles, sizes[full], BANDS * ROWS) * weights).reshape(-1, BANDS, ROWS)
                bands[full] = mix(parts.sum(axis=2, dtype=np.uint64)).view(np.int64)
            yield pa.record_batch({
                "doc_id": part.column("doc_id").cast(pa.int64()), "n_shingles": sizes,
                "set_id": pa.array(numbers, mask=~full),
                "bands": pa.FixedSizeListArray.from_arrays(bands.ravel(), BANDS).cast(pa.list_(pa.int64()))})


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each document as bytes; rows whose text is not the expected set are left out."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            shingles, sizes = shingle_sets(as_bytes(part.column("text")))
            ends = np.cumsum(sizes)
            numbers = np.zeros(len(sizes), np.int64)
            numbers[sizes > 0] = set_numbers(shingles, sizes[sizes > 0])
            sets = [shingles[end - size:end].tobytes() for end, size in zip(ends, sizes, strict=True)]
            out = part.drop_columns(["text"]).append_column("shingles", pa.array(sets, pa.binary()))
            yield out.filter(pa.array(numbers == part.column("set_id").to_numpy()))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    values = np.concatenate([*left, *right])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    common = count > 1  # a shingle of one set adds to no intersection
    number = np.cumsum(common) - 1
    keep = common[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    width = max(256, 8_000_000 // (len(left) + len(right)))
    for begin in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [begin, begin + width])
        grid = np.zeros((len(left) + len(right), width), np.float32)
        grid[row[a:b], column[a:b] - begin] = 1
        shared += grid[:len(left)] @ grid[len(left):].T
    return shared


def compare(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within one pair of blocks, as (set, smallest set it reaches there)."""
        for group in sorted_groups(batches, ["cluster", "low", "high"]):
            ids, first = np.unique(group.column("set_id").to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            sets = [np.frombuffer(group.column("shingles")[int(i)].as_py(), np.uint64) for i in first]
            sizes = np.array([len(s) for s in sets], np.float64)
            shared = shared_counts(sets, sets)
            linked = 100 * shared >= threshold * (sizes[:, None] + sizes[None, :] - shared)
            root = lowest_linked(linked)
            moved = root != np.arange(len(ids))
            yield pa.record_batch({"a": ids[moved], "b": ids[root[moved]]})
    return run


def near_duplicates(documents: DataFrame, percent: int = 80, budget: int = 200_000) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``documents`` (doc_id, text).

    Documents are linked when 100 * shared shingles >= ``percent`` * all
    shingles of the two; component_id is the smallest doc_id reachable by
    links and kept marks the document that bears it. Null, empty and blank
    texts have no shingles and are linked with nothing, as are rows without
    doc_id, which are all kept. Rows that repeat a text are one set; rows that
    repeat doc_id and text are all marked alike. Other columns are ignored.

    Equal sets are joined before any comparison, so copies cost one row each.
    Two sets at similarity 0.85 share no band with probability 4e-6, at 0.8
    with 5e-4. ``budget`` is the number of shingles in one block.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = settle(texts.mapInArrow(sign, "doc_id long, n_shingles long, set_id long, bands array<long>"), "sketches")
    known = signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    sets = known.groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("size"))

    banded = known.select("set_id", F.posexplode("bands").alias("band", "value")).distinct()
    heads = banded.groupBy("band", "value").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b < last")
    near = banded.join(heads, ["band", "value"]).select(F.col("set_id").alias("a"), "b")
    clusters = connected_components(near).withColumnsRenamed({"node": "set_id", "root": "cluster"})

    dealt = in_blocks(clusters.join(sets, "set_id").withColumn("weight", F.col("size") + 100),
                      "cluster", "set_id", "weight", budget)
    members = (texts.join(dealt.select(F.col("first_doc").alias("doc_id"), "set_id", "cluster", "block", "blocks"), "doc_id")
               .select("text", "set_id", "cluster", "block", "blocks")
               .mapInArrow(full_sets, "set_id long, cluster long, block int, blocks int, shingles binary"))
    pairs = block_pairs(members).repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
    links = connected_components(pairs.mapInArrow(compare(percent), "a long, b long"))

    grouped = sets.join(links, sets["set_id"] == links["node"], "left").select(
        "set_id", "first_doc", F.coalesce("root", "set_id").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = grouped.join(named, "root").select("set_id", "component_id")
    return (signed.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def group_documents(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of all stored documents, at 85 percent shared shingles."""
    return near_duplicates(spark.read.parquet(f"{location}/documents.parquet"), percent=85)
