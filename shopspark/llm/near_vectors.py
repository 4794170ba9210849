"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, so a cosine is a distance. Each of several
tables projects them on random normal directions and cuts every projection
into steps of a fixed width; vectors that fall into the same steps share a
bucket. Within a bucket all pairs are compared by their exact cosine, in blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.graph import block_pairs, in_blocks, lowest_linked, sorted_groups
from shopspark.llm.hashing import BASE, mix, powers
from shopspark.operators.components import connected_components, settle

TABLES, DIRECTIONS, WIDTH, SEED = 32, 16, 2.0, 5


def usable(vector: Column) -> Column:
    """Not null, not empty, and without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def bucket_numbers(vectors: np.ndarray) -> np.ndarray:
    """The bucket of every vector in every table, as one number each."""
    draw = np.random.default_rng(SEED)
    shifts = draw.uniform(0, WIDTH, TABLES * DIRECTIONS)
    directions = draw.standard_normal((vectors.shape[1], TABLES * DIRECTIONS))
    steps = np.floor((vectors @ directions + shifts) / WIDTH).astype(np.int64).view(np.uint64)
    weighted = (steps * powers(int(BASE), TABLES * DIRECTIONS)).reshape(len(vectors), TABLES, DIRECTIONS)
    return mix(weighted.sum(axis=2, dtype=np.uint64)).view(np.int64)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            numbers = bucket_numbers(unit_rows(matrix(batch.column("embedding"))))
            yield pa.record_batch({"class_id": batch.column("class_id"), "label": batch.column("label"),
                                   "buckets": pa.FixedSizeListArray.from_arrays(numbers.ravel(), TABLES)
                                   .cast(pa.list_(pa.int64()))})


def compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per vector of a pair of blocks: vectors linked here for the first time, and the smallest one reached."""
        for group in sorted_groups(batches, ["label", "place", "bucket", "low", "high"]):
            low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
            ids = group.column("class_id").to_numpy()
            if len(ids) < 2:
                continue
            vectors = unit_rows(matrix(group.column("embedding")))
            linked = vectors @ vectors.T >= cosine
            np.fill_diagonal(linked, False)
            if low != high:  # pairs within one block have a group of their own
                block = group.column("block").to_numpy()
                linked &= block[:, None] != block[None, :]
            if not linked.any():
                continue
            numbers, place = bucket_numbers(vectors), group.column("place")[0].as_py()
            for earlier in range(place):  # counted in the first table that holds both
                linked &= numbers[:, None, earlier] != numbers[None, :, earlier]
            found = linked.any(axis=1)
            order = np.argsort(ids)
            root = np.empty(len(ids), np.int64)
            root[order] = ids[order][lowest_linked(linked[np.ix_(order, order)])]
            copies = group.column("copies").to_numpy().astype(np.float64)
            yield pa.record_batch({"a": ids[found], "b": root[found],
                                   "links": (linked @ copies)[found].astype(np.int64)})
    return run


def near_vectors(embeddings: DataFrame, cosine: float = 0.98, budget: int = 1000) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``embeddings`` (vec_id, embedding, label).

    Vectors of one label are linked when their cosine, in double precision, is
    at least ``cosine``. n_links counts the other vectors linked directly;
    component_id is the smallest vec_id reachable by links. Vectors that are
    null, empty, zero or hold null or non-finite components, and those without
    a label, are linked with nothing; so are rows without vec_id, which have no
    component and are kept. Rows that repeat a vector count as vectors of
    their own. Other columns are ignored.

    Equal vectors are joined before any comparison. At cosine 0.98 two vectors
    share none of the 32 tables with probability 6e-5. A pair in several
    tables is counted in the first. ``budget`` is the number of vectors in one
    block.
    """
    rows = embeddings.select("vec_id", F.col("label").cast("long").alias("label"),
                             F.xxhash64("label", "embedding").alias("class_id"), "embedding")
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    valid = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    valid = valid.where(length > 0)
    classes = settle(valid.groupBy("class_id").agg(
        F.min("vec_id").alias("first_vec"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "vector_classes")

    hashed = (classes.mapInArrow(hash_vectors, "class_id long, label long, buckets array<long>")
              .select("class_id", "label", F.posexplode("buckets").alias("place", "bucket")))
    shared = hashed.groupBy("label", "place", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = shared.withColumn("group_id", F.xxhash64("label", "place", "bucket")).drop("size")
    members = in_blocks(hashed.join(shared, ["label", "place", "bucket"]).withColumn("one", F.lit(1)),
                        "group_id", "class_id", "one", budget)
    keys = ["label", "place", "bucket", "low", "high"]
    pairs = (block_pairs(members).drop("one", "group_id", "label").join(classes.drop("first_vec"), "class_id")
             .repartition(*keys).sortWithinPartitions(*keys))
    found = settle(pairs.mapInArrow(compare(cosine), "a long, b long, links long"), "vector_links")

    roots = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    grouped = (classes.select("class_id", "first_vec", "copies").join(counts, "class_id", "left")
               .join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
               .withColumn("root", F.coalesce("root", "class_id")))
    named = grouped.groupBy("root").agg(F.min("first_vec").alias("component_id"))
    result = grouped.join(named, "root").select(
        "class_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = F.col("vec_id").isNull()
    return (rows.select("vec_id", "class_id").join(result, "class_id", "left")
            .select("vec_id", F.when(alone, 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(~alone, F.coalesce("component_id", "vec_id")).cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def group_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return near_vectors(spark.read.parquet(f"{location}/embeddings.parquet"))
