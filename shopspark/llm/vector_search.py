"""Exact top-k search by inner product, as a Voronoi join.

Pivots cut space into cells, and every vector belongs to the cell of its nearest
pivot. A cell is summed up by its size, its radius and the distances of its
vectors nearest to the pivot. For a pivot p and a vector x at distance d from
it, a query q scores x between q.p - |q|d and q.p + |q|d. So the summaries alone
tell a score that k vectors reach for sure, and which cells can hold a better
one. A query joins only the groups of those cells. Queries are the smaller side,
so they are what is copied: each vector moves once, into a block of its cell,
and the block ranks the queries that stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopspark.llm.near_vectors import matrix, usable
from shopspark.operators.components import settle

FOUND = "query_id long, vec_id long, score long"
SLICE = 256  # queries that are scored at once


def fit(vectors: np.ndarray, width: int) -> np.ndarray:
    """Rows cut or zero-filled to ``width`` components: an inner product ends with the shorter vector."""
    out = np.zeros((len(vectors), width))
    shared = min(width, vectors.shape[1])
    out[:, :shared] = vectors[:, :shared]
    return out


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def top_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest scores of each row, ties to the smaller id; ``ids`` ascend."""
    if scores.shape[1] > 4 * k:  # sort only what reaches the k-th highest score, ties included
        limit = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        row, column = np.nonzero(scores >= limit[:, None])
    else:
        row, column = (x.ravel() for x in np.indices(scores.shape))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def nearest_cell(centres: np.ndarray):
    """Adds to vectors the cell of their nearest pivot and the distance ``apart`` from it."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("v"))
            wide = max(centres.shape[1], points.shape[1])
            points, pivots = fit(points, wide), fit(centres, wide)
            cell = ((pivots * pivots).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "v": batch.column("v"), "cell": cell.astype(np.int32),
                                   "apart": lengths(points - pivots[cell])})
    return assign


def promising_cells(centres: np.ndarray, radius: np.ndarray, nearest: np.ndarray, needed: int):
    """Adds to queries the cells that can hold one of their best vectors.

    ``nearest`` has each cell's smallest distances, filled up with infinity;
    ``needed`` of its vectors must surely score more before a cell is left out.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("v"))
            middle, size = fit(points, centres.shape[1]) @ centres.T, lengths(points)[:, None]
            floor = np.full(len(points), -np.inf)
            for start in range(0, len(points), SLICE):
                part = slice(start, start + SLICE)
                with np.errstate(invalid="ignore"):  # a zero query times infinity
                    sure = (middle[part, :, None] - size[part, :, None] * nearest).reshape(-1, nearest.size)
                sure = np.where(np.isnan(sure), -np.inf, sure)
                if needed <= sure.shape[1]:
                    floor[part] = -np.partition(-sure, needed - 1, axis=1)[:, needed - 1]
            # A hair lower, so that rounding never leaves a cell out.
            slack = 1e-9 * (np.abs(middle) + size * radius) + 1e-6
            row, cell = np.nonzero((middle + size * radius + slack >= floor[:, None]) & (radius >= 0))
            ends = np.searchsorted(row, np.arange(len(points) + 1)).astype(np.int32)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "v": batch.column("v"),
                                   "cells": pa.ListArray.from_arrays(ends, cell.astype(np.int32))})
    return choose


def rank_in_blocks(k: int):
    """The ``k`` best vectors of a block for every query that follows it.

    Rows come sorted by cell and block, vectors before queries. A task holds
    one block of vectors; queries stream past it.
    """
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ids, points = None, [], None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "block", "asks")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if start == end:
                    continue
                rows, here = batch.slice(start, end - start), tuple(keys[:2, start])
                if here != block:
                    block, held, ids = here, [], None
                if not keys[2, start]:
                    held.append(rows)
                    continue
                if ids is None:
                    table = pa.Table.from_batches(held).sort_by("vec_id") if held else rows.slice(0, 0)
                    ids, points, held = table.column("vec_id").to_numpy(), matrix(table.column("v")), []
                if not len(ids):
                    continue
                asked, wanted = rows.column("vec_id").to_numpy(), matrix(rows.column("v"))
                wide = max(wanted.shape[1], points.shape[1])
                wanted, points = fit(wanted, wide), points if points.shape[1] == wide else fit(points, wide)
                for low in range(0, len(asked), SLICE):
                    names = asked[low:low + SLICE]
                    scores = wanted[low:low + SLICE] @ points.T
                    scores[names[:, None] == ids[None, :]] = -np.inf
                    row, column = top_rows(scores, ids, k)
                    found = scores[row, column]
                    real = found > -np.inf
                    yield pa.record_batch({"query_id": names[row[real]], "vec_id": ids[column[real]],
                                           "score": found[real].astype(np.int64)})
    return rank


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, cell_size: int = 2000, most_pivots: int = 1000,
           block: int = 4000) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best vectors.

    ``vectors`` and ``queries`` have columns vec_id (long) and v (array of
    whole numbers as double). A query never finds rows with its own vec_id. Ties
    go to the smaller vec_id; a query with fewer candidates gets them all.
    Null vectors and rows without vec_id take no part. Vectors of different
    length are compared over their shared components. Rows that repeat a
    vec_id and vector count once. Scores are exact below 2**53.

    Pivots are the vectors with the lowest hash of their vec_id, one for every
    ``cell_size`` vectors and ``most_pivots`` at most, so what the driver holds
    is bounded. Cells of more than ``block`` vectors are cut into blocks. These
    numbers change how much is compared, not the result.
    """
    spark = vectors.sparkSession
    known = "vec_id IS NOT NULL AND v IS NOT NULL"
    vectors, queries = vectors.where(known).select("vec_id", "v"), queries.where(known).select("vec_id", "v").distinct()
    pivots = min(most_pivots, -(-vectors.count() // cell_size))
    if not pivots:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(pivots).collect()
    centres = np.zeros((len(chosen), max(len(row.v) for row in chosen)))
    for number, row in enumerate(chosen):
        centres[number, :len(row.v)] = row.v

    cells = settle(vectors.distinct().mapInArrow(nearest_cell(centres), "vec_id long, v array<double>, cell int, apart double"),
                   "vector_cells")
    sizes = np.zeros(len(centres), int)
    radius, nearest = np.full(len(centres), -1.0), np.full((len(centres), k + 1), np.inf)
    for row in cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).collect():
        sizes[row.cell], radius[row.cell] = row.n, row.radius
    place = F.row_number().over(W.partitionBy("cell").orderBy("apart"))
    for row in cells.select("cell", "apart", place.alias("place")).where(F.col("place") <= k + 1).collect():
        nearest[row.cell, row.place - 1] = row.apart
    # One vector more than k, because a query does not find itself. Where several vectors share
    # a vec_id, a query may have to pass over any number of them, so no cell is left out.
    shared = not cells.groupBy("vec_id").count().where("count > 1").isEmpty()
    needed = nearest.size + 1 if shared else k + 1

    blocks = np.maximum(1, -(-sizes // block))
    count = F.lit(blocks.tolist())[F.col("cell")]
    held = cells.select("cell", F.pmod(F.xxhash64("vec_id", "v"), count).cast("int").alias("block"), F.lit(False).alias("asks"),
                        "vec_id", "v")
    asked = (queries.mapInArrow(promising_cells(centres, radius, nearest, needed), "vec_id long, v array<double>, cells array<int>")
             .select("vec_id", "v", F.explode("cells").alias("cell"))
             .select("cell", F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))).alias("block"), F.lit(True).alias("asks"),
                     "vec_id", "v"))
    local = (held.unionByName(asked).repartition(int(blocks.sum()), "cell", "block").sortWithinPartitions("cell", "block", "asks")
             .mapInArrow(rank_in_blocks(k), FOUND))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others, on components scaled to 1/256 steps."""
    rows = spark.read.parquet(f"{location}/embeddings.parquet").where(usable(F.col("embedding")))
    whole = rows.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("v"))
    return search(whole, whole.where("vec_id % 50 = 0"))
