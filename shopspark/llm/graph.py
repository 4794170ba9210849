"""Groups compared in pairs of blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: str, member: str, weight: str, budget: int) -> DataFrame:
    """Deal each group's members to blocks of about ``budget`` total weight.

    Adds ``block`` and ``blocks``. Comparing every pair of blocks compares
    every pair of members, while no task holds more than two blocks.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.sum(weight) / budget).cast("int").alias("blocks"))
    return members.join(sizes, group).withColumn(
        "block", F.pmod(F.xxhash64(F.lit(11), member), F.col("blocks")).cast("int"))


def block_pairs(dealt: DataFrame) -> DataFrame:
    """One row per pair of blocks (low, high) that a member takes part in."""
    return (dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("other", "blocks"))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of rows that agree in ``keys``, from batches sorted by them; one group is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            key = tuple(column[start] for column in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the first position that each position can reach."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, labels, len(labels)).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == labels).all():
            return labels
        labels = new
