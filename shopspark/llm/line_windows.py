"""Remove passages that repeat across documents, three lines at a time.

Every three consecutive lines with text form a window. Where the same window
occurs again, in a later document or further down, its lines go; windows
overlap, so a long repeated passage is removed as one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopspark.llm.columns import OTHERS, put_back, set_aside

WINDOW = 3


def text_lines(text: str) -> tuple[list[str], list[int]]:
    """All lines, and the positions of those that hold more than white space."""
    lines = text.split("\n")
    return lines, [i for i, line in enumerate(lines) if line and not line.isspace()]


def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, places, hashes = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            lines, full = text_lines(text or "")
            for at in range(len(full) - WINDOW + 1):
                passage = "\n".join([lines[i].strip() for i in full[at:at + WINDOW]])
                rows.append(row)
                places.append(at)
                hashes.append(xxhash.xxh3_64_intdigest(passage) - 2**63)
        rows = pa.array(rows, pa.int64())
        yield pa.record_batch({"doc_id": batch.column("doc_id").take(rows), "text_key": batch.column("text_key").take(rows),
                               "place": pa.array(places, pa.int32()), "passage": pa.array(hashes, pa.int64())})


def covered(full: list[int], places: list[int]) -> set[int]:
    """Positions of the lines in the windows at ``places``."""
    return {full[at + step] for at in places for step in range(WINDOW)}


def cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, known, again, first in zip(*(batch.column(c).to_pylist() for c in ("text", "known", "again", "first")), strict=True):
            gone = set()
            if known or again:
                lines, full = text_lines(text)
                gone = covered(full, known) | (covered(full, again) - covered(full, first))
                text = "\n".join([line for i, line in enumerate(lines) if i not in gone]) if gone else text
            counts.append(len(gone))
            texts.append(text)
        yield pa.record_batch({"text": pa.array(texts, pa.string()), OTHERS: batch.column(OTHERS),
                               "lines_removed": pa.array(counts, pa.int64())})


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and the number of lines_removed.

    The first occurrence, by doc_id (null last) and then by place, stays. Where a
    passage overlaps with its repetition, as in a run of equal lines, only the lines
    after the first occurrence go. White
    space at the ends of lines does not count, and blank lines are neither
    compared nor removed. Texts with fewer than three lines stay whole, null
    texts stay null. A document may lose all its lines; its row stays. Rows
    that repeat doc_id and text count as one document and are treated alike.
    A column named lines_removed is replaced; all others are kept.
    """
    documents = documents.drop("lines_removed")
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    windows = keyed.mapInArrow(find_windows, "doc_id long, text_key long, place int, passage long")
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    spot = F.struct(document.alias("document"), "place")
    repeated = windows.groupBy("passage").agg(F.min(spot).alias("start"), F.max(spot).alias("end")).where("start <> end")
    is_first, same_document = spot == F.col("start"), document == F.col("start.document")
    # Windows that an earlier document has, those that come again in their own document, and first ones.
    gone = (windows.join(repeated.drop("end"), "passage").groupBy("doc_id", "text_key").agg(
        F.collect_set(F.when(~same_document, F.col("place"))).alias("known"),
        F.collect_set(F.when(same_document & ~is_first, F.col("place"))).alias("again"),
        F.collect_set(F.when(is_first, F.col("place"))).alias("first"))
        .where("size(known) + size(again) > 0"))
    rows = set_aside(documents, "text").withColumns({
        "doc_id": F.col(OTHERS)["doc_id"].cast("long"),
        "text_key": F.xxhash64("text")}).alias("d")
    joined = (rows.join(gone.alias("g"), F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.col("d.text_key") == F.col("g.text_key")), "left")
              .select("text", OTHERS, "known", "again", "first"))
    cut = joined.mapInArrow(cut_lines, StructType([*joined.schema.fields[:2], StructField("lines_removed", LongType())]))
    return put_back(cut, [*documents.columns, "lines_removed"], "text", "lines_removed")


def deduplicate_lines(spark: SparkSession, location: str) -> DataFrame:
    """All stored documents without repeated passages."""
    documents = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents)
