"""From stored documents to packed training sequences.

Each stage takes the documents that the one before left, as a table, and
returns those that go on; the last returns the packed pieces. Stages can be run
one by one, with a written table between them, so a stopped run resumes at the
stage it reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.columns import put_back, set_aside
from shopspark.llm.language import UNKNOWN, identify_languages, learn_languages
from shopspark.llm.line_windows import remove_repeated_lines
from shopspark.llm.mixture import mixed_documents
from shopspark.llm.near_documents import near_duplicates
from shopspark.llm.packing import pack_documents
from shopspark.operators.components import settle


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language: no letters, or no answer that is more likely than all others.

    Learns from the documents that name their language. If none does, no answer
    can be given, and all texts with a letter stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(set_aside(docs, "text"), model)
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return put_back(known, docs.columns, "text")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; documents with nothing left go."""
    used = [c for c in ("doc_id", "text", "n_chars") if c in docs.columns]
    cut = remove_repeated_lines(set_aside(docs, *used))
    left = cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    changed = {"n_chars": F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")}
    return put_back(left.withColumns(changed if "n_chars" in used else {}), docs.columns, *used)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are nearly the same, keep the one with the smallest doc_id.

    Rows are told apart by a number of their own, since doc_id can be missing or
    repeated: exactly one row of each group stays, one without doc_id only if all are.
    """
    # Written once, so that every later read sees the same numbers.
    rows = settle(set_aside(docs, "doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    first = (groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")))
    return put_back(rows.join(first.select("first.row"), "row", "left_semi"), docs.columns, "doc_id", "text")


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2,048, one row per piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mixture", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written as a table before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
