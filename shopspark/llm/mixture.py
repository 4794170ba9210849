"""Mix sources to target weights in equal blocks of words.

Every source gets a share of all words by its weight, at most ``cap`` times
what it holds; what a full source leaves is shared among the others. The total
is cut into equal blocks, and Sainte-Lague apportionment gives each source a
whole number of them: block k of a source asks with share / (2k + 1), and the
highest quotients win. Blocks are small enough that the smallest source gets
many. The words of a source's blocks are dealt to its shards in proportion to
the shards' words, so none is asked for more than it can give. In a shard the
documents stand in a seeded order; the shard's words are whole passes over them,
then the first words of one more.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopspark.llm.columns import put_back, set_aside
from shopspark.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS_PER_SOURCE = 200  # half a block is then a quarter of a percent of the smallest source


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in order of their names, null last."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((place - 1) % 3 + 1).cast("double").alias("weight"))


def close_seats(table: DataFrame) -> DataFrame:
    """One row per ``seat`` of a source that may or may not win, at most three a source and two more.

    ``table`` has one row per source, with share (of 1), sources (their number)
    and all_blocks. Adds sure, the blocks a source wins anyway, and open, those
    left for the seats. Shares of n blocks, each rounded, make n blocks give or
    take half the number of sources. So rounding shares of that many fewer
    blocks gives only winners, and of that many more gives all of them.
    """
    def rounded(blocks: Column) -> Column:
        return F.greatest(F.lit(0), F.ceil(F.col("share") * blocks - 0.5)).cast("long")

    margin = F.col("sources") / 2 + 1
    return (table.withColumns({"sure": rounded(F.greatest(F.lit(0), F.col("all_blocks") - margin)),
                               "last": rounded(F.col("all_blocks") + margin)})
            .withColumn("open", F.col("all_blocks") - F.sum("sure").over(W.partitionBy()))
            .withColumn("seat", F.explode(F.sequence("sure", "last"))))


def source_quotas(sizes: DataFrame, weights: DataFrame, cap: int, blocks: int,
                  least: int = 1) -> DataFrame:
    """source, source_size, target, block (words in one) and quota (blocks) per source.

    There are about ``blocks`` blocks, or more where the smallest target would
    otherwise be worth fewer than ``least``; a block has at least one word.

    ``sizes`` has one row per source (source, source_size): a list of feeds,
    not of documents, so whole-table windows over it stay small.
    """
    everything = W.partitionBy()
    filling = W.orderBy("limit_ratio", F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(W.unboundedPreceding, -1), filling.rowsBetween(0, W.unboundedFollowing)
    sizes, weights = sizes.alias("s"), weights.alias("w")
    table = (
        sizes.join(weights, F.col("s.source").eqNullSafe(F.col("w.source")))
        .select("s.source", "source_size", "weight")
        .withColumns({"total": F.sum("source_size").over(everything), "sources": F.count("*").over(everything),
                      "limit_ratio": cap * F.col("source_size") / F.col("weight")})
        # If all sources up to this one were full, the others would get this much per unit of weight.
        .withColumn("level", (F.col("total") - F.coalesce(F.sum(cap * F.col("source_size")).over(before), F.lit(0)))
                    / F.sum("weight").over(rest))
        .withColumn("target", F.least((cap * F.col("source_size")).cast("double"),
                                      F.max("level").over(everything) * F.col("weight")))
        .withColumn("smallest", F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything))
        .withColumn("block", F.greatest(F.lit(1), F.least(F.ceil(F.col("total") / blocks),
                                                          F.floor(F.col("smallest") / least))).cast("long"))
        .withColumn("share", F.col("target") / F.greatest("total", F.lit(1)))
        .withColumn("all_blocks", F.round(F.col("total") / F.col("block"))))
    seats = close_seats(table).withColumn("place", F.row_number().over(
        W.orderBy((F.col("share") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last())))
    return (seats.groupBy("source", "source_size", "target", "block", "sure")
            .agg(F.count_if(F.col("place") <= F.col("open")).alias("won"))
            .select("source", "source_size", "target", "block", (F.col("sure") + F.col("won")).alias("quota")))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, cap: int = 3,
                blocks: int = 1_000_000, shards: int = 128, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of ``documents`` (columns doc_id, text, source):
    doc_id, text_key (hash of the text), source, size, source_size, target and
    taken. Null and blank texts have size 0 and give nothing; null is a source
    of its own. ``weights`` (source, weight above 0) must name every source;
    without it they are 1, 2, 3 in turn. Rows that repeat share their order at
    random but give the same words in total. An empty table gives an empty mix.

    One source may hold most of the rows: its documents are dealt to
    ``shards`` groups, and only counts are summed across them.
    """
    rows = materialize(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "source",
                                        word_count(F.col("text")).alias("size"))
                       .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key"))
                       .withColumn("shard", F.pmod(F.xxhash64("draw"), F.lit(shards))), "word_counts")
    parts = rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = parts.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    quotas = source_quotas(sources, weights or rotating_weights(sources), cap, blocks, BLOCKS_PER_SOURCE)

    line = W.partitionBy("source").orderBy("shard")
    parts, quotas = parts.alias("p"), quotas.alias("q")
    # Decimals, as the product of two word counts can exceed a long.
    reached = F.expr("CAST(source_words AS decimal(19, 0)) * CAST(line_end AS decimal(19, 0)) DIV greatest(source_size, 1)")
    dealt = (
        parts.join(quotas, F.col("p.source").eqNullSafe(F.col("q.source")))
        .select("p.source", "shard", "shard_size", "source_size", "target",
                F.least(F.col("quota") * F.col("block"), cap * F.col("source_size")).alias("source_words"))
        .withColumn("line_end", F.sum("shard_size").over(line))
        .withColumn("reached", reached)
        .withColumn("words", F.col("reached") - F.lag("reached", 1, 0).over(line))
        .withColumn("passes", F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0))
        .withColumn("rest", F.col("words") - F.col("passes") * F.col("shard_size"))
        .select(F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"),
                "shard", "source_size", "target", "passes", "rest"))
    order = (W.partitionBy("name", "unnamed", "shard").orderBy("draw", "doc_id", "size")
             .rowsBetween(W.unboundedPreceding, 0))
    before = F.col("end") - F.col("size")
    return (
        rows.withColumns({"name": F.coalesce("source", F.lit("")), "unnamed": F.col("source").isNull()})
        .withColumn("end", F.sum("size").over(order))
        .join(dealt, ["name", "unnamed", "shard"])
        .withColumn("taken", (F.col("passes") * F.col("size") + F.least(
            F.greatest(F.col("rest") - before, F.lit(0)), F.col("size"))).cast("long"))
        .select("doc_id", "text_key", "source", "size", "source_size", "target", "taken"))


def mixed_documents(documents: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes its words.

    A part of a document rounds up or down by a seeded draw, so that sources
    keep their weights without cut texts. Columns are those of ``documents``.
    """
    plan = mix_sources(documents, seed=seed, **options)
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text_key"), F.lit(1_000_000)) / 1_000_000
    copies = (plan.where("size > 0")
              .withColumn("copies", F.floor(F.col("taken") / F.col("size") + draw).cast("int"))
              .groupBy("doc_id", "text_key").agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = set_aside(documents, "doc_id", "text").withColumn("text_key", F.xxhash64("text")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_key") == F.col("c.text_key"))
    taken = rows.join(copies.alias("c"), same).select("d.*", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return put_back(taken, documents.columns, "doc_id", "text")


def mix_documents(spark: SparkSession, location: str) -> DataFrame:
    """Words that the mix of all stored documents takes from each of them."""
    documents = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")
