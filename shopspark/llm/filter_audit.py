"""What each quality filter removes, for every order in which the filters can run.

A document's failures are one bit per filter. Only the number of documents per
combination of bits matters from there on, so the texts are read once and all
orders are worked out on a few dozen counts per language: a recursive query
lengthens every order by each filter it does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopspark.operators.components import settle

SPACES = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPIED = FILTERS = "ABCDE"
LAST = 2**63 - 1

# Bit k of a mask stands for the k-th letter of `filters`. Every round of the recursion adds one
# filter to each order and appends what that filter does at this step.
ORDERS_SQL = """
WITH RECURSIVE orders (part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS array<struct<step int, kept bigint, removed bigint, redundant bigint,
                           unique_fails bigint, good_lost bigint, toxic_lost bigint>>)
  FROM {cells}
  UNION ALL
  SELECT o.part, concat(o.filter_order, o.letter), o.applied | o.bit,
    concat(o.steps, array(named_struct(
      'step', length(o.filter_order) + 1,
      'kept', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & (o.applied | o.bit) = 0, x.documents, 0L)),
      'removed', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & o.bit <> 0 AND x.mask & o.applied = 0, x.documents, 0L)),
      'redundant', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & o.bit <> 0 AND x.mask & o.applied <> 0, x.documents, 0L)),
      'unique_fails', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask = o.bit, x.documents, 0L)),
      'good_lost', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & o.bit <> 0 AND x.mask & o.applied = 0, x.good, 0L)),
      'toxic_lost', aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & o.bit <> 0 AND x.mask & o.applied = 0, x.toxic, 0L)))))
  FROM (SELECT part, filter_order, applied, steps, substring(:filters, k + 1, 1) AS letter, shiftleft(1, k) AS bit
        FROM orders LATERAL VIEW explode(sequence(0, length(:filters) - 1)) AS k
        WHERE applied & shiftleft(1, k) = 0) o
  JOIN {cells} c ON c.part = o.part
)
SELECT part, filter_order, inline(steps) FROM orders WHERE length(filter_order) = length(:filters) LIMIT ALL
"""

# The same figures from every document and every order, without cells or recursion.
FILTER_AUDIT_SQL = r"""
WITH words AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
  regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
failed AS (SELECT w.part, l.quality = 1 AS good, l.toxic = 1 AS toxic, {
  'A': len(words) < 200, 'B': 100 * len(list_distinct(words)) < 50 * len(words),
  'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text), 'D': regexp_matches(text, '[#$%&*|]'),
  'E': w.doc_id > min(w.doc_id) OVER (PARTITION BY text)} AS fails FROM words w LEFT JOIN labels l USING (doc_id)),
masks AS (SELECT part, good, toxic, concat(CASE WHEN fails.A THEN 'A' END, CASE WHEN fails.B THEN 'B' END,
  CASE WHEN fails.C THEN 'C' END, CASE WHEN fails.D THEN 'D' END, CASE WHEN fails.E THEN 'E' END) AS mask FROM failed),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS letter, filter_order[:step - 1] AS earlier
  FROM orders, range(1, 6) r(step)),
judged AS (SELECT part, filter_order, step, letter, mask, good, toxic, contains(mask, letter) AS fails,
  earlier <> '' AND regexp_matches(mask, '[' || earlier || '_]') AS gone FROM masks, steps),
counted AS (SELECT part, filter_order, step, letter, count(*) FILTER (NOT fails AND NOT gone) AS kept,
  count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
  count(*) FILTER (mask = letter) AS unique_fails, count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
  count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost FROM judged GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley FROM counted
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that needs no other document."""
    words = F.array_remove(F.split(text, SPACES), "")
    size, characters = F.size(words).cast("long"), F.length(text).cast("long")
    return {
        SHORT: size < 200,
        REPETITIVE: 100 * F.size(F.array_distinct(words)) < 50 * size,
        SHOUTING: 100 * (characters - F.length(F.translate(text, CAPITALS, ""))) > 3 * characters,
        SYMBOLS: text.rlike(r"[#$%&*|]"),
    }


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): documents of each language by the filters they fail.

    ``part`` is the document's lang, null as an empty string. A null text counts
    as empty. A document is a copy if a smaller doc_id has the same text; one
    without doc_id comes after all others and has no labels. A document that is
    labelled more than once is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << FILTERS.index(name)).otherwise(0) for name, fails in text_failures(text).items()), F.lit(0))
    judged = settle(documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("same")), "judged")
    # Joined by text and doc_id together: however many copies a text has, they meet in no one task.
    first = judged.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    copied = F.when(F.col("original"), 0).otherwise(1 << FILTERS.index(COPIED))
    return (judged.join(first, ["same", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("mask") + copied).alias("mask"))
            .agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` and step, from counts as ``count_failures`` gives them.

    kept: documents left after the step; removed: by its filter here; redundant:
    fail the filter but were removed earlier; unique_fails: fail only this
    filter; good_lost and toxic_lost: removed here with that label; shapley: what
    the filter removes, summed over all orders. No counts, no rows. The number of
    orders is the factorial of the number of filters.
    """
    cells = settle(counts.groupBy("part").agg(
        F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("cells")), "cells")
    orders = cells.sparkSession.sql(ORDERS_SQL, {"filters": filters}, cells=cells)
    total = F.sum("removed").over(W.partitionBy("part", F.expr("substring(filter_order, step, 1)")))
    return orders.withColumn("shapley", total)


def audit_stored_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every order of the five filters over all stored documents, by language."""
    documents, labels = (spark.read.parquet(f"{location}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(count_failures(documents, labels))
