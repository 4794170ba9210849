"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.session import materialize


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write a stage as a table, then let Spark drop the shuffle files behind it.

    Spark deletes shuffle files once the driver has collected their handles,
    which an idle driver may put off for long; a job of many stages would
    hold the files of all of them.
    """
    table = materialize(df, name)
    df.sparkSession.sparkContext._jvm.System.gc()
    return table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of links never grows, and minima are partly taken before each
    shuffle, so a node with very many links is no bottleneck.
    """
    stars = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = (both.where("b > a").join(lowest, "a").where("b <> low")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(lowest, "a")
        stars = settle(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
