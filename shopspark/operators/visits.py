"""Visits of signed-in users, cut from the request log, and the daily funnel from view to order.

A visit is a run of one user's requests without a long pause. A busy account may
make a large share of all requests, so runs are first found within each day and
summed up; only those few runs per user and day are then joined across midnight.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.plans import checkout
from shopspark.session import scratch_path
from shopspark.sources.requests import route_of
from shopspark.sources.tables import ShopTables

COUNTS = {"views": "POST /api/history", "cart_adds": "POST /api/cart"}


def _joined(runs: DataFrame, within: list[str], gap: Column) -> DataFrame:
    """Join runs of one user that follow each other by at most ``gap``."""
    earlier = Window.partitionBy(*within).orderBy("started_at", "ended_at")
    last_end = F.max("ended_at").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.when(F.col("started_at") <= F.col("last_end") + gap, 0).otherwise(1)).over(
        earlier.rowsBetween(Window.unboundedPreceding, 0))
    sums = ["requests", *COUNTS, "orders"]
    return (runs.withColumn("last_end", last_end).withColumn("run", number).groupBy(*within, "run")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in sums])
            .drop("run"))


def shop_visits(t: ShopTables, gap: str = "30 minutes") -> DataFrame:
    """One row per visit: user_id, started_at, ended_at, requests, views, cart_adds and accepted orders.

    Requests count at their own time, however late they were logged.
    """
    bought = checkout.admit(t)[0].filter("verdict = 'accepted'").select("seq", F.lit(1).alias("orders"))
    route = route_of(F.col("method"), F.col("path"))
    requests = (t.api_requests.filter("actor_id IS NOT NULL").join(bought, "seq", "left")
                .select(F.col("actor_id").alias("user_id"), F.to_date("ts").alias("day"), F.col("ts").alias("started_at"),
                        F.col("ts").alias("ended_at"), F.lit(1).alias("requests"),
                        *[(route == r).cast("int").alias(name) for name, r in COUNTS.items()],
                        F.coalesce("orders", F.lit(0)).alias("orders")))
    pause = F.expr(f"INTERVAL {gap}")
    return _joined(_joined(requests, ["user_id", "day"], pause), ["user_id"], pause)


def daily_funnel(visits: DataFrame) -> DataFrame:
    """Per day of their start: visits, and those with a view, a cart add and an order."""
    return (visits.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("views") > 0).alias("with_view"),
        F.count_if(F.col("cart_adds") > 0).alias("with_cart_add"), F.count_if(F.col("orders") > 0).alias("with_order")))


def run_shop_visits(spark, location, output=None):
    """Write the visits and the daily funnel; return the visits."""
    folder = output or scratch_path(spark, "visits")
    shop_visits(ShopTables.open(spark, location)).write.parquet(os.path.join(folder, "visits"))
    visits = spark.read.parquet(os.path.join(folder, "visits"))
    daily_funnel(visits).write.parquet(os.path.join(folder, "funnel"))
    return visits
