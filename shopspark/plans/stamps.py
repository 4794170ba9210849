"""Set ``updated_at`` on every row an applied change matched.

A relational store's update trigger stamps each row an UPDATE matches, even
when no value changes. Here the accepted commands of every write job are
reduced to ``(table, key, ts)``, kept only where the key names an existing
row, and reduced to the latest time per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.operators import accounts, books_admin, chat_links
from shopspark.operators.orders import order_patch_commands
from shopspark.plans import checkout
from shopspark.sources import requests as R
from shopspark.sources.tables import ShopTables


def _ok(cmds: DataFrame, key) -> DataFrame:
    return cmds.filter(F.col("reason").isNull()).select(key.cast("string").alias("key"), "ts")


def applied_changes(t: ShopTables) -> DataFrame:
    """``(table, key, ts)`` of every accepted change, before existence checks."""
    users = [
        _ok(accounts.profile_commands(t), F.col("actor_id")),
        _ok(accounts.user_patch_commands(t), F.col("_target")),
        _ok(accounts.user_deactivation_commands(t), R.path_id("string")),
        _ok(accounts.link_token_commands(t), F.col("actor_id")),
        _ok(accounts.unlink_commands(t), F.col("actor_id")),
    ]
    events = chat_links.link_events(t)
    _, successes = chat_links.link_outcomes(t, events)
    users.append(successes.select(F.col("user_id").alias("key"), F.col("key.ts").alias("ts")))
    verdicts, requests, lines = checkout.admit(t)
    sold = (lines.join(verdicts.filter(F.col("verdict") == "accepted").select("seq"), "seq",
                       "left_semi")
            .join(requests.select("seq", "ts"), "seq")
            .select(F.col("book_id").cast("string").alias("key"), "ts"))
    books = [
        _ok(books_admin.book_patch_commands(t), F.col("book_id")),
        _ok(books_admin.book_deactivation_commands(t), R.path_id()),
        sold,
    ]
    orders = [_ok(order_patch_commands(t), F.col("order_id"))]
    tagged = ([df.withColumn("table", F.lit("users")) for df in users]
              + [df.withColumn("table", F.lit("books")) for df in books]
              + [df.withColumn("table", F.lit("book_orders")) for df in orders])
    return reduce(DataFrame.unionByName, tagged)


def stamp_updates(t: ShopTables) -> DataFrame:
    """``(table, key, updated_at)``: latest change time of every matched row."""
    existing = (t.users.select(F.lit("users").alias("table"), F.col("id").alias("key"))
                .unionByName(t.books.select(F.lit("books").alias("table"),
                                            F.col("id").cast("string").alias("key")))
                .unionByName(t.book_orders.select(F.lit("book_orders").alias("table"),
                                                  F.col("id").cast("string").alias("key"))))
    return (applied_changes(t).join(existing, ["table", "key"], "left_semi")
            .groupBy("table", "key").agg(F.max("ts").alias("updated_at")))


def run_stamp_updates(spark, location):
    return stamp_updates(R.with_stored_commands(ShopTables.open(spark, location)))
