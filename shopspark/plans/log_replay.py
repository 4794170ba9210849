"""Apply the whole request log to every table: the next snapshot of each.

First every request is judged by the state of the shop when it arrived
(``refusals``), which replays accounts and sales on the way. What is left of the
log then changes the other tables: tag links, carts (adds, sets, removals and
purchases as they came), reviews, wish lists, order patches and product views.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark import schemas
from shopspark.operators import baskets, books_admin, orders, reviews
from shopspark.plans import checkout, refusals
from shopspark.session import materialize, scratch_path, with_small_broadcasts
from shopspark.sources.tables import ShopTables
from shopspark.streaming import carts, views

BOOK_COLUMNS = [f.name for f in schemas.BOOKS.fields]


def _save(t: ShopTables, folder: str, name: str, df: DataFrame) -> DataFrame:
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return t.spark.read.parquet(path)


def next_cart(t: ShopTables, purchases: DataFrame) -> DataFrame:
    """The live carts as a cart table: stored pairs keep their lowest id and
    new pairs get fresh ids in order of their first add.

    Each of the ``purchases`` ``(seq, user_id)`` empties its buyer's cart as it
    was then; what is added later stays.
    """
    stored, events = baskets.stored_pairs(t), materialize(carts.cart_events(t.api_requests), "cart_events")
    last = purchases.groupBy("user_id").agg(F.max("seq").alias("seq"))
    live = carts.fold_cart(stored, events.unionByName(carts.emptied_by(last, stored, events))).filter("present")
    live = materialize(live, "live_carts")
    keep = t.cart.groupBy("user_id", "book_id").agg(F.min("id").alias("id"))
    first_add = (events.filter(F.col("op") == "add")
                 .groupBy("user_id", "book_id").agg(F.min("seq").alias("_first")))
    known = live.join(keep, ["user_id", "book_id"])
    fresh = (live.join(keep, ["user_id", "book_id"], "left_anti")
             .join(first_add, ["user_id", "book_id"], "left"))
    fresh = baskets.fresh_ids(t.cart, fresh, "_first")
    cols = [f.name for f in schemas.CART.fields]
    return known.select(*cols).unionByName(fresh.select(*cols))


def replay_request_log(t: ShopTables, folder: str) -> DataFrame:
    """Write every next table and all rejects into ``folder``; return a summary
    ``(table, row_count)`` with a final ``rejects`` row."""
    judged = refusals.judge_log(t)
    rejects = _save(t, folder, "rejects", judged.refused)
    sales = judged.sales
    t = judged.accepted_only()

    created = books_admin.insert_books(t)
    # Edits and creations touch different books, so each adds its tag links to the other's.
    tagged = t.with_tables(book_tags=created.extra["book_tags"])
    new_orders, new_lines = checkout.new_orders_and_lines(t, materialize(sales.checkout.orders, "new_orders"))
    appended = views.view_rows(t.api_requests, t, views.base_view_id(t)).drop("view_date")
    tables = {
        "users": t.users.drop("known_from"),
        "books": sales.books.unionByName(created.table.select(*BOOK_COLUMNS)),
        "book_tags": books_admin.patch_books(tagged).extra["book_tags"],
        "cart": next_cart(t, sales.checkout.purchases()),
        "reviews": reviews.replay_reviews(t).table,
        "book_orders": orders.patch_orders(t).table.unionByName(new_orders),
        "order_lines": t.order_lines.unionByName(new_lines),
        "view_history": t.view_history.unionByName(appended),
    }
    _save(t, folder, "favorites", baskets.favorites_apply(t))
    written = {name: _save(t, folder, name, table) for name, table in tables.items()} | {"rejects": rejects}
    return reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table"), "row_count")
        for name, table in written.items()])


@with_small_broadcasts
def run_replay_request_log(spark, location, output=None):
    t = ShopTables.open(spark, location)
    return replay_request_log(t, output or scratch_path(spark, "request_log_replay"))
