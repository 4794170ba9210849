"""Carts and wish lists: reads, logged changes, and the favorites folds.

Changes are folded per (user, book) pair with grouped aggregates; a hot pair
or a hot book only makes a bigger partial aggregate, never a bigger task.
New rows get ids above the current maximum, offset by their first command's
``seq``, so ids are fresh, increasing in arrival order and need no global sort.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark import schemas
from shopspark.functions.ranking import position_within
from shopspark.operators.cart_limits import MAX_QUANTITY, adds_over_limit
from shopspark.operators.changes import (
    Applied, accepted, first_reason, malformed, rejects_of, unauthenticated, with_known_user,
)
from shopspark.session import scratch_path
from shopspark.sources import requests as R
from shopspark.sources.sinks import write_applied
from shopspark.sources.tables import ShopTables

CART_COLUMNS = [f.name for f in schemas.CART.fields]


def _book_cols(t: ShopTables, *cols: str) -> DataFrame:
    return t.books.select(F.col("id").alias("book_id"), *cols)


# ---------------------------------------------------------------- cart reads

def cart_lines(t: ShopTables) -> DataFrame:
    """Cart rows with the book's current data, newest first per user."""
    books = _book_cols(t, "title", "author", "cover_url", "price", "old_price", "stock")
    lines = t.cart.join(books, "book_id")
    return position_within(lines.select(*CART_COLUMNS, "title", "author", "cover_url", "price",
                                        "old_price", "stock"),
                           ["user_id"], [F.col("added_at").desc(), F.col("id").asc()])


def cart_totals(t: ShopTables) -> DataFrame:
    """Units and exact value of every cart at current prices."""
    books = _book_cols(t, "price")
    return (t.cart.join(books, "book_id").groupBy("user_id")
            .agg(F.sum("quantity").cast("long").alias("quantity"),
                 F.sum(F.col("quantity") * F.col("price")).cast(schemas.MONEY_SUM).alias("amount")))


# ---------------------------------------------------------------- cart writes

def fresh_ids(base: DataFrame, new_rows: DataFrame, order: str, name: str = "id") -> DataFrame:
    """Give ``new_rows`` ids above ``max(base.id)``: max + order - min(order) + 1."""
    bounds = (base.agg(F.max("id").alias("_max"))
              .crossJoin(new_rows.agg(F.min(order).alias("_min"))))
    return (new_rows.crossJoin(F.broadcast(bounds))
            .withColumn(name, (F.coalesce("_max", F.lit(0)) + F.col(order) - F.col("_min") + 1)
                        .cast("long"))
            .drop("_max", "_min"))


def book_requests(t: ShopTables, route: str, *checks: tuple[Column, str]) -> DataFrame:
    """Requests of ``route`` whose body names a book, with ``reason`` set on those refused.

    ``checks`` come before it is looked up whether user and book exist.
    """
    books = t.books.select(F.col("id").alias("_bid")).distinct()
    # What the body says is judged first, so that the lookups needn't carry it along.
    cmds = R.route_requests(t, route).withColumns({
        "book_id": R.as_long("book_id"), "reason": first_reason(unauthenticated(), malformed(), *checks)})
    return with_known_user(cmds, t).join(books, F.col("book_id") == F.col("_bid"), "left").withColumn(
        "reason", F.coalesce("reason", first_reason(
            (F.col("_uid").isNull(), "unknown_user"),
            (F.col("_bid").isNull(), "unknown_book"))))


def add_requests(t: ShopTables) -> DataFrame:
    """Logged add-to-cart requests with ``reason`` set on those refused, whatever the cart holds."""
    qty_ok = ~R.has("quantity") | (R.is_integer("quantity") & R.as_long("quantity").between(1, MAX_QUANTITY))
    return (book_requests(t, "POST /api/cart", (~F.coalesce(qty_ok, F.lit(False)), "bad_quantity"))
            .withColumn("quantity", F.when(R.has("quantity"), R.as_long("quantity")).otherwise(F.lit(1))))


def stored_pairs(t: ShopTables) -> DataFrame:
    """The stored cart row with the lowest id of every pair."""
    return (t.cart.groupBy("user_id", "book_id")
            .agg(F.min_by(F.struct("quantity", "added_at"), "id").alias("r"))
            .select("user_id", "book_id", "r.quantity", "r.added_at"))


def cart_add(t: ShopTables) -> Applied:
    """Additive upsert of logged add-to-cart requests per (user, book).

    A request is refused ('over_limit') when the line can't hold its quantity too.
    """
    cmds = add_requests(t)
    over = adds_over_limit(stored_pairs(t), accepted(cmds).select(
        "seq", F.col("actor_id").alias("user_id"), "book_id", F.lit("add").alias("op"), "quantity"))
    cmds = (cmds.join(over.withColumn("_over", F.lit("over_limit")), "seq", "left")
            .withColumn("reason", F.coalesce("reason", "_over")))
    adds = (accepted(cmds).groupBy(F.col("actor_id").alias("user_id"), "book_id")
            .agg(F.sum("quantity").alias("_add"), F.min("seq").alias("_first_seq"),
                 F.min_by("ts", "seq").alias("_first_ts")))
    keep_row = (t.cart.groupBy("user_id", "book_id").agg(F.min("id").alias("_keep")))
    cart = (t.cart.join(keep_row, ["user_id", "book_id"], "left")
            .join(adds, ["user_id", "book_id"], "left"))
    grown = cart.select(
        "id", "user_id", "book_id",
        F.when((F.col("id") == F.col("_keep")) & F.col("_add").isNotNull(),
               F.col("quantity") + F.col("_add"))
        .otherwise(F.col("quantity"))
        .cast("int").alias("quantity"),
        "added_at")
    new_pairs = adds.join(keep_row, ["user_id", "book_id"], "left_anti")
    new_rows = fresh_ids(t.cart, new_pairs, "_first_seq").select(
        "id", "user_id", "book_id", F.col("_add").cast("int").alias("quantity"),
        F.col("_first_ts").alias("added_at"))
    return Applied(grown.unionByName(new_rows), rejects_of(cmds))


def cart_set(t: ShopTables) -> Applied:
    """Overwrite cart quantities; below one (or null) deletes; never inserts."""
    reqs = R.route_requests(t, "PATCH /api/cart/:id")
    cmds = (reqs.withColumn("book_id", R.path_id())
            .withColumn("quantity", F.try_variant_get(F.col(R.PAYLOAD), "$.quantity", "bigint")))
    cmds = cmds.withColumn("reason", first_reason(
        unauthenticated(), malformed(), (~R.has("quantity"), "missing_quantity"),
        (F.coalesce(F.col("quantity") > MAX_QUANTITY, F.lit(False)), "bad_quantity")))
    sets = (accepted(cmds).groupBy(F.col("actor_id").alias("user_id"), "book_id")
            .agg(F.bool_or(F.coalesce(F.col("quantity") < 1, F.lit(True))).alias("_drop"),
                 F.max_by("quantity", "seq").alias("_qty")))
    out = (t.cart.join(sets, ["user_id", "book_id"], "left")
           .filter(~F.coalesce("_drop", F.lit(False)))
           .select("id", "user_id", "book_id",
                   F.coalesce(F.col("_qty").cast("int"), F.col("quantity")).alias("quantity"),
                   "added_at"))
    return Applied(out, rejects_of(cmds))


def removals(t: ShopTables, route: str = "DELETE /api/cart/:id") -> DataFrame:
    """Logged removals with ``reason`` set on those refused; ``book_id`` is the path id."""
    return (R.route_requests(t, route).withColumn("book_id", R.path_id())
            .withColumn("reason", first_reason(unauthenticated())))


def cart_remove(t: ShopTables) -> Applied:
    """Remove logged cart lines; a pair without rows is a no-op."""
    cmds = removals(t)
    gone = accepted(cmds).select(F.col("actor_id").alias("user_id"), "book_id").distinct()
    kept = t.cart.join(gone, ["user_id", "book_id"], "left_anti").select(*CART_COLUMNS)
    return Applied(kept, rejects_of(cmds))


# ---------------------------------------------------------------- favorites

def favorite_events(t: ShopTables) -> DataFrame:
    """``(seq, ts, user_id, book_id, op)`` of logged favorite adds and removes by
    signed-in users with a usable body; op is 'add' or 'remove'."""
    adds = (R.route_requests(t, "POST /api/favorites")
            .filter(F.col(R.PAYLOAD).isNotNull())
            .select("seq", "ts", F.col("actor_id").alias("user_id"),
                    R.as_long("book_id").alias("book_id"), F.lit("add").alias("op")))
    removes = (R.route_requests(t, "DELETE /api/favorites/:id")
               .filter(F.col("reason").isNull())
               .select("seq", "ts", F.col("actor_id").alias("user_id"),
                       R.path_id().alias("book_id"), F.lit("remove").alias("op")))
    return (adds.unionByName(removes)
            .filter(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()))


def favorites_apply(t: ShopTables) -> DataFrame:
    """Wish lists after the log in arrival order, starting empty.

    A pair is present when some add follows its last remove; ``added_at`` is
    the first such add (later adds of a present pair change nothing).
    """
    ev = favorite_events(t)
    last_remove = (ev.filter(F.col("op") == "remove").groupBy("user_id", "book_id")
                   .agg(F.max("seq").alias("_last_remove")))
    return (ev.filter(F.col("op") == "add")
            .join(last_remove, ["user_id", "book_id"], "left")
            .filter(F.col("_last_remove").isNull() | (F.col("seq") > F.col("_last_remove")))
            .groupBy("user_id", "book_id")
            .agg(F.min_by("ts", "seq").alias("added_at")))


def favorites_add(t: ShopTables) -> DataFrame:
    """Idempotent union of logged adds; the first add time is kept."""
    return (favorite_events(t).filter(F.col("op") == "add")
            .groupBy("user_id", "book_id").agg(F.min("ts").alias("added_at")))


def favorites_remove(t: ShopTables) -> DataFrame:
    """Wish-list pairs minus every logged removal, whatever the order."""
    gone = (R.route_requests(t, "DELETE /api/favorites/:id")
            .filter(F.col("actor_id").isNotNull())
            .select(F.col("actor_id").alias("user_id"), R.path_id().alias("book_id")))
    return favorites_add(t).join(gone, ["user_id", "book_id"], "left_anti")


def favorites_toggle(t: ShopTables) -> DataFrame:
    """Each logged click flips membership; pairs with an odd count remain."""
    return (favorite_events(t).groupBy("user_id", "book_id")
            .agg(F.count(F.lit(1)).alias("_clicks"),
                 F.max_by("ts", F.struct("ts", "seq")).alias("added_at"))
            .filter(F.col("_clicks") % 2 == 1)
            .select("user_id", "book_id", "added_at"))


def favorites_list(t: ShopTables) -> DataFrame:
    """Each user's wish list with book data, newest first."""
    books = _book_cols(t, "title", "author", "price", "cover_url")
    return position_within(favorites_apply(t).join(books, "book_id")
                           .select("user_id", "book_id", "added_at", "title", "author",
                                   "price", "cover_url"),
                           ["user_id"], [F.col("added_at").desc(), F.col("book_id").asc()])


def favorite_flags(t: ShopTables) -> DataFrame:
    """Each logged product view marked as on or off the viewer's wish list."""
    views = (R.route_requests(t, "POST /api/history")
             .filter(F.col(R.PAYLOAD).isNotNull())
             .select("seq", F.col("actor_id").alias("user_id"),
                     R.as_long("book_id").alias("book_id"))
             .filter(F.col("book_id").isNotNull()))
    fav = favorites_apply(t).select("user_id", "book_id", F.lit(True).alias("_fav"))
    return (views.join(fav, ["user_id", "book_id"], "left")
            .select("seq", "book_id", F.coalesce("_fav", F.lit(False)).alias("favorite")))


def favorite_counts(t: ShopTables) -> DataFrame:
    """Size of every wish list, counting books that exist."""
    return (favorites_apply(t).join(t.books.select(F.col("id").alias("book_id")), "book_id",
                                    "left_semi")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- jobs

def run_cart_lines(spark, location):
    return cart_lines(ShopTables.open(spark, location))


def run_cart_totals(spark, location):
    return cart_totals(ShopTables.open(spark, location))


def run_cart_add(spark, location, output=None):
    return write_applied(spark, "cart_add", "cart", cart_add(ShopTables.open(spark, location)),
                         output)


def run_cart_set(spark, location, output=None):
    return write_applied(spark, "cart_set", "cart", cart_set(ShopTables.open(spark, location)),
                         output)


def run_cart_remove(spark, location, output=None):
    return write_applied(spark, "cart_remove", "cart",
                         cart_remove(ShopTables.open(spark, location)), output)


def run_favorites_apply(spark, location, output=None):
    """Write the favorites table and return it."""
    path = os.path.join(output or scratch_path(spark, "favorites_apply"), "favorites")
    favorites_apply(ShopTables.open(spark, location)).write.parquet(path)
    return spark.read.parquet(path)


def run_favorites_add(spark, location):
    return favorites_add(ShopTables.open(spark, location))


def run_favorites_remove(spark, location):
    return favorites_remove(ShopTables.open(spark, location))


def run_favorites_toggle(spark, location):
    return favorites_toggle(ShopTables.open(spark, location))


def run_favorites_list(spark, location):
    return favorites_list(ShopTables.open(spark, location))


def run_favorite_flags(spark, location):
    return favorite_flags(ShopTables.open(spark, location))


def run_favorite_counts(spark, location):
    return favorite_counts(ShopTables.open(spark, location))


# Reference SQL (DuckDB over the stored tables) stating what some reads return.

CART_LINES_SQL = """
SELECT c.id, c.user_id, c.book_id, c.quantity, c.added_at, b.title, b.author, b.cover_url,
       b.price, b.old_price, b.stock,
       row_number() OVER (PARTITION BY c.user_id ORDER BY c.added_at DESC, c.id) AS position
FROM cart c JOIN books b ON b.id = c.book_id
"""

CART_TOTALS_SQL = """
SELECT c.user_id, SUM(c.quantity) AS quantity, SUM(c.quantity * b.price) AS amount
FROM cart c JOIN books b ON b.id = c.book_id GROUP BY c.user_id
"""

FAVORITES_ADD_SQL = """
SELECT actor_id AS user_id, CAST(json_extract(body, '$.book_id') AS BIGINT) AS book_id,
       MIN(ts) AS added_at
FROM api_requests
WHERE method = 'POST' AND path = '/api/favorites' AND actor_id IS NOT NULL
  AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  AND json_type(body::JSON, '$.book_id') IN ('UBIGINT', 'BIGINT')
GROUP BY 1, 2
"""
