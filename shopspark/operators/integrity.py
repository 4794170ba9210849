"""Table integrity: the rules a relational store would enforce, audited in bulk.

Parquet enforces no keys or checks, so every rule becomes a table-wide job:
row rules are one scan per table (each row yields the array of rules it
breaks, then explodes), uniqueness is a grouped count per key, and references
are anti joins against the parent's distinct keys. All reports are distinct
``(table, key, ...)`` rows, so exported copies of a row report once.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark import schemas
from shopspark.session import scratch_path
from shopspark.sources.tables import ShopTables

# Longest text, in characters, that each column may hold.
MAX_LENGTHS = {
    "users": {"login": 100, "email": 255, "first_name": 100, "last_name": 100, "phone": 20,
              "telegram_link_token": 100},
    "books": {"title": 500, "author": 300, "dimensions": 50, "isbn": 20},
    "book_orders": {"promo_code": 50, "tracking_number": 100},
    "promo_codes": {"code": 50},
    "genres": {"name": 100},
    "tags": {"name": 100, "slug": 50},
}

# Inclusive numeric ranges the store accepts.
RANGES = {
    "order_lines": {"quantity": (1, 32767)},
    "cart": {"quantity": (1, 32767)},
    "reviews": {"rating": (1, 5)},
    "promo_codes": {"discount_pct": (1, 100)},
    "books": {"year_published": (-32768, 32767)},
}

# Allowed values of coded columns (exact comparison).
DOMAINS = {
    "users": {"role": schemas.ROLES},
    "book_orders": {"status": schemas.ORDER_STATUSES},
    "reviews": {"status": schemas.REVIEW_STATUSES},
}

# Admin form limits on books: warnings, not errors.
BOOK_WARNINGS = {
    "price": lambda c: c < 0,
    "weight_g": lambda c: c < 0,
    "stock": lambda c: c < 0,
    "pages": lambda c: c < 1,
    "year_published": lambda c: (c < 1800) | (c > 2099),
}

ROW_RULE_TABLES = ("users", "books", "book_orders", "order_lines", "cart", "reviews",
                   "promo_codes", "genres", "tags")

# Keys that must be unique: (table, columns).
UNIQUE_KEYS = (
    ("users", ("id",)), ("users", ("login",)), ("users", ("email",)),
    ("users", ("telegram_chat_id",)), ("users", ("telegram_link_token",)),
    ("books", ("id",)), ("genres", ("id",)), ("genres", ("name",)),
    ("tags", ("id",)), ("tags", ("slug",)), ("promo_codes", ("id",)), ("promo_codes", ("code",)),
    ("book_tags", ("book_id", "tag_id")), ("book_orders", ("id",)), ("order_lines", ("id",)),
    ("reviews", ("id",)), ("reviews", ("user_id", "book_id")),
    ("cart", ("id",)), ("cart", ("user_id", "book_id")), ("view_history", ("id",)),
)

# References: (child table, column, parent table).
FOREIGN_KEYS = (
    ("books", "genre_id", "genres"),
    ("book_tags", "book_id", "books"), ("book_tags", "tag_id", "tags"),
    ("book_orders", "user_id", "users"),
    ("order_lines", "order_id", "book_orders"), ("order_lines", "book_id", "books"),
    ("cart", "user_id", "users"), ("cart", "book_id", "books"),
    ("reviews", "user_id", "users"), ("reviews", "book_id", "books"),
    ("view_history", "user_id", "users"), ("view_history", "book_id", "books"),
)

AUDITED_TABLES = ("genres", "tags", "promo_codes", "users", "books", "book_tags", "book_orders",
                  "order_lines", "reviews", "cart", "view_history")


def row_key(table: str) -> Column:
    """The text key of a row: its first column, or 'book_id|tag_id' for the bridge."""
    if table == "book_tags":
        return F.concat_ws("|", F.col("book_id").cast("string"), F.col("tag_id").cast("string"))
    first = schemas.TABLES[table].fields[0].name
    return F.col(first).cast("string")


def row_rules(table: str) -> list[Column]:
    rules = []
    for c in schemas.NOT_NULL.get(table, ()):
        rules.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    for c, n in MAX_LENGTHS.get(table, {}).items():
        rules.append(F.when(F.length(c) > n, F.lit(f"length:{c}")))
    for c, (lo, hi) in RANGES.get(table, {}).items():
        rules.append(F.when((F.col(c) < lo) | (F.col(c) > hi), F.lit(f"range:{c}")))
    for c, allowed in DOMAINS.get(table, {}).items():
        rules.append(F.when(~F.col(c).isin(*allowed), F.lit(f"domain:{c}")))
    if table == "books":
        for c, bad in BOOK_WARNINGS.items():
            rules.append(F.when(bad(F.col(c)), F.lit(f"warn:{c}")))
    return rules


def check_rows(t: ShopTables) -> DataFrame:
    """``(table, key, rule)`` for every row rule broken, one scan per table."""
    parts = []
    for table in ROW_RULE_TABLES:
        broken = F.explode(F.array_compact(F.array(*row_rules(table))))
        parts.append(t.table(table).select(F.lit(table).alias("table"),
                                           row_key(table).alias("key"), broken.alias("rule")))
    return reduce(DataFrame.unionByName, parts).distinct()


def check_unique(t: ShopTables) -> DataFrame:
    """``(table, rule, value, n)`` for every key value held by several rows.

    Each table is read once, for all its keys, and all keys are counted together.
    """
    parts = []
    for table in dict.fromkeys(table for table, _ in UNIQUE_KEYS):
        keys = [F.struct(F.lit("+".join(cols)).alias("rule"), F.array(*[F.col(c).cast("string") for c in cols]).alias("value"))
                for name, cols in UNIQUE_KEYS if name == table]
        parts.append(t.table(table).select(F.lit(table).alias("table"), F.inline(F.array(*keys))))
    held = reduce(DataFrame.unionByName, parts).filter(~F.exists("value", F.isnull))
    return (held.groupBy("table", "rule", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .select("table", "rule", F.array_join("value", "|").alias("value"), "n"))


def check_foreign_keys(t: ShopTables) -> DataFrame:
    """``(table, key, column)`` for every child row naming a missing parent.

    Each table is read once, for all its references, and all are looked up together.
    """
    parts = []
    for child in dict.fromkeys(child for child, _, _ in FOREIGN_KEYS):
        references = [F.struct(F.lit(col).alias("column"), F.lit(parent).alias("parent"), F.col(col).cast("string").alias("id"))
                      for name, col, parent in FOREIGN_KEYS if name == child]
        parts.append(t.table(child).select(F.lit(child).alias("table"), row_key(child).alias("key"),
                                           F.inline(F.array(*references))))
    parents = reduce(DataFrame.unionByName, [
        t.table(parent).select(F.lit(parent).alias("parent"), F.col("id").cast("string").alias("id"))
        for parent in dict.fromkeys(parent for _, _, parent in FOREIGN_KEYS)])
    named = reduce(DataFrame.unionByName, parts).filter("id IS NOT NULL")
    return named.join(parents, ["parent", "id"], "left_anti").select("table", "key", "column").distinct()


CHECKS = ("rows", "unique", "foreign")


def integrity_report(t: ShopTables, details: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations per table and check; 0 where a check finds nothing or does not apply."""
    details = details or {"rows": check_rows(t), "unique": check_unique(t),
                          "foreign": check_foreign_keys(t)}
    counts = reduce(DataFrame.unionByName, [
        df.groupBy("table").agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("check", F.lit(check)) for check, df in details.items()])
    grid = t.spark.createDataFrame([(tb, ck) for tb in AUDITED_TABLES for ck in CHECKS],
                                   "table string, check string")
    return (grid.join(counts, ["table", "check"], "left")
            .select("table", "check", F.coalesce("violations", F.lit(0)).cast("long")
                    .alias("violations")))


# ---------------------------------------------------------------- hard delete

def delete_cascade(t: ShopTables, genre_ids: list[int] | tuple[int, ...] = (3,)) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Hard delete of inactive users, inactive books and the given genres.

    Users cascade to their orders (and those orders' lines), carts, reviews and
    views. Books cascade to tag links, carts, reviews and views, but a book any
    order line names is refused. Genres set ``genre_id`` to NULL on their books.
    Returns the ``(table, key, action)`` report and the next tables.
    """
    users_gone = t.users.filter(~F.col("is_active")).select(F.col("id").alias("user_id")).distinct()
    ordered = t.order_lines.select(F.col("book_id").alias("id")).distinct()
    target_books = t.books.filter(~F.col("is_active")).select("id").distinct()
    refused = target_books.join(ordered, "id", "left_semi")
    books_gone = target_books.join(ordered, "id", "left_anti").select(F.col("id").alias("book_id"))
    genres_gone = t.genres.filter(F.col("id").isin(*genre_ids)).select("id").distinct()
    orders_gone = (t.book_orders.join(users_gone, "user_id", "left_semi")
                   .select(F.col("id").alias("order_id")).distinct())

    def by_user_or_book(name: str) -> tuple[DataFrame, DataFrame]:
        df = t.table(name)
        gone = (df.join(users_gone, "user_id", "left_semi")
                .unionByName(df.join(books_gone, "book_id", "left_semi")))
        kept = df.join(users_gone, "user_id", "left_anti").join(books_gone, "book_id", "left_anti")
        return gone, kept

    report = []
    nxt: dict[str, DataFrame] = {}

    def add(table: str, rows: DataFrame, action: str):
        report.append(rows.select(F.lit(table).alias("table"), row_key(table).alias("key"),
                                  F.lit(action).alias("action")))

    add("users", t.users.join(users_gone.withColumnRenamed("user_id", "id"), "id", "left_semi"),
        "deleted")
    nxt["users"] = t.users.join(users_gone.withColumnRenamed("user_id", "id"), "id", "left_anti")
    add("books", t.books.join(books_gone.withColumnRenamed("book_id", "id"), "id", "left_semi"),
        "deleted")
    add("books", t.books.join(refused, "id", "left_semi"), "refused")
    lost = genres_gone.select(F.col("id").alias("genre_id"), F.lit(True).alias("_lost"))
    add("books", t.books.join(lost, "genre_id", "left_semi"), "nulled")
    nxt["books"] = (t.books.join(books_gone.withColumnRenamed("book_id", "id"), "id", "left_anti")
                    .join(F.broadcast(lost), "genre_id", "left")
                    .withColumn("genre_id", F.when(F.col("_lost").isNull(), F.col("genre_id")))
                    .select(*t.books.columns))
    add("genres", t.genres.join(genres_gone, "id", "left_semi"), "deleted")
    nxt["genres"] = t.genres.join(genres_gone, "id", "left_anti")
    add("book_orders", t.book_orders.join(orders_gone.withColumnRenamed("order_id", "id"), "id",
                                          "left_semi"), "deleted")
    nxt["book_orders"] = t.book_orders.join(orders_gone.withColumnRenamed("order_id", "id"), "id",
                                            "left_anti")
    add("order_lines", t.order_lines.join(orders_gone, "order_id", "left_semi"), "deleted")
    nxt["order_lines"] = t.order_lines.join(orders_gone, "order_id", "left_anti")
    add("book_tags", t.book_tags.join(books_gone, "book_id", "left_semi"), "deleted")
    nxt["book_tags"] = t.book_tags.join(books_gone, "book_id", "left_anti")
    for name in ("cart", "reviews", "view_history"):
        gone, kept = by_user_or_book(name)
        add(name, gone, "deleted")
        nxt[name] = kept
    return reduce(DataFrame.unionByName, report).distinct(), nxt


# ---------------------------------------------------------------- jobs

def run_check_rows(spark, location):
    return check_rows(ShopTables.open(spark, location))


def run_check_unique(spark, location):
    return check_unique(ShopTables.open(spark, location))


def run_check_foreign_keys(spark, location):
    return check_foreign_keys(ShopTables.open(spark, location))


def run_integrity_report(spark, location, output=None):
    """Write the three detail reports and the summary; return the summary."""
    t = ShopTables.open(spark, location)
    folder = output or scratch_path(spark, "integrity_report")
    details = {"rows": check_rows(t), "unique": check_unique(t),
               "foreign": check_foreign_keys(t)}
    for name, df in details.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, f"check_{name}"))
    written = {name: spark.read.parquet(os.path.join(folder, f"check_{name}")) for name in details}
    summary = integrity_report(t, written)
    summary.write.mode("errorifexists").parquet(os.path.join(folder, "summary"))
    return spark.read.parquet(os.path.join(folder, "summary"))


def run_delete_cascade(spark, location, genre_ids=(3,), output=None):
    """Write the next version of every affected table; return the action report."""
    t = ShopTables.open(spark, location)
    folder = output or scratch_path(spark, "delete_cascade")
    report, nxt = delete_cascade(t, list(genre_ids))
    for name, df in nxt.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, name))
    report.write.mode("errorifexists").parquet(os.path.join(folder, "actions"))
    return spark.read.parquet(os.path.join(folder, "actions"))


# Reference SQL (DuckDB over the stored tables) stating what some audits return.

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'books' AS "table", CAST(id AS VARCHAR) AS key, 'genre_id' AS "column" FROM books
    WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT id FROM genres)
  UNION ALL SELECT 'book_tags', book_id || '|' || tag_id, 'book_id' FROM book_tags
    WHERE book_id NOT IN (SELECT id FROM books)
  UNION ALL SELECT 'book_tags', book_id || '|' || tag_id, 'tag_id' FROM book_tags
    WHERE tag_id NOT IN (SELECT id FROM tags)
  UNION ALL SELECT 'book_orders', CAST(id AS VARCHAR), 'user_id' FROM book_orders
    WHERE user_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'order_lines', CAST(id AS VARCHAR), 'order_id' FROM order_lines
    WHERE order_id NOT IN (SELECT id FROM book_orders)
  UNION ALL SELECT 'order_lines', CAST(id AS VARCHAR), 'book_id' FROM order_lines
    WHERE book_id NOT IN (SELECT id FROM books)
  UNION ALL SELECT 'cart', CAST(id AS VARCHAR), 'user_id' FROM cart
    WHERE user_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'cart', CAST(id AS VARCHAR), 'book_id' FROM cart
    WHERE book_id NOT IN (SELECT id FROM books)
  UNION ALL SELECT 'reviews', CAST(id AS VARCHAR), 'user_id' FROM reviews
    WHERE user_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'reviews', CAST(id AS VARCHAR), 'book_id' FROM reviews
    WHERE book_id NOT IN (SELECT id FROM books)
  UNION ALL SELECT 'view_history', CAST(id AS VARCHAR), 'user_id' FROM view_history
    WHERE user_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'view_history', CAST(id AS VARCHAR), 'book_id' FROM view_history
    WHERE book_id NOT IN (SELECT id FROM books))
"""
