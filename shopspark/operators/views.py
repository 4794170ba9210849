"""View history: each user's latest views and approximate viewers per book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.ranking import position_within
from shopspark.sources.tables import ShopTables

# Relative error of the distinct-viewer sketch (HyperLogLog++).
SKETCH_BITS = 14  # about 0.7 % standard error


def latest_views(t: ShopTables, limit: int = 20, order: str = "book_id") -> DataFrame:
    """Latest view per (user, book) of existing books, first ``limit`` per user.

    ``order='book_id'`` keeps the lowest book ids; ``'recent'`` the latest views.
    Views are reduced per pair before ranking, so a user's group holds at most
    one row per book, and the rank filter becomes a per-partition group limit.
    """
    books = t.books.select(F.col("id").alias("book_id"), "title", "author", "price", "cover_url")
    latest = (t.view_history.groupBy("user_id", "book_id")
              .agg(F.max("viewed_at").alias("viewed_at"))
              .join(books.select("book_id"), "book_id", "left_semi"))
    keys = ([F.col("book_id").asc()] if order == "book_id"
            else [F.col("viewed_at").desc(), F.col("book_id").asc()])
    ranked = position_within(latest, ["user_id"], keys).filter(F.col("position") <= limit)
    return ranked.join(books, "book_id").select("user_id", "book_id", "viewed_at", "title",
                                                "author", "price", "cover_url", "position")


def book_viewers_approx(t: ShopTables, bits: int = SKETCH_BITS) -> DataFrame:
    """Approximate distinct viewers per existing book (mergeable sketches).

    A sketch of few viewers is small, so books with few views cost little.
    Each task builds partial sketches, so the best-seller's many views never
    meet in one place as rows; repeated and late rows count once per user.
    The sketches are reduced per book before the join to books, so the join
    sees one row per book.
    """
    ids = t.books.select(F.col("id").alias("book_id"))
    return (t.view_history.groupBy("book_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).cast("double").alias("viewers"))
            .join(ids, "book_id", "left_semi"))


def run_latest_views(spark, location, limit=20, order="book_id"):
    return latest_views(ShopTables.open(spark, location), limit, order)


def run_book_viewers_approx(spark, location):
    return book_viewers_approx(ShopTables.open(spark, location))


# Reference SQL (DuckDB over the stored tables) stating what some reads return.

LATEST_VIEWS_SQL = """
WITH v AS (
  SELECT user_id, book_id, MAX(viewed_at) AS viewed_at FROM view_history
  WHERE book_id IN (SELECT id FROM books) GROUP BY user_id, book_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY book_id) AS position FROM v)
SELECT r.user_id, r.book_id, r.viewed_at, b.title, b.author, b.price, b.cover_url, r.position
FROM r JOIN books b ON b.id = r.book_id WHERE r.position <= 20
"""
