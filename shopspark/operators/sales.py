"""What sells, to whom, and together with what."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.functions.ranking import position_within
from shopspark.sources.tables import ShopTables

CANCELLED = "cancelled"
REVENUE = "decimal(20,2)"


def sales_report(t: ShopTables) -> DataFrame:
    """Orders, units and revenue per month and genre, per month, and in total.

    Lines of cancelled or missing orders do not count. Lines whose book has no
    known genre form a group of their own with NULL genre. Lines are summed per
    order first, so an order counts once per group without a distinct count.
    """
    orders = (t.book_orders.filter(F.col("status") != CANCELLED)
              .select(F.col("id").alias("order_id"), F.trunc("created_at", "month").alias("month")))
    genres = F.broadcast(t.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")))
    books = t.books.join(genres, "genre_id").select(F.col("id").alias("book_id"), "genre_id", "genre")
    sums = [F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]
    per_order = (t.order_lines.select("order_id", "book_id", F.col("quantity").cast("long").alias("units"),
                                      (F.col("quantity") * F.col("price_at_order")).alias("revenue"))
                 .join(orders, "order_id").join(books, "book_id", "left")
                 .groupBy("order_id", "month", "genre_id", "genre").agg(*sums))
    counted = F.count(F.lit(1)).alias("orders")
    by_genre = per_order.groupBy("month", "genre_id", "genre").agg(counted, *sums)
    by_month = per_order.groupBy("order_id", "month").agg(*sums).groupBy("month").agg(counted, *sums)
    total = by_month.agg(F.sum("orders").alias("orders"), *sums).filter("orders > 0")

    def level(name: str, rows: DataFrame) -> DataFrame:
        keys = {"month": "date", "genre_id": "bigint", "genre": "string"}
        return rows.select(F.lit(name).alias("level"),
                           *[(F.col(k) if k in rows.columns else F.lit(None).cast(kind)).alias(k) for k, kind in keys.items()],
                           "orders", "units", F.col("revenue").cast(REVENUE).alias("revenue"))

    return level("genre", by_genre).unionByName(level("month", by_month)).unionByName(level("total", total))


def view_conversion(t: ShopTables, days: int = 30) -> DataFrame:
    """Per viewed book: its viewers, and how many bought it within ``days`` after a view of theirs.

    Views and purchases meet per user and book, so the best-seller's views are
    spread over its viewers.
    """
    views = t.view_history.select("book_id", "user_id", "viewed_at").join(
        t.books.select(F.col("id").alias("book_id")), "book_id", "left_semi")
    bought = (t.order_lines.select("order_id", "book_id")
              .join(t.book_orders.filter(F.col("status") != CANCELLED)
                    .select(F.col("id").alias("order_id"), "user_id", "created_at"), "order_id")
              .select(F.col("book_id").alias("_book"), F.col("user_id").alias("_user"), "created_at"))
    soon = ((F.col("book_id") == F.col("_book")) & (F.col("user_id") == F.col("_user"))
            & F.col("created_at").between(F.col("viewed_at"), F.col("viewed_at") + F.expr(f"INTERVAL {days * 24} HOURS")))
    buyers = views.join(bought, soon, "left_semi").select("book_id", "user_id", F.lit(1).alias("buys"))
    pairs = (views.select("book_id", "user_id", F.lit(0).alias("buys")).unionByName(buyers)
             .groupBy("book_id", "user_id").agg(F.max("buys").alias("buys")))
    return (pairs.groupBy("book_id").agg(F.count(F.lit(1)).alias("viewers"), F.sum("buys").alias("buyers"))
            .withColumn("conversion", F.col("buyers") / F.col("viewers")))


def pairs_in_one_order(held: DataFrame) -> DataFrame:
    """``(book_id, other_id, orders)`` for books that share orders, from distinct
    ``(order_id, book_id)``; each pair is counted once and given both ways.

    Pairs are built within one order, so their number follows the sizes of baskets.
    """
    pairs = (held.join(held.withColumnRenamed("book_id", "other_id"), "order_id")
             .filter("book_id < other_id").groupBy("book_id", "other_id").agg(F.count(F.lit(1)).alias("orders")))
    return pairs.unionByName(pairs.select(F.col("other_id").alias("book_id"), F.col("book_id").alias("other_id"), "orders"))


def bought_together(t: ShopTables, k: int = 10) -> DataFrame:
    """The ``k`` active books most often in one order with each book."""
    books = t.books.select(F.col("id").alias("book_id"))
    orders = t.book_orders.filter(F.col("status") != CANCELLED).select(F.col("id").alias("order_id"))
    held = (t.order_lines.select("order_id", "book_id").distinct()
            .join(orders, "order_id", "left_semi").join(books, "book_id", "left_semi"))
    shown = t.books.filter("is_active").select(F.col("id").alias("other_id"), "title")
    ranked = position_within(pairs_in_one_order(held).join(shown.select("other_id"), "other_id", "left_semi"), ["book_id"],
                             [F.col("orders").desc(), F.col("other_id").asc()]).filter(F.col("position") <= k)
    return ranked.join(shown, "other_id").select("book_id", "position", "other_id", "title", "orders")


def buyer_cohorts(t: ShopTables) -> DataFrame:
    """How many of each month's new buyers order again in later months, and what they spend.

    Cancelled orders neither count nor make anyone a buyer. Orders are summed per
    buyer and month first, so what follows is as small as the months allow.
    """
    months = (t.book_orders.filter(~F.col("status").eqNullSafe(CANCELLED))
              .groupBy("user_id", F.to_date(F.date_trunc("month", "created_at")).alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id"))))
    cells = months.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    # All of a cohort's buyers have an order in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("buyers"))).over(Window.partitionBy("cohort"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort", "month", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention"),
                    "orders", "revenue"))


def run_buyer_cohorts(spark, location):
    return buyer_cohorts(ShopTables.open(spark, location))


def run_sales_report(spark, location):
    return sales_report(ShopTables.open(spark, location))


def run_view_conversion(spark, location, days=30):
    return view_conversion(ShopTables.open(spark, location), days)


def run_bought_together(spark, location, k=10):
    return bought_together(ShopTables.open(spark, location), k)


# Reference SQL (DuckDB over the stored tables) stating what these jobs return.

SALES_REPORT_SQL = """
WITH l AS (
  SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, g.id AS genre_id, g.name AS genre,
         o.id AS order_id, l.quantity, l.quantity * l.price_at_order AS revenue
  FROM order_lines l JOIN book_orders o ON o.id = l.order_id AND o.status <> 'cancelled'
  LEFT JOIN books b ON b.id = l.book_id LEFT JOIN genres g ON g.id = b.genre_id)
SELECT 'genre', month, genre_id, genre, count(DISTINCT order_id), sum(quantity), sum(revenue) FROM l GROUP BY 2, 3, 4
UNION ALL SELECT 'month', month, NULL, NULL, count(DISTINCT order_id), sum(quantity), sum(revenue) FROM l GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, NULL, count(DISTINCT order_id), sum(quantity), sum(revenue) FROM l HAVING count(*) > 0
"""

VIEW_CONVERSION_SQL = """
WITH v AS (SELECT DISTINCT book_id, user_id, viewed_at FROM view_history WHERE book_id IN (SELECT id FROM books)),
buys AS (SELECT DISTINCT v.book_id, v.user_id FROM v
  JOIN book_orders o ON o.user_id = v.user_id AND o.status <> 'cancelled'
    AND o.created_at BETWEEN v.viewed_at AND v.viewed_at + INTERVAL 720 HOURS
  JOIN order_lines l ON l.order_id = o.id AND l.book_id = v.book_id),
n AS (SELECT book_id, count(DISTINCT user_id) AS viewers FROM v GROUP BY 1),
m AS (SELECT book_id, count(*) AS buyers FROM buys GROUP BY 1)
SELECT n.book_id, viewers, coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / viewers AS conversion
FROM n LEFT JOIN m USING (book_id)
"""

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT l.order_id, l.book_id FROM order_lines l
  JOIN book_orders o ON o.id = l.order_id AND o.status <> 'cancelled' JOIN books b ON b.id = l.book_id),
p AS (SELECT a.book_id, b.book_id AS other_id, count(*) AS orders
  FROM h a JOIN h b ON a.order_id = b.order_id AND a.book_id <> b.book_id GROUP BY 1, 2),
r AS (SELECT p.book_id, row_number() OVER (PARTITION BY p.book_id ORDER BY orders DESC, other_id) AS position,
  other_id, title, orders FROM p JOIN books ON books.id = other_id AND is_active)
SELECT * FROM r WHERE position <= 10
"""

BUYER_COHORTS_SQL = """
WITH o AS (SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month, total_amount
  FROM book_orders WHERE status IS DISTINCT FROM 'cancelled'),
c AS (SELECT user_id, min(month) AS cohort FROM o GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, month, cohort_size, count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) / cohort_size AS retention,
  count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM o JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""
