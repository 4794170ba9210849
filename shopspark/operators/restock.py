"""How many copies of each book to reorder, from a demand forecast.

Sales are counted per book and period of the forecast's own length. A forecast
is a weighted sum of a book's sales in four stretches of its past. How much
each stretch tells is learned by least squares: the weights are those that
would have forecast the last periods best. They come from sums over all books,
so only some twenty numbers reach the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.sources.tables import ShopTables

UNTIL = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
STRETCHES = [(0, 1), (1, 3), (3, 9), (9, 26)]  # in periods back from the forecast's start
LEARNED_PERIODS = 6  # how many past periods the weights are fitted to
MAX_LINE = 32767  # larger quantities are typing errors


def sales_by_period(t: ShopTables, until: dt.datetime, days: int) -> DataFrame:
    """``(book_id, period, copies)``; period 0 are the ``days`` before ``until``, 1 those before them, and so on."""
    seconds = F.lit(until).cast("timestamp").cast("double") - F.col("created_at").cast("double")
    orders = (t.book_orders.filter((F.col("created_at") < F.lit(until)) & (F.col("status") != "cancelled"))
              # An order exactly a whole period back belongs to the later period, which it begins.
              .select(F.col("id").alias("order_id"), (F.ceil(seconds / (days * 86400)) - 1).alias("period"))
              .filter(F.col("period") < LEARNED_PERIODS + STRETCHES[-1][1]))
    return (t.order_lines.filter(F.col("quantity").between(1, MAX_LINE)).join(orders, "order_id")
            .groupBy("book_id", "period").agg(F.sum("quantity").alias("copies")))


def copies_between(first: int, end: int) -> Column:
    inside = (F.col("period") >= first) & (F.col("period") < end)
    return F.coalesce(F.sum(F.when(inside, F.col("copies"))), F.lit(0)).cast("double")


def learned_weights(books: DataFrame) -> np.ndarray:
    """Weights of the stretches and a constant, fitted to the last periods of all books.

    ``books`` has ``past``: for each start 0, 1, ... periods back, the features there;
    and ``sold``: the copies of each of the last periods.
    """
    cases = (books.select(F.slice("past", 2, LEARNED_PERIODS).alias("x"), F.col("sold").alias("y"))
             .select(F.explode(F.arrays_zip("x", "y")).alias("c")))
    size = len(STRETCHES) + 1
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = cases.agg(*[F.sum(F.col("c.x")[i] * F.col("c.x")[j]) for i, j in pairs],
                     *[F.sum(F.col("c.x")[i] * F.col("c.y")) for i in range(size)]).first()
    if sums[0] is None:
        return np.zeros(size)
    square = np.zeros((size, size))
    for (i, j), value in zip(pairs, sums, strict=False):
        square[i, j] = square[j, i] = value
    return np.linalg.lstsq(square, np.array(sums[len(pairs):]), rcond=1e-12)[0]


def restock_plan(t: ShopTables, until: dt.datetime = UNTIL, days: int = 28) -> DataFrame:
    """``demand`` of every active book in the ``days`` from ``until`` on, and how many copies its stock lacks for it.

    Only orders before ``until`` count. Cancelled orders, lines without an
    order and impossible quantities don't. Books never sold get the forecast of such books.
    """
    features = [F.array(*[copies_between(first + back, end + back) / (end - first) for first, end in STRETCHES], F.lit(1.0))
                for back in range(LEARNED_PERIODS + 1)]
    history = sales_by_period(t, until, days).groupBy("book_id").agg(
        F.array(*features).alias("past"), F.array(*[copies_between(p, p + 1) for p in range(LEARNED_PERIODS)]).alias("sold"))
    nothing = [0.0] * len(STRETCHES) + [1.0]
    books = (t.books.filter("is_active").select(F.col("id").alias("book_id"), "stock").join(history, "book_id", "left")
             .withColumns({"past": F.coalesce("past", F.array_repeat(F.lit(nothing), LEARNED_PERIODS + 1)),
                           "sold": F.coalesce("sold", F.lit([0.0] * LEARNED_PERIODS))}))
    weights = learned_weights(books)
    demand = sum((F.col("past")[0][i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    return (books.select("book_id", "stock", F.greatest(demand, F.lit(0.0)).alias("demand"))
            .select("book_id", "demand", F.greatest(F.ceil("demand") - F.col("stock"), F.lit(0)).cast("long").alias("reorder")))


def run_restock_plan(spark, location, until=UNTIL, days=28):
    return restock_plan(ShopTables.open(spark, location), until, days)
