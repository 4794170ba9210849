"""The demand forecast on held-out orders and on a small made-up history."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopspark import schemas
from shopspark.operators.restock import UNTIL, restock_plan, sales_by_period
from shopspark.sources.tables import ShopTables


@pytest.mark.parametrize("until", [UNTIL, dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)])
def test_forecast_beats_the_last_period(spark, data_root, until):
    t = ShopTables.open(spark, os.path.join(data_root, "sf0.1"))
    days = 28
    plan = restock_plan(t, until, days).cache()
    # Seen from the end of the forecast's time, period 0 is what was really ordered and 1 the one before.
    sold = sales_by_period(t, until + dt.timedelta(days=days), days).filter("period < 2").groupBy("book_id").pivot("period", [0, 1]).agg(F.first("copies"))
    both = plan.join(sold, "book_id", "left").fillna(0)
    learned, plain, copies = both.agg(F.sum(F.pow(F.col("demand") - F.col("0"), 2)), F.sum(F.pow(F.col("1") - F.col("0"), 2)), F.sum("0")).first()
    assert copies > 1000 and learned < 0.65 * plain
    stock = {r.id: r.stock for r in t.books.filter("is_active").collect()}
    rows = plan.collect()
    assert len(rows) == len(stock)
    assert all(r.demand >= 0 and r.reorder == max(0, math.ceil(r.demand) - stock[r.book_id]) for r in rows)


def shop_with(spark, orders):
    """A made-up shop: book 1 and 2 on sale, 3 withdrawn; orders are (days before, status, book, quantity)."""
    def rows(schema, values):
        return spark.createDataFrame([{f.name: v.get(f.name) for f in schema.fields} for v in values], schema)
    return ShopTables.from_frames(
        spark, books=rows(schemas.BOOKS, [dict(id=i, title="t", author="a", price=Decimal(1), stock=0, is_active=i < 3,
                                               created_at=UNTIL, updated_at=UNTIL) for i in (1, 2, 3)]),
        book_orders=rows(schemas.BOOK_ORDERS, [dict(
            id=i, user_id="u", status=status, total_amount=Decimal(1), discount_amount=Decimal(0), updated_at=UNTIL,
            created_at=UNTIL - dt.timedelta(days=back)) for i, (back, status, _, _) in enumerate(orders)]),
        order_lines=rows(schemas.ORDER_LINES, [dict(id=i, order_id=i, book_id=book, quantity=n, price_at_order=Decimal(1))
                                               for i, (_, _, book, n) in enumerate(orders)]))


def test_only_real_orders_before_the_start_count(spark):
    steady = [(28 * p, "delivered", 1, 4) for p in range(1, 33)]
    noise = [(0, "delivered", 2, 9), (-3, "new", 2, 9), (5, "cancelled", 2, 9), (5, "new", 2, 40000), (5, "new", 2, -1)]
    periods = sales_by_period(shop_with(spark, steady + noise), UNTIL, 28).collect()
    assert sorted((r.book_id, r.period, r.copies) for r in periods) == [(1, p, 4) for p in range(32)]
    plan = {r.book_id: r for r in restock_plan(shop_with(spark, steady + noise)).collect()}
    assert set(plan) == {1, 2} and abs(plan[1].demand - 4) < 1e-6 and plan[2].demand < 1e-6
    assert [r.demand for r in restock_plan(shop_with(spark, [])).collect()] == [0, 0]
