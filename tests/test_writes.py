"""Write jobs: sign-up admission against a serial model, and hand-built cases."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shopspark import schemas
from shopspark.operators import baskets, orders, reviews
from shopspark.sources.tables import ShopTables

T0 = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def _log(spark, rows):
    return spark.createDataFrame(
        [dict(seq=seq, ts=T0 + dt.timedelta(minutes=seq), actor_id=actor,
              actor_role=role, method=method, path=path,
              body=None if body is None else (body if isinstance(body, str) else json.dumps(body)))
         for seq, actor, role, method, path, body in rows], schemas.API_REQUESTS)


def _users(spark, rows):
    return spark.createDataFrame(
        [dict(id=i, login=login, email=email, password_hash="h", first_name=None,
              last_name=None, phone=None, telegram_chat_id=None, telegram_link_token=None,
              telegram_link_expires_at=None, role="user", is_active=active, created_at=T0,
              updated_at=T0) for i, login, email, active in rows], schemas.USERS)


def test_cart_add_upserts_into_lowest_id_row(spark):
    users = _users(spark, [("u1", "l1", "e1", True)])
    books = spark.createDataFrame(
        [dict(id=b, title="t", author="a", genre_id=None, publisher_id=None, cover_type_id=None,
              literature_type_id=None, year_published=None, pages=None, weight_g=None,
              dimensions=None, price=Decimal("1.00"), old_price=None, stock=0, isbn=None,
              cover_url=None, description=None, is_active=b != 2, created_at=T0, updated_at=T0)
         for b in (1, 2)], schemas.BOOKS)
    cart = spark.createDataFrame(
        [dict(id=10, user_id="u1", book_id=1, quantity=1, added_at=T0),
         dict(id=11, user_id="u1", book_id=1, quantity=5, added_at=T0)], schemas.CART)
    log = _log(spark, [
        (1, "u1", "user", "POST", "/api/cart", {"book_id": 1, "quantity": 2}),
        (2, "u1", "user", "POST", "/api/cart", {"book_id": 1}),
        (3, "u1", "user", "POST", "/api/cart", {"book_id": 2, "quantity": 3}),
        (4, "u1", "user", "POST", "/api/cart", {"book_id": 2, "quantity": 0}),
        (5, "u1", "user", "POST", "/api/cart", {"book_id": 2, "quantity": None}),
        (6, "zz", "user", "POST", "/api/cart", {"book_id": 2}),
        (7, "u1", "user", "POST", "/api/cart", {"book_id": 99}),
        (8, None, None, "POST", "/api/cart", {"book_id": 1}),
    ])
    t = ShopTables.from_frames(spark, users=users, books=books, cart=cart, api_requests=log)
    applied = baskets.cart_add(t)
    rows = sorted((r.user_id, r.book_id, r.quantity) for r in applied.table.collect())
    assert rows == [("u1", 1, 1 + 3), ("u1", 1, 5), ("u1", 2, 3)]
    assert {r.seq: r.reason for r in applied.rejects.collect()} == {
        4: "bad_quantity", 5: "bad_quantity", 6: "unknown_user", 7: "unknown_book",
        8: "unauthenticated"}
    new_id = [r.id for r in applied.table.collect() if r.book_id == 2][0]
    assert new_id > 11


def test_patch_orders_keeps_values_on_empty_fields(spark):
    order = dict(id=1, user_id="u1", status="processing", total_amount=Decimal("5.00"),
                 promo_code=None, discount_amount=Decimal("0.00"), delivery_address="",
                 tracking_number="T1", delivery_note="n", created_at=T0, updated_at=T0)
    t = ShopTables.from_frames(
        spark, book_orders=spark.createDataFrame([order], schemas.BOOK_ORDERS),
        api_requests=_log(spark, [
            (1, "adm", "admin", "PATCH", "/api/orders/1", {"status": "shipping", "tracking_number": ""}),
            (2, "adm", "admin", "PATCH", "/api/orders/1", {"status": "", "delivery_note": None}),
            (3, "adm", "admin", "PATCH", "/api/orders/1", {"status": "shipped"}),
            (4, "usr", "user", "PATCH", "/api/orders/1", {"status": "cancelled"}),
            (5, "adm", "admin", "PATCH", "/api/orders/2", {"status": "cancelled"}),
        ]))
    applied = orders.patch_orders(t)
    row = applied.table.collect()[0]
    assert (row.status, row.tracking_number, row.delivery_note) == ("shipping", "T1", "n")
    assert row.updated_at == (T0 + dt.timedelta(minutes=2)).replace(tzinfo=None)
    assert {r.seq: r.reason for r in applied.rejects.collect()} == {
        3: "bad_status", 4: "forbidden", 5: "not_found"}


def test_upsert_reviews_resets_status_and_keeps_id(spark):
    users = _users(spark, [("u1", "l1", "e1", True)])
    books = spark.createDataFrame(
        [dict(id=7, title="t", author="a", genre_id=None, publisher_id=None, cover_type_id=None,
              literature_type_id=None, year_published=None, pages=None, weight_g=None,
              dimensions=None, price=Decimal("1.00"), old_price=None, stock=0, isbn=None,
              cover_url=None, description=None, is_active=True, created_at=T0, updated_at=T0),
         dict(id=8, title="t", author="a", genre_id=None, publisher_id=None, cover_type_id=None,
              literature_type_id=None, year_published=None, pages=None, weight_g=None,
              dimensions=None, price=Decimal("1.00"), old_price=None, stock=0, isbn=None,
              cover_url=None, description=None, is_active=True, created_at=T0, updated_at=T0)],
        schemas.BOOKS)
    stored = spark.createDataFrame([dict(id=3, user_id="u1", book_id=7, rating=2, text="old",
                                         status="approved", created_at=T0)], schemas.REVIEWS)
    log = _log(spark, [
        (1, "u1", "user", "POST", "/api/reviews", {"book_id": 7, "rating": 5, "text": ""}),
        (2, "u1", "user", "POST", "/api/reviews", {"book_id": 8, "rating": 7}),
        (3, "u1", "user", "POST", "/api/reviews", {"book_id": 8, "rating": 4, "text": "ok"}),
        (4, "u1", "user", "POST", "/api/reviews", {"book_id": 8, "rating": "5"}),
    ])
    t = ShopTables.from_frames(spark, users=users, books=books, reviews=stored, api_requests=log)
    applied = reviews.upsert_reviews(t)
    got = {r.book_id: (r.id, r.rating, r.text, r.status) for r in applied.table.collect()}
    assert got[7] == (3, 5, None, "pending")
    assert got[8][1:] == (4, "ok", "pending") and got[8][0] > 3
    assert {r.seq: r.reason for r in applied.rejects.collect()} == {2: "bad_rating",
                                                                   4: "bad_rating"}
