"""Integrity audits on hand-built tables with planted faults."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from shopspark import schemas
from shopspark.operators import integrity, orders
from shopspark.sources.documents import export_order_documents
from shopspark.sources.tables import ShopTables

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _book(**kw):
    base = dict(id=1, title="t", author="a", genre_id=None, publisher_id=None, cover_type_id=None,
                literature_type_id=None, year_published=None, pages=None, weight_g=None,
                dimensions=None, price=Decimal("1.00"), old_price=None, stock=0, isbn=None,
                cover_url=None, description=None, is_active=True, created_at=T0, updated_at=T0)
    base.update(kw)
    return base


def _user(uid, **kw):
    base = dict(id=uid, login=uid, email=f"{uid}@x", password_hash="h", first_name=None,
                last_name=None, phone=None, telegram_chat_id=None, telegram_link_token=None,
                telegram_link_expires_at=None, role="user", is_active=True, created_at=T0,
                updated_at=T0)
    base.update(kw)
    return base


def test_planted_row_faults(spark):
    books = spark.createDataFrame([
        _book(id=1, title="x" * 501, year_published=1700, pages=0, price=Decimal("-1.00")),
        _book(id=2, stock=-3, isbn="1" * 21, year_published=None),
    ], schemas.BOOKS)
    users = spark.createDataFrame([_user("a", role="owner", phone="+7" * 11),
                                   _user("b", login=None)], schemas.USERS)
    lines = spark.createDataFrame([dict(id=5, order_id=1, book_id=1, quantity=40000,
                                        price_at_order=Decimal("1.00"))], schemas.ORDER_LINES)
    t = ShopTables.from_frames(spark, books=books, users=users, order_lines=lines)
    got = {(r.table, r.key, r.rule) for r in integrity.check_rows(t).collect()}
    assert got == {
        ("books", "1", "length:title"), ("books", "1", "warn:year_published"),
        ("books", "1", "warn:pages"), ("books", "1", "warn:price"),
        ("books", "2", "warn:stock"), ("books", "2", "length:isbn"),
        ("users", "a", "domain:role"), ("users", "a", "length:phone"),
        ("users", "b", "not_null:login"), ("order_lines", "5", "range:quantity"),
    }


def test_unique_and_foreign_keys(spark):
    users = spark.createDataFrame([_user("a", email="same"), _user("b", email="same"),
                                   _user("c", telegram_chat_id=None)], schemas.USERS)
    tags = spark.createDataFrame([(1, "n", "new")], "id bigint, name string, slug string")
    bridge = spark.createDataFrame([(1, 1), (1, 1), (9, 1), (1, 7)], "book_id bigint, tag_id bigint")
    books = spark.createDataFrame([_book(id=1, genre_id=4)], schemas.BOOKS)
    t = ShopTables.from_frames(spark, users=users, tags=tags, book_tags=bridge, books=books)
    dup = {(r.table, r.rule, r.value, r.n) for r in integrity.check_unique(t).collect()}
    assert dup == {("users", "email", "same", 2), ("book_tags", "book_id+tag_id", "1|1", 2)}
    orphans = {(r.table, r.key, r.column) for r in integrity.check_foreign_keys(t).collect()}
    assert orphans == {("books", "1", "genre_id"), ("book_tags", "9|1", "book_id"),
                       ("book_tags", "1|7", "tag_id")}
    report = {(r.table, r.check): r.violations for r in integrity.integrity_report(t).collect()}
    assert report[("book_tags", "unique")] == 1 and report[("book_tags", "foreign")] == 2
    assert report[("genres", "rows")] == 0 and len(report) == 33


def test_delete_cascade(spark):
    users = spark.createDataFrame([_user("gone", is_active=False), _user("stay")], schemas.USERS)
    books = spark.createDataFrame([_book(id=1, is_active=False), _book(id=2, is_active=False),
                                   _book(id=3, genre_id=3)], schemas.BOOKS)
    genres = spark.createDataFrame([(3, "g")], "id bigint, name string")
    border = dict(user_id="gone", status="processing", total_amount=Decimal("1.00"),
                  promo_code=None, discount_amount=Decimal("0.00"), delivery_address="",
                  tracking_number=None, delivery_note=None, created_at=T0, updated_at=T0)
    book_orders = spark.createDataFrame([dict(border, id=7)], schemas.BOOK_ORDERS)
    lines = spark.createDataFrame([dict(id=70, order_id=7, book_id=2, quantity=1,
                                        price_at_order=Decimal("1.00"))], schemas.ORDER_LINES)
    cart = spark.createDataFrame([dict(id=1, user_id="stay", book_id=1, quantity=1, added_at=T0),
                                  dict(id=2, user_id="stay", book_id=2, quantity=1, added_at=T0)],
                                 schemas.CART)
    t = ShopTables.from_frames(spark, users=users, books=books, genres=genres,
                               book_orders=book_orders, order_lines=lines, cart=cart)
    report, nxt = integrity.delete_cascade(t, [3])
    got = {(r.table, r.key, r.action) for r in report.collect()}
    assert got == {("users", "gone", "deleted"), ("books", "1", "deleted"),
                   ("books", "2", "refused"), ("books", "3", "nulled"),
                   ("genres", "3", "deleted"), ("book_orders", "7", "deleted"),
                   ("order_lines", "70", "deleted"), ("cart", "1", "deleted")}
    assert sorted(r.id for r in nxt["cart"].collect()) == [2]
    assert [r.genre_id for r in nxt["books"].collect() if r.id == 3] == [None]


def test_order_documents_round_trip(spark, medium):
    t = ShopTables.open(spark, medium)
    docs = orders.orders_full(t)
    folder = os.path.join(tempfile.mkdtemp(prefix="shopspark-docs-"), "out")
    back = export_order_documents(spark, docs, folder)
    assert back.schema.simpleString() == docs.schema.simpleString()
    assert sorted(back.collect()) == sorted(docs.collect())
    with open(os.path.join(folder, sorted(n for n in os.listdir(folder) if n.endswith(".json"))[0]),
              encoding="utf-8") as fh:
        first = fh.readline()
    assert '"promo_code":null' in first or '"promo_code":"' in first
    assert "+00:00" in first or "Z\"" in first
