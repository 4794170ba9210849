"""Write jobs against one-command-at-a-time models on the stored logs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shopspark.operators import baskets, reviews
from shopspark.sources.tables import ShopTables
from tests.conftest import canon
from tests.serial_models import (
    serial_cart_set, serial_favorites, serial_moderate,
)

SCALES = ["sf0.01", "odd"]
USER_COLS = ("login", "email", "password_hash", "first_name", "last_name", "phone",
             "telegram_chat_id", "telegram_link_token", "telegram_link_expires_at", "role",
             "is_active", "created_at", "updated_at")


def _load(location, name):
    return pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()


def _compare_users(applied, expected_rejects, expected_state):
    assert {r.seq: r.reason for r in applied.rejects.collect()} == expected_rejects
    got = {r.id: tuple(canon(r[c]) for c in USER_COLS) for r in applied.table.collect()}
    want = {k: tuple(canon(v[c]) for c in USER_COLS) for k, v in expected_state.items()}
    diff = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not diff and len(got) == len(want), diff[:2]


@pytest.mark.parametrize("scale", SCALES)
def test_moderate_reviews(spark, data_root, scale):
    loc = os.path.join(data_root, scale)
    rejects, rows = serial_moderate(_load(loc, "reviews"), _load(loc, "api_requests"))
    applied = reviews.moderate_reviews(ShopTables.open(spark, loc))
    assert {r.seq: r.reason for r in applied.rejects.collect()} == rejects
    assert sorted((r.id, r.status) for r in applied.table.collect()) == \
        sorted((r["id"], r["status"]) for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_cart_set(spark, data_root, scale):
    loc = os.path.join(data_root, scale)
    rejects, rows = serial_cart_set(_load(loc, "cart"), _load(loc, "api_requests"))
    applied = baskets.cart_set(ShopTables.open(spark, loc))
    assert {r.seq: r.reason for r in applied.rejects.collect()} == rejects
    assert sorted((r.id, r.quantity) for r in applied.table.collect()) == \
        sorted((r["id"], r["quantity"]) for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_favorites_apply(spark, data_root, scale):
    loc = os.path.join(data_root, scale)
    expected = {k: canon(v) for k, v in serial_favorites(_load(loc, "api_requests")).items()}
    got = {(r.user_id, r.book_id): canon(r.added_at)
           for r in baskets.favorites_apply(ShopTables.open(spark, loc)).collect()}
    assert got == expected
