"""Merged accounts against a plain union of made-up users, and what hangs on them."""

from __future__ import annotations

import datetime as dt
import random

from shopspark import schemas
from shopspark.plans.account_merge import merge_accounts
from shopspark.sources.tables import ShopTables

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def rows_of(spark, name, rows):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([{f.name: r.get(f.name) for f in schema.fields} for r in rows], schema)


def test_groups_and_tables(spark, tmp_path):
    draw = random.Random(3)
    users = [dict(id=f"u{i:03}", login=f" Login{i} ", email=f"E{i}@x ", phone=None, telegram_chat_id=None, password_hash="h",
                  role="user", is_active=i % 3 > 0, created_at=T0 + dt.timedelta(days=draw.randint(0, 9)), updated_at=T0) for i in range(90)]
    for i in range(0, 30):  # a long chain: each account shares something with the next
        users[i + 1]["email" if i % 2 else "phone"] = users[i]["email" if i % 2 else "phone"] = f"+7 (9) {i}"
    for i in range(40, 60):  # one phone for many
        users[i]["phone"] = ["8-800", "8 (800)"][i % 2]
    users[70]["login"], users[71]["login"] = "Same", " sAME "
    users[72]["phone"], users[73]["phone"], users[74]["phone"] = "none", "-", ""
    users[75]["telegram_chat_id"] = users[76]["telegram_chat_id"] = 5

    root = {u["id"]: u["id"] for u in users}
    def keys(u):
        phone = "".join(c for c in u["phone"] or "" if c in "0123456789")
        return {("l", u["login"].strip().lower()), ("e", u["email"].strip().lower()), ("p", phone), ("c", u["telegram_chat_id"])} - {("p", ""), ("c", None)}
    for _ in users:
        for a in users:
            for b in users:
                if keys(a) & keys(b):
                    root[a["id"]] = root[b["id"]] = min(root[a["id"]], root[b["id"]])
    groups = {r: [u for u in users if root[u["id"]] == r] for r in root.values()}
    kept = {r: min(g, key=lambda u: (u["created_at"], u["id"]))["id"] for r, g in groups.items()}
    expected = {(u["id"], kept[root[u["id"]]], len(groups[root[u["id"]]])) for u in users}

    lines = [dict(id=i, user_id=user, book_id=1, quantity=i, added_at=T0 + dt.timedelta(days=i % 3), created_at=T0 + dt.timedelta(days=i % 3),
                  viewed_at=T0, rating=5, status="approved")
             for i, user in enumerate(["u070", "u071", "u071", "gone", "u080"], 1)]
    tables = {name: rows_of(spark, name, lines) for name in ("reviews", "cart", "view_history")}
    t = ShopTables.from_frames(spark, users=rows_of(spark, "users", users), book_orders=rows_of(spark, "book_orders", []), **tables)
    got = merge_accounts(t, str(tmp_path / "merged"))
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(users)

    read = lambda name: spark.read.parquet(str(tmp_path / "merged" / name)).collect()
    pair = kept[root["u070"]]
    assert {u.id for u in read("users")} == set(kept.values())
    assert sorted((r.id, r.user_id) for r in read("view_history")) == [(1, pair), (2, pair), (3, pair), (4, "gone"), (5, "u080")]
    # Lines 1, 2 and 3 are of one person and book; line 2 is the newest.
    assert sorted((r.id, r.user_id) for r in read("cart")) == sorted((r.id, r.user_id) for r in read("reviews")) == [(2, pair), (4, "gone"), (5, "u080")]
