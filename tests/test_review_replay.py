"""Reviews in arrival order against applying one request at a time."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from shopspark import schemas
from shopspark.operators.reviews import replay_reviews
from shopspark.sources.tables import ShopTables

T0 = dt.datetime(2025, 12, 1)


def one_by_one(stored: list[dict], log: list[dict]) -> tuple[list[tuple], set[tuple]]:
    """What each (user, book) ends with, and the refused requests."""
    rows, refused = [dict(r) for r in stored], set()
    for request in log:
        body, target = json.loads(request["body"] or "null"), request["path"].rsplit("/", 1)[-1]
        if request["method"] == "POST":
            pair = {"user_id": request["actor_id"], "book_id": body["book_id"]}
            same = [r for r in rows if pair.items() <= r.items()]
            for r in same:
                r.update(rating=body["rating"], text=body["text"], status="pending")
            if not same:
                rows.append({"id": None, **pair, "rating": body["rating"], "text": body["text"], "status": "pending",
                             "created_at": request["ts"]})
        elif request["method"] == "PATCH":
            named = [r for r in rows if str(r["id"]) == target]
            for r in named:
                r["status"] = body["status"]
            if not named:
                refused.add((request["seq"], "not_found"))
        else:
            rows = [r for r in rows if str(r["id"]) != target]
    return [tuple(r.values()) for r in rows], refused


def test_interleaved_requests_end_as_if_applied_one_by_one(spark):
    rng = random.Random(4)
    stored = [{"id": i, "user_id": f"u{i % 4}", "book_id": i % 5, "rating": 3, "text": "old", "status": "approved", "created_at": T0}
              for i in range(1, 31)]
    log = []
    for seq in range(160):
        method = rng.choice(["POST", "PATCH", "PATCH", "DELETE"])
        body = {"POST": {"book_id": rng.randrange(7), "rating": rng.randint(1, 5), "text": f"t{seq}"},
                "PATCH": {"status": rng.choice(schemas.REVIEW_STATUSES)}, "DELETE": None}[method]
        log.append({"seq": seq, "ts": T0 + dt.timedelta(hours=rng.randrange(500)), "actor_id": f"u{rng.randrange(6)}",
                    "actor_role": "admin", "method": method, "body": body and json.dumps(body),
                    "path": "/api/reviews" + ("" if method == "POST" else f"/{rng.randint(1, 40)}")})
    t = ShopTables(spark, frames={
        "reviews": spark.createDataFrame(stored, schemas.REVIEWS), "api_requests": spark.createDataFrame(log, schemas.API_REQUESTS),
        "users": spark.range(6).select(F.format_string("u%d", "id").alias("id")), "books": spark.range(7)})
    applied = replay_reviews(t)
    expected, refused = one_by_one(stored, log)
    found = applied.table.collect()
    assert len({r.id for r in found}) == len(found)
    known = {r["id"] for r in stored}
    by_text = lambda rows: sorted(rows, key=str)
    assert by_text((r.id if r.id in known else None, *r[1:]) for r in found) == by_text(expected)
    assert {tuple(r) for r in applied.rejects.collect()} == refused
    assert any(row[0] is None for row in expected) and any(row[5] == "approved" for row in expected)
