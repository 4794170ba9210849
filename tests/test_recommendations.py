"""Recommendations: what may be shown, and how well they foresee later purchases."""

from __future__ import annotations

from collections import Counter, defaultdict

from shopspark.operators.recommendations import recommend_books
from shopspark.sources.tables import ShopTables

UNTIL = "2025-07-01"


def purchases(t: ShopTables, when: str) -> set[tuple]:
    orders = t.book_orders.filter(f"status <> 'cancelled' AND created_at {when}").selectExpr("id AS order_id", "user_id")
    books = t.books.selectExpr("id AS book_id")
    return {tuple(r) for r in t.order_lines.join(orders, "order_id").join(books, "book_id", "left_semi")
            .select("user_id", "book_id").distinct().collect()}


def test_recommendations_foresee_purchases_as_well_as_best_sellers(spark, medium):
    t = ShopTables.open(spark, medium)
    before, after = purchases(t, f"< '{UNTIL}'"), purchases(t, f">= '{UNTIL}'")
    active = {r.id for r in t.books.filter("is_active").select("id").collect()}
    owned = defaultdict(set)
    for user, book in before:
        owned[user].add(book)

    shown = defaultdict(list)
    for r in recommend_books(t, UNTIL).orderBy("user_id", "position").collect():
        shown[r.user_id].append(r)
    assert set(shown) == set(owned)
    for user, rows in shown.items():
        books = {r.book_id for r in rows}
        assert [r.position for r in rows] == list(range(1, min(10, len(active - owned[user])) + 1))
        assert len(books) == len(rows) and books <= active - owned[user]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))

    counts = Counter(book for _, book in before if book in active)
    best_sellers = sorted(active, key=lambda b: (-counts[b], b))
    plain = sum((user, book) in after for user in owned for book in [b for b in best_sellers if b not in owned[user]][:10])
    hits = sum((user, r.book_id) in after for user, rows in shown.items() for r in rows)
    assert plain > 50 and hits >= 0.9 * plain


def test_a_buyer_who_owns_nearly_everything_gets_the_rest(spark):
    books = spark.createDataFrame([(i, i != 3) for i in range(1, 7)], "id bigint, is_active boolean")
    orders = spark.createDataFrame([(1, "u", "delivered", "2025-01-01"), (2, "v", "delivered", "2025-01-02"),
                                    (3, "v", "cancelled", "2025-01-02"), (4, "w", "delivered", "2025-08-01")],
                                   "id bigint, user_id string, status string, created_at string")
    lines = spark.createDataFrame([(1, b) for b in (1, 2, 3, 4, 99)] + [(2, 1), (3, 5), (4, 6)], "order_id bigint, book_id bigint")
    t = ShopTables(spark, frames={"books": books, "order_lines": lines,
                                  "book_orders": orders.withColumn("created_at", orders.created_at.cast("timestamp"))})
    shown = defaultdict(list)
    for r in recommend_books(t, UNTIL).orderBy("position").collect():
        shown[r.user_id].append(r.book_id)
    assert shown == {"u": [5, 6], "v": [2, 4, 5, 6]}


def test_candidates_move_once(spark, medium):
    """Dropping owned books, scoring and ranking all work on one distribution by user."""
    plan = recommend_books(ShopTables.open(spark, medium), UNTIL)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" not in plan and "REPARTITION_BY_COL" in plan
    last_exchange = plan.index("Exchange hashpartitioning(user_id")
    assert "Window " in plan[:last_exchange] and "HashAggregate" in plan[:last_exchange]
