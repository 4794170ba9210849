"""Orders: line details, unit counts, nested order documents, search,
receipts, the access audit of the request log, and admin order patches.

Order lines are aggregated per order once (units and the nested item list)
and joined to orders by id; the nested list is built with ``collect_list``
of structs sorted by line id, so no order's lines ever pass through the
driver. An order's lines are few, so the per-order group is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark import schemas
from shopspark.functions.labels import order_status_label, unit_word
from shopspark.functions.numbers import money_text
from shopspark.functions.ranking import global_position
from shopspark.functions.text import contains_like
from shopspark.operators.changes import (
    Applied, accepted, first_reason, malformed, not_admin, rejects_of, unauthenticated,
)
from shopspark.sources import requests as R
from shopspark.sources.sinks import write_applied
from shopspark.sources.tables import ShopTables

ORDER_COLUMNS = [f.name for f in schemas.BOOK_ORDERS.fields]
ITEM_FIELDS = ("book_id", "title", "author", "cover_url", "quantity", "price")
EMPTY_ITEMS = "array<struct<book_id:bigint,title:string,author:string,cover_url:string,quantity:int,price:decimal(10,2)>>"


def order_lines_detail(t: ShopTables) -> DataFrame:
    """Lines with the book's current title, author and cover, frozen price."""
    books = t.books.select(F.col("id").alias("book_id"), "title", "author", "cover_url")
    w = Window.partitionBy("order_id").orderBy("id")
    return (t.order_lines.join(books, "book_id", "left")
            .select("id", "order_id", "book_id", "quantity", "price_at_order", "title",
                    "author", "cover_url", F.row_number().over(w).cast("int").alias("position")))


def line_items(t: ShopTables, require_book: bool = False) -> DataFrame:
    """Per order: ``item_count`` (units) and ``items`` sorted by line id.

    With ``require_book`` only lines whose book exists count (document view).
    """
    books = t.books.select(F.col("id").alias("book_id"), "title", "author", "cover_url")
    lines = t.order_lines.join(books, "book_id", "inner" if require_book else "left")
    item = F.struct(F.col("id").alias("line_id"), "book_id", "title", "author", "cover_url",
                    "quantity", F.col("price_at_order").alias("price"))
    return (lines.groupBy("order_id")
            .agg(F.sum("quantity").cast("long").alias("item_count"),
                 F.sort_array(F.collect_list(item)).alias("_items"))
            .select("order_id", "item_count",
                    F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in ITEM_FIELDS]))
                    .alias("items")))


def _with_lines(orders: DataFrame, t: ShopTables) -> DataFrame:
    items = line_items(t).withColumnRenamed("order_id", "id")
    return (orders.join(items, "id", "left")
            .withColumn("item_count", F.coalesce("item_count", F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce("items", F.array().cast(EMPTY_ITEMS))))


def order_item_counts(t: ShopTables) -> DataFrame:
    """Units per order: sum of line quantities, 0 for orders without lines."""
    units = t.order_lines.groupBy("order_id").agg(F.sum("quantity").cast("long").alias("n"))
    return (t.book_orders.select(F.col("id").alias("order_id"))
            .join(units, "order_id", "left")
            .select("order_id", F.coalesce("n", F.lit(0)).cast("long").alias("item_count")))


def user_orders(t: ShopTables) -> DataFrame:
    """Every buyer's order history, newest first, with units and nested lines."""
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").asc())
    orders = t.book_orders.select("id", "user_id", "status", "total_amount", "delivery_address",
                                  "tracking_number", "delivery_note", "created_at")
    return (_with_lines(orders, t)
            .withColumn("position", F.row_number().over(w).cast("int")))


def order_search_filter(orders: DataFrame, users: DataFrame, status: str | None,
                        search: str | None) -> DataFrame:
    """Orders of known buyers with an exact status and a search in id or email."""
    buyers = users.select(F.col("id").alias("user_id"), "email", "first_name", "last_name")
    out = orders.join(buyers, "user_id")
    if status is not None:
        out = out.filter(F.col("status") == status)
    if search:
        cond = (contains_like(F.col("id").cast("string"), search)
                | F.coalesce(contains_like("email", search), F.lit(False)))
        out = out.filter(cond)
    return out


def order_search(t: ShopTables, status: str | None = None, search: str | None = None) -> DataFrame:
    return order_search_filter(t.book_orders, t.users, status, search).select("id")


def admin_orders(t: ShopTables, status: str | None = None, search: str | None = None) -> DataFrame:
    """Admin order list: all order columns, buyer contact, units and lines."""
    found = order_search_filter(t.book_orders, t.users, status, search)
    # Only the sort keys take part in the ranking; contacts and lines join what it found.
    places = global_position(found.select("id", "created_at"), [F.col("created_at").desc(), F.col("id").asc()])
    return (_with_lines(found, t).join(places.select("id", "position"), "id")
            .select(*ORDER_COLUMNS, "email", "first_name", "last_name", "item_count", "items", "position"))


def orders_full(t: ShopTables) -> DataFrame:
    """Order documents with buyer fields; orders without resolvable lines are left out."""
    items = (line_items(t, require_book=True).drop("item_count")
             .withColumnRenamed("order_id", "id"))
    buyers = t.users.select(F.col("id").alias("user_id"), F.col("login").alias("user_login"),
                            F.col("email").alias("user_email"),
                            F.col("first_name").alias("user_first_name"),
                            F.col("last_name").alias("user_last_name"),
                            F.col("phone").alias("user_phone"))
    return (t.book_orders.join(buyers, "user_id").join(items, "id")
            .select("id", "status", "total_amount", "promo_code", "discount_amount",
                    "delivery_address", "tracking_number", "delivery_note", "created_at",
                    "updated_at", "user_id", "user_login", "user_email", "user_first_name",
                    "user_last_name", "user_phone", "items"))


def order_receipts(t: ShopTables) -> DataFrame:
    """Customer order summary with Russian labels and texts.

    Units and line counts are plain aggregates; only the first five lines of
    each order (a per-partition group limit) are joined to titles and
    collected, so a very long order never builds a large array.
    """
    books = t.books.select(F.col("id").alias("book_id"), "title")
    totals = (t.order_lines.groupBy("order_id")
              .agg(F.sum("quantity").cast("long").alias("units"),
                   F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("order_id").orderBy("id")
    first_lines = (t.order_lines.withColumn("_rn", F.row_number().over(w))
                   .filter(F.col("_rn") <= 5).join(books, "book_id", "left"))
    title = F.coalesce(F.col("title"), F.concat(F.lit("Книга #"), F.col("book_id").cast("string")))
    firsts = (first_lines.groupBy("order_id")
              .agg(F.sort_array(F.collect_list(F.struct(F.col("_rn"), title.alias("t"))))
                   .alias("_titles")))
    o = (t.book_orders.join(totals.withColumnRenamed("order_id", "id"), "id", "left")
         .join(firsts.withColumnRenamed("order_id", "id"), "id", "left"))
    units = F.coalesce("units", F.lit(0)).cast("long")
    lines = F.coalesce("lines", F.lit(0)).cast("long")
    unit_count = F.when(units == 0, lines).otherwise(units)
    titles = F.coalesce(F.transform("_titles", lambda x: x["t"]), F.array().cast("array<string>"))
    return o.select(
        F.col("id").alias("order_id"),
        F.date_format("created_at", "dd.MM.yyyy").alias("order_date"),
        order_status_label(F.col("status")).alias("status_label"),
        unit_count.alias("unit_count"),
        unit_word(unit_count).alias("unit_word"),
        titles.alias("first_titles"),
        F.greatest(lines - 5, F.lit(0)).cast("int").alias("more"),
        money_text(F.col("total_amount")).alias("total_text"))


# ------------------------------------------------------------ access audit

# Routes open to anonymous callers.
PUBLIC_ROUTES = ("POST /api/auth/register", "POST /api/auth/login",
                 "POST /api/telegram/webhook", "POST /api/promo/check")
# Routes only an admin may call.
ADMIN_ROUTES = ("POST /api/books", "PUT /api/books/:id", "DELETE /api/books/:id",
                "PATCH /api/orders/:id", "PATCH /api/reviews/:id", "DELETE /api/reviews/:id",
                "PUT /api/users/:id", "DELETE /api/users/:id")
ORDER_ITEMS_ROUTE = "GET /api/orders/:id/items"


def item_request_verdicts(t: ShopTables, reqs: DataFrame) -> DataFrame:
    """``reqs`` for the items of one order, with ``order_id`` and ``verdict``: its buyer and admins may see them."""
    owners = t.book_orders.groupBy(F.col("id").alias("_order")).agg(
        F.collect_set("user_id").alias("_owners"))
    is_admin = F.coalesce(F.col("actor_role") == "admin", F.lit(False))
    is_owner = F.coalesce(F.array_contains("_owners", F.col("actor_id")), F.lit(False))
    verdict = F.coalesce(first_reason(
        (F.col("actor_id").isNull(), "unauthenticated"),
        (F.col("_order").isNull(), "not_found"),
        (~is_admin & ~is_owner, "forbidden"),
    ), F.lit("ok"))
    return (reqs.withColumn("order_id", R.path_id())
            .join(owners, F.col("order_id") == F.col("_order"), "left")
            .select("seq", "order_id", verdict.alias("verdict")))


def authorize_requests(t: ShopTables) -> DataFrame:
    """Label every logged request ok, unauthenticated, forbidden or not_found.

    Only requests for an order's items need the orders; the rest of the log is
    judged where it lies.
    """
    reqs = R.parse_requests(t.api_requests)
    wants_items = F.coalesce(F.col("route") == ORDER_ITEMS_ROUTE, F.lit(False))
    is_admin = F.coalesce(F.col("actor_role") == "admin", F.lit(False))
    verdict = F.coalesce(first_reason(
        (F.col("actor_id").isNull() & ~F.col("route").isin(*PUBLIC_ROUTES), "unauthenticated"),
        (~is_admin & F.col("route").isin(*ADMIN_ROUTES), "forbidden"),
    ), F.lit("ok"))
    items = item_request_verdicts(t, reqs.filter(wants_items))
    return (reqs.filter(~wants_items).select("seq", verdict.alias("verdict"))
            .unionByName(items.select("seq", "verdict")))


def order_items_responses(t: ShopTables) -> DataFrame:
    """Answer every allowed order-items request with units and lines.

    Lines are gathered only for the orders that were asked for.
    """
    reqs = (item_request_verdicts(t, R.route_requests(t, ORDER_ITEMS_ROUTE))
            .filter(F.col("verdict") == "ok").select("seq", "order_id"))
    lines = t.order_lines.join(reqs.select("order_id").distinct(), "order_id", "left_semi")
    items = line_items(t.with_tables(order_lines=lines.select(*t.order_lines.columns)))
    return (reqs.join(items, "order_id", "left")
            .select("seq", "order_id",
                    F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
                    F.coalesce("items", F.array().cast(EMPTY_ITEMS)).alias("items")))


# ------------------------------------------------------------ patches

PATCH_FIELDS = ("status", "delivery_note", "tracking_number")


def order_patch_commands(t: ShopTables) -> DataFrame:
    """Admin order patches judged: ``(seq, ts, order_id, status, delivery_note,
    tracking_number, reason)``; empty values are NULL (they keep the old one)."""
    reqs = R.route_requests(t, "PATCH /api/orders/:id")
    orders = t.book_orders.select(F.col("id").alias("_oid")).distinct()
    nonempty = lambda n: F.nullif(R.as_string(n), F.lit(""))
    cmds = (reqs.withColumn("order_id", R.path_id())
            .join(orders, F.col("order_id") == F.col("_oid"), "left")
            .select("seq", "ts", "actor_id", "actor_role", "order_id", "_oid", R.PAYLOAD,
                    *[nonempty(f).alias(f) for f in PATCH_FIELDS]))
    return cmds.withColumn("reason", first_reason(
        unauthenticated(), not_admin(), malformed(),
        (F.col("_oid").isNull(), "not_found"),
        (F.col("status").isNotNull() & ~F.col("status").isin(*schemas.ORDER_STATUSES),
         "bad_status"),
    )).drop("_oid", R.PAYLOAD)


def patch_orders(t: ShopTables) -> Applied:
    """Apply admin order patches; empty values keep the old value."""
    cmds = order_patch_commands(t)
    ok = accepted(cmds)
    aggs = [F.max(F.when(F.col(f).isNotNull(), F.struct("seq", F.col(f).alias("v")))).alias(f"_{f}")
            for f in PATCH_FIELDS]
    changes = ok.groupBy(F.col("order_id").alias("id")).agg(
        *aggs, F.max_by("ts", "seq").alias("_last_ts"))
    joined = t.book_orders.join(changes, "id", "left")
    cols = []
    for c in ORDER_COLUMNS:
        if c in PATCH_FIELDS:
            cols.append(F.coalesce(F.col(f"_{c}.v"), F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce("_last_ts", "updated_at").alias(c))
        else:
            cols.append(F.col(c))
    return Applied(joined.select(*cols), rejects_of(cmds))


# ------------------------------------------------------------ jobs

def run_order_lines_detail(spark, location):
    return order_lines_detail(ShopTables.open(spark, location))


def run_order_item_counts(spark, location):
    return order_item_counts(ShopTables.open(spark, location))


def run_user_orders(spark, location):
    return user_orders(ShopTables.open(spark, location))


def run_admin_orders(spark, location, status=None, search=None):
    return admin_orders(ShopTables.open(spark, location), status, search)


def run_orders_full(spark, location):
    return orders_full(ShopTables.open(spark, location))


def run_order_search(spark, location, status="delivered", search="77"):
    return order_search(ShopTables.open(spark, location), status, search)


def run_order_receipts(spark, location):
    return order_receipts(ShopTables.open(spark, location))


def run_authorize_requests(spark, location):
    return authorize_requests(ShopTables.open(spark, location))


def run_order_items_responses(spark, location):
    return order_items_responses(ShopTables.open(spark, location))


def run_patch_orders(spark, location, output=None):
    return write_applied(spark, "patch_orders", "book_orders",
                         patch_orders(ShopTables.open(spark, location)), output)


# Reference SQL (DuckDB over the stored tables) stating what some reads return.

ORDER_ITEM_COUNTS_SQL = """
SELECT o.id AS order_id, COALESCE(SUM(l.quantity), 0) AS item_count
FROM book_orders o LEFT JOIN order_lines l ON l.order_id = o.id
GROUP BY o.id
"""

ORDER_LINES_DETAIL_SQL = """
SELECT l.id, l.order_id, l.book_id, l.quantity, l.price_at_order, b.title, b.author, b.cover_url,
       row_number() OVER (PARTITION BY l.order_id ORDER BY l.id) AS position
FROM order_lines l LEFT JOIN books b ON b.id = l.book_id
"""

USER_ORDERS_SQL = """
WITH items AS (
  SELECT l.order_id, SUM(l.quantity) AS item_count,
         list(struct_pack(book_id := l.book_id, title := b.title, author := b.author,
                          cover_url := b.cover_url, quantity := l.quantity,
                          price := l.price_at_order) ORDER BY l.id) AS items
  FROM order_lines l LEFT JOIN books b ON b.id = l.book_id GROUP BY l.order_id)
SELECT o.id, o.user_id, o.status, o.total_amount, o.delivery_address, o.tracking_number,
       o.delivery_note, o.created_at, COALESCE(i.item_count, 0) AS item_count,
       COALESCE(i.items, []) AS items,
       row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at DESC, o.id) AS position
FROM book_orders o LEFT JOIN items i ON i.order_id = o.id
"""

ORDERS_FULL_SQL = """
WITH items AS (
  SELECT l.order_id,
         list(struct_pack(book_id := l.book_id, title := b.title, author := b.author,
                          cover_url := b.cover_url, quantity := l.quantity,
                          price := l.price_at_order) ORDER BY l.id) AS items
  FROM order_lines l JOIN books b ON b.id = l.book_id GROUP BY l.order_id)
SELECT o.id, o.status, o.total_amount, o.promo_code, o.discount_amount, o.delivery_address,
       o.tracking_number, o.delivery_note, o.created_at, o.updated_at, u.id AS user_id,
       u.login AS user_login, u.email AS user_email, u.first_name AS user_first_name,
       u.last_name AS user_last_name, u.phone AS user_phone, i.items
FROM book_orders o JOIN users u ON u.id = o.user_id JOIN items i ON i.order_id = o.id
"""

ORDER_SEARCH_DELIVERED_77_SQL = """
SELECT o.id FROM book_orders o JOIN users u ON u.id = o.user_id
WHERE o.status = 'delivered'
  AND (CAST(o.id AS VARCHAR) LIKE '%77%' OR lower(u.email) LIKE '%77%')
"""

AUTHORIZE_REQUESTS_SQL = """
WITH r AS (
  SELECT seq, actor_id, actor_role,
         method || ' ' || regexp_replace(path,
           '/([0-9]+|[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12})(/|$)',
           '/:id\\2', 'g') AS route,
         TRY_CAST(regexp_extract(path, '^/api/orders/([0-9]+)/items$', 1) AS BIGINT) AS order_id
  FROM api_requests),
owners AS (SELECT id, list(user_id) AS owners FROM book_orders GROUP BY id)
SELECT r.seq,
  CASE
    WHEN r.actor_id IS NULL AND r.route NOT IN ('POST /api/auth/register', 'POST /api/auth/login',
         'POST /api/telegram/webhook', 'POST /api/promo/check') THEN 'unauthenticated'
    WHEN COALESCE(r.actor_role, '') <> 'admin' AND r.route IN ('POST /api/books',
         'PUT /api/books/:id', 'DELETE /api/books/:id', 'PATCH /api/orders/:id',
         'PATCH /api/reviews/:id', 'DELETE /api/reviews/:id', 'PUT /api/users/:id',
         'DELETE /api/users/:id') THEN 'forbidden'
    WHEN r.route = 'GET /api/orders/:id/items' AND o.id IS NULL THEN 'not_found'
    WHEN r.route = 'GET /api/orders/:id/items' AND COALESCE(r.actor_role, '') <> 'admin'
         AND NOT COALESCE(list_contains(o.owners, r.actor_id), false) THEN 'forbidden'
    ELSE 'ok' END AS verdict
FROM r LEFT JOIN owners o ON o.id = r.order_id AND r.route = 'GET /api/orders/:id/items'
"""

ADMIN_ORDERS_SQL = """
WITH items AS (
  SELECT l.order_id, SUM(l.quantity) AS item_count,
         list(struct_pack(book_id := l.book_id, title := b.title, author := b.author,
                          cover_url := b.cover_url, quantity := l.quantity,
                          price := l.price_at_order) ORDER BY l.id) AS items
  FROM order_lines l LEFT JOIN books b ON b.id = l.book_id GROUP BY l.order_id)
SELECT o.*, u.email, u.first_name, u.last_name, COALESCE(i.item_count, 0) AS item_count,
       COALESCE(i.items, []) AS items,
       row_number() OVER (ORDER BY o.created_at DESC, o.id) AS position
FROM book_orders o JOIN users u ON u.id = o.user_id LEFT JOIN items i ON i.order_id = o.id
"""
