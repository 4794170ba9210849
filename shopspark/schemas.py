"""Declared schemas of the twelve shop tables.

Money is ``decimal(10,2)``, timestamps are UTC instants, integer keys are
``bigint`` and user ids are UUID strings. ``NOT_NULL`` lists the columns the
store declares NOT NULL; the integrity jobs report breaches of it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

MONEY = DecimalType(10, 2)
# Exact sums of money (quantity times price over many lines).
MONEY_SUM = DecimalType(20, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


GENRES = _schema(("id", LongType()), ("name", StringType()))

TAGS = _schema(("id", LongType()), ("name", StringType()), ("slug", StringType()))

PROMO_CODES = _schema(
    ("id", LongType()), ("code", StringType()), ("discount_pct", IntegerType()),
    ("valid_until", DateType()), ("max_uses", IntegerType()),
    ("used_count", IntegerType()), ("is_active", BooleanType()),
)

USERS = _schema(
    ("id", StringType()), ("login", StringType()), ("email", StringType()),
    ("password_hash", StringType()), ("first_name", StringType()),
    ("last_name", StringType()), ("phone", StringType()),
    ("telegram_chat_id", LongType()), ("telegram_link_token", StringType()),
    ("telegram_link_expires_at", TimestampType()), ("role", StringType()),
    ("is_active", BooleanType()), ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

BOOKS = _schema(
    ("id", LongType()), ("title", StringType()), ("author", StringType()),
    ("genre_id", LongType()), ("publisher_id", LongType()),
    ("cover_type_id", LongType()), ("literature_type_id", LongType()),
    ("year_published", IntegerType()), ("pages", IntegerType()),
    ("weight_g", IntegerType()), ("dimensions", StringType()), ("price", MONEY),
    ("old_price", MONEY), ("stock", IntegerType()), ("isbn", StringType()),
    ("cover_url", StringType()), ("description", StringType()),
    ("is_active", BooleanType()), ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

BOOK_TAGS = _schema(("book_id", LongType()), ("tag_id", LongType()))

BOOK_ORDERS = _schema(
    ("id", LongType()), ("user_id", StringType()), ("status", StringType()),
    ("total_amount", MONEY), ("promo_code", StringType()),
    ("discount_amount", MONEY), ("delivery_address", StringType()),
    ("tracking_number", StringType()), ("delivery_note", StringType()),
    ("created_at", TimestampType()), ("updated_at", TimestampType()),
)

ORDER_LINES = _schema(
    ("id", LongType()), ("order_id", LongType()), ("book_id", LongType()),
    ("quantity", IntegerType()), ("price_at_order", MONEY),
)

REVIEWS = _schema(
    ("id", LongType()), ("user_id", StringType()), ("book_id", LongType()),
    ("rating", IntegerType()), ("text", StringType()), ("status", StringType()),
    ("created_at", TimestampType()),
)

CART = _schema(
    ("id", LongType()), ("user_id", StringType()), ("book_id", LongType()),
    ("quantity", IntegerType()), ("added_at", TimestampType()),
)

VIEW_HISTORY = _schema(
    ("id", LongType()), ("user_id", StringType()), ("book_id", LongType()),
    ("viewed_at", TimestampType()),
)

API_REQUESTS = _schema(
    ("seq", LongType()), ("ts", TimestampType()), ("actor_id", StringType()),
    ("actor_role", StringType()), ("method", StringType()), ("path", StringType()),
    ("body", StringType()),
)

TABLES: dict[str, StructType] = {
    "genres": GENRES,
    "tags": TAGS,
    "promo_codes": PROMO_CODES,
    "users": USERS,
    "books": BOOKS,
    "book_tags": BOOK_TAGS,
    "book_orders": BOOK_ORDERS,
    "order_lines": ORDER_LINES,
    "reviews": REVIEWS,
    "cart": CART,
    "view_history": VIEW_HISTORY,
    "api_requests": API_REQUESTS,
}

# Columns the store declares NOT NULL, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "genres": ("id", "name"),
    "tags": ("id", "name", "slug"),
    "promo_codes": ("id", "code", "discount_pct", "used_count", "is_active"),
    "users": ("id", "login", "email", "password_hash", "role", "is_active",
              "created_at", "updated_at"),
    "books": ("id", "title", "author", "price", "stock", "is_active",
              "created_at", "updated_at"),
    "book_tags": ("book_id", "tag_id"),
    "book_orders": ("id", "user_id", "status", "total_amount", "discount_amount",
                    "created_at", "updated_at"),
    "order_lines": ("id", "order_id", "book_id", "quantity", "price_at_order"),
    "reviews": ("id", "user_id", "book_id", "rating", "status", "created_at"),
    "cart": ("id", "user_id", "book_id", "quantity", "added_at"),
    "view_history": ("id", "user_id", "book_id", "viewed_at"),
    "api_requests": ("seq", "ts", "method", "path"),
}

# Order and review statuses the store accepts.
ORDER_STATUSES = ("processing", "confirmed", "shipping", "delivered", "cancelled")
REVIEW_STATUSES = ("pending", "approved", "hidden")
ROLES = ("user", "admin")

# Searches that visitors saved, as typed; kept beside the shop's own tables.
SAVED_SEARCHES = _schema(("query_id", LongType()), ("search", StringType()))
