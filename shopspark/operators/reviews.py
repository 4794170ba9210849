"""Reviews: per-book listings, the moderation queue, display rows and the
review write jobs (submissions, moderation, deletion)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark import schemas
from shopspark.functions.ranking import global_position, position_in_large_groups
from shopspark.operators.baskets import fresh_ids
from shopspark.operators.changes import (
    Applied, accepted, first_reason, malformed, not_admin, rejects_of, unauthenticated, with_known_user,
)
from shopspark.sources import requests as R
from shopspark.sources.sinks import write_applied
from shopspark.sources.tables import ShopTables

REVIEW_COLUMNS = [f.name for f in schemas.REVIEWS.fields]
# Name shown for a writer with neither a first name nor a login.
ANONYMOUS_NAME = "Пользователь"
FULL_STAR = "★"
EMPTY_STAR = "☆"


def signed_reviews(t: ShopTables, status: str) -> DataFrame:
    """Reviews of one status with the writer's names."""
    writers = t.users.select(F.col("id").alias("user_id"), "first_name", "last_name", "login")
    return (t.reviews.filter(F.col("status") == status).join(writers, "user_id")
            .select("id", "book_id", "user_id", "rating", "text", "created_at", "first_name",
                    "last_name", "login"))


def book_reviews(t: ShopTables, status: str = "approved") -> DataFrame:
    """Reviews of one status with the writer's names, newest first per book."""
    return position_in_large_groups(signed_reviews(t, status), ["book_id"],
                                    [F.col("created_at").desc(), F.col("id").asc()])


def moderation_queue(t: ShopTables, status: str | None = None) -> DataFrame:
    """All reviews (or one status) with writer names and book title, newest first."""
    reviews = t.reviews if status is None else t.reviews.filter(F.col("status") == status)
    writers = t.users.select(F.col("id").alias("user_id"), "first_name", "last_name")
    books = t.books.select(F.col("id").alias("book_id"), F.col("title").alias("book_title"))
    rows = reviews.join(writers, "user_id").join(books, "book_id").select(
        *REVIEW_COLUMNS, "first_name", "last_name", "book_title")
    return global_position(rows, [F.col("created_at").desc(), F.col("id").asc()])


def review_feed(t: ShopTables) -> DataFrame:
    """Display rows of approved reviews: shown name, star bar, date and text."""
    r = book_reviews(t, "approved")
    name = F.coalesce(F.nullif(F.col("first_name"), F.lit("")), F.nullif(F.col("login"), F.lit("")),
                      F.lit(ANONYMOUS_NAME))
    in_range = (F.col("rating") >= 1) & (F.col("rating") <= 5)
    stars = F.when(in_range, F.concat(F.repeat(F.lit(FULL_STAR), F.col("rating")),
                                      F.repeat(F.lit(EMPTY_STAR), 5 - F.col("rating"))))
    return r.select("id", "book_id", "position", name.alias("author_name"), stars.alias("stars"),
                    F.date_format("created_at", "dd.MM.yyyy").alias("review_date"),
                    F.coalesce("text", F.lit("")).alias("text"))


def submissions(t: ShopTables) -> DataFrame:
    """Logged review submissions with ``reason`` set on those refused."""
    reqs = R.route_requests(t, "POST /api/reviews")
    rating = F.try_variant_get(F.col(R.PAYLOAD), "$.rating", "double")
    books = t.books.select(F.col("id").alias("_bid")).distinct()
    # What the body says is judged first, so that the lookups needn't carry it along.
    cmds = (reqs.withColumn("book_id", R.as_long("book_id"))
            .withColumn("rating_value", F.when(R.is_number("rating"), rating))
            .withColumn("text", F.nullif(R.as_string("text"), F.lit("")))
            .withColumn("reason", first_reason(
                unauthenticated(), malformed(),
                (~F.coalesce((F.col("rating_value") >= 1) & (F.col("rating_value") <= 5), F.lit(False)),
                 "bad_rating"))))
    return with_known_user(cmds, t).join(books, F.col("book_id") == F.col("_bid"), "left").withColumn(
        "reason", F.coalesce("reason", first_reason(
            (F.col("_uid").isNull(), "unknown_user"),
            (F.col("_bid").isNull(), "unknown_book")))).withColumnRenamed("actor_id", "user_id")


def _latest_submissions(accepted_submissions: DataFrame) -> DataFrame:
    """Per (user, book) what was submitted last, and when first and last."""
    review = F.struct(F.round("rating_value").cast("int").alias("rating"), "text")
    return (accepted_submissions.groupBy("user_id", "book_id")
            .agg(F.max_by(review, "seq").alias("_last"), F.max("seq").alias("_last_seq"),
                 F.min("seq").alias("_first_seq"), F.min_by("ts", "seq").alias("_first_ts")))


def _new_reviews(t: ShopTables, latest: DataFrame) -> DataFrame:
    return fresh_ids(t.reviews, latest, "_first_seq").select(
        "id", "user_id", "book_id", F.col("_last.rating").alias("rating"),
        F.col("_last.text").alias("text"), F.lit("pending").alias("status"),
        F.col("_first_ts").alias("created_at"))


def upsert_reviews(t: ShopTables) -> Applied:
    """One review per (user, book); a rewrite returns the review to moderation."""
    cmds = submissions(t)
    latest = _latest_submissions(accepted(cmds))
    existing = t.reviews.join(latest, ["user_id", "book_id"], "left")
    updated = existing.select(
        "id", "user_id", "book_id",
        F.coalesce(F.col("_last.rating"), F.col("rating")).alias("rating"),
        F.when(F.col("_last").isNotNull(), F.col("_last.text")).otherwise(F.col("text")).alias("text"),
        F.when(F.col("_last").isNotNull(), F.lit("pending")).otherwise(F.col("status")).alias("status"),
        "created_at")
    new_pairs = latest.join(t.reviews.select("user_id", "book_id"), ["user_id", "book_id"],
                            "left_anti")
    return Applied(updated.unionByName(_new_reviews(t, new_pairs)), rejects_of(cmds))


def decisions(t: ShopTables) -> DataFrame:
    """Logged moderation decisions with ``reason`` set on those refused."""
    reqs = R.route_requests(t, "PATCH /api/reviews/:id")
    ids = t.reviews.select(F.col("id").alias("_rid")).distinct()
    cmds = (reqs.withColumn("review_id", R.path_id())
            .withColumn("new_status", R.as_string("status"))
            .join(ids, F.col("review_id") == F.col("_rid"), "left"))
    return cmds.withColumn("reason", first_reason(
        unauthenticated(), not_admin(), malformed(),
        (~F.coalesce((R.json_type("status") == "STRING")
                     & F.col("new_status").isin(*schemas.REVIEW_STATUSES), F.lit(False)),
         "bad_status"),
        (F.col("_rid").isNull(), "not_found"),
    ))


def moderate_reviews(t: ShopTables) -> Applied:
    """Set review statuses from logged moderation decisions; last one wins."""
    cmds = decisions(t)
    last = (accepted(cmds).groupBy(F.col("review_id").alias("id"))
            .agg(F.max_by("new_status", "seq").alias("_status")))
    out = (t.reviews.join(last, "id", "left")
           .withColumn("status", F.coalesce("_status", "status")).select(*REVIEW_COLUMNS))
    return Applied(out, rejects_of(cmds))


def deletions(t: ShopTables) -> DataFrame:
    """Logged deletions of reviews with ``reason`` set on those refused."""
    reqs = R.route_requests(t, "DELETE /api/reviews/:id")
    return reqs.withColumn("reason", first_reason(unauthenticated(), not_admin()))


def delete_reviews(t: ShopTables) -> Applied:
    """Hard-delete reviews named by logged admin deletions."""
    cmds = deletions(t)
    gone = accepted(cmds).select(R.path_id().alias("id")).distinct()
    return Applied(t.reviews.join(gone, "id", "left_anti").select(*REVIEW_COLUMNS),
                   rejects_of(cmds))


def replay_reviews(t: ShopTables) -> Applied:
    """Submissions, moderation and deletions together, in arrival order.

    A stored review that is never deleted ends with its last submission and takes
    the status of whatever came last. A pair whose reviews are all deleted is free
    again: later submissions make a new review. Decisions on a review that is
    already deleted are refused. Requests can't name reviews that this job creates.
    """
    submitted, removed = submissions(t), deletions(t)
    gone = accepted(removed).groupBy(R.path_id().alias("id")).agg(F.min("seq").alias("_gone"))
    decided = (decisions(t).join(gone.withColumnRenamed("id", "review_id"), "review_id", "left")
               .withColumn("reason", F.coalesce("reason", F.when(F.col("seq") > F.col("_gone"), "not_found"))))
    last_decision = (accepted(decided).groupBy(F.col("review_id").alias("id"))
                     .agg(F.max_by("new_status", "seq").alias("_status"), F.max("seq").alias("_decided")))

    pair = ["user_id", "book_id"]
    stored = t.reviews.join(gone, "id", "left")
    rewritten = F.col("_last_seq").isNotNull()
    kept = (stored.filter("_gone IS NULL").join(_latest_submissions(accepted(submitted)), pair, "left")
            .join(last_decision, "id", "left")
            .select("id", *pair, F.when(rewritten, F.col("_last.rating")).otherwise(F.col("rating")).alias("rating"),
                    F.when(rewritten, F.col("_last.text")).otherwise(F.col("text")).alias("text"),
                    F.when(F.col("_last_seq") > F.coalesce("_decided", F.lit(-1)), "pending")
                    .otherwise(F.coalesce("_status", "status")).alias("status"), "created_at"))

    held = stored.groupBy(*pair).agg(F.bool_or(F.col("_gone").isNull()).alias("_held"), F.max("_gone").alias("_free_from"))
    free = ~F.coalesce("_held", F.lit(False)) & (F.col("seq") > F.coalesce("_free_from", F.lit(-1)))
    new = _latest_submissions(accepted(submitted).join(held, pair, "left").filter(free))
    return Applied(kept.unionByName(_new_reviews(t, new)),
                   reduce(DataFrame.unionByName, [rejects_of(c) for c in (submitted, decided, removed)]))


def run_book_reviews(spark, location, status="approved"):
    return book_reviews(ShopTables.open(spark, location), status)


def run_moderation_queue(spark, location, status=None):
    return moderation_queue(ShopTables.open(spark, location), status)


def run_review_feed(spark, location):
    return review_feed(ShopTables.open(spark, location))


def run_upsert_reviews(spark, location, output=None):
    return write_applied(spark, "upsert_reviews", "reviews",
                         upsert_reviews(ShopTables.open(spark, location)), output)


def run_moderate_reviews(spark, location, output=None):
    return write_applied(spark, "moderate_reviews", "reviews",
                         moderate_reviews(ShopTables.open(spark, location)), output)


def run_delete_reviews(spark, location, output=None):
    return write_applied(spark, "delete_reviews", "reviews",
                         delete_reviews(ShopTables.open(spark, location)), output)


# Reference SQL (DuckDB over the stored tables) stating what some reads return.

BOOK_REVIEWS_APPROVED_SQL = """
SELECT r.id, r.book_id, r.user_id, r.rating, r.text, r.created_at, u.first_name, u.last_name,
       u.login,
       row_number() OVER (PARTITION BY r.book_id ORDER BY r.created_at DESC, r.id) AS position
FROM reviews r JOIN users u ON u.id = r.user_id WHERE r.status = 'approved'
"""

MODERATION_QUEUE_SQL = """
SELECT r.*, u.first_name, u.last_name, b.title AS book_title,
       row_number() OVER (ORDER BY r.created_at DESC, r.id) AS position
FROM reviews r JOIN users u ON u.id = r.user_id JOIN books b ON b.id = r.book_id
"""
