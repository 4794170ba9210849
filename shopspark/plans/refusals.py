"""Which requests of the log the shop refuses, judged by its state when each arrived.

Accounts are replayed first, since nothing else changes them. That tells from
which request on a user exists. Book edits and purchases are replayed together;
reviews follow their own timeline. The rest depends only on rows that no request
creates: books, orders and reviews made by the log get ids that no request names.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.operators import baskets, books_admin, orders, reviews
from shopspark.operators.cart_limits import adds_over_limit
from shopspark.operators.changes import rejects_of
from shopspark.plans import account_replay, sales_replay
from shopspark.session import materialize, with_small_broadcasts
from shopspark.sources import requests as R
from shopspark.sources.tables import ShopTables
from shopspark.streaming import carts


@dataclass
class JudgedLog:
    """The log's refusals, and the replays that they rest on."""
    shop: ShopTables  # as before the log, but with its final users; known_from tells who signed up in it
    sales: sales_replay.SalesReplay
    refused: DataFrame  # seq, route, reason

    def accepted_only(self) -> ShopTables:
        """The shop with a log that holds nothing refused."""
        log = self.shop.api_requests.join(self.refused.select("seq"), "seq", "left_anti")
        return self.shop.with_tables(api_requests=R.store_by_route(log))


def users_by_sign_up(t: ShopTables) -> tuple[DataFrame, DataFrame]:
    """``(users, refused)``: the users after the log, with the request that signed each up (-1: none)."""
    users, refused = account_replay.replay_account_log(t)
    refused = materialize(refused, "refused_accounts")
    signed_up = (R.route_requests(t, "POST /api/auth/register").join(refused.select("seq"), "seq", "left_anti")
                 .groupBy(R.as_string("user_id").alias("id")).agg(F.min("seq").alias("known_from"))
                 .join(t.users.select("id"), "id", "left_anti"))
    return materialize(users.join(signed_up, "id", "left").fillna(-1, ["known_from"]), "users"), refused


def overfull_carts(t: ShopTables, sales: sales_replay.SalesReplay, refused: DataFrame) -> DataFrame:
    """``(seq)`` of cart additions that their line can't hold, after all that emptied it before."""
    stored = baskets.stored_pairs(t)
    events = materialize(carts.cart_events(t.api_requests).join(refused.select("seq"), "seq", "left_anti"), "cart_events")
    emptied = carts.emptied_by(sales.checkout.purchases(), stored, events)
    return adds_over_limit(stored, events.unionByName(emptied))


def judge_log(t: ShopTables) -> JudgedLog:
    """Judge every request of the log; those of routes that change nothing are never refused."""
    t = R.with_stored_commands(t)
    users, refused_accounts = users_by_sign_up(t)
    t = t.with_tables(users=users)
    sales = sales_replay.replay_sales(t)
    refused = [
        refused_accounts, sales.rejects, reviews.replay_reviews(t).rejects,
        sales.checkout.verdicts.filter("verdict <> 'accepted'").select("seq", F.col("verdict").alias("reason")),
        *[job(t).rejects for job in (baskets.cart_set, books_admin.insert_books, orders.patch_orders)],
        rejects_of(baskets.add_requests(t)),
        *[rejects_of(baskets.book_requests(t, route)) for route in ("POST /api/history", "POST /api/favorites")],
        *[rejects_of(baskets.removals(t, route)) for route in ("DELETE /api/cart/:id", "DELETE /api/favorites/:id")],
    ]
    refused = materialize(reduce(DataFrame.unionByName, refused), "refused")
    refused = refused.unionByName(overfull_carts(t, sales, refused).withColumn("reason", F.lit("over_limit")))
    found = refused.join(t.api_requests.select("seq", "route"), "seq").select("seq", "route", "reason")
    return JudgedLog(t, sales, materialize(found, "refused"))


@with_small_broadcasts
def run_refused_requests(spark, location):
    return judge_log(ShopTables.open(spark, location)).refused
